"""Structured Streaming forms of the log operators: new edges, adjacency frames,
hourly rates, first actions, running degrees and raw-line ingestion."""
