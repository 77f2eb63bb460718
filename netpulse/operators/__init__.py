"""Graph, aggregate, temporal and fitting operators over DataFrames."""
