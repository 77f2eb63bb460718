"""Operators that prepare web text for training: extraction, filtering, duplicate
removal, sharding, packing, archiving and nearest neighbours.

Each operator module takes and returns DataFrames.  :mod:`netpulse.llm.jobs` applies
them to the tables of a data folder."""
