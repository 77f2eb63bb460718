"""netpulse: static and temporal social-network analytics on Spark.

Every operator is a function from DataFrames to DataFrames.  A follower graph is
an edge table ``(src, dst)``; an interaction log is ``(src, dst, ts, kind)`` with
``ts`` in epoch seconds.  Jobs in :mod:`netpulse.plans` read the Parquet tables of
a data folder and compose the operators.
"""

from netpulse.graph import Graph

__all__ = ["Graph"]
