"""Column expressions used by the operators: time buckets, kind codes, sampling keys, grids."""

from netpulse.functions.columns import (
    anchored_step,
    bucket_start,
    grid_bin,
    idiv,
    md5_order_key,
    normalise_kind,
)

__all__ = ["anchored_step", "bucket_start", "grid_bin", "idiv", "md5_order_key", "normalise_kind"]
