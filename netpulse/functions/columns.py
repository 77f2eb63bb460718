"""Column-level building blocks.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: Column | str, b: Column | str | int) -> Column:
    """Exact integral division for a positive divisor, rounded towards negative infinity.

    ``a - pmod(a, b)`` is an exact multiple of ``b``, so the decimal quotient has
    no fractional part to round."""
    a = _col(a).cast("decimal(38,0)")
    b = (F.lit(b) if isinstance(b, int) else _col(b)).cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("long")


def bucket_start(ts: Column | str, interval: int = HOUR) -> Column:
    """Epoch-aligned bucket start: ``ts - ts mod interval``.  A time exactly on the
    boundary opens a new bucket, so a bucket is ``[t, t + interval)``."""
    ts = _col(ts)
    return ts - F.pmod(ts, F.lit(interval).cast("long"))


def anchored_step(ts: Column | str, t0: Column | str, step: int = HOUR) -> Column:
    """Step end for the replay rule: ``t0 + ceil((ts - t0) / step) * step``.

    Step ``t`` holds the times in ``(t - step, t]``; the step of ``t0`` itself is
    ``t0``.  Used by the change log and the adjacency frames."""
    ts, t0 = _col(ts), _col(t0)
    ceil_steps = idiv(ts - t0 + F.lit(step - 1), step)
    return t0 + ceil_steps * F.lit(step)


def normalise_kind(kind: Column | str) -> Column:
    """Kind code with surrounding spaces and tabs removed, upper-cased; null stays null."""
    return F.upper(F.trim(_col(kind), F.lit(" \t")))


def md5_order_key(id_col: Column | str, seed: str) -> Column:
    """Reproducible sampling key: hex MD5 of ``seed + ':' + decimal id``.

    Ordering vertices by it and taking the first k gives a uniform sample without
    replacement that any SQL engine with ``md5`` can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(id_col).cast("string")))


def grid_bin(id_col: Column | str, lo: Column | str, hi: Column | str, bins: int) -> Column:
    """Linear rescale of an id onto ``[0, bins - 1]``: ``floor((id - lo) * bins / (hi - lo))``
    in exact decimal arithmetic, clamped; 0 when ``hi == lo``."""
    i, lo, hi = _col(id_col), _col(lo), _col(hi)
    num = (i.cast("decimal(38,0)") - lo.cast("decimal(38,0)")) * F.lit(bins)
    den = hi.cast("decimal(38,0)") - lo.cast("decimal(38,0)")
    raw = idiv(num, F.when(den == 0, F.lit(1)).otherwise(den))
    clamped = F.least(F.greatest(raw, F.lit(0).cast("long")), F.lit(bins - 1).cast("long"))
    return F.when(hi == lo, F.lit(0)).otherwise(clamped).cast("int")
