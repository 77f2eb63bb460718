"""Helpers that run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

from tests.conftest import TABLES


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    out = df[cols].copy()
    for c in cols:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].astype(float).round(9)
    return out.sort_values(cols, na_position="first").reset_index(drop=True)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9,
                        ordered: bool = False) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(want.columns)
    if not ordered:
        float_cols = [c for c in cols if pd.api.types.is_float_dtype(want[c]) or pd.api.types.is_float_dtype(got[c])]
        keys = [c for c in cols if c not in float_cols] or cols
        got = _normalise(got, cols).sort_values(keys, na_position="first").reset_index(drop=True)
        want = _normalise(want, cols).sort_values(keys, na_position="first").reset_index(drop=True)
    for c in cols:
        g, w = got[c], want[c]
        if pd.api.types.is_float_dtype(w) or pd.api.types.is_float_dtype(g):
            gv, wv = g.astype(float).to_numpy(), w.astype(float).to_numpy()
            both_nan = np.isnan(gv) & np.isnan(wv)
            ok = both_nan | np.isclose(gv, wv, rtol=rel, atol=1e-12)
            assert ok.all(), f"column {c}: {np.flatnonzero(~ok)[:5]} {gv[~ok][:5]} {wv[~ok][:5]}"
        else:
            gl = [None if (x is None or (isinstance(x, float) and np.isnan(x)) or x is pd.NaT) else x for x in g.tolist()]
            wl = [None if (x is None or (isinstance(x, float) and np.isnan(x)) or x is pd.NaT) else x for x in w.tolist()]
            bad = [i for i, (a, b) in enumerate(zip(gl, wl)) if a != b]
            assert not bad, f"column {c}: rows {bad[:5]}: {[gl[i] for i in bad[:5]]} vs {[wl[i] for i in bad[:5]]}"


def spark_pdf(df) -> pd.DataFrame:
    return df.toPandas()
