"""Per-snapshot series of graph metrics against a rebuild of every snapshot."""

import random

import pytest

from netpulse.operators import history, temporal
from tests import brute


def _log(seed, n=12, rows=80, hours=6):
    rnd = random.Random(seed)
    out = []
    for _ in range(rows):
        s = rnd.randrange(n)
        d = s if rnd.random() < 0.05 else rnd.randrange(n)
        out.append((s, d, 3600 * 10 + rnd.randrange(hours * 3600)))
    out += out[:6]
    # An empty hour in the middle of the span.
    return [r for r in out if not (3600 * 12 <= r[2] < 3600 * 13)]


@pytest.mark.parametrize("seed", [1, 2])
def test_clustering_series_matches_snapshots(spark, seed):
    rows = _log(seed)
    df = spark.createDataFrame(rows, "src long, dst long, ts long")
    got = {r["t"]: r["avg_coefficient"] for r in temporal.clustering_series(df).collect()}
    lo, hi = min(r[2] for r in rows) // 3600 * 3600, max(r[2] for r in rows) // 3600 * 3600
    assert sorted(got) == list(range(lo, hi + 1, 3600))
    for t in got:
        edges = [(s, d) for s, d, ts in rows if ts - ts % 3600 <= t]
        cc = brute.clustering(edges)
        assert got[t] == pytest.approx(sum(v[2] for v in cc.values()) / len(cc))


@pytest.mark.parametrize("seed", [3, 4])
def test_component_series_matches_snapshots(spark, seed):
    from collections import Counter
    rows = _log(seed, n=30, rows=40)
    df = spark.createDataFrame(rows, "src long, dst long, ts long")
    got = {}
    for r in history.component_series(spark, df).collect():
        got.setdefault(r["t"], []).append((r["rank"], r["component"], r["size"]))
    lo, hi = min(r[2] for r in rows) // 3600 * 3600, max(r[2] for r in rows) // 3600 * 3600
    assert sorted(got) == list(range(lo, hi + 1, 3600))
    for t, ranks in got.items():
        edges = [(s, d) for s, d, ts in rows if ts - ts % 3600 <= t]
        sizes = Counter(brute.components(edges).values())
        want = sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        assert sorted(ranks) == [(i + 1, c, n) for i, (c, n) in enumerate(want)]


def test_path_length_series_matches_snapshots(spark):
    import hashlib
    rows = _log(5, n=25, rows=60)
    df = spark.createDataFrame(rows, "src long, dst long, ts long")
    got = {r["t"]: r["max_mean_dist"] for r in history.path_length_series(spark, df, 3600, 5).collect()}
    lo, hi = min(r[2] for r in rows) // 3600 * 3600, max(r[2] for r in rows) // 3600 * 3600
    assert sorted(got) == list(range(lo, hi + 1, 3600))
    for t, value in got.items():
        edges = [(s, d) for s, d, ts in rows if ts - ts % 3600 <= t]
        verts = brute.vertices(edges)
        marks = sorted(verts, key=lambda i: (hashlib.md5(f"1:{i}".encode()).hexdigest(), i))[:5]
        want = max(sum(brute.distances_to(edges, L).values()) / len(verts) for L in marks)
        assert value == pytest.approx(want)
