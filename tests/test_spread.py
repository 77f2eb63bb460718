import random

import pytest

from netpulse.operators import spread
from netpulse.plans import spread_jobs as j
from tests.compare import assert_frames_match, duck, spark_pdf


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_exposure_matches_reference_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_frames_match(spark_pdf(j.activation_by_exposure(spark, folder)), duck(folder, j.ACTIVATION_BY_EXPOSURE_SQL))


@pytest.mark.parametrize("follows", [[(i + 1, i) for i in range(20)], None])
def test_cascades_match_a_walk_up_every_path(spark, follows):
    rnd = random.Random(3)
    follows = follows or [(rnd.randrange(40), rnd.randrange(40)) for _ in range(90)] * 2
    log = [(i, i // 2) for i in range(35)] + [(i, 50) for i in range(35)]
    start = {i: i // 2 for i in range(35)}
    parent = {}
    for u in start:
        before = [(-start[v], v) for s, v in follows if s == u and v in start and start[v] < start[u]]
        parent[u] = min(before)[1] if before else None
    above = {}
    for u in start:
        above[u], at = [], parent[u]
        while at is not None:
            above[u].append(at)
            at = parent[at]
    want = {(u, parent[u], (above[u] or [u])[-1], len(above[u]), sum(u in a for a in above.values())) for u in start}
    got = spread.activation_cascades(spark, spark.createDataFrame(log, "src long, ts long"),
                                     spark.createDataFrame(follows, "src long, dst long")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
