import pytest

from netpulse.plans import degree_jobs as j
from tests.compare import assert_frames_match, duck, spark_pdf

CASES = [
    (j.follower_graph_summary, j.FOLLOWER_GRAPH_SUMMARY_SQL),
    (j.follower_degree_distribution, j.FOLLOWER_DEGREE_DISTRIBUTION_SQL),
    (j.activity_degree_distribution, j.ACTIVITY_DEGREE_DISTRIBUTION_SQL),
    (j.vertex_degrees, j.VERTEX_DEGREES_SQL),
    (j.activity_top_in_degree, j.ACTIVITY_TOP_IN_DEGREE_SQL),
    (j.kind_top_in_degree, j.KIND_TOP_IN_DEGREE_SQL),
    (j.activity_graph_vertices, j.ACTIVITY_GRAPH_VERTICES_SQL),
    (j.edge_endpoint_degrees, j.EDGE_ENDPOINT_DEGREES_SQL),
    (j.follower_hub_subgraph, j.FOLLOWER_HUB_SUBGRAPH_SQL),
    (j.account_degree_profile, j.ACCOUNT_DEGREE_PROFILE_SQL),
    (j.dangling_activity_ids, j.DANGLING_ACTIVITY_IDS_SQL),
    (j.sample_vertices, j.SAMPLE_VERTICES_SQL),
    (j.follower_degree_assortativity, j.FOLLOWER_DEGREE_ASSORTATIVITY_SQL),
    (j.activity_reciprocity, j.ACTIVITY_RECIPROCITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_frames_match(spark_pdf(job(spark, folder)), duck(folder, sql))


def test_degree_quantiles_within_rank_error(spark, sf001):
    got = spark_pdf(j.approx_degree_quantiles(spark, sf001))
    degs = sorted(duck(sf001, "SELECT count(*) AS d FROM (SELECT src AS id FROM follow_edges UNION ALL "
                              "SELECT dst FROM follow_edges) GROUP BY id")["d"].tolist())
    n = len(degs)
    assert list(got["q"]) == [0.5, 0.9, 0.99, 0.999]
    for q, d in zip(got["q"], got["degree"]):
        positions = [i + 1 for i, x in enumerate(degs) if x == d]
        assert positions and min(abs(r - q * n) for r in positions) <= 0.01 * n
