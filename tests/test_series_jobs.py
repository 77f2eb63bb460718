import pytest

from netpulse.plans import series_jobs as j
from tests.compare import assert_frames_match, duck, spark_pdf

CASES = [
    (j.time_bounds, j.TIME_BOUNDS_SQL),
    (j.bucketed_activity, j.BUCKETED_ACTIVITY_SQL),
    (j.time_spine, j.TIME_SPINE_SQL),
    (j.snapshot_edges, j.SNAPSHOT_EDGES_SQL),
    (j.time_slice_edges, j.TIME_SLICE_EDGES_SQL),
    (j.hourly_action_rate, j.HOURLY_ACTION_RATE_SQL),
    (j.action_rate_summary, j.ACTION_RATE_SUMMARY_SQL),
    (j.peak_hour, j.PEAK_HOUR_SQL),
    (j.kind_action_rate, j.KIND_ACTION_RATE_SQL),
    (j.activated_users_series, j.ACTIVATED_USERS_SERIES_SQL),
    (j.growth_series, j.GROWTH_SERIES_SQL),
    (j.max_degree_series, j.MAX_DEGREE_SERIES_SQL),
    (j.in_degree_distribution_series, j.IN_DEGREE_DISTRIBUTION_SERIES_SQL),
    (j.degree_stats_series, j.DEGREE_STATS_SERIES_SQL),
    (j.graph_change_log, j.GRAPH_CHANGE_LOG_SQL),
    (j.adjacency_frames, j.ADJACENCY_FRAMES_SQL),
    (j.kind_degree_distribution, j.KIND_DEGREE_DISTRIBUTION_SQL),
    (j.follow_activity_overlap, j.FOLLOW_ACTIVITY_OVERLAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_frames_match(spark_pdf(job(spark, folder)), duck(folder, sql))


def test_approx_distinct_actors_within_five_percent(spark, sf001):
    got = spark_pdf(j.approx_hourly_distinct_actors(spark, sf001)).set_index("t")
    want = duck(sf001, "SELECT ts - ts % 3600 AS t, count(DISTINCT src) AS n FROM activity_log "
                       "WHERE dst IS NOT NULL GROUP BY 1").set_index("t")
    assert len(got) == len(want)
    rel = (got["n_actors"] - want["n"]).abs() / want["n"]
    assert (rel <= 0.05).all()
