"""Batch runs of the analysis jobs with their reports and output files.

Each run computes a job's result, the summary rows that go with it and writes
its tables under ``out_dir``: headerless CSV for series and distributions, one
folder per snapshot for per-bucket distributions, Parquet for typed tables.
Reports are small DataFrames (one row, or top-k rows) returned in a dict.

Command line: ``python -m netpulse.plans.runs <run> <data folder> <out dir>``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.operators import clustering as cl
from netpulse.operators.components import component_summary
from netpulse.operators.degrees import degrees, graph_summary
from netpulse.operators.subgraph import degree_subgraph
from netpulse.operators.topk import top_k
from netpulse.plans import degree_jobs, path_jobs, series_jobs, structure_jobs
from netpulse.session import build_session
from netpulse.sources import tables
from netpulse.sources.sinks import write_edges, write_snapshots, write_table, write_vertices


def follower_degrees(spark: SparkSession, folder: str, out_dir: str, hub_degree: int = 150) -> dict:
    """Size, density and degree statistics; the distribution as CSV; the hub subgraph."""
    g = tables.follower_graph(spark, folder)
    dist = degree_jobs.follower_degree_distribution(spark, folder)
    write_table(dist.select("degree", "p"), f"{out_dir}/degree_distribution", order=["degree"])
    hubs = degree_subgraph(g, hub_degree)
    write_edges(hubs.edges, f"{out_dir}/hub_edges", sep=",")
    write_table(hubs.vertices, f"{out_dir}/hub_vertices", order=["id"])
    return {"summary": graph_summary(degrees(g)), "distribution": dist}


def activity_degrees(spark: SparkSession, folder: str, out_dir: str) -> dict:
    """Size, density, degree statistics, mean clustering and top targets of the activity graph."""
    dist = degree_jobs.activity_degree_distribution(spark, folder)
    write_table(dist.select("degree", "p"), f"{out_dir}/degree_distribution", order=["degree"])
    return {"summary": structure_jobs.activity_graph_summary(spark, folder),
            "top_in_degree": degree_jobs.activity_top_in_degree(spark, folder), "distribution": dist}


def clustering(spark: SparkSession, folder: str, out_dir: str, graph: str = "follower",
               top: int | None = None) -> dict:
    """Mean coefficient, the highest coefficients and the C(k) table as CSV."""
    g = tables.follower_graph(spark, folder) if graph == "follower" else tables.activity_graph(spark, folder)
    lc = cl.local_clustering(g).persist()
    ck = cl.clustering_by_degree(lc)
    write_table(ck, f"{out_dir}/clustering_by_degree", order=["degree"])
    k = top or (5 if graph == "follower" else 50_000)
    return {"average": cl.average_clustering(lc), "top": structure_jobs.top_clustering(g, k), "by_degree": ck}


def components(spark: SparkSession, folder: str, out_dir: str, graph: str = "follower") -> dict:
    """Component sizes (written as CSV), the fragmentation summary and the largest component."""
    sizes = (structure_jobs.follower_components(spark, folder) if graph == "follower"
             else structure_jobs.activity_components(spark, folder)).persist()
    write_table(sizes, f"{out_dir}/component_sizes", order=["component"])
    return {"sizes": sizes, "summary": component_summary(sizes),
            "largest": top_k(sizes, 1, [F.desc("size"), F.asc("component")])}


def shells(spark: SparkSession, folder: str, out_dir: str, graph: str = "follower") -> dict:
    """Shell per vertex, the shell distribution and degree-by-shell counts, written as CSV;
    the five innermost users reported."""
    job = structure_jobs.follower_k_shells if graph == "follower" else structure_jobs.activity_k_shells
    sh = job(spark, folder).persist()
    g = tables.follower_graph(spark, folder) if graph == "follower" else tables.activity_graph(spark, folder)
    from netpulse.operators.degrees import distribution
    dist = distribution(sh, "shell")
    joint = (degrees(g).select("id", "degree").join(sh, "id")
             .groupBy("degree", "shell").agg(F.count(F.lit(1)).alias("n")))
    write_vertices(sh, "shell", f"{out_dir}/shells")
    write_table(dist.select("shell", "p"), f"{out_dir}/shell_distribution", order=["shell"])
    write_table(joint, f"{out_dir}/degree_shell", order=["degree", "shell"])
    return {"shells": sh, "distribution": dist, "degree_shell": joint,
            "innermost": top_k(sh, 5, [F.desc("shell"), F.asc("id")])}


def mean_distances(spark: SparkSession, folder: str, out_dir: str) -> dict:
    """Landmark mean distances of the follower graph, written as (iteration, mean_dist)."""
    means = path_jobs.follower_mean_distances(spark, folder).persist()
    write_table(means.select("iteration", "mean_dist"), f"{out_dir}/mean_distances", order=["iteration"])
    return {"means": means}


def all_pairs(spark: SparkSession, folder: str, out_dir: str, n: int = 1000) -> dict:
    """The activity graph's all-pairs distances written as Parquet, and any ``n`` rows
    of them as a preview."""
    from netpulse.sources.sinks import write_parquet
    dist = path_jobs.activity_all_pairs_distances(spark, folder)
    write_parquet(dist, f"{out_dir}/all_pairs_distances")
    saved = spark.read.parquet(f"{out_dir}/all_pairs_distances")
    return {"preview": path_jobs.all_pairs_preview(saved, n)}


def action_rate(spark: SparkSession, folder: str, out_dir: str) -> dict:
    """Hourly counts in time order as CSV; the largest and mean count; the busiest hour."""
    rate = series_jobs.hourly_action_rate(spark, folder).persist()
    write_table(rate, f"{out_dir}/action_rate", order=["t"])
    from netpulse.operators.temporal import action_rate_summary, peak_bucket
    return {"rate": rate, "summary": action_rate_summary(rate), "peak": peak_bucket(rate)}


def series(spark: SparkSession, folder: str, out_dir: str) -> dict:
    """Activation, growth and largest-degree series as CSV; the in-degree distribution
    of every snapshot as one folder per bucket."""
    act = series_jobs.activated_users_series(spark, folder)
    growth = series_jobs.growth_series(spark, folder)
    maxdeg = series_jobs.max_degree_series(spark, folder)
    dist = series_jobs.in_degree_distribution_series(spark, folder)
    write_table(act.select("t", "share"), f"{out_dir}/activated_users", order=["t"])
    write_table(growth, f"{out_dir}/growth", order=["t"])
    write_table(maxdeg, f"{out_dir}/max_degree", order=["t"])
    write_snapshots(dist.select("t", "degree", "p"), f"{out_dir}/in_degree_distribution")
    return {"activated": act, "growth": growth, "max_degree": maxdeg}


RUNS = {
    "follower_degrees": follower_degrees, "activity_degrees": activity_degrees,
    "clustering": clustering, "shells": shells, "components": components,
    "mean_distances": mean_distances, "all_pairs": all_pairs, "action_rate": action_rate,
    "series": series,
}


def main(argv: list[str]) -> None:
    name, folder, out_dir = argv[1], argv[2], argv[3]
    spark = build_session()
    reports = RUNS[name](spark, folder, out_dir)
    for key, df in reports.items():
        if isinstance(df, DataFrame) and key not in ("distribution", "shells", "rate", "means", "sizes"):
            print(f"-- {key}")
            df.show(20, truncate=False)


if __name__ == "__main__":
    main(sys.argv)
