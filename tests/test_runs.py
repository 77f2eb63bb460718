import glob
import tempfile

from netpulse.plans import runs


def _csv_rows(path):
    rows = []
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        rows += [line.rstrip("\n").split(",") for line in open(part) if line.strip()]
    return rows


def test_action_rate_run_writes_ordered_csv(spark, sf0001):
    out = tempfile.mkdtemp(prefix="netpulse-run-")
    rep = runs.action_rate(spark, sf0001, out)
    rows = _csv_rows(f"{out}/action_rate")
    ts = [int(r[0]) for r in rows]
    assert ts == sorted(ts) and len(rows) == rep["rate"].count()
    assert rep["peak"].count() == 1


def test_series_run_writes_one_folder_per_bucket(spark, sf0001):
    out = tempfile.mkdtemp(prefix="netpulse-run-")
    rep = runs.series(spark, sf0001, out)
    folders = glob.glob(f"{out}/in_degree_distribution/t=*")
    assert len(folders) == rep["growth"].count()
    assert len(_csv_rows(f"{out}/growth")) == rep["growth"].count()


def test_shells_run_writes_vertex_shells(spark, sf0001):
    out = tempfile.mkdtemp(prefix="netpulse-run-")
    rep = runs.shells(spark, sf0001, out)
    assert len(_csv_rows(f"{out}/shells")) == rep["shells"].count()
    assert rep["innermost"].count() == 5


def test_components_and_all_pairs_runs(spark, sf0001):
    out = tempfile.mkdtemp(prefix="netpulse-run-")
    rep = runs.components(spark, sf0001, out)
    sizes = _csv_rows(f"{out}/component_sizes")
    assert sum(int(r[1]) for r in sizes) == rep["summary"].first()["n_vertices"]
    prev = runs.all_pairs(spark, sf0001, out)["preview"]
    assert prev.count() == 1000
