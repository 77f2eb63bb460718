import os
import tempfile

import pytest

from netpulse.sources import tables, text
from netpulse.plans import loader_jobs as j
from netpulse.sources.text import MalformedLine, parse_activity_lines, parse_edge_list, read_text_lines
from tests.compare import assert_frames_match, duck, spark_pdf

CASES = [
    (j.load_edge_list, j.LOAD_EDGE_LIST_SQL),
    (j.load_activity_log, j.LOAD_ACTIVITY_LOG_SQL),
    (j.validate_activity_log, j.VALIDATE_ACTIVITY_LOG_SQL),
    (j.export_edge_list, j.EXPORT_EDGE_LIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_frames_match(spark_pdf(job(spark, folder)), duck(folder, sql))


def _lines(spark, rows):
    return spark.createDataFrame([("f", i + 1, r) for i, r in enumerate(rows)],
                                 "file_name string, line_no long, line string")


def test_edge_list_rules(spark):
    rows = ["# comment", "", "1 2", "3\t4 9", "  5  6  \r", "7", "8 x", "99999999999999999999 1"]
    good, bad = parse_edge_list(_lines(spark, rows))
    assert sorted((r["src"], r["dst"]) for r in good.collect()) == [(1, 2), (3, 4), (5, 6)]
    assert sorted(r["line_no"] for r in bad.collect()) == [6, 7, 8]
    assert good.count() + bad.count() + 2 == len(rows)
    with pytest.raises(MalformedLine):
        parse_edge_list(_lines(spark, rows), strict=True)


def test_activity_line_rules(spark):
    rows = ["Source Target Timestamp Kind", "1 2 3 RT", "1 2 3", "1  2 3", "1 2 3.0 RT",
            "1 2 3 \r", "4 5 6 MT\r", " Source Target Timestamp Kind ", "1 x 3"]
    good, bad = parse_activity_lines(_lines(spark, rows))
    got = sorted((r["line_no"], r["kind"]) for r in good.collect())
    assert got == [(2, "RT"), (3, None), (7, "MT")]
    assert sorted(r["line_no"] for r in bad.collect()) == [4, 5, 6, 9]


def test_text_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="netpulse-lines-")
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("1 2\n# c\n3 4\n")
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write("5 6\n7 8")
    lines = {(os.path.basename(r["file_name"]), r["line_no"]): r["line"]
             for r in read_text_lines(spark, folder).collect()}
    assert lines == {("a.txt", 1): "1 2", ("a.txt", 2): "# c", ("a.txt", 3): "3 4",
                     ("b.txt", 1): "5 6", ("b.txt", 2): "7 8"}


def test_a_line_break_is_not_part_of_a_number(spark):
    # Damaged lines, made up for this test.
    edges = spark.createDataFrame([("f", 1, "1 2\r\r"), ("f", 2, "3 4\r")], "file_name string, line_no long, line string")
    good, bad = text.parse_edge_list(edges)
    assert [(r.src, r.dst) for r in good.collect()] == [(3, 4)] and bad.count() == 1


def test_line_numbers_across_splits(spark):
    """Files are cut into splits of a thousand bytes, also inside lines."""
    folder = tempfile.mkdtemp(prefix="netpulse-splits-")
    files = {"a.txt": ["x" * (i * 7 % 50) for i in range(900)], "b.txt": ["", "", "y" * 5_000, "", "z"], "c.txt": [f"{i}\r" for i in range(3_000)]}
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("\n".join(lines) + ("\n" if name != "b.txt" else ""))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        rows = read_text_lines(spark, folder)
        got = {(os.path.basename(r.file_name), r.line_no): r.line for r in rows.collect()}
        assert rows.count() == len(got)
        assert spark.read.text(folder).rdd.getNumPartitions() > 20
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == {(name, i): line for name, lines in files.items() for i, line in enumerate(lines, 1)}


def test_malformed_lines_are_kept_in_the_quarantine(spark, odd, tmp_path):
    raw = tables.read_table(spark, odd, "edge_list_lines")
    good = j.load_edge_list(spark, odd, out_dir=str(tmp_path))
    bad = spark.read.parquet(f"{tmp_path}/quarantine")
    skipped = raw.where(r"trim(regexp_replace(line, '[\\s]+', ' ')) = '' or ltrim(regexp_replace(line, '[\\s]+', ' ')) like '#%'")
    assert bad.count() > 0 and bad.where("reason is null").count() == 0
    assert good.count() + bad.count() + skipped.count() == raw.count()
