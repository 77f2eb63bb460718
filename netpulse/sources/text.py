"""Parsers for raw exported text lines, with a quarantine for malformed lines.

Both parsers take a DataFrame of lines ``(file_name, line_no, line)``, so they
work the same on a table of lines, on files read with :func:`read_text_lines`
and on a stream.  Every check is a built-in column expression.  A parser
returns ``(good, quarantine)``; the quarantine holds the file, line number, raw
line and a reason, and ``strict=True`` raises on the first malformed line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netpulse.session import scratch_path

ACTIVITY_HEADER = "Source Target Timestamp Kind"
INTEGER = r"^[+-]?[0-9]+\z"


class MalformedLine(ValueError):
    """Raised by a strict parse on the first malformed line."""


def read_text_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the text files under ``path``.

    Large files are read in splits by many tasks.  A split's lines are numbered from the
    number of lines in the splits before it, one row each.  The lines are written once in
    between, so that counts and numbers come from the same splits.  Without ``numbered``,
    ``line_no`` is null and the files are read once."""
    rows = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    if not numbered:
        return rows.select("file_name", F.lit(None).cast("long").alias("line_no"), "line")
    folder = scratch_path(spark, "text_lines")
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    splits = rows.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", "split", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return rows.join(splits, ["file_name", "split"]).select(
        "file_name", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")


def _as_long(field: Column) -> Column:
    """The field as a long when it is a base-10 integer that fits, else null."""
    return F.when(field.rlike(INTEGER), field.try_cast("long"))


def _drop_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _split_result(parsed: DataFrame, good_cols: list[str], strict: bool) -> tuple[DataFrame, DataFrame]:
    good = parsed.where(F.col("reason").isNull()).select(*good_cols)
    bad = parsed.where(F.col("reason").isNotNull() & (F.col("reason") != "skip")).select(
        "file_name", "line_no", "line", "reason")
    if strict:
        first = bad.orderBy("file_name", "line_no").first()
        if first is not None:
            raise MalformedLine(f"{first['file_name']}:{first['line_no']}: {first['reason']}: {first['line']!r}")
    return good, bad


def parse_edge_list(lines: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Follower edge-list lines to ``(file_name, line_no, src, dst)``.

    A trailing carriage return and surrounding spaces and tabs are dropped;
    empty lines and lines starting with ``#`` are skipped; the rest is split on
    runs of spaces or tabs, and the first two fields must be base-10 integers
    that fit a long.  Further fields are ignored; repeats and self-loops stay."""
    text = F.trim(_drop_cr(F.col("line")), F.lit(" \t"))
    fields = F.split(text, "[ \t]+")
    src, dst = _as_long(F.get(fields, 0)), _as_long(F.get(fields, 1))
    reason = (F.when((text == "") | text.startswith("#"), F.lit("skip"))
              .when(F.size(fields) < 2, F.lit("fewer than two fields"))
              .when(src.isNull(), F.lit("source is not a 64-bit integer"))
              .when(dst.isNull(), F.lit("target is not a 64-bit integer")))
    parsed = lines.select("file_name", "line_no", "line", src.alias("src"), dst.alias("dst"),
                          reason.alias("reason"))
    return _split_result(parsed, ["file_name", "line_no", "src", "dst"], strict)


def parse_activity_lines(lines: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Space-separated activity lines to ``(file_name, line_no, src, dst, ts, kind)``.

    A trailing carriage return is dropped and header lines are skipped wherever
    they occur.  Lines are split on single spaces, so two adjacent spaces make
    an empty field.  A line is good with 3 or 4 fields whose first three are
    base-10 integers that fit a long, and a non-empty 4th field if there is one;
    ``kind`` is that field as written, or null."""
    text = _drop_cr(F.col("line"))
    fields = F.split(text, " ")
    n = F.size(fields)
    src, dst, ts = (_as_long(F.get(fields, i)) for i in range(3))
    kind = F.when(n == 4, F.get(fields, 3))
    reason = (F.when(F.trim(text, F.lit(" \t")) == ACTIVITY_HEADER, F.lit("skip"))
              .when((n < 3) | (n > 4), F.lit("expected 3 or 4 fields"))
              .when(src.isNull(), F.lit("source is not a 64-bit integer"))
              .when(dst.isNull(), F.lit("target is not a 64-bit integer"))
              .when(ts.isNull(), F.lit("timestamp is not a 64-bit integer"))
              .when((n == 4) & (kind == ""), F.lit("empty kind")))
    parsed = lines.select("file_name", "line_no", "line", src.alias("src"), dst.alias("dst"),
                          ts.alias("ts"), kind.alias("kind"), reason.alias("reason"))
    return _split_result(parsed, ["file_name", "line_no", "src", "dst", "ts", "kind"], strict)
