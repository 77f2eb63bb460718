"""Secrets in every version of every file, with a ledger of what was scanned.

A text is a blob named by its SHA-256 digest.  The ledger holds, for each blob, the
rule versions it was scanned with and what they found, so a later run scans only blobs
and rule versions that are new, and a blob that lies under many paths is scanned once.
Findings are joined back to all paths by the digest."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FINDINGS = "array<struct<start:int,rule:string,kind:string,end:int>>"
LEDGER = f"blob binary, scanned array<string>, findings {FINDINGS}"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if ``group`` has ``least`` characters or more.

    Raise ``version`` with every change, so that known blobs are scanned again.  A text
    without any of ``needs``, in lower case, has no match."""

    kind: str
    version: int
    pattern: str
    least: int = 1
    group: int = 0
    needs: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=6, group=2, needs=("passw", "secret", "token", "api")),
    Rule("access", 1, r"AKIA[A-Z0-9]+", least=20, needs=("akia",)),
    # Runs are maximal, so a lower bound in the pattern finds the same ones sooner.
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{24,}", least=24),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
         needs=("private key",)),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*", needs=("eyj",)),
)


def find_secrets(text: str, rules: Sequence[Rule]) -> list[dict]:
    """The matches of the rules, leftmost and without overlaps for each rule, in code points
    with an exclusive end."""
    lowered, found = text.lower(), []
    for rule in rules:
        if rule.needs and not any(part in lowered for part in rule.needs):
            continue
        for match in re.finditer(rule.pattern, text):
            if len(match[rule.group]) >= rule.least:
                found.append({"start": match.start(), "rule": rule.name, "kind": rule.kind, "end": match.end()})
    return found


def blob_id(text: Column) -> Column:
    """SHA-256 of a text; a null text is empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """``(blob, scanned, findings)``, one row per blob; empty if there is no ledger yet."""
    try:
        stored = spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], LEDGER)
    return stored.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("scanned"))).alias("scanned"),
                                      F.array_distinct(F.flatten(F.collect_list("findings"))).alias("findings"))


def update_ledger(spark: SparkSession, versions: DataFrame, ledger: str, id_col: str = "doc_id",
                  text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan what the ledger folder lacks, add it there, and return the current rules'
    findings as ``(blob, findings)``, sorted by start and then in the rules' order.

    Rows without an id are scanned like others; null texts are empty."""
    names = {rule.name: rule for rule in rules}
    key = F.coalesce(F.col(id_col).cast("string"), F.hex(F.col("blob")))
    rows = versions.select(id_col, F.coalesce(text_col, F.lit("")).alias("text")).withColumn("blob", blob_id(F.col("text")))
    blobs = rows.select("blob", key.alias("key")).groupBy("blob").agg(F.min("key").alias("key"))
    wanted = F.array(*map(F.lit, names))
    unseen = (blobs.join(_read_ledger(spark, ledger), "blob", "left")
              .select("key", F.col("blob").alias("wanted_blob"),
                      F.array_except(wanted, F.coalesce("scanned", F.array().cast("array<string>"))).alias("scanned"))
              .where(F.size("scanned") > 0))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["findings"] = [find_secrets(text, [names[n] for n in missing])
                                 for text, missing in zip(batch["text"], batch["scanned"])]
            yield batch[["blob", "scanned", "findings"]]

    (rows.select("blob", "text", key.alias("key")).join(unseen, "key").where(F.col("blob") == F.col("wanted_blob"))
     .select("blob", "text", "scanned").mapInPandas(scan, LEDGER).write.mode("append").parquet(ledger))
    # Blobs also keep what former versions of the rules found.
    current = F.filter("findings", lambda f: F.array_contains(wanted, f["rule"]))
    placed = F.transform(current, lambda f: F.struct(f["start"].alias("start"), F.array_position(wanted, f["rule"]).alias("rule"),
                                                     f["kind"].alias("kind"), f["end"].alias("end")))
    return _read_ledger(spark, ledger).select("blob", F.array_sort(placed).alias("findings"))


def scan_secrets(spark: SparkSession, versions: DataFrame, ledger: str, id_col: str = "doc_id",
                 text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``(id_col, findings)`` for every row of ``versions``, after :func:`update_ledger`."""
    found = update_ledger(spark, versions, ledger, id_col, text_col, rules)
    # Few blobs have findings, so the copies of a common text mostly have nothing to meet.
    return (versions.select(id_col, blob_id(F.col(text_col)).alias("blob")).join(found.where(F.size("findings") > 0), "blob", "left")
            .select(id_col, F.coalesce("findings", F.array().cast(found.schema["findings"].dataType)).alias("findings")))


def mask_secrets(spark: SparkSession, docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text",
                 rules: Sequence[Rule] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every finding in the text replaced by ``mark``; all rows stay."""
    found = (update_ledger(spark, docs, ledger, id_col, text_col, rules).where(F.size("findings") > 0)
             .select(F.col("blob").alias("_blob"), F.transform("findings", lambda f: f["start"]).alias("_starts"),
                     F.transform("findings", lambda f: f["end"]).alias("_ends")))

    @F.pandas_udf("string")
    def masked(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for text, first, last in zip(texts, starts, ends):
            if first is not None:
                parts, at = [], 0
                for start, end in zip(first, last):
                    if start >= at:
                        parts += [text[at:start], mark]
                    at = max(at, end)
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    # A null text keeps its null: its blob, that of an empty text, has no findings.
    return (docs.withColumn("_blob", blob_id(F.col(text_col))).join(found, "_blob", "left")
            .withColumn(text_col, masked(F.col(text_col), F.col("_starts"), F.col("_ends")))
            .select(*docs.columns))
