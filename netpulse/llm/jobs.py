"""The text operators applied to the tables of a data folder.

A folder holds ``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id,
quality, toxic)``, ``benchmark(item_id, text)``, ``pages(page_id, url, html)`` and
``embeddings(vec_id, embedding, label)``.  Every job reads its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm import (decontamination, fingerprints, html_text, licenses, near_duplicates, packing, phrases,
                          ranked_search, secrets, sharding, toxicity, vector_search, warc)
from netpulse.session import scratch_path

SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages")
    weights = html_text.learn_weights(html_text.sample_pages(pages))
    texts = html_text.extract_text(pages.select("page_id", "url", "html"), weights)
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_duplicates.near_duplicate_groups(spark, _table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the ids of every document lie in sequences of 4,096 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of documents with near equal bytes."""
    cut = sharding.shard_by_bytes(spark, _table(spark, folder, "documents"), SHARDS)
    return cut.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of the basic kinds every document holds, and where all of them lie."""
    found = secrets.scan_secrets(spark, _table(spark, folder, "documents"), scratch_path(spark, "secret_ledger"))

    def number(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    basic = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(joined(basic), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; a fifth of the ids is kept out of the fit."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_on(docs, _table(spark, folder, "labels").where(~held_out))
    return (toxicity.with_scores(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which license notices every document holds."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(spark, vectors, vectors.where("vec_id % 20 = 0"), 20)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is read back from web archives written for it."""
    files = warc.write_archives(spark, _table(spark, folder, "pages"), scratch_path(spark, "archives"))
    return (warc.read_archives(files, payloads=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.find_collocations(spark, _table(spark, folder, "documents"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and its group of documents with similar ones."""
    return fingerprints.fingerprint_groups(spark, _table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
