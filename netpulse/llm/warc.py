"""Web archives (WARC 1.1) whose records are compressed one by one with a shared dictionary.

Short records compress badly alone.  A Zstandard dictionary built from archived records
gives each of them a common past and still lets a reader open any record by itself.  The
dictionary leads every file in a skippable frame, as in the .warc.zst format, so that a
file needs nothing else to be read.  A payload that was archived under another page is
stored as a revisit of that page."""

from __future__ import annotations

import base64
import hashlib
import io
import posixpath
import struct
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter payloads are stored anew each time.
REVISIT_BYTES = 1000
#: The most records that a dictionary is built from; they are chosen by a hash.
SAMPLE_RECORDS = 1000
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3
_SKIPPABLE = 0x184D2A5D
_PAGE = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("file string, page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to long, payload binary")


def record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One record: the page as an HTTP response, without its payload if it refers to another page."""
    revisit = not pd.isna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{_PAGE}{'' if pd.isna(page_id) else int(page_id)}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
            "Content-Type: application/http; msgtype=response"]
    if url is not None:
        # A header is one line; a line break in an address is not part of it.
        head.append(f"WARC-Target-URI: {' '.join(url.splitlines())}")
    if revisit:
        head += [f"WARC-Refers-To: <{_PAGE}{int(refers_to)}>", f"WARC-Profile: {_PROFILE}"]
    body = http if revisit else http + payload
    return "\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from sample records; the records themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def _headers(stream: BinaryIO) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def _page(value: str | None) -> int | None:
    number = (value or "").strip("<>").removeprefix(_PAGE)
    return int(number) if number else None


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of one file, in order; raises if a payload does not match its digest."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != _SKIPPABLE:
        raise ValueError("the file does not start with a dictionary")
    words = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    plain = io.BufferedReader(words.stream_reader(stream, read_across_frames=True))
    while plain.readline():
        head = _headers(plain)
        body = io.BytesIO(plain.read(int(head["content-length"])))
        plain.read(4)
        body.readline()
        http = _headers(body)
        payload = body.read() if head["warc-type"] == "response" else None
        digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:"))
        if payload is not None and hashlib.sha1(payload).digest() != digest:
            raise ValueError(f"damaged record {head['warc-record-id']}")
        yield {"page_id": _page(head["warc-record-id"]), "url": head.get("warc-target-uri"),
               "record_type": head["warc-type"], "payload_bytes": int(http["content-length"]),
               "payload_digest": digest.hex(), "refers_to": _page(head.get("warc-refers-to")), "payload": payload}


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write every row of ``pages`` to files in ``folder`` and return ``(file, records)``.

    Of the pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the largest
    id is stored and the others refer to it.  A null page is empty; a page without an id is
    always stored.  ``folder`` is a URI that every task can write to.  A file gets its name
    only when it is complete, so a task that is run again replaces it."""
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    long_rows = rows.where(F.col("page_id").isNotNull() & (F.length("payload") >= REVISIT_BYTES))
    copies = long_rows.groupBy(F.sha1("payload").alias("digest")).agg(F.max("page_id").alias("stored"), F.min("page_id").alias("other"))
    # Written first, so that Spark knows the size and can leave the pages where they are.
    copies.where("stored <> other").select("digest", "stored").write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    digest = F.when(F.col("page_id").isNotNull() & (F.length("payload") >= REVISIT_BYTES), F.sha1("payload"))
    rows = (rows.withColumn("digest", digest).join(copies, "digest", "left")
            .select("page_id", "url", "payload", F.when(F.col("stored") != F.col("page_id"), F.col("stored")).alias("refers_to")))

    # Chosen by a hash in the tasks, so that about as many pages as are needed leave them.
    one_in = max(1, pages.count() // (2 * SAMPLE_RECORDS))
    sample = (pages.where(F.pmod(F.xxhash64(url_col, id_col), F.lit(one_in)) == 0)
              .select(F.substring(F.col(html_col), 1, 20_000).alias("html")).where(F.length("html") > 0)
              .orderBy(F.xxhash64("html")).limit(SAMPLE_RECORDS).collect())
    dictionary = build_dictionary([record(0, "", r["html"].encode(), None, date) for r in sample] or [record(0, "", b"", None, date)])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        name = f"part-{task.partitionId():05d}.warc.zst"
        unfinished = posixpath.join(root, f".{name}.{task.taskAttemptId()}")
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        written = 0
        with store.open_output_stream(unfinished, compression=None) as out:
            out.write(struct.pack("<II", _SKIPPABLE, len(dictionary)) + dictionary)
            for batch in batches:
                for page_id, url, payload, refers_to in batch.itertuples(index=False):
                    out.write(compressor.compress(record(page_id, url, bytes(payload), refers_to, date)))
                written += len(batch)
        store.move(unfinished, posixpath.join(root, name))
        yield pd.DataFrame({"file": [f"{folder}/{name}"], "records": [written]})

    rows.mapInPandas(write, "file string, records long").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_archives(files: DataFrame, payloads: bool = True, rows_at_once: int = 500) -> DataFrame:
    """Every record of the files named in column ``file``, with ``RECORDS`` as its columns.

    Payloads are checked against their digests; without ``payloads`` they are not returned."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [name.split()[0] for name in RECORDS.split(", ")]
        for batch in batches:
            for file in batch["file"]:
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_stream(path, compression=None) as stream:
                    rows = []
                    for found in read_records(stream):
                        rows.append(found | {"file": file} | ({} if payloads else {"payload": None}))
                        if len(rows) == rows_at_once:
                            yield _frame(rows, names)
                            rows = []
                    if rows:
                        yield _frame(rows, names)

    # A given number of partitions is kept, where small ones would else be merged into one task.
    return files.select("file").repartition(max(1, files.count()), "file").mapInPandas(read, RECORDS)


def _frame(rows: list[dict], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})
