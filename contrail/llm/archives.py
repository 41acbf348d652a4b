"""Web pages as WARC archives, and a parallel reader that finds the true record boundaries.

The reader splits files at the version line that opens every record. A payload can hold that
line too, so each piece only proposes a record, with the offset where its successor must
begin. Pointer jumping from the start of each file keeps the records that the chain reaches.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import run_folder
from contrail.sources.tables import written

MAGIC = b"WARC/1.0\r\n"
END = b"\r\n\r\n"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def write_archives(pages: DataFrame, folder: str, least: int = 1000) -> None:
    """Write one record per page to WARC files in ``folder``, which must not exist.

    ``pages`` has page_id, url and html; other columns are ignored, and null html is an empty
    payload. Of pages with equal payloads of at least ``least`` bytes, those with the largest
    page_id become responses and the others revisits of it. Each task writes its own file.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    size, digest = F.octet_length("html"), F.sha1(F.col("html").cast("binary"))
    repeated = written(
        pages.filter(size >= least).groupBy(digest.alias("_digest"), size.alias("_size"))
        .agg(F.max("page_id").alias("_kept"), F.count("*").alias("_n")).filter("_n > 1").drop("_n"), "repeated-pages")
    # The table of repeats is small next to the pages, and Spark knows its size.
    marked = pages.withColumns({"_digest": digest, "_size": size}).join(repeated, ["_digest", "_size"], "left")
    revisit = F.coalesce(F.col("page_id") < F.col("_kept"), F.col("page_id").isNull() & F.col("_kept").isNotNull())

    def urn(column: str) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("_size").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    address = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn("page_id"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), urn("_kept"), F.lit(
            "\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))).otherwise(""),
        F.lit("\r\nWARC-Target-URI: "), address, F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "_digest",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    # The writer's line end completes the two line ends that close a record.
    marked.select(F.concat(head, block, F.lit("\r\n"))).write.option("lineSep", "\r\n").text(folder)


def body_size(piece: bytes) -> int | None:
    """Bytes from the end of the version line to the next record, if ``piece`` begins a record."""
    end = piece.find(END)
    found = end >= 0 and re.search(rb"(?:^|\r\n)Content-Length: *(\d{1,18})(?:\r\n|$)", piece[:end], re.I)
    return end + 4 + int(found[1]) + 4 if found else None


def parse(piece: bytes) -> tuple:
    """The fields of one record, given without its version line."""
    head, _, block = piece.partition(END)
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n"))}
    http, _, payload = block[:int(fields[b"content-length"])].partition(END)
    kind = fields[b"warc-type"].decode()

    def page(value: bytes | None) -> int | None:
        number = value[len("<urn:page:"):-1] if value else b""
        return int(number) if number else None

    if kind == "revisit":
        size = int(re.search(rb"Content-Length: *(\d+)", http, re.I)[1])
        digest = fields[b"warc-payload-digest"].removeprefix(b"sha1:").decode()
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return page(fields[b"warc-record-id"]), size, digest, kind, page(fields.get(b"warc-refers-to"))


def pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The text between version lines: file, block (where its split begins), number in it, and bytes."""
    read = spark.read.option("lineSep", MAGIC.decode()).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("piece"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            numbers = []
            for at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                last, seen = at, seen + 1 if at == last else 0
                numbers.append(seen)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(numbers, pa.int64()), batch.column(2)],
                                             ["file", "block", "number", "piece"])

    return read.mapInArrow(number, "file string, block long, number long, piece binary")


def chain(group: pd.DataFrame) -> pd.DataFrame:
    """Pieces of one file that are not whole records of their own, with the record they belong to."""
    group = group.sort_values(["block", "number"], ignore_index=True)
    sizes = group["size"].to_numpy()
    starts = np.cumsum(sizes + len(MAGIC)) - sizes - len(MAGIC)
    n = len(group)
    successor = starts + group["body"].fillna(-1).to_numpy(np.int64) + len(MAGIC)
    at = np.searchsorted(starts, successor)
    known = group["body"].notna().to_numpy() & (at < n)
    known[known] = starts[at[known]] == successor[known]
    jump = np.append(np.where(known, at, n), n)
    reached = np.zeros(n + 1, bool)
    reached[min(1, n)] = True  # nothing stands before the first version line
    while not (jump == n).all():
        reached[jump[reached]] = True
        jump = jump[jump]
    reached[0], reached[n] = True, False
    record = np.maximum.accumulate(np.where(reached[:n], np.arange(n), 0))
    broken = np.bincount(record, minlength=n)[record] > 1
    group = group.assign(record=record, part=np.arange(n) - record)
    return group.loc[broken, ["file", "block", "number", "record", "part"]]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in ``folder``: page_id, payload_bytes,
    payload_digest (lower-case hex SHA-1), record_type and refers_to.

    Payloads are read once for the offsets and again for the fields, in splits of any size;
    only records whose payload holds a version line are put together again.
    """
    # Both readings must cut the files alike, whatever executors there are at the time.
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    found = pieces(spark, folder)

    def offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("piece").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([len(p) for p in held], pa.int64()),
                 pa.array([body_size(p) for p in held], pa.int64())], ["file", "block", "number", "size", "body"])

    narrow = found.mapInArrow(offsets, "file string, block long, number long, size long, body long")
    broken = written(narrow.groupBy("file").applyInPandas(
        chain, "file string, block long, number long, record long, part long"), "broken-records")

    def fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [parse(p) for p in batch.column(0).to_pylist() if p]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()])))
    keys = ["file", "block", "number"]
    whole = found.join(broken, keys, "left_anti").select("piece")
    parts = F.transform(F.array_sort(F.collect_list(F.struct("part", "piece"))), lambda p: p["piece"])
    joined = F.aggregate(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), F.element_at(parts, 1),
                         lambda a, b: F.concat(a, F.lit(bytearray(MAGIC)), b))
    mended = found.join(broken, keys).groupBy("file", "record").agg(joined.alias("piece")).select("piece")
    return whole.unionByName(mended).mapInArrow(fields, RECORD)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to WARC files in the shared folder and read the records back."""
    folder = run_folder(pages.sparkSession, "warc")
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder)
