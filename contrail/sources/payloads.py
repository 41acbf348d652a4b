"""Landed snapshot files: parse, validate, quarantine and flatten into Bronze state rows.

A landed file is one JSON object ``{"time": epoch seconds, "states": [[17 values], ...]}``.
Bodies are parsed with the declared payload schema (no inference); every scalar of a state
vector is read as text and converted per field afterwards, so a mixed-type vector, an
integer in a double field or the text ``"NaN"`` never fails the whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import epoch_to_timestamp, to_boolean, to_double, to_int, to_long
from contrail.schemas import (
    BRONZE_STATE_COLUMNS,
    PAYLOAD_SCHEMA,
    STATE_VECTOR_FIELDS,
    STATE_VECTOR_LENGTH,
)

CORRUPT = "corrupt"
EMPTY = "empty"
OK = "ok"

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                 "allowSingleQuotes": "false"}


def with_payload(landed: DataFrame, body: str = "body") -> DataFrame:
    """Add ``payload`` (time and states), null unless the body is exactly one JSON object.

    The parser stops after a first object, so the body is read as the only element of a list,
    where anything behind the object shows. Bodies that fail are read once more with each
    state vector on its own: a vector that is not a list becomes null and the others stay, and
    ``states`` that is no list is null.
    """
    wrapped = F.concat(F.lit('{"file":['), F.col(body), F.lit("]}"))

    def parsed(schema: str) -> Column:
        return F.from_json(wrapped, f"file array<{schema}>, _corrupt_record string", _JSON_OPTIONS)

    def only(file: Column) -> Column:
        whole = file.getField("_corrupt_record").isNull() & (F.size(file.getField("file")) == 1)
        return F.when(whole, F.get(file.getField("file"), F.lit(0)))

    read = landed.withColumn("_strict", parsed(PAYLOAD_SCHEMA))
    failed = F.col("_strict._corrupt_record").isNotNull()
    read = read.withColumn("_loose", F.when(failed, parsed("struct<time: string, states: string>")))
    loose = only(F.col("_loose"))
    listed = F.from_json(loose.getField("states"), "array<string>", _JSON_OPTIONS)
    vectors = F.transform(listed, lambda v: F.from_json(v, "array<string>", _JSON_OPTIONS))
    repaired = F.when(loose.isNotNull(), F.struct(loose.getField("time").alias("time"), vectors.alias("states")))
    return read.withColumn("payload", F.coalesce(only(F.col("_strict")), repaired)).drop("_strict", "_loose")


def parse_payloads(landed: DataFrame, body: str = "body") -> DataFrame:
    """Add ``payload`` (the parsed struct) and ``status`` (ok, empty or corrupt) columns.

    corrupt: the body is not one JSON object (truncated, empty, or another JSON value);
    empty: readable but ``states`` is null, ``[]`` or absent; ok: at least one state.
    """
    parsed = with_payload(landed, body)
    corrupt = F.col("payload").isNull()
    has_states = F.coalesce(F.size("payload.states"), F.lit(0)) > 0
    status = F.when(corrupt, F.lit(CORRUPT)).when(has_states, F.lit(OK)).otherwise(F.lit(EMPTY))
    return parsed.withColumn("status", status)


def server_time(text: Column) -> Column:
    """The epoch seconds of a file, written as a whole or decimal number or as text; else null."""
    return epoch_to_timestamp(F.floor(text.try_cast("double")))


def _convert(value: Column, kind: str) -> Column:
    if kind == "string":
        return F.when(value != "NaN", value)
    if kind == "bigint":
        return to_long(value)
    if kind == "double":
        return to_double(value)
    if kind == "boolean":
        return to_boolean(value)
    if kind == "int":
        return to_int(value)
    if kind == "array<int>":
        return F.from_json(value, "array<int>")
    raise ValueError(f"no conversion for {kind}")


def state_vector_columns(vector: Column) -> list[Column]:
    """The 17 typed fields of a positional state vector; missing positions are null and
    positions after the 17th are ignored."""
    return [
        _convert(F.get(vector, i), kind).cast(kind).alias(name)
        for i, (name, kind) in enumerate(STATE_VECTOR_FIELDS)
    ]


def flatten_payloads(landed: DataFrame, body: str = "body") -> DataFrame:
    """One Bronze row per state vector of every readable file, in Bronze column order.

    ``server_timestamp`` is the file's ``time`` (null when absent) and
    ``extraction_timestamp`` its arrival time ``landed_at``. Nothing is deduplicated.
    Each body is parsed once, in its own projection: the parsed struct is referenced
    several times, so the optimizer keeps it materialized instead of inlining the parse
    into each use, and the snapshot time is taken before the explode rather than once
    per state vector. The outer explode keeps the optimizer from inferring a
    ``size(states) > 0`` filter that it would push below the parse (parsing twice); its
    placeholder rows for unreadable or empty bodies are dropped after the explode.
    """
    return flatten_parsed(with_payload(landed, body))


def flatten_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`flatten_payloads` for files whose ``payload`` is there already."""
    listed = parsed.select(
        "payload_id", "landed_at", F.col("payload.time").alias("_time"), F.col("payload.states").alias("_states"))
    exploded = listed.select(
        "payload_id", "landed_at", "_time", F.posexplode_outer("_states").alias("state_index", "_vector"),
    ).where(F.col("state_index").isNotNull())
    return exploded.select(
        F.col("payload_id").cast("bigint"),
        F.col("state_index").cast("int"),
        *state_vector_columns(F.col("_vector")),
        server_time(F.col("_time")).alias("server_timestamp"),
        F.col("landed_at").cast("timestamp").alias("extraction_timestamp"),
    ).select(*BRONZE_STATE_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Unreadable files, kept whole for inspection: id, name, feed, arrival and body."""
    return parsed.where(F.col("status") == CORRUPT).select(
        "payload_id", "file_name", "feed", "landed_at", "body"
    )


def ingest_snapshots(landed: DataFrame) -> DataFrame:
    """Flatten landed files into typed Bronze state rows (the scan and the flattening)."""
    return flatten_payloads(landed)


def payload_inventory(landed: DataFrame) -> DataFrame:
    """One validation row per landed file.

    status, server_time, number of states, vectors shorter or longer than 17 values, and
    ``duplicate_of``: the earliest-landed other file with a byte-identical body (ties to the
    lower id). Copies are found by grouping a SHA-256 digest of the body, so bodies are
    never shuffled, and a hot group of copies is pre-aggregated before the exchange.
    """
    parsed = parse_payloads(landed)
    states = F.col("payload.states")
    ok = F.col("status") == OK
    sizes = F.transform(states, lambda v: F.size(v))
    profile = parsed.select(
        "payload_id",
        "feed",
        "status",
        F.when(F.col("status") != CORRUPT, server_time(F.col("payload.time"))).alias("server_time"),
        F.when(ok, F.size(states)).otherwise(F.lit(0)).cast("int").alias("n_states"),
        F.when(ok, F.size(F.filter(sizes, lambda n: n < STATE_VECTOR_LENGTH)))
        .otherwise(F.lit(0)).cast("int").alias("n_short"),
        F.when(ok, F.size(F.filter(sizes, lambda n: n > STATE_VECTOR_LENGTH)))
        .otherwise(F.lit(0)).cast("int").alias("n_long"),
        F.sha2(F.col("body"), 256).alias("_digest"),
        F.col("landed_at"),
    )
    earliest = profile.groupBy("_digest").agg(
        F.min(F.struct("landed_at", "payload_id")).getField("payload_id").alias("_first_id")
    )
    return profile.join(earliest, "_digest", "left").select(
        "payload_id", "feed", "status", "server_time", "n_states", "n_short", "n_long",
        F.when(F.col("_first_id") != F.col("payload_id"), F.col("_first_id"))
        .cast("bigint").alias("duplicate_of"),
    )


def read_landed_files(spark: SparkSession, path: str, stream: bool = False, **stream_options) -> DataFrame:
    """Read raw landed JSON files, one row per file (empty files included), in the
    landed-file layout.

    ``file_name`` is the file's path, ``landed_at`` its modification time, ``payload_id``
    a 63-bit hash of the path and ``feed`` the name of the folder holding it. Files are
    read whole as bytes and decoded as UTF-8, so a truncated file still yields a row and
    is quarantined like any unreadable body. Spark's file sources skip zero-length files,
    so an empty file is not seen at all here; in the landed-file table layout an empty
    body is quarantined. ``stream_options`` are those of Spark's file stream, such as the
    limit of a batch.
    """
    reader = spark.readStream if stream else spark.read
    if stream:
        reader = reader.schema("path string, modificationTime timestamp, length bigint, content binary").options(**stream_options)
    raw = reader.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return raw.select(
        F.xxhash64("path").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("payload_id"),
        F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("feed"),
        F.col("path").alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.col("content").cast("string").alias("body"),
    )


def feed_hour_coverage(landed: DataFrame) -> DataFrame:
    """Per feed and hour, from the feed's first to its last hour: readable landed files,
    distinct snapshot times and the longest landing delay in seconds.

    A file's hour is that of its snapshot time (its ``time``, else its arrival). A ``time`` over
    a year from the arrival is a wrong one, and the arrival counts instead. Hours
    without any readable file appear with ``n_files`` 0, so gaps and second fetches stand
    out. The hour grid is generated per feed from its first and last hour, so it grows
    with the time span, not with the number of files.
    """
    parsed = parse_payloads(landed).where(F.col("status") != CORRUPT)
    arrival, stated = F.col("landed_at").cast("timestamp"), server_time(F.col("payload.time"))
    likely = F.abs(F.datediff(stated, arrival)) <= 366
    snap = F.date_trunc("second", F.coalesce(F.when(likely, stated), arrival))
    files = parsed.select(
        "feed",
        F.date_trunc("hour", snap).alias("hour"),
        snap.alias("snapshot_time"),
        (F.unix_seconds(F.col("landed_at").cast("timestamp")) - F.unix_seconds(snap)).alias("delay_s"),
    )
    per_hour = files.groupBy("feed", "hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.count_distinct("snapshot_time").cast("bigint").alias("n_snapshots"),
        F.max("delay_s").cast("bigint").alias("max_delay_s"),
    )
    spans = files.groupBy("feed").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    grid = spans.select("feed", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return grid.join(per_hour, ["feed", "hour"], "left").select(
        "feed",
        F.date_format("hour", "yyyy-MM-dd-HH").alias("snapshot_hour"),
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("n_snapshots", F.lit(0)).cast("bigint").alias("n_snapshots"),
        "max_delay_s",
    )
