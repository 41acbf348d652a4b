"""Landed snapshot files as a stream: ingestion, running aggregates, dedup and enrichment.

The source is a landing folder. By default it holds landed-file records as Parquet (the
layout of the landed-file table: ``payload_id, feed, file_name, landed_at, body``), one
or more per file; ``source="json"`` reads raw JSON files instead, one snapshot per file.
Every job keeps its progress and all of its state in a checkpoint folder and runs with
``trigger(availableNow=True)``: it consumes what has landed and stops, and the next run
resumes from the checkpoint, so stopping and restarting neither loses nor repeats files.
Deleting the checkpoint folder makes a job start from nothing. Each stored table remembers the
last batch it took from a stream, so a batch that is run again is not stored twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators.merge import merge_upsert
from contrail.plans import layers
from contrail.schemas import LANDED_FILE_SCHEMA
from contrail.sources import payloads, versions
from contrail.sources.tables import scan_table, table_exists

#: Bytes of new files that one batch takes up, so that a backlog is worked off in steps of
#: bounded size. Every batch reads and writes the whole state and adds to the stored tables,
#: so their number follows the data and not how many small files it came in.
BYTES_PER_BATCH = 512 << 20


def landed_stream(spark: SparkSession, landing_dir: str, source: str = "records",
                  max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = BYTES_PER_BATCH) -> DataFrame:
    """Streaming DataFrame of landed files in the landed-file layout.

    A batch is limited by the bytes of its files, or by their number if that is given.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Many small files are listed by a few tasks per core; by default each file gets a task of its own.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)
    limit = ({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger
             else {"maxBytesPerTrigger": max_bytes_per_trigger})
    if source == "json":
        return payloads.read_landed_files(spark, landing_dir, stream=True, **limit)
    return spark.readStream.schema(LANDED_FILE_SCHEMA).options(**limit).parquet(landing_dir)


def silver_rows(landed: DataFrame) -> DataFrame:
    """Silver state rows of landed files (flattened and typed as in batch)."""
    return layers.silver_states(payloads.flatten_payloads(landed))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _each_batch(rows: DataFrame, checkpoint_dir: str, store: Callable[[DataFrame, str, int], None],
                mode: str = "append") -> None:
    """Call ``store`` with each batch, the id that the stream has by its checkpoint, and the batch number."""
    def apply(batch: DataFrame, number: int) -> None:
        context = batch.sparkSession.sparkContext
        stream = context.getLocalProperty("sql.streaming.queryId")
        if mode != "append":
            # State lies in many small partitions; one task per core goes through them.
            batch = batch.coalesce(context.defaultParallelism)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store(batch, f"stream {stream}", number)
        finally:
            batch.unpersist()

    _run(rows.writeStream.outputMode(mode).foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())


def _append_once(rows: DataFrame, path: str, stream: str, number: int, partition_by: list[str] | None = None) -> None:
    """Append a batch unless the table holds it already."""
    held = versions.version(rows.sparkSession, path)
    if held is None or held.notes.get(stream, -1) < number:
        versions.append(rows, path, partition_by, notes={stream: number})


def incremental_ingest(spark: SparkSession, landing_dir: str, silver_dir: str, quarantine_dir: str,
                       checkpoint_dir: str, **source_options) -> None:
    """Ingest new landed files into hour-partitioned Silver and quarantine unreadable ones.

    Each file is parsed once, and each batch adds few files to an hour.
    """
    def store(batch: DataFrame, stream: str, number: int) -> None:
        _append_once(layers.silver_states(payloads.flatten_parsed(batch)), silver_dir, stream, number, ["snapshot_hour"])
        _append_once(payloads.quarantine(batch), quarantine_dir, stream, number)

    _each_batch(payloads.parse_payloads(landed_stream(spark, landing_dir, **source_options)), checkpoint_dir, store)


def top_countries_stream(spark: SparkSession, landing_dir: str, result_dir: str, checkpoint_dir: str,
                         **source_options) -> None:
    """Row counts per origin country kept in the stream's state store.

    After each micro-batch the complete result (one row per country) replaces the table at
    ``result_dir``, which :func:`top_countries_view` ranks.
    """
    rows = silver_rows(landed_stream(spark, landing_dir, **source_options))
    counts = rows.where(F.col("origin_country").isNotNull()).groupBy("origin_country").agg(
        F.count(F.lit(1)).alias("n"))
    _each_batch(counts, checkpoint_dir, lambda batch, stream, number: versions.overwrite(batch, result_dir) and None,
                "complete")


def top_countries_view(spark: SparkSession, result_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest countries from the stream's latest published counts."""
    counts = scan_table(spark, result_dir)
    return top_k_from_counts(counts.orderBy(F.col("n").desc(), F.col("origin_country").asc()).limit(k),
                             "origin_country")


def top_k_from_counts(counts: DataFrame, column: str) -> DataFrame:
    """Rank pre-counted rows: n descending, ties by ascending value."""
    w = Window.orderBy(F.col("n").desc(), F.col(column).asc())
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), column,
                         F.col("n").cast("bigint").alias("n"))


def hourly_status_stream(spark: SparkSession, landing_dir: str, result_dir: str, checkpoint_dir: str,
                         **source_options) -> None:
    """Per-hour traffic figures maintained as files land, late files included.

    The stream's state store holds the counts of each hour and the sets of its snapshot times
    and aircraft, which are bounded by the traffic of one hour. The hours that a batch changes
    replace their rows in the table at ``result_dir``.
    """
    ground = F.col("on_ground")
    hours = silver_rows(landed_stream(spark, landing_dir, **source_options)).groupBy("snapshot_hour").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("snapshot_time")).cast("bigint").alias("n_snapshots"),
        F.size(F.collect_set("icao24")).cast("bigint").alias("n_aircraft"),
        F.count_if(~ground).alias("airborne"), F.count_if(ground).alias("grounded"), F.count_if(ground.isNull()).alias("unknown"))
    _each_batch(hours, checkpoint_dir, lambda batch, stream, number: merge_upsert(
        batch.sparkSession, batch, result_dir, "target.snapshot_hour = source.snapshot_hour") and None, "update")


def hourly_status_view(spark: SparkSession, result_dir: str) -> DataFrame:
    """The figures that :func:`hourly_status_stream` published last, one row per hour."""
    return scan_table(spark, result_dir)


def _unseen(new: DataFrame, seen: DataFrame) -> DataFrame:
    """The rows whose key no other batch brought. The keys are shuffled: as a broadcast, all
    of them would pass through the driver with every batch."""
    return new.alias("new").join(seen.hint("merge").alias("seen"), F.expr(
        "new.icao24 <=> seen.icao24 AND new.snapshot_time = seen.snapshot_time "
        "AND NOT new.extraction_timestamp <=> seen.extraction_timestamp"), "left_anti")


def merge_new_states_stream(spark: SparkSession, landing_dir: str, silver_dir: str, checkpoint_dir: str,
                            **source_options) -> None:
    """Store each snapshot of each aircraft once, however late a repeated file lands.

    Within a micro-batch the earliest-landed file wins a key. The keys of earlier batches are
    kept in a table in the checkpoint folder and read only in the hours that a batch touches.
    Rows are stored before their keys, so a batch that stopped in between finds the same rows
    to be new when it runs again, and adds only what is missing.
    """
    keys = f"{checkpoint_dir.rstrip('/')}/seen_keys"

    def store(batch: DataFrame, stream: str, number: int) -> None:
        session = batch.sparkSession
        new = layers.first_landing(batch)
        if table_exists(session, keys):
            if versions.version(session, keys).notes[stream] >= number:
                return
            hours = [r[0] for r in batch.select("snapshot_hour").distinct().collect()]
            seen = scan_table(session, keys).where(F.col("snapshot_hour").isin(hours))
            new = _unseen(new, seen)
        _append_once(new, silver_dir, stream, number, ["snapshot_hour"])
        _append_once(new.select("icao24", "snapshot_time", "extraction_timestamp", "snapshot_hour").distinct(), keys,
                     stream, number, ["snapshot_hour"])

    _each_batch(silver_rows(landed_stream(spark, landing_dir, **source_options)), checkpoint_dir, store)


def enrich_states_stream(spark: SparkSession, landing_dir: str, aircraft: DataFrame, gold_dir: str,
                         checkpoint_dir: str, **source_options) -> None:
    """Gold rows (with payload_id and state_index) appended as files land.

    A stream-static left join against Silver aircraft, fixed for the run; unmatched
    states keep null attributes.
    """
    rows = silver_rows(landed_stream(spark, landing_dir, **source_options))
    gold = layers.gold_states_with_ids(rows, aircraft)
    q = (gold.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start(gold_dir))
    _run(q)
