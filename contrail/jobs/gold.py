"""Jobs over Gold: building and exporting it, join coverage, rankings and profiles."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.jobs import inputs
from contrail.jobs.registry import apply_updates, store_registry_history
from contrail.jobs.states import store_silver
from contrail.operators import enrich, metrics, quality
from contrail.operators.validity import join_as_of
from contrail.plans import layers
from contrail.plans.etl import run_etl as run_all
from contrail.schemas import AIRCRAFT_ATTRIBUTES, GOLD_COLUMNS
from contrail.session import run_folder
from contrail.sources import tables, versions
from contrail.sources.tables import scan_table, sink_overwrite


def build_gold_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all Silver history with Silver aircraft and overwrite the Gold table."""
    path = f"{run_folder(spark, 'gold')}/gold/states_gold"
    # Gold keeps every Silver row and Silver every Bronze key, so Bronze decides emptiness.
    sink_overwrite(inputs.gold(spark, data_dir), path, "build_gold_states",
                   guard=inputs.bronze(spark, data_dir))
    return scan_table(spark, path)


def build_gold_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact 16-column Gold profile."""
    return inputs.gold(spark, data_dir, compact=True)


def rebuild_gold_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Gold from all Silver history after the registry update is merged."""
    folder = run_folder(spark, "regold")
    aircraft_path = f"{folder}/silver/aircraft_metadata"
    sink_overwrite(inputs.aircraft(spark, data_dir), aircraft_path, "build_silver_aircraft")
    updated = apply_updates(spark, data_dir, aircraft_path)
    gold = layers.gold_states(inputs.silver(spark, data_dir), updated)
    sink_overwrite(gold, f"{folder}/gold/states_gold", "rebuild_gold_after_update",
                   guard=inputs.bronze(spark, data_dir))
    return scan_table(spark, f"{folder}/gold/states_gold")


def build_gold_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold with the aircraft record that was valid at the time of each state."""
    folder = run_folder(spark, "gold-as-of")
    silver = store_silver(spark, data_dir, f"{folder}/silver/states")
    history = store_registry_history(spark, data_dir, f"{folder}/silver/aircraft_history")
    path = f"{folder}/gold/states_as_of"
    # One row per Silver row, so Gold is empty exactly when Silver is.
    sink_overwrite(layers.gold_states_as_of(silver, history), path, "build_gold_as_of", guard=silver)
    return scan_table(spark, path)


def restore_gold_version(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Gold before and after the registry update, then an earlier version restored.

    Returns one row per version of the table, each counted as it reads after the last write.
    """
    folder = run_folder(spark, "gold-versions")
    aircraft, path = f"{folder}/silver/aircraft_metadata", f"{folder}/gold/states_gold"
    silver = store_silver(spark, data_dir, f"{folder}/silver/states", by_hour=False)
    sink_overwrite(inputs.aircraft(spark, data_dir), aircraft, "build_silver_aircraft")
    sink_overwrite(layers.gold_states(silver, scan_table(spark, aircraft)), path, "build_gold_states", guard=silver)
    updates = [update.select("icao24") for update in inputs.aircraft_updates(spark, data_dir)]
    changed = tables.written(reduce(DataFrame.unionByName, updates), "changed-aircraft")
    updated = apply_updates(spark, data_dir, aircraft)
    sink_overwrite(layers.renewed_gold(scan_table(spark, path), updated, changed), path, "rebuild_gold_after_update",
                   guard=silver)
    versions.restore(spark, path, version)
    return tables.version_report(spark, path, {"n_enriched": F.count_if(F.coalesce(*AIRCRAFT_ATTRIBUTES).isNotNull())})


def daily_traffic_report(spark: SparkSession, data_dir: str, gold_path: str | None = None) -> DataFrame:
    """Traffic per UTC day from the stored Gold table, written as a report table.

    Gold is built first only when ``gold_path`` names no stored table.
    """
    folder = run_folder(spark, "daily-traffic")
    if gold_path is None or not tables.table_exists(spark, gold_path):
        gold_path = gold_path or f"{folder}/gold/states_gold"
        sink_overwrite(inputs.gold(spark, data_dir), gold_path, "build_gold_states", guard=inputs.bronze(spark, data_dir))
    path = f"{folder}/reports/daily_traffic"
    sink_overwrite(metrics.daily_traffic(scan_table(spark, gold_path)), path, "daily_traffic_report",
                   guard=scan_table(spark, gold_path))
    return scan_table(spark, path)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct addresses on each side of the enrichment join, matched and unmatched."""
    return enrich.join_coverage(inputs.silver(spark, data_dir), inputs.aircraft(spark, data_dir))


def keys_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """State addresses that have a registry record."""
    return enrich.keys_intersect(inputs.silver(spark, data_dir), inputs.aircraft(spark, data_dir))


def keys_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """State addresses without a registry record."""
    return enrich.keys_except(inputs.silver(spark, data_dir), inputs.aircraft(spark, data_dir))


def unmatched_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregistered addresses with sightings, first and last snapshot, and a near-miss flag."""
    return enrich.unmatched_aircraft(inputs.silver(spark, data_dir), inputs.aircraft(spark, data_dir))


def enrichment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows carrying at least one aircraft attribute, and their share."""
    return enrich.enrichment_rate(inputs.gold(spark, data_dir))


def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten aircraft models on the most Gold rows."""
    return metrics.top_k(inputs.gold(spark, data_dir), "model")


def top_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten manufacturers on the most Gold rows, with their distinct aircraft."""
    return metrics.top_k(inputs.gold(spark, data_dir), "manufacturername",
                         extra=[F.count_distinct("icao24").cast("bigint").alias("n_aircraft")])


def model_velocity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, aircraft, mean and top speed, and missing speeds per aircraft model."""
    return metrics.group_speed_stats(inputs.gold(spark, data_dir), "model")


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values of every Gold column."""
    return quality.column_cardinality(inputs.gold(spark, data_dir))


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null values of every Gold column, from one aggregate."""
    return quality.column_cardinality_approx(inputs.gold(spark, data_dir))


def gold_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Gold column: nulls, null share, distinct values, all-null and constant flags."""
    return quality.column_profile(inputs.gold(spark, data_dir))


def export_gold_csv(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Export Gold as CSV and return the files read back, every column as text."""
    path = f"{run_folder(spark, 'csv')}/gold_csv"
    tables.export_csv(inputs.gold(spark, data_dir), path, single_file=single_file)
    return tables.read_csv_export(spark, path, GOLD_COLUMNS)


def export_gold_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Gold to Parquet and return the folder's rows."""
    return tables.export_parquet(inputs.gold(spark, data_dir), f"{run_folder(spark, 'parquet')}/gold_parquet")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: Silver rows before and after merging, Gold rows and enriched Gold rows."""
    unmerged = inputs.silver_unmerged(spark, data_dir)
    merged = layers.first_landing(unmerged)
    gold = layers.gold_states(merged, inputs.aircraft(spark, data_dir))
    enriched = F.lit(False)
    for a in AIRCRAFT_ATTRIBUTES:
        enriched = enriched | F.col(a).isNotNull()
    before = unmerged.groupBy("snapshot_hour").agg(F.count(F.lit(1)).alias("silver_rows"))
    stored = merged.groupBy("snapshot_hour").agg(F.count(F.lit(1)).alias("stored_rows"))
    final = gold.groupBy("snapshot_hour").agg(F.count(F.lit(1)).alias("gold_rows"),
                                              F.count_if(enriched).alias("enriched_rows"))
    out = before.join(stored, "snapshot_hour", "left").join(final, "snapshot_hour", "left")
    return out.select("snapshot_hour", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                         for c in ["silver_rows", "stored_rows", "gold_rows", "enriched_rows"]])


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each layer table."""
    return quality.table_shape({
        "bronze_registry": inputs.bronze_registry(spark, data_dir),
        "silver_aircraft": inputs.aircraft(spark, data_dir),
        "bronze_states": inputs.bronze(spark, data_dir),
        "silver_states": inputs.silver(spark, data_dir),
        "gold": inputs.gold(spark, data_dir),
    })


def run_etl(spark: SparkSession, data_dir: str, root: str | None = None,
            run_timestamp: dt.datetime | None = None) -> DataFrame:
    """The whole batch job on the source tables of ``data_dir``, written under ``root``."""
    root = root or run_folder(spark, "etl")
    records = inputs.registry_records(spark, data_dir)
    return run_all(spark, records, inputs.history(spark, data_dir), inputs.landed_files(spark, data_dir),
                   root, run_timestamp or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                   registry_dump=inputs.full_dump(records))


def run_etl_incremental(spark: SparkSession, data_dir: str, root: str | None = None,
                        cut_offs=(dt.datetime(2026, 11, 15), dt.datetime(2026, 11, 22))) -> DataFrame:
    """The batch job run after each cut-off and once more at the end, as data arrives.

    A run sees what arrived before its cut-off and takes up only what is new to it. Returns
    the rows of every table after each run, and how many the run added.
    """
    root = root or run_folder(spark, "etl-runs")
    records = inputs.registry_records(spark, data_dir)
    history, landed = inputs.history(spark, data_dir), inputs.landed_files(spark, data_dir)
    runs = None
    for run, until in enumerate([*cut_offs, None], 1):
        early, files = history, landed
        if until is not None:
            early = history.where(F.col("extraction_timestamp").cast("timestamp_ntz") < F.lit(until).cast("timestamp_ntz"))
            files = landed.where(F.col("landed_at").cast("timestamp_ntz") < F.lit(until).cast("timestamp_ntz"))
        counts = run_all(spark, records, early, files, root, until or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                         registry_dump=inputs.full_dump(records), need_states=until is None)
        counts = counts.select(F.lit(run).alias("run"), "table", "n_rows")
        runs = counts if runs is None else runs.unionByName(counts)
    before = F.lag("n_rows", 1, 0).over(Window.partitionBy("table").orderBy("run"))
    return runs.withColumn("n_added", F.col("n_rows") - before)
