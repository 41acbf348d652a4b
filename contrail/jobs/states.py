"""Jobs over state rows: ingestion, Silver, the insert-only merge, and traffic metrics.

Metric jobs read "Silver states": the merged rows, each snapshot of each aircraft kept
from the batch that landed it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.jobs import inputs
from contrail.operators import cleaning, metrics, movements, quality, traffic_map
from contrail.operators.merge import merge_insert_new
from contrail.plans import layers
from contrail.session import run_folder
from contrail.sources import payloads
from contrail.sources import tables
from contrail.sources.tables import scan_table, sink_append, written


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan landed files, quarantine unreadable ones and append typed Bronze rows."""
    landed = inputs.landed_files(spark, data_dir)
    parsed = payloads.parse_payloads(landed)
    folder = run_folder(spark, "ingest")
    payloads.quarantine(parsed).write.mode("append").parquet(f"{folder}/bronze/quarantine")
    sink_append(payloads.flatten_payloads(landed), f"{folder}/bronze/states", "ingest_snapshots")
    return scan_table(spark, f"{folder}/bronze/states")


def build_silver_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type all Bronze rows and append them to Silver partitioned by hour; none removed."""
    folder = run_folder(spark, "silver")
    sink_append(inputs.silver_unmerged(spark, data_dir), f"{folder}/silver/states", "build_silver_states",
                partition_by=["snapshot_hour"], guard=inputs.bronze(spark, data_dir))
    return scan_table(spark, f"{folder}/silver/states")


def store_silver(spark: SparkSession, data_dir: str, path: str, by_hour: bool = True) -> DataFrame:
    """Insert-only merge of the resolved Silver rows into the table at ``path``.

    A table that is only ever read whole needs no partition per hour, which takes a shuffle of all rows.
    """
    source = inputs.silver(spark, data_dir)
    return merge_insert_new(spark, source, path, layers.SILVER_MERGE_PREDICATE,
                            partition_by=["snapshot_hour"] if by_hour else None, prune_on="snapshot_hour")


def merge_new_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored Silver: only rows whose snapshot is not yet stored are inserted."""
    return store_silver(spark, data_dir, f"{run_folder(spark, 'merge')}/silver/states")


def build_flights(spark: SparkSession, data_dir: str, max_gap_hours: float = 3) -> DataFrame:
    """Flights of every aircraft: first and last time in the air, and whether take-off and landing were seen."""
    return movements.flights(inputs.silver(spark, data_dir), max_gap_hours)


def build_flight_tracks(spark: SparkSession, data_dir: str, max_gap_hours: float = 3) -> DataFrame:
    """The path of every flight, as lists of times and coordinates, with its length."""
    return traffic_map.flight_tracks(inputs.silver(spark, data_dir), max_gap_hours)


def find_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airfields, located by where aircraft stand on the ground."""
    return traffic_map.find_airfields(inputs.silver(spark, data_dir))


def flight_routes(spark: SparkSession, data_dir: str, max_gap_hours: float = 3) -> DataFrame:
    """Flights between each pair of airfields, for flights seen on the ground at both ends."""
    columns = ["icao24", "snapshot_time", "last_contact", "on_ground", "longitude", "latitude"]
    return traffic_map.flight_routes(written(inputs.silver(spark, data_dir).select(columns), "positions"), max_gap_hours)


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of aircraft closer in the air than 5 nautical miles and 1,000 feet."""
    return traffic_map.close_encounters(inputs.silver(spark, data_dir))


def traffic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with far fewer or far more rows than is usual for that hour of the day."""
    return metrics.traffic_alerts(inputs.silver(spark, data_dir))


def last_known_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest state of every aircraft, kept in a table that stored Silver updates."""
    folder = run_folder(spark, "last-known")
    store_silver(spark, data_dir, f"{folder}/silver/states")
    return movements.update_last_known(spark, f"{folder}/silver/states", f"{folder}/silver/last_known_states")


def silver_hour_slice(spark: SparkSession, data_dir: str, first_hour: str = "2026-11-20-00",
                      last_hour: str = "2026-11-20-23") -> DataFrame:
    """Stored Silver rows of an hour range, read from those partitions only."""
    path = f"{run_folder(spark, 'slice')}/silver/states"
    store_silver(spark, data_dir, path)
    return scan_table(spark, path).where(F.col("snapshot_hour").between(first_hour, last_hour))


def quarantined_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files set aside as unreadable: id, feed, name and arrival (bodies omitted)."""
    parsed = payloads.parse_payloads(inputs.landed_files(spark, data_dir))
    return payloads.quarantine(parsed).select("payload_id", "feed", "file_name", "landed_at")


def feed_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files, snapshots and worst landing delay per feed and hour, gaps included."""
    return payloads.feed_hour_coverage(inputs.landed_files(spark, data_dir))


def silver_partition_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files and bytes per hour partition of stored Silver (small-file health)."""
    path = f"{run_folder(spark, 'layout')}/silver/states"
    store_silver(spark, data_dir, path)
    return tables.partition_layout(spark, path, "snapshot_hour")


def payload_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation row per landed file, with the first copy of a repeated body."""
    return payloads.payload_inventory(inputs.landed_files(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest snapshot time stored in Silver.

    Merging never removes the last row of a snapshot, so only the newest one is merged.
    """
    rows = inputs.silver_unmerged(spark, data_dir)
    newest = rows.agg(F.unix_micros(F.max("snapshot_time"))).first()[0]
    return layers.first_landing(rows.where(F.col("snapshot_time") == F.timestamp_micros(F.lit(newest).cast("bigint"))))


def duplicate_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys stored more than once before merging, with row and batch counts and whether
    all copies agree outside the batch columns."""
    silver = inputs.silver_unmerged(spark, data_dir)
    payload_cols = [c for c in silver.columns if c not in ("payload_id", "state_index", "extraction_timestamp")]
    batch = F.when(F.col("payload_id").isNotNull(), F.concat(F.lit("p"), F.col("payload_id").cast("string"))) \
        .otherwise(F.concat(F.lit("h"), F.col("extraction_timestamp").cast("string")))
    grouped = silver.groupBy("icao24", "snapshot_time").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct(batch).cast("bigint").alias("n_batches"),
        F.min(F.struct(*payload_cols)).alias("_lo"),
        F.max(F.struct(*payload_cols)).alias("_hi"),
    ).where("n_rows > 1")
    return grouped.select("icao24", "snapshot_time", "n_rows", "n_batches",
                          F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def filter_complete_cases(spark: SparkSession, data_dir: str, columns=("longitude", "latitude")) -> DataFrame:
    """Silver rows holding every listed column (default: both coordinates)."""
    return cleaning.filter_complete_cases(inputs.silver(spark, data_dir), columns)


def filter_valid_range(spark: SparkSession, data_dir: str, mode: str = "both") -> DataFrame:
    """Silver rows with a plausible speed (> 0), altitude (>= 0), or both."""
    return cleaning.filter_valid_range(inputs.silver(spark, data_dir), mode)


def filter_ground_state(spark: SparkSession, data_dir: str, state: str = "airborne") -> DataFrame:
    """Airborne (default) or grounded Silver rows; unknown ground state is in neither."""
    return cleaning.filter_ground_state(inputs.silver(spark, data_dir), state)


def velocity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum ground speed, with the count and share of missing speeds."""
    return metrics.value_stats(inputs.silver(spark, data_dir), "velocity")


def quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, linearly interpolated 25th, 50th and 75th percentiles of ground speed."""
    return metrics.quartiles_exact(inputs.silver(spark, data_dir), "velocity")


def quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed quartiles from a mergeable sketch with a small rank error, for large histories."""
    return metrics.quartiles_approx(inputs.silver(spark, data_dir), "velocity")


def hourly_velocity_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based speed quartiles and the exact value count per hour partition."""
    return metrics.quartiles_approx(inputs.silver(spark, data_dir), "velocity", by=["snapshot_hour"])


def altitude_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum, maximum and missing share of barometric and geometric altitude."""
    return metrics.altitude_stats(inputs.silver(spark, data_dir))


def modal_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The origin country on the most Silver rows, or a fixed text when none has one."""
    return metrics.modal_value(inputs.silver(spark, data_dir), "origin_country")


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: rows by ground state, mean speed and altitude, top country."""
    return metrics.executive_summary(inputs.silver(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten origin countries with the most Silver rows."""
    return metrics.top_k(inputs.silver(spark, data_dir), "origin_country")


def country_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, ground-state split, distinct aircraft and airborne share per origin country."""
    return metrics.country_status(inputs.silver(spark, data_dir))


def hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, snapshots, distinct aircraft and ground-state split per hour partition."""
    return metrics.hourly_status(inputs.silver(spark, data_dir))


def flight_status_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airborne, grounded and unknown rows with their shares."""
    return metrics.flight_status_split(inputs.silver(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and null share of every Silver column, from one scan."""
    return quality.null_profile(inputs.silver(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value domain with row counts of the flag and code columns, null included."""
    return quality.distinct_values(inputs.silver(spark, data_dir), ["on_ground", "spi", "position_source"])


def callsign_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Callsigns counted as null, non-null, non-empty and non-blank (never trimmed)."""
    return quality.callsign_validity(inputs.silver(spark, data_dir))


def position_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with and without both coordinates, and rows missing latitude."""
    return quality.position_completeness(inputs.silver(spark, data_dir))


def velocity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty equal-width bins of positive ground speed (the speed chart's data)."""
    return metrics.equal_width_histogram(inputs.silver(spark, data_dir), "velocity", F.col("velocity") > 0)


def altitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty equal-width bins of non-negative barometric altitude (the altitude chart's data)."""
    return metrics.equal_width_histogram(inputs.silver(spark, data_dir), "baro_altitude",
                                         F.col("baro_altitude") >= 0)


def position_density(spark: SparkSession, data_dir: str, cell: float = 10.0) -> DataFrame:
    """Row counts on a longitude-latitude grid (the position map's data)."""
    return metrics.position_density(inputs.silver(spark, data_dir), cell)


def velocity_altitude_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts on an altitude-by-speed grid of plausible rows (the scatter's data)."""
    return metrics.velocity_altitude_density(inputs.silver(spark, data_dir))
