"""Where aircraft are and have been: flights joined from single states, and last known states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from contrail.sources import versions
from contrail.sources.tables import scan_table, table_exists

#: The address that many aircraft without one of their own send.
PLACEHOLDER = "000000"

#: The columns of last known states, in the order that decides between states of equal time.
LAST_STATE_ORDER = ["snapshot_time", "last_contact", "time_position", "callsign", "origin_country", "longitude", "latitude",
                    "baro_altitude", "on_ground", "velocity", "true_track", "squawk"]


def in_time(*keys: str) -> WindowSpec:
    """One aircraft's times in order, or those of a part of them."""
    return Window.partitionBy("icao24", *keys).orderBy("snapshot_time")


def timeline(states: DataFrame, max_gap_hours: float = 3, **figures: Column) -> DataFrame:
    """Every time at which an aircraft is known to be on the ground or in the air, in flights.

    At one snapshot time an aircraft is on the ground if any of its rows says so, else in the
    air if any says that; other times are ignored. A time on the ground or a gap of more than
    ``max_gap_hours`` ends a flight. Airborne times with equal icao24 and ``flight`` belong to one
    flight. ``off`` and ``on`` mark times whose neighbour before or after is on the ground within
    that gap. ``figures`` are further aggregates of an aircraft's rows at one time. Rows without
    an address and those of the placeholder address are left out, so one aircraft's times are
    all that one task sorts.
    """
    known = states.where(F.col("icao24") != PLACEHOLDER)
    times = known.groupBy("icao24", "snapshot_time").agg(
        F.max("on_ground").alias("grounded"), *[figure.alias(name) for name, figure in figures.items()])
    times = times.where(F.col("grounded").isNotNull()).withColumn("second", F.unix_micros("snapshot_time") / 1e6)
    gap = max_gap_hours * 3600
    before = F.coalesce(F.col("second") - F.lag("second").over(in_time()) <= gap, F.lit(False))
    after = F.coalesce(F.lead("second").over(in_time()) - F.col("second") <= gap, F.lit(False))
    times = times.withColumns({
        "off": before & F.lag("grounded").over(in_time()), "on": after & F.lead("grounded").over(in_time()),
        "starts": ~F.col("grounded") & (~before | F.lag("grounded").over(in_time()))})
    return times.withColumn("flight", F.count_if("starts").over(in_time())).drop("second", "starts")


def flights(states: DataFrame, max_gap_hours: float = 3) -> DataFrame:
    """One row per flight: consecutive times in the air of one aircraft, as ``timeline`` joins them.

    ``took_off`` and ``landed`` tell whether the aircraft was seen on the ground within the gap
    before and after.
    """
    name = F.nullif(F.trim("callsign"), F.lit(""))
    times = timeline(states, max_gap_hours, names=F.collect_set(name), altitude=F.max("baro_altitude"))
    joined = times.where(~F.col("grounded")).groupBy("icao24", "flight").agg(
        F.min("snapshot_time").alias("first_seen"), F.max("snapshot_time").alias("last_seen"),
        F.count(F.lit(1)).alias("n_snapshots"), F.max("off").alias("took_off"), F.max("on").alias("landed"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("callsigns"),
        F.max("altitude").alias("max_baro_altitude"))
    return joined.drop("flight")


def newest_states(states: DataFrame) -> DataFrame:
    """The newest state of every aircraft, all columns from that one row."""
    last = states.where(F.col("icao24").isNotNull()).groupBy("icao24").agg(F.max(F.struct(*LAST_STATE_ORDER)).alias("last"))
    return last.select("icao24", "last.*")


def update_last_known(spark: SparkSession, silver_path: str, path: str) -> DataFrame:
    """Bring the table of last known states up to date with stored Silver states.

    Only states stored since the last update are read. A stored row gives way to a newer state
    alone, so neither the order of arrival nor a repeated update matters.
    """
    now = versions.version(spark, silver_path).number
    held = versions.version(spark, path).notes["silver"] if table_exists(spark, path) else 0
    if held == now:
        return scan_table(spark, path)
    arrived = versions.read_since(spark, silver_path, held)
    newest = newest_states(scan_table(spark, silver_path) if arrived is None else arrived)
    if arrived is not None and held:
        newest = newest_states(newest.unionByName(scan_table(spark, path)))
    versions.overwrite(newest, path, notes={"silver": now})
    return scan_table(spark, path)
