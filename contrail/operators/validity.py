"""Tables that keep every version of a record with the dates between which it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources import versions
from contrail.sources.tables import scan_table, table_exists

#: Copies of a heavy key's record, over which its rows are dealt, and the share that makes a key heavy.
SPREAD, HEAVY = 64, 0.002


def merge_versions(spark: SparkSession, records: DataFrame, path: str, valid_from: dt.date, key: str = "icao24") -> DataFrame:
    """Apply one dump, with unique keys, to the history at ``path``; create it when missing.

    A record opens a new version when its key has none yet or when any other column differs
    from the newest version, null equal to null; that version then ends at ``valid_from``. Keys
    missing from the dump keep their version. Dumps come in date order. One that was applied
    before changes nothing; another one of an earlier date is refused.
    """
    compared = [c for c in records.columns if c != key]
    day = F.lit(valid_from).cast("date")
    opened = records.select(key, day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), *compared)
    if not table_exists(spark, path):
        versions.overwrite(opened, path, notes={"dumps": [valid_from.isoformat()]})
        return scan_table(spark, path)
    applied = versions.version(spark, path).notes["dumps"]
    if valid_from.isoformat() in applied:
        return scan_table(spark, path)
    if valid_from.isoformat() < applied[-1]:
        raise ValueError(f"the dump of {valid_from} is older than the one of {applied[-1]}, which was applied before it")
    stored = scan_table(spark, path)
    newest = stored.where("valid_to IS NULL").alias("old")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    unchanged = opened.alias("new").join(newest, (F.col(f"new.{key}") == F.col(f"old.{key}")) & same, "left_semi")
    changed = opened.join(unchanged.select(key), key, "left_anti").select(*stored.columns)
    ends = changed.select(F.col(key).alias("_key"), F.col("valid_from").alias("_end"))
    closed = stored.join(ends, (F.col(key) == F.col("_key")) & F.col("valid_to").isNull(), "left").withColumn(
        "valid_to", F.coalesce("valid_to", "_end")).select(*stored.columns)
    versions.overwrite(closed.unionByName(changed), path, notes={"dumps": [*applied, valid_from.isoformat()]})
    return scan_table(spark, path)


def join_as_of(rows: DataFrame, history: DataFrame, time: str, attributes: list[str], key: str = "icao24") -> DataFrame:
    """Add to each row the attributes of the version of its key that held at ``time``.

    A version holds from 00:00 UTC of valid_from until before 00:00 UTC of valid_to. Rows
    without one get nulls, and no row is added or lost. Keys with more than one in 500 rows,
    such as a placeholder address, are dealt over several tasks, with a copy of their few
    versions in each. There are fewer than 500 such keys, whatever the number of rows.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    total = rows.count()
    heavy = [r[key] for r in counts.where(F.col("count") > total * HEAVY).select(key).collect()]
    part = F.when(F.col(key).isin(heavy), F.pmod(F.xxhash64(time), F.lit(SPREAD))).otherwise(F.lit(0))
    parts = F.when(F.col(key).isin(heavy), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    held = history.select(F.col(key).alias("_key"), F.col("valid_from").cast("timestamp").alias("_from"),
                          F.col("valid_to").cast("timestamp").alias("_to"), *attributes, F.explode(parts).alias("_copy"))
    dealt = rows.withColumn("_part", part.cast("int"))
    valid = (F.col(time) >= F.col("_from")) & (F.col("_to").isNull() | (F.col(time) < F.col("_to")))
    return dealt.join(held, (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_copy")) & valid, "left").drop(
        "_key", "_from", "_to", "_copy", "_part")
