"""Filters, predicates, deduplication and guards."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class EmptyStageError(ValueError):
    """A stage produced no rows, so its table is not written."""


def filter_null_key(df: DataFrame, key: str = "icao24") -> DataFrame:
    """Drop rows whose key is null; blank keys stay."""
    return df.where(F.col(key).isNotNull())


def filter_complete_cases(df: DataFrame, columns: Iterable[str] = ("longitude", "latitude")) -> DataFrame:
    """Keep rows in which every listed column is non-null (an empty list keeps all rows)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_valid_range(df: DataFrame, mode: str = "both") -> DataFrame:
    """``velocity`` > 0, ``baro_altitude`` >= 0, or both; null fails every test."""
    speed = F.col("velocity") > 0
    altitude = F.col("baro_altitude") >= 0
    tests = {"velocity": speed, "altitude": altitude, "both": speed & altitude}
    if mode not in tests:
        raise ValueError(f"mode must be one of {sorted(tests)}")
    return df.where(F.coalesce(tests[mode], F.lit(False)))


def filter_ground_state(df: DataFrame, state: str = "airborne") -> DataFrame:
    """Airborne rows (``on_ground`` false) or grounded rows (true); null is in neither."""
    if state not in ("airborne", "grounded"):
        raise ValueError("state must be airborne or grounded")
    return df.where(F.col("on_ground") == F.lit(state == "grounded"))


def keep_first(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value.

    Written as a min over a struct led by the order column, so the aggregation is partial
    before the shuffle and a hot key is collapsed map-side instead of landing in one task.
    """
    others = [c for c in df.columns if c not in (key, order)]
    first = F.min(F.struct(F.col(order), *[F.col(f"`{c}`") for c in others])).alias("_first")
    return df.groupBy(key).agg(first).select(
        key, *[F.col("_first").getField(c).alias(c) for c in [order] + others]
    ).select(*df.columns)


def require_non_empty(df: DataFrame, stage: str) -> DataFrame:
    """Raise :class:`EmptyStageError` when ``df`` has no rows; otherwise return it."""
    if df.isEmpty():
        raise EmptyStageError(f"stage {stage!r} produced no rows; nothing was written")
    return df


def nullify_sentinels(df: DataFrame, columns: Iterable[str], sentinels: Iterable[str] = ("nan",)) -> DataFrame:
    """Cast the columns to text and turn sentinel texts into null."""
    sentinels = list(sentinels)
    replaced: dict[str, Column] = {}
    for c in columns:
        text = F.col(c).cast("string")
        replaced[c] = F.when(text.isin(sentinels), F.lit(None).cast("string")).otherwise(text)
    return df.withColumns(replaced)
