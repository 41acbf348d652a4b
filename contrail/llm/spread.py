"""Positions in large ordered groups, reached without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of the 64-bit hash range that one group is split into.
PARTS = 1024


def row_hash(seed: int, *columns: str) -> Column:
    """A reproducible pseudo-random long for each row; nulls count as values."""
    fields = [F.struct(F.col(c).isNull(), F.col(c)) for c in columns]
    return F.xxhash64(F.lit(seed), *fields)


def running_start(rows: DataFrame, group: list[str], order: str, amount: Column, name: str,
                  ties: list[str] | None = None, parts: int = PARTS) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the group before this one.

    ``order`` names a long column that is spread evenly over the 64-bit range, such as a
    hash. Its high bits split each group into ``parts`` ordered parts, so that a window
    sorts one part at a time and only the totals of the parts are added up in sequence.
    Null group keys form a group of their own. An empty table stays empty.
    """
    width = (1 << 64) // parts
    split = rows.withColumns({
        "_amount": amount.cast("long"),
        "_part": F.floor(F.col(order) / F.lit(float(width))).cast("int"),
    })
    keys = [F.struct(F.col(c).isNull(), F.col(c)) for c in group]
    split = split.withColumn("_group", F.struct(*keys) if keys else F.lit(0))
    totals = split.groupBy("_group", "_part").agg(F.sum("_amount").alias("_total"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_group", "_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    within = (Window.partitionBy("_group", "_part").orderBy(order, *(ties or []))
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = split.withColumn("_inner", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    return (placed.join(totals, ["_group", "_part"])
            .withColumn(name, F.col("_base") + F.col("_inner"))
            .drop("_group", "_part", "_amount", "_inner", "_base"))
