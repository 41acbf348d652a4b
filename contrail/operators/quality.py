"""Data-quality audits and profiles.

Each profile is one aggregate over one scan of its input: per-column figures are computed
side by side in a single ``agg`` (or one exploded group-by for exact distinct counts) and
then unpivoted into one row per column, so wide tables do not cost one job per column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import is_blank


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _rows_of(structs: list[Column]) -> Column:
    return F.explode(F.array(*structs)).alias("r")


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: its row count and column count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def key_audit(df: DataFrame, stage: str, key: str = "icao24") -> DataFrame:
    """Null, blank and repeated keys and surplus rows of one table.

    Keys are exact text; a blank key is a key. Counting per key first is a partial
    aggregate, so a hot key costs one row per partition, not one task.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    k = F.col(key)
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(is_blank(k), F.col("n"))), F.lit(0)).cast("bigint").alias("blank_keys"),
        F.count_if(k.isNotNull() & (F.col("n") > 1)).cast("bigint").alias("duplicated_keys"),
        F.coalesce(F.sum(F.when(k.isNotNull(), F.col("n") - 1)), F.lit(0)).cast("bigint").alias("surplus_rows"),
    ).select(F.lit(stage).alias("stage"), "*")


def list_duplicate_rows(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Every row whose non-null key appears on more than one row, with ``n`` per key."""
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return df.join(repeated, key, "inner").select(*[_q(c) for c in columns], F.col("n").cast("bigint"))


def _comparable_text(df: DataFrame, name: str) -> Column:
    """A column's value as text for sketches: doubles fold -0.0 into 0.0 first."""
    kind = df.schema[name].dataType
    col = _q(name)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        col = col + F.lit(0.0)
    return col.cast("string")


_SLOTS = ["s", "d", "l", "b", "t"]


def _typed_value(df: DataFrame, name: str) -> Column:
    """A column's value in a typed slot, so values compare natively (no text formatting)
    and columns of different types can share one exploded column. Doubles fold -0.0 into
    0.0; timestamps compare by instant; other types fall back to text."""
    kind = df.schema[name].dataType
    col = _q(name)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        slot, value = "d", col.cast("double") + F.lit(0.0)
    elif isinstance(kind, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        slot, value = "l", col.cast("bigint")
    elif isinstance(kind, T.BooleanType):
        slot, value = "b", col
    elif isinstance(kind, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        slot, value = "t", col.cast("timestamp")
    else:
        slot, value = "s", col.cast("string")
    kinds = {"s": "string", "d": "double", "l": "bigint", "b": "boolean", "t": "timestamp"}
    return F.struct(*[
        (value if k == slot else F.lit(None).cast(kinds[k])).alias(k) for k in _SLOTS
    ])


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column (``column_name``, ``n_distinct``).

    The table is exploded into ``(column, typed value)`` pairs and grouped once; map-side
    partial aggregation removes repeats before the shuffle, so a column with few values
    (one hot value) stays cheap. Columns with no value get 0.
    """
    columns = columns or df.columns
    pairs = df.select(_rows_of([
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), _typed_value(df, c).alias("v"),
                 _q(c).isNull().alias("missing"))
        for i, c in enumerate(columns, 1)
    ])).select("r.*").where(~F.col("missing")).drop("missing")
    counted = pairs.distinct().groupBy("position", "column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns, 1)],
                                            "column_name string, position int")
    return names.join(counted.drop("column_name"), "position", "left").select(
        "column_name", "position", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")
    )


def column_cardinality(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-null values in every column."""
    return distinct_counts(df).orderBy("position").select("column_name", "n_distinct")


def column_cardinality_approx(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column, in one aggregate."""
    wide = df.agg(*[
        F.approx_count_distinct(_comparable_text(df, c), rsd).alias(f"_{i}") for i, c in enumerate(df.columns)
    ])
    return wide.select(_rows_of([
        F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").cast("bigint").alias("n_distinct_approx"))
        for i, c in enumerate(df.columns)
    ])).select("r.*")


def _null_counts(df: DataFrame, columns: list[str], digits: int) -> DataFrame:
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(_q(c).isNull()).alias(f"_{i}") for i, c in enumerate(columns)])
    return wide.select(_rows_of([
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_{i}").cast("bigint").alias("n_null"),
            F.round(F.try_divide(F.col(f"_{i}").cast("double"), F.col("_rows").cast("double")), digits)
            .alias("null_ratio"),
            F.col("_rows").cast("bigint").alias("n_rows"),
        )
        for i, c in enumerate(columns)
    ])).select("r.*")


def null_profile(df: DataFrame, columns: list[str] | None = None, digits: int = 3) -> DataFrame:
    """Per column: rows holding null and their share of all rows (null with no rows)."""
    return _null_counts(df, columns or df.columns, digits).drop("n_rows")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, nulls, null share, distinct values, all-null and constant flags."""
    nulls = _null_counts(df, df.columns, 3)
    joined = distinct_counts(df).join(nulls, "column_name")
    return joined.select(
        "column_name", "position", "n_null", "null_ratio", "n_distinct",
        (F.col("n_null") == F.col("n_rows")).alias("all_null"),
        (F.col("n_distinct") <= 1).alias("constant"),
    ).orderBy("position")


def distinct_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Value domain of each column with row counts; null is one value. One scan."""
    pairs = df.select(_rows_of([
        F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value")) for c in columns
    ])).select("r.*")
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def callsign_validity(df: DataFrame, column: str = "callsign") -> DataFrame:
    """Null, non-null, non-empty and non-blank counts of an untrimmed text column."""
    c = F.col(column)
    return df.agg(
        F.count_if(c.isNull()).cast("bigint").alias("n_null"),
        F.count_if(c.isNotNull()).cast("bigint").alias("n_non_null"),
        F.count_if(c.isNotNull() & (c != "")).cast("bigint").alias("n_non_empty"),
        F.count_if(c.rlike(r"[^\s]")).cast("bigint").alias("n_non_blank"),
    )


def position_completeness(df: DataFrame) -> DataFrame:
    """Rows with both coordinates, rows missing either, and rows missing latitude."""
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return df.agg(
        F.count_if(both).cast("bigint").alias("with_position"),
        F.count_if(~both).cast("bigint").alias("without_position"),
        F.count_if(F.col("latitude").isNull()).cast("bigint").alias("missing_latitude"),
    )
