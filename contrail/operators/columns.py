"""Projections and schema operators: naming, selecting, pruning by content, typing."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import standardize_name, tidy_name
from contrail.schemas import GOLD_COLUMNS, GOLD_COMPACT_COLUMNS


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Name columns by position; the count must match exactly."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def name_mapping(names: Iterable[str], rule=tidy_name) -> list[tuple[str, str, bool]]:
    """``(raw, mapped, valid)`` per name; invalid when mapped is empty or collides."""
    names = list(names)
    mapped = [rule(n) for n in names]
    counts = Counter(mapped)
    return [(raw, new, bool(new) and counts[new] == 1) for raw, new in zip(names, mapped)]


def _rename_all(df: DataFrame, rule) -> DataFrame:
    mapping = name_mapping(df.columns, rule)
    bad = [raw for raw, _, valid in mapping if not valid]
    if bad:
        raise ValueError(f"column names that tidy to an empty or duplicate name: {bad}")
    return df.toDF(*[new for _, new, _ in mapping])


def sanitize_names(df: DataFrame) -> DataFrame:
    """Tidy every column name (lower, strip, white-space runs to ``_``, keep ``[a-z0-9_]``);
    raise when two names collide or one becomes empty."""
    return _rename_all(df, tidy_name)


def standardize_names(df: DataFrame) -> DataFrame:
    """Lower-case names and turn each space and dot into ``_``; raise on collisions."""
    return _rename_all(df, standardize_name)


def name_report(names: DataFrame, mapped: Column, out_column: str = "clean_name") -> DataFrame:
    """Add a mapped form of ``raw_name`` to header names, and whether it is valid.

    It is invalid when it is empty or when another name of the same file maps to it.
    """
    same = Window.partitionBy("file_name", out_column)
    named = names.withColumn(out_column, mapped)
    return named.select("file_name", "position", "raw_name", out_column,
                        ((F.col(out_column) != "") & (F.count(F.lit(1)).over(same) == 1)).alias("valid"))


def select_present(df: DataFrame, wanted: list[str]) -> DataFrame:
    """Keep the wanted columns that exist, in the wanted order."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])


def _quoted(name: str) -> F.Column:
    return F.col(f"`{name}`")


def all_null_columns(df: DataFrame, protected: Iterable[str] = ("icao24",),
                     candidates: Iterable[str] | None = None) -> list[str]:
    """Columns with no value at all, found with one aggregate over one scan."""
    cols = [c for c in (candidates or df.columns) if c not in set(protected)]
    if not cols:
        return []
    counts = df.agg(*[F.count(_quoted(c)).alias(f"_{i}") for i, c in enumerate(cols)]).first()
    return [c for i, c in enumerate(cols) if counts[f"_{i}"] == 0]


def constant_column_counts(df: DataFrame, candidates: Iterable[str] | None = None,
                           protected: Iterable[str] = ("icao24",)) -> DataFrame:
    """Per candidate column: 0 or 1 distinct non-null values, or 2 meaning more than one.

    Comparing the minimum with the maximum needs no distinct and no extra shuffle; all
    columns are measured in one aggregate over one scan.
    """
    cols = [c for c in (candidates or df.columns) if c not in set(protected)]
    aggs = []
    for c in cols:
        col = _quoted(c)
        aggs.append(
            F.when(F.count(col) == 0, F.lit(0))
            .when(F.min(col) == F.max(col), F.lit(1))
            .otherwise(F.lit(2)).cast("bigint").alias(c)
        )
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _quoted(c).alias("n_distinct")) for c in cols
    ])).alias("r")).select("r.*")


def drop_all_null_columns(df: DataFrame, protected: Iterable[str] = ("icao24",)) -> DataFrame:
    """Drop columns with no value (opt-in pruning; protected columns stay)."""
    return df.drop(*all_null_columns(df, protected))


def drop_constant_columns(df: DataFrame, candidates: Iterable[str] | None = None,
                          protected: Iterable[str] = ("icao24",)) -> DataFrame:
    """Drop columns with at most one distinct non-null value (opt-in pruning)."""
    counts = constant_column_counts(df, candidates, protected).where("n_distinct <= 1")
    return df.drop(*[r["column_name"] for r in counts.collect()])


def conform_types(df: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Select the declared fields with their declared types; absent fields become typed nulls."""
    present = set(df.columns)
    return df.select(*[
        (_quoted(n).try_cast(t) if n in present else F.lit(None).cast(t)).alias(n) for n, t in fields
    ])


def project_gold(df: DataFrame, compact: bool = False) -> DataFrame:
    """The 20 analytic Gold columns in order, or the compact 16-column profile."""
    return df.select(*(GOLD_COMPACT_COLUMNS if compact else GOLD_COLUMNS))


def coerce_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the listed columns to text in one projection; nulls stay null."""
    return df.withColumns({c: _quoted(c).cast("string") for c in columns if c in df.columns})


def stamp_extraction_time(df: DataFrame, run_timestamp, column: str = "extraction_timestamp") -> DataFrame:
    """Add one fixed UTC instant to every row; the caller fixes it once per run."""
    return df.withColumn(column, F.lit(run_timestamp).cast("timestamp"))
