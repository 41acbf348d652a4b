"""The Bronze, Silver and Gold transformations, each a function from DataFrames to a DataFrame.

They only declare plans; writing is left to :mod:`contrail.sources.tables` and
:mod:`contrail.plans.etl`, so the same code serves batch jobs, streams and reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import epoch_to_timestamp, hour_key, nan_to_null, parse_calendar_date, snapshot_time
from contrail.operators.cleaning import filter_null_key, keep_first, nullify_sentinels
from contrail.operators.columns import project_gold, sanitize_names
from contrail.operators.validity import join_as_of
from contrail.schemas import (
    AIRCRAFT_ATTRIBUTES,
    BRONZE_HISTORY_FIELDS,
    BRONZE_STATE_COLUMNS,
    GOLD_TEXT_COLUMNS,
    SILVER_AIRCRAFT_COLUMNS,
    SILVER_STATE_COLUMNS,
)
from contrail.sources.payloads import ingest_snapshots

#: When a stored Silver row keeps a new one out: another batch stored the snapshot of that
#: aircraft first, or the very row is stored. Rows that a batch brings later still come in.
SILVER_MERGE_PREDICATE = (
    "target.icao24 <=> source.icao24 AND target.snapshot_time = source.snapshot_time "
    "AND target.snapshot_hour = source.snapshot_hour "
    "AND (NOT target.extraction_timestamp <=> source.extraction_timestamp OR ("
    + " AND ".join(f"target.{c} <=> source.{c}" for c in SILVER_STATE_COLUMNS) + "))"
)

_DOUBLES = ["longitude", "latitude", "baro_altitude", "velocity", "true_track", "vertical_rate", "geo_altitude"]


def history_as_bronze(history: DataFrame) -> DataFrame:
    """Older flattened history in Bronze layout; it has no landed file, so ids are null."""
    return history.select(
        F.lit(None).cast("bigint").alias("payload_id"),
        F.lit(None).cast("int").alias("state_index"),
        *[F.col(n).cast(t).alias(n) for n, t in BRONZE_HISTORY_FIELDS],
    )


def bronze_states(history: DataFrame | None, landed: DataFrame | None) -> DataFrame:
    """All Bronze state rows: the history plus the flattened landed files."""
    parts = []
    if history is not None:
        parts.append(history_as_bronze(history))
    if landed is not None:
        parts.append(ingest_snapshots(landed))
    if not parts:
        raise ValueError("bronze_states needs history, landed files or both")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*BRONZE_STATE_COLUMNS)


def silver_states(bronze: DataFrame, time_source: str = "server", processing_time=None) -> DataFrame:
    """Type Bronze rows and add ``snapshot_time`` and ``snapshot_hour``; no row is removed.

    Epoch seconds become UTC timestamps, NaN becomes null, text is never trimmed, and the
    snapshot time is server time, else extraction time, truncated to the second. With
    ``time_source="processing"`` it is instead ``processing_time``, one instant fixed by the
    caller for the run.
    """
    if time_source not in ("server", "processing"):
        raise ValueError("time_source must be server or processing")
    if time_source == "processing" and processing_time is None:
        raise ValueError("processing time needs the run's processing_time")
    typed = {
        "time_position": epoch_to_timestamp("time_position"),
        "last_contact": epoch_to_timestamp("last_contact"),
        "server_timestamp": F.col("server_timestamp").cast("timestamp"),
        "extraction_timestamp": F.col("extraction_timestamp").cast("timestamp"),
        **{c: nan_to_null(F.col(c).cast("double")) for c in _DOUBLES},
    }
    out = bronze.withColumns(typed)
    if time_source == "processing":
        stamp = F.date_trunc("second", F.lit(processing_time).cast("timestamp"))
        out = out.withColumn("snapshot_time", stamp)
    else:
        out = out.withColumn("snapshot_time", snapshot_time("server_timestamp", "extraction_timestamp"))
    out = out.withColumn("snapshot_hour", hour_key("snapshot_time"))
    return out.select(*SILVER_STATE_COLUMNS)


def row_digest(df: DataFrame) -> list:
    """Two hashes of a whole row, as columns. Nulls count by position, and ``-0.0`` is not ``0.0``."""
    nulls = [F.isnull(c) for c in df.columns]
    signs = [F.when(F.col(c) == 0, F.atan2(F.col(c), F.lit(-1.0)) < 0) for c, kind in df.dtypes if kind == "double"]
    signs = [F.coalesce(s, F.lit(False)) for s in signs]
    return [F.xxhash64(F.lit(seed), *nulls, *signs, *df.columns) for seed in (1, 2)]


def not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows that go beyond the copies in ``stored``, which has the same columns.

    A row given three times and stored twice is new once, so giving the same rows again
    adds nothing and a batch that has grown brings only its new rows.
    """
    def hashed(df: DataFrame) -> DataFrame:
        one, two = row_digest(df)
        return df.withColumns({"_digest": one, "_second": two})

    held = hashed(stored.select(*rows.columns)).groupBy("_digest", "_second").agg(F.count(F.lit(1)).alias("_held"))
    same = Window.partitionBy("_digest", "_second").orderBy("_digest")
    numbered = hashed(rows).withColumn("_copy", F.row_number().over(same))
    return (numbered.join(held, ["_digest", "_second"], "left")
            .where(F.col("_copy") > F.coalesce("_held", F.lit(0))).select(*rows.columns))


def first_landing(silver: DataFrame) -> DataFrame:
    """Keep each snapshot of each aircraft from the batch that stored it first.

    A batch is a landed file (``payload_id``) or, for history rows, one extraction time,
    and identical history rows of a batch count once. A row survives unless an earlier
    batch (smaller extraction time) holds the same ``(icao24, snapshot_time)``, null
    matching null; rows of one batch, or of batches with equal times, never remove each
    other. That is: keep rows whose extraction time is the least of their key.

    One shuffle on the key serves both steps: the least time is a window over the key,
    and the removal of identical rows, told by a hash of the whole row from before the
    shuffle, is clustered by the same key. The shuffle therefore carries the key, the batch
    time, the hash and only those other columns that the caller goes on to use. A key group is one aircraft in one snapshot across the
    batches that fetched it, so its size is bounded by the number of refetches, not by
    the size of the history.
    """
    by_key = Window.partitionBy("icao24", "snapshot_time")
    same = Window.partitionBy("icao24", "snapshot_time", "_digest", "_second").orderBy("_digest")
    one, two = row_digest(silver)
    hashed = silver.withColumns({"_digest": one, "_second": two})
    earliest = hashed.withColumn("_first", F.min("extraction_timestamp").over(by_key))
    kept = earliest.where(F.col("extraction_timestamp") == F.col("_first"))
    return kept.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").select(*SILVER_STATE_COLUMNS)


def tidy_registry(bronze_registry: DataFrame) -> DataFrame:
    """Registry with tidied column names (raises on empty or colliding names)."""
    return sanitize_names(bronze_registry)


def silver_aircraft(bronze_registry: DataFrame, order: str = "line_id") -> DataFrame:
    """Clean a Bronze registry into Silver aircraft, one row per non-null icao24.

    Names are tidied, null keys removed (blank and padded keys stay, never trimmed or
    case-folded), the record with the smallest ``order`` kept per key, the eight Silver
    columns selected and ``built`` read as a date. No column is pruned by content.
    """
    tidy = tidy_registry(bronze_registry)
    missing = [c for c in SILVER_AIRCRAFT_COLUMNS if c not in tidy.columns]
    if missing:
        tidy = tidy.withColumns({c: F.lit(None).cast("string") for c in missing})
    keyed = filter_null_key(tidy.select(order, *SILVER_AIRCRAFT_COLUMNS), "icao24")
    first = keep_first(keyed, "icao24", order)
    return first.select(
        *[
            (parse_calendar_date(F.col(c)) if c == "built" else F.col(c).cast("string")).alias(c)
            for c in SILVER_AIRCRAFT_COLUMNS
        ]
    )


def enrich_left(states: DataFrame, aircraft: DataFrame, attributes: list[str] = AIRCRAFT_ATTRIBUTES) -> DataFrame:
    """Left join states to aircraft on exact ``icao24`` text; null keys never match.

    Attribute names that clash with state columns get the suffix ``_meta``. Adaptive
    execution broadcasts the aircraft side when its measured size is small.
    """
    renamed = {a: (f"{a}_meta" if a in states.columns else a) for a in attributes}
    dim = aircraft.select(
        F.col("icao24").alias("_aircraft_key"), *[F.col(a).alias(renamed[a]) for a in attributes]
    )
    joined = states.join(dim, states["icao24"] == dim["_aircraft_key"], "left")
    return joined.drop("_aircraft_key")


def gold_states(silver: DataFrame, aircraft: DataFrame, compact: bool = False) -> DataFrame:
    """Gold: every Silver state row with the six aircraft attributes, projected.

    State text columns turn the literal ``nan`` into null before the exact-key join, so
    Gold has exactly one row per Silver row (aircraft keys are unique).
    """
    states = nullify_sentinels(silver, GOLD_TEXT_COLUMNS)
    return project_gold(enrich_left(states, aircraft), compact=compact)


def renewed_gold(gold: DataFrame, aircraft: DataFrame, changed: DataFrame) -> DataFrame:
    """Gold after the records of some aircraft changed: what :func:`gold_states` gives for all its states.

    ``changed`` holds at least the ``icao24`` of every record in ``aircraft`` that is new or other
    than when ``gold`` was built. Only the states of these aircraft are enriched again. ``changed``
    should be a stored table: by its size Spark tells before the join that few addresses need no
    shuffle of Gold.
    """
    stale = gold.join(changed, "icao24", "left_semi").drop(*AIRCRAFT_ATTRIBUTES)
    return gold.join(changed, "icao24", "left_anti").unionByName(gold_states(stale, aircraft))


def gold_states_as_of(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Gold with the attributes that each aircraft's record had at the time of the state.

    ``history`` is a table of record versions as :func:`contrail.operators.validity.merge_versions`
    keeps it. ``silver`` is read more than once, so it should be a stored table.
    """
    states = nullify_sentinels(silver, GOLD_TEXT_COLUMNS)
    return project_gold(join_as_of(states, history, "snapshot_time", AIRCRAFT_ATTRIBUTES))


def gold_states_with_ids(silver: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Gold rows with the landed-file coordinates ``payload_id`` and ``state_index`` in front."""
    states = nullify_sentinels(silver, GOLD_TEXT_COLUMNS)
    enriched = enrich_left(states, aircraft)
    return enriched.select("payload_id", "state_index", *project_gold(enriched).columns)
