"""Traffic metrics, rankings, histograms and grids over state rows.

All are aggregates evaluated on the executors; only one-row results (and the two range
ends of a histogram) ever reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import percent
from contrail.schemas import AIRCRAFT_ATTRIBUTES

#: Text reported as the top country when no row has one.
NO_COUNTRY = "No disponible"


def _ground_counts() -> list[Column]:
    g = F.col("on_ground")
    return [
        F.count_if(g == F.lit(False)).cast("bigint").alias("airborne"),
        F.count_if(g == F.lit(True)).cast("bigint").alias("grounded"),
        F.count_if(g.isNull()).cast("bigint").alias("unknown"),
    ]


def flight_status_split(df: DataFrame) -> DataFrame:
    """Airborne, grounded and unknown rows, with shares of all rows."""
    counts = df.agg(F.count(F.lit(1)).cast("bigint").alias("total"), *_ground_counts())
    return counts.select(
        "total", "airborne", "grounded", "unknown",
        percent(F.col("airborne"), F.col("total")).alias("pct_airborne"),
        percent(F.col("grounded"), F.col("total")).alias("pct_grounded"),
    )


def _value_stats(column: str, suffix: str = "") -> list[Column]:
    c = F.col(column)
    return [
        F.avg(c).alias(f"mean{suffix}"),
        F.min(c).alias(f"min{suffix}"),
        F.max(c).alias(f"max{suffix}"),
        F.count_if(c.isNull()).cast("bigint").alias(f"n_missing{suffix}"),
    ]


def value_stats(df: DataFrame, column: str) -> DataFrame:
    """Mean, min, max of the non-null values; missing count and share of all rows."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *_value_stats(column))
    return wide.select("mean", "min", "max", "n_missing",
                       percent(F.col("n_missing"), F.col("_rows")).alias("pct_missing"))


def altitude_stats(df: DataFrame, columns: tuple[str, ...] = ("baro_altitude", "geo_altitude")) -> DataFrame:
    """:func:`value_stats` for each altitude column, one row each, from one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += _value_stats(c, f"_{i}")
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("altitude"),
            F.col(f"mean_{i}").alias("mean"), F.col(f"min_{i}").alias("min"), F.col(f"max_{i}").alias("max"),
            F.col(f"n_missing_{i}").alias("n_missing"),
            percent(F.col(f"n_missing_{i}"), F.col("_rows")).alias("pct_missing"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def values_at(counts: DataFrame, places: list[tuple[int, int]]) -> DataFrame:
    """The counted values at some places, each a bucket and a rank inside it: one row a place at most.

    ``counts`` holds bucket, x and c, the rows with value x; ``before`` counts the smaller ones.
    """
    smaller = Window.partitionBy("bucket").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_play = counts.where(F.col("bucket").isin(sorted({b for b, _ in places})))
    ranked = in_play.withColumn("before", F.sum("c").over(smaller) - F.col("c"))
    wanted = F.lit(False)
    for bucket, place in places:
        inside = (F.col("before") <= place) & (F.col("before") + F.col("c") > place)
        wanted = wanted | ((F.col("bucket") == bucket) & inside)
    return ranked.where(wanted)


def exact_quantiles(df: DataFrame, column: str, probabilities: list[float], buckets: int = 256) -> list:
    """Exact linearly interpolated quantiles, computed without gathering the values.

    For probability ``q`` over ``n`` sorted values ``x0..x(n-1)`` the result is
    ``xi + (q(n-1) - i)(x(i+1) - xi)`` with ``i = floor(q(n-1))``. The input is reduced
    once to a count per distinct value (a partial aggregate, so a hot value is one row),
    kept for the remaining passes; then only bounded results reach the driver:

    1. the total and ``buckets - 1`` boundaries from a sketch over the distinct values;
    2. the row total per bucket, whose prefix sums locate the bucket holding each rank;
    3. a running count inside just those buckets, which picks the exact values.

    Boundaries balance buckets by distinct values, so no task orders more than about
    ``1/buckets`` of them. Returns one value per probability (None with no values).
    """
    x = F.col(column)
    counts = (df.where(x.isNotNull()).groupBy(x.cast("double").alias("x"))
              .agg(F.count(F.lit(1)).alias("c")).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        cuts = [i / buckets for i in range(1, buckets)]
        head = counts.agg(F.sum("c").alias("n"), F.percentile_approx("x", cuts, 10 * buckets).alias("b")).first()
        n = head["n"]
        if not n:
            return [None] * len(probabilities)
        bounds = sorted(set(head["b"] or []))
        edge = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<double>")
        keyed = counts.withColumn("bucket", F.size(F.filter(edge, lambda b: b < F.col("x"))))
        totals = sorted((r["bucket"], r["t"]) for r in keyed.groupBy("bucket").agg(F.sum("c").alias("t")).collect())
        offsets, running = {}, 0
        for bucket, total in totals:
            offsets[bucket] = (running, running + total)
            running += total

        wanted = sorted({rank for q in probabilities
                         for rank in (int(q * (n - 1)), min(int(q * (n - 1)) + 1, n - 1))})
        home = {r: next((b, r - lo) for b, (lo, hi) in offsets.items() if lo <= r < hi) for r in wanted}
        found = values_at(keyed, sorted(home.values())).collect()
    finally:
        counts.unpersist()

    def value_at(rank: int) -> float:
        bucket, place = home[rank]
        return next(r["x"] for r in found if r["bucket"] == bucket and r["before"] <= place < r["before"] + r["c"])

    out = []
    for q in probabilities:
        pos = q * (n - 1)
        i = int(pos)
        lo, hi = value_at(i), value_at(min(i + 1, n - 1))
        out.append(lo + (pos - i) * (hi - lo))
    return out


def quartiles_exact(df: DataFrame, column: str = "velocity") -> DataFrame:
    """Exact 25th, 50th and 75th percentiles, linearly interpolated; null with no values."""
    p25, p50, p75 = exact_quantiles(df, column, [0.25, 0.5, 0.75])
    return df.sparkSession.createDataFrame([(p25, p50, p75)], "p25 double, p50 double, p75 double")


def quartiles_approx(df: DataFrame, column: str = "velocity", accuracy: int = 1000,
                     by: list[str] | None = None) -> DataFrame:
    """Quartiles from a mergeable quantile sketch (rank error 1/accuracy), optionally per group.

    Sketches are built per partition and merged, so memory per group stays bounded.
    """
    aggs = [F.percentile_approx(F.col(column), [0.25, 0.5, 0.75], accuracy).alias("q")]
    if by:
        aggs.insert(0, F.count(F.col(column)).cast("bigint").alias("n"))
        q = df.groupBy(*by).agg(*aggs)
        return q.select(*by, "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])])
    q = df.agg(*aggs)
    return q.select(*[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])])


def top_k(df: DataFrame, column: str, k: int = 10, extra: list[Column] | None = None) -> DataFrame:
    """The ``k`` non-null values with the most rows: rank, value, n and extra aggregates.

    Ties go to the smaller value in code-point order. Counting is a partial aggregate and
    the top rows are taken with a distributed take-ordered, never a global sort.
    """
    counted = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), *(extra or [])
    )
    top = counted.orderBy(F.col("n").desc(), F.col(column).asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(column).asc())))
    return ranked.select(F.col("rank").cast("int"), column, "n", *[c for c in ranked.columns
                                                                   if c not in ("rank", column, "n")])


def modal_value(df: DataFrame, column: str, fallback: str = NO_COUNTRY) -> DataFrame:
    """The non-null value held by most rows (ties to the smallest), else ``fallback``."""
    counted = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    best = counted.agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col(column).alias("v"))).alias("b"))
    return best.select(F.coalesce(F.col("b.v"), F.lit(fallback)).alias(f"top_{column.split('_')[-1]}"))


def executive_summary(df: DataFrame) -> DataFrame:
    """Totals by ground state, mean speed and altitude (2 decimals) and the top country.

    Computed per country first (a partial aggregate) and then across countries, so the
    modal country and the totals come from one pass with no join.
    """
    g = F.col("on_ground")
    per_country = df.groupBy("origin_country").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(g == F.lit(False)).alias("air"),
        F.count_if(g == F.lit(True)).alias("ground"),
        F.sum("velocity").alias("v_sum"), F.count("velocity").alias("v_n"),
        F.sum("baro_altitude").alias("a_sum"), F.count("baro_altitude").alias("a_n"),
    )
    c = F.col("origin_country")
    return per_country.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("air"), F.lit(0)).cast("bigint").alias("airborne"),
        F.coalesce(F.sum("ground"), F.lit(0)).cast("bigint").alias("grounded"),
        F.round(F.try_divide(F.sum("v_sum"), F.sum("v_n").cast("double")), 2).alias("avg_velocity"),
        F.round(F.try_divide(F.sum("a_sum"), F.sum("a_n").cast("double")), 2).alias("avg_baro_altitude"),
        F.coalesce(
            F.min(F.when(c.isNotNull(), F.struct((-F.col("n")).alias("neg"), c.alias("v")))).getField("v"),
            F.lit(NO_COUNTRY),
        ).alias("top_country"),
    )


def ground_status_by(df: DataFrame, key: str, distinct_aircraft: bool = True) -> DataFrame:
    """Rows, airborne, grounded, unknown and distinct aircraft per value of ``key``."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n"), *_ground_counts()]
    if distinct_aircraft:
        aggs.append(F.count_distinct("icao24").cast("bigint").alias("n_aircraft"))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def country_status(df: DataFrame) -> DataFrame:
    """Ground-state split, distinct aircraft and airborne share per origin country."""
    out = ground_status_by(df, "origin_country")
    return out.select("origin_country", "n", "airborne", "grounded", "unknown", "n_aircraft",
                      percent(F.col("airborne"), F.col("n")).alias("pct_airborne"))


def hourly_status(df: DataFrame) -> DataFrame:
    """Per hour partition: rows, snapshots, distinct aircraft and the ground-state split."""
    return df.groupBy("snapshot_hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("snapshot_time").cast("bigint").alias("n_snapshots"),
        F.count_distinct("icao24").cast("bigint").alias("n_aircraft"),
        *_ground_counts(),
    )


def group_speed_stats(df: DataFrame, key: str) -> DataFrame:
    """Per non-null ``key``: rows, distinct aircraft, mean and max speed, missing speeds."""
    v = F.col("velocity")
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_distinct("icao24").cast("bigint").alias("n_aircraft"),
        F.avg(v).alias("mean_velocity"),
        F.max(v).alias("max_velocity"),
        F.count_if(v.isNull()).cast("bigint").alias("n_missing"),
    )


def equal_width_histogram(df: DataFrame, column: str, keep: Column, bins: int = 40) -> DataFrame:
    """``bins`` equal-width bins over the kept non-null values, all bins emitted.

    The range ends are one aggregate brought to the driver; a flat range is widened by
    0.5 each way; the greatest value falls in the last bin. No values give no rows.
    """
    values = df.where(keep & F.col(column).isNotNull()).select(F.col(column).alias("x"))
    ends = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = df.sparkSession
    if ends is None or ends["lo"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    lo, hi = float(ends["lo"]), float(ends["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    span = hi - lo
    width = span / bins
    idx = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(span) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    counts = values.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    ).orderBy("bin")


def has_position() -> Column:
    """Rows with both coordinates, within their ranges."""
    return F.coalesce(F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90), F.lit(False))


def grid_cell(cell: float, longitude: str = "longitude", latitude: str = "latitude") -> list[Column]:
    """lon_bin and lat_bin of a position; the top edges 180 and 90 join the last cell."""
    return [F.least(F.floor(F.col(c) / F.lit(cell)), F.floor(F.lit(top / cell - 1))).cast("int").alias(name)
            for c, top, name in ((longitude, 180.0, "lon_bin"), (latitude, 90.0, "lat_bin"))]


def position_density(df: DataFrame, cell: float = 10.0) -> DataFrame:
    """Rows per longitude-latitude cell; the top edges 180 and 90 join the last cell."""
    return df.where(has_position()).groupBy(*grid_cell(cell)).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def velocity_altitude_density(df: DataFrame, altitude_cell: float = 1000.0, speed_cell: float = 25.0) -> DataFrame:
    """Rows per altitude-by-speed cell among rows with speed > 0 and altitude >= 0."""
    keep = F.coalesce((F.col("velocity") > 0) & (F.col("baro_altitude") >= 0), F.lit(False))
    return df.where(keep).groupBy(
        F.floor(F.col("baro_altitude") / F.lit(altitude_cell)).cast("int").alias("altitude_bin"),
        F.floor(F.col("velocity") / F.lit(speed_cell)).cast("int").alias("velocity_bin"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def daily_traffic(gold: DataFrame) -> DataFrame:
    """One row per UTC day of Gold: rows, aircraft, ground states, means, and the top country and model.

    The rows are first reduced to one per day, aircraft, country and model; all figures come
    from those. Ties between countries or models go to the lowest text.
    """
    enriched = F.coalesce(*AIRCRAFT_ATTRIBUTES).isNotNull()
    ground = F.col("on_ground")
    counts = {"n_rows": F.count(F.lit(1)), "airborne": F.count_if(~ground), "grounded": F.count_if(ground),
              "unknown": F.count_if(ground.isNull()), "n_enriched": F.count_if(enriched)}
    means = ["velocity", "baro_altitude"]
    daily = gold.groupBy(F.col("snapshot_time").cast("date").alias("day"), "icao24", "origin_country", "model").agg(
        *[amount.alias(name) for name, amount in counts.items()],
        *[part.alias(f"{name}_{c}") for c in means for name, part in (("sum", F.sum(c)), ("count", F.count(c)))])
    totals = daily.groupBy("day").agg(
        *[F.sum(c).alias(c) for c in counts], F.count_distinct("icao24").alias("n_aircraft"),
        *[F.try_divide(F.sum(f"sum_{c}"), F.sum(f"count_{c}")).alias(f"avg_{c}") for c in means])
    for column, name in (("origin_country", "top_country"), ("model", "top_model")):
        ranked = daily.where(F.col(column).isNotNull()).groupBy("day", column).agg(F.sum("n_rows").alias("n"))
        top = ranked.groupBy("day").agg(F.min(F.struct(-F.col("n"), column))[column].alias(name))
        totals = totals.join(top, "day", "left")
    return totals.select(
        "day", "n_rows", "n_aircraft", "airborne", "grounded", "unknown", "avg_velocity", "avg_baro_altitude",
        F.coalesce("top_country", F.lit(NO_COUNTRY)).alias("top_country"), "top_model", "n_enriched")


def traffic_alerts(states: DataFrame, days: int = 7) -> DataFrame:
    """Hours with less than half or more than twice the usual rows for that hour of the day.

    Usual is the median of the same hour on the ``days`` days before (an odd number), where an
    hour without rows counts 0. Each hour's count is handed on to the days after it, so hours
    without rows are judged too and no grid of hours is laid out. What is sorted together is one
    row per hour of data.
    """
    hours = states.groupBy(F.date_trunc("hour", "snapshot_time").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    hours = hours.where(F.col("hour").isNotNull()).withColumn("newest", F.max("hour").over(Window.partitionBy(F.lit(0))))
    handed = hours.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days)))).withColumn(
        "hour", F.col("hour") + F.make_dt_interval("day")).where("hour <= newest")
    before = F.sort_array(F.collect_list(F.when(F.col("day") > 0, F.col("n"))), asc=False)
    judged = handed.groupBy("hour").agg(
        F.coalesce(F.max(F.when(F.col("day") == 0, F.col("n"))), F.lit(0)).alias("n_rows"),
        F.try_element_at(before, F.lit(days // 2 + 1)).alias("usual_rows"))
    alert = (F.when(2 * F.col("n_rows") < F.col("usual_rows"), "low").when(F.col("n_rows") > 2 * F.col("usual_rows"), "high"))
    return judged.select(F.date_format("hour", "yyyy-MM-dd-HH").alias("snapshot_hour"), "n_rows", "usual_rows",
                         alert.alias("alert")).where(F.col("alert").isNotNull())
