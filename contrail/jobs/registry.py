"""Jobs over the aircraft registry: audits of the raw dump, Silver aircraft, the update."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import parse_calendar_date, standardize_name_column, tidy_name, tidy_name_column
from contrail.jobs import inputs
from contrail.operators import columns as column_ops
from contrail.operators import quality
from contrail.operators.validity import merge_versions
from contrail.plans import layers
from contrail.schemas import SILVER_AIRCRAFT_COLUMNS
from contrail.session import run_folder
from contrail.sources import registry
from contrail.sources.tables import scan_table, sink_overwrite

BUILT_OUTCOMES = ["empty", "year_only", "date", "rejected"]


def _header_columns(bronze: DataFrame) -> list[str]:
    return [c for c in bronze.columns if c != "line_id"]


def ingest_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze registry: the full dump's records, one column per header name, plus line_id."""
    return inputs.bronze_registry(spark, data_dir)


def build_silver_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the Bronze registry into Silver aircraft and overwrite that table."""
    path = f"{run_folder(spark, 'aircraft')}/silver/aircraft_metadata"
    sink_overwrite(inputs.aircraft(spark, data_dir), path, "build_silver_aircraft")
    return scan_table(spark, path)


def registry_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, blank and repeated keys and surplus rows, before and after cleaning."""
    raw = quality.key_audit(inputs.bronze_registry(spark, data_dir), "raw")
    clean = quality.key_audit(inputs.aircraft(spark, data_dir), "clean")
    return raw.unionByName(clean)


def list_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records whose icao24 is on more than one record, with the repeat count."""
    bronze = inputs.bronze_registry(spark, data_dir)
    tidy = {tidy_name(c): c for c in bronze.columns}
    wanted = ["line_id", tidy["icao24"], tidy["registration"], tidy["manufacturername"], tidy["model"]]
    return quality.list_duplicate_rows(bronze, tidy["icao24"], wanted)


def sanitize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header name of every registry file with its tidied form and validity."""
    names = registry.header_names(inputs.registry_records(spark, data_dir))
    return column_ops.name_report(names, tidy_name_column("raw_name"), "clean_name")


def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header name mapped by the simpler standardizing rule, with validity."""
    names = registry.header_names(inputs.registry_records(spark, data_dir))
    return column_ops.name_report(names, standardize_name_column("raw_name"), "std_name")


def registry_null_tokens(spark: SparkSession, data_dir: str, tokens=registry.NULL_TOKENS) -> DataFrame:
    """How often registry fields hold text that other readers take as missing, per column and token."""
    return registry.token_counts(inputs.bronze_registry(spark, data_dir), tokens)


def drop_all_null_columns(spark: SparkSession, data_dir: str, protected=("icao24",)) -> DataFrame:
    """Raw registry columns with no value, which opt-in pruning would drop."""
    bronze = inputs.bronze_registry(spark, data_dir)
    names = column_ops.all_null_columns(bronze, protected, _header_columns(bronze))
    return spark.createDataFrame([(n,) for n in names], "column_name string")


def drop_constant_columns(spark: SparkSession, data_dir: str, candidates=None, protected=("icao24",)) -> DataFrame:
    """Raw registry columns with at most one distinct non-null value."""
    bronze = inputs.bronze_registry(spark, data_dir)
    counts = column_ops.constant_column_counts(bronze, candidates or _header_columns(bronze), protected)
    return counts.where(F.col("n_distinct") <= 1)


def registry_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and null share of every raw registry column."""
    bronze = inputs.bronze_registry(spark, data_dir)
    return quality.null_profile(bronze, _header_columns(bronze))


def built_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How raw ``built`` text reads as a date: empty, bare year, other date or rejected."""
    bronze = inputs.bronze_registry(spark, data_dir)
    built_col = next(c for c in bronze.columns if tidy_name(c) == "built")
    b = F.col(f"`{built_col}`")
    parsed = parse_calendar_date(b)
    outcome = (F.when(b.isNull(), F.lit("empty"))
               .when(parsed.isNull(), F.lit("rejected"))
               .when(b.rlike(r"^\d{4}$"), F.lit("year_only"))
               .otherwise(F.lit("date")))
    counted = bronze.select(outcome.alias("outcome"), b.alias("built")).groupBy("outcome").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.min("built").alias("example"))
    names = spark.createDataFrame([(o, i) for i, o in enumerate(BUILT_OUTCOMES)], "outcome string, k int")
    return names.join(F.broadcast(counted), "outcome", "left").orderBy("k").select(
        "outcome", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "example")


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw registry rows ordered by icao24 (code-point order, nulls last), then line_id."""
    bronze = inputs.bronze_registry(spark, data_dir)
    return bronze.select("line_id", "icao24", "registration").orderBy(
        F.col("icao24").asc_nulls_last(), F.col("line_id").asc())


def first_n(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` Silver aircraft with the smallest icao24."""
    return inputs.aircraft(spark, data_dir).orderBy("icao24").limit(n)


def registry_built_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver aircraft per year in which they were built; those without a date are left out."""
    built = inputs.aircraft(spark, data_dir).where("built is not null")
    return built.groupBy(F.year(F.to_date("built")).alias("year")).agg(F.count(F.lit(1)).alias("n"))


def store_registry_history(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Apply every dump of the registry, full or update, to the history at ``path`` by date."""
    records = inputs.registry_records(spark, data_dir)
    for day, dump in sorted((registry.dump_date(d), d) for d in registry.list_dumps(records)):
        merge_versions(spark, layers.silver_aircraft(registry.scan_registry(records, dump)), path, day)
    return scan_table(spark, path)


def build_registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each aircraft's record with the dates between which it was valid."""
    return store_registry_history(spark, data_dir, f"{run_folder(spark, 'registry-history')}/silver/aircraft_history")


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key of the newest update labelled new, changed or unchanged, with the differing columns."""
    source = inputs.aircraft_updates(spark, data_dir)[-1].alias("s")
    target = inputs.aircraft(spark, data_dir).alias("t")
    joined = source.join(target.withColumn("_present", F.lit(True)).alias("t"),
                         F.col("s.icao24") == F.col("t.icao24"), "left")
    compared = [c for c in SILVER_AIRCRAFT_COLUMNS if c != "icao24"]
    diffs = F.filter(F.array(*[
        F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in compared
    ]), lambda x: x.isNotNull())
    is_new = F.col("t._present").isNull()
    status = F.when(is_new, F.lit("new")).when(F.size(diffs) > 0, F.lit("changed")).otherwise(F.lit("unchanged"))
    return joined.select(
        F.col("s.icao24").alias("icao24"), status.alias("status"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(diffs).alias("changed_columns"),
    )
