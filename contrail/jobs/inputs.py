"""Load the source tables and derive the shared layers from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.plans import layers
from contrail.session import prepare
from contrail.sources import registry

UPDATE_SUFFIX = "-update/"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One source table of ``data_dir``."""
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "state_payloads")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "bronze_states")


def registry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "registry_lines")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze states: history rows plus the flattened landed files."""
    return layers.bronze_states(history(spark, data_dir), landed_files(spark, data_dir))


def silver_unmerged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver states before merging: every Bronze row typed and keyed by hour."""
    return layers.silver_states(bronze(spark, data_dir))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored Silver states: each snapshot kept from the batch that landed it first."""
    return layers.first_landing(silver_unmerged(spark, data_dir))


def full_dump(records: DataFrame) -> str:
    """The newest full registry dump."""
    dumps = [d for d in registry.list_dumps(records) if not d.endswith(UPDATE_SUFFIX)]
    if not dumps:
        raise ValueError("no full registry dump found")
    return max(dumps, key=registry.dump_date)


def update_dumps(records: DataFrame) -> list[str]:
    """The registry updates since the newest full dump, oldest first."""
    since = registry.dump_date(full_dump(records))
    dumps = [d for d in registry.list_dumps(records) if d.endswith(UPDATE_SUFFIX) and registry.dump_date(d) >= since]
    if not dumps:
        raise ValueError("no registry update found")
    return sorted(dumps, key=registry.dump_date)


def bronze_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze registry: the full dump's records parsed by header, plus ``line_id``."""
    records = registry_records(spark, data_dir)
    return registry.scan_registry(records, full_dump(records))


def aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver aircraft from the full dump."""
    return layers.silver_aircraft(bronze_registry(spark, data_dir))


def aircraft_updates(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """The updates since the full dump, each cleaned exactly as the full dump is."""
    records = registry_records(spark, data_dir)
    return [layers.silver_aircraft(registry.scan_registry(records, dump)) for dump in update_dumps(records)]


def gold(spark: SparkSession, data_dir: str, compact: bool = False) -> DataFrame:
    """Gold built lazily from the source tables."""
    return layers.gold_states(silver(spark, data_dir), aircraft(spark, data_dir), compact=compact)
