"""Laws of the layer builds and the whole run, on the sf0.01 and odd tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.jobs import gold, inputs, states
from contrail.operators import metrics
from contrail.plans import layers
from contrail.schemas import GOLD_COMPACT_COLUMNS
from tests.conftest import rows_of, sf_dir


def brute_first_landing(pdf):
    """Apply batches in extraction order: keep a row unless an earlier batch had its key."""
    pdf = pdf.copy()
    history = pdf[pdf.payload_id.isna()]
    landed = pdf[pdf.payload_id.notna()]
    cols = [c for c in pdf.columns if c != "sensors"]
    history = history.assign(_s=history.sensors.map(lambda s: None if s is None else tuple(s)))
    history = history.drop_duplicates(subset=cols + ["_s"]).drop(columns="_s")
    rows = history._append(landed)
    rows = rows.assign(_key=rows.icao24.fillna("<null>"))
    first = rows.groupby(["_key", "snapshot_time"], dropna=False).extraction_timestamp.transform("min")
    return rows[rows.extraction_timestamp == first].drop(columns="_key")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_first_landing_matches_batch_replay(spark, folder):
    unmerged = inputs.silver_unmerged(spark, sf_dir(folder))
    expected = brute_first_landing(unmerged.toPandas())
    got = layers.first_landing(unmerged)
    assert got.count() == len(expected)
    assert rows_of(got, ["payload_id", "state_index", "icao24", "snapshot_time", "extraction_timestamp"]) == \
        rows_of(expected, ["payload_id", "state_index", "icao24", "snapshot_time", "extraction_timestamp"])


def test_silver_keeps_every_bronze_row(spark):
    assert inputs.silver_unmerged(spark, sf_dir("odd")).count() == inputs.bronze(spark, sf_dir("odd")).count()


def test_results_do_not_depend_on_partitioning(spark):
    silver = inputs.silver(spark, sf_dir("sf0.01"))
    a = metrics.hourly_status(silver)
    b = metrics.hourly_status(silver.repartition(17, "icao24"))
    assert rows_of(a) == rows_of(b)


def test_histogram_bins_sum_to_values(spark):
    silver = inputs.silver(spark, sf_dir("odd"))
    hist = metrics.equal_width_histogram(silver, "velocity", F.col("velocity") > 0)
    assert sum(r["n"] for r in hist.collect()) == silver.where("velocity > 0").count()


def test_silver_hour_slice_reads_only_its_partitions(spark):
    sliced = states.silver_hour_slice(spark, sf_dir("sf0.01"))
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "snapshot_hour" in plan
    hours = {r["snapshot_hour"] for r in sliced.select("snapshot_hour").distinct().collect()}
    assert hours and all("2026-11-20-00" <= h <= "2026-11-20-23" for h in hours)


def test_run_etl_twice_leaves_tables_unchanged(spark, scratch_dir):
    ts = dt.datetime(2026, 12, 1, 0, 0, 0)
    first = {r["table"]: r["n_rows"] for r in gold.run_etl(spark, sf_dir("odd"), scratch_dir, ts).collect()}
    second = {r["table"]: r["n_rows"] for r in gold.run_etl(spark, sf_dir("odd"), scratch_dir, ts).collect()}
    assert first == second
    assert first["gold/states_gold"] == first["silver/states"] == inputs.silver(spark, sf_dir("odd")).count()


def test_csv_export_round_trip(spark):
    exported = gold.export_gold_csv(spark, sf_dir("sf0.01"))
    original = inputs.gold(spark, sf_dir("sf0.01"))
    typed = exported.select(*[F.col(c).cast(t).alias(c) for c, t in original.dtypes])
    assert typed.exceptAll(original).count() == 0 and original.exceptAll(typed).count() == 0
    assert exported.where("callsign = ''").count() == original.where("callsign = ''").count()


def test_no_python_in_plans(spark):
    for job in (states.velocity_stats, gold.top_models, gold.column_cardinality, states.payload_inventory):
        plan = job(spark, sf_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_profile_costs_no_more_scans_than_one_count(spark):
    def scans(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Scan parquet")

    silver = inputs.silver(spark, sf_dir("sf0.01"))
    assert scans(states.null_profile(spark, sf_dir("sf0.01"))) == scans(silver.agg(F.count(F.lit(1))))


def test_compact_gold_and_exported_gold_match_gold(spark):
    whole = inputs.gold(spark, sf_dir("odd")).cache()
    compact, exported = gold.build_gold_compact(spark, sf_dir("odd")), gold.export_gold_parquet(spark, sf_dir("odd"))
    assert compact.columns == GOLD_COMPACT_COLUMNS and exported.dtypes == whole.dtypes
    for got, expected in ((compact, whole.select(*GOLD_COMPACT_COLUMNS)), (exported, whole)):
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
