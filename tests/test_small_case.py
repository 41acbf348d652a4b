"""Expected figures of the small hand-made case, one test per operator."""

import pytest
from pyspark.sql import functions as F

from contrail.operators import cleaning, metrics, quality
from contrail.operators.columns import all_null_columns, constant_column_counts, sanitize_names
from contrail.plans import layers
from contrail.sources import registry
from tests import small_case


@pytest.fixture(scope="module")
def silver(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return layers.silver_states(layers.bronze_states(None, small_case.landed_files(spark))).cache()


@pytest.fixture(scope="module")
def bronze_registry(spark):
    return registry.scan_registry(small_case.registry_records(spark)).cache()


@pytest.fixture(scope="module")
def aircraft(bronze_registry):
    return layers.silver_aircraft(bronze_registry).cache()


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_silver_rows_per_hour(silver):
    counts = {r["snapshot_hour"]: r["count"] for r in silver.groupBy("snapshot_hour").count().collect()}
    assert counts == {"2024-01-01-00": 3, "2024-01-01-01": 3}


def test_sensors_and_padding_survive(silver):
    row = silver.where("payload_id = 2 AND state_index = 0").first()
    assert row["sensors"] == [1, 2]
    assert row["callsign"] == "AAA101  "
    blank = silver.where("payload_id = 1 AND state_index = 1").first()
    assert blank["callsign"] == "        " and blank["velocity"] == 0.0


def test_sanitized_names(bronze_registry):
    assert {"manufacturername", "owner", "line_number"} <= set(sanitize_names(bronze_registry).columns)


def test_pruning_candidates(bronze_registry):
    tidy = sanitize_names(bronze_registry).drop("line_id")
    assert all_null_columns(tidy) == ["line_number"]
    constant = {r["column_name"] for r in constant_column_counts(tidy).where("n_distinct <= 1").collect()}
    assert constant == {"modes", "adsb", "acars", "line_number"}


def test_key_audit(bronze_registry):
    audit = one(quality.key_audit(bronze_registry, "raw"))
    assert (audit["null_keys"], audit["blank_keys"], audit["duplicated_keys"], audit["surplus_rows"]) == (1, 0, 1, 1)


def test_silver_aircraft(aircraft):
    rows = {r["icao24"]: r for r in aircraft.collect()}
    assert len(rows) == 4
    assert rows["00a1b2"]["model"] == "M-100"
    assert rows["00a1b2"]["owner"] == 'Owner "One", SA'
    assert rows["00a1b2"]["built"] == "2001-05-01"
    assert rows["4e1234"]["built"] is None


def test_flight_status(silver):
    r = one(metrics.flight_status_split(silver))
    assert (r["airborne"], r["grounded"], r["unknown"], r["total"]) == (4, 1, 1, 6)
    assert r["pct_airborne"] == 66.67


def test_position_completeness(silver):
    r = one(quality.position_completeness(silver))
    assert (r["with_position"], r["without_position"], r["missing_latitude"]) == (4, 2, 1)


def test_callsign_validity(silver):
    r = one(quality.callsign_validity(silver))
    assert (r["n_null"], r["n_non_null"], r["n_non_empty"], r["n_non_blank"]) == (1, 5, 4, 3)


def test_velocity_stats_and_quartiles(silver):
    r = one(metrics.value_stats(silver, "velocity"))
    assert (r["mean"], r["min"], r["max"], r["n_missing"]) == (130.0, 0.0, 300.0, 1)
    q = one(metrics.quartiles_exact(silver, "velocity"))
    assert (q["p25"], q["p50"], q["p75"]) == (50.0, 100.0, 200.0)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "velocity double")
    q = one(metrics.quartiles_exact(df, "velocity"))
    assert (q["p25"], q["p50"], q["p75"]) == (1.75, 2.5, 4.75)


def test_altitude_stats(silver):
    rows = {r["altitude"]: r for r in metrics.altitude_stats(silver).collect()}
    baro = rows["baro_altitude"]
    assert round(baro["mean"], 1) == 4296.9 and baro["min"] == -15.5 and baro["max"] == 11000 and baro["n_missing"] == 1


def test_velocity_histogram(silver):
    hist = metrics.equal_width_histogram(silver, "velocity", F.col("velocity") > 0)
    filled = {r["bin"]: r["n"] for r in hist.collect() if r["n"] > 0}
    assert filled == {0: 1, 8: 1, 24: 1, 39: 1}
    assert hist.count() == 40


def test_histogram_flat_and_empty(spark):
    flat = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = metrics.equal_width_histogram(flat, "x", F.lit(True)).collect()
    assert rows[0]["lo"] == 4.5 and rows[-1]["hi"] == 5.5 and sum(r["n"] for r in rows) == 2
    empty = spark.createDataFrame([], "x double")
    assert metrics.equal_width_histogram(empty, "x", F.lit(True)).count() == 0


def test_top_countries(silver):
    got = [(r["origin_country"], r["n"]) for r in metrics.top_k(silver, "origin_country").collect()]
    assert got == [("Spain", 3), ("Chile", 2)]


def test_top_models(silver, aircraft):
    gold = layers.gold_states(silver, aircraft)
    got = [(r["model"], r["n"]) for r in metrics.top_k(gold, "model").collect()]
    assert got == [("M-100", 2), ("M-200", 1)]


def test_gold_rows_equal_silver(silver, aircraft):
    assert layers.gold_states(silver, aircraft).count() == silver.count()


def test_filters(silver):
    assert cleaning.filter_ground_state(silver, "airborne").count() == 4
    assert cleaning.filter_ground_state(silver, "grounded").count() == 1
    assert cleaning.filter_complete_cases(silver).count() == 4
    assert cleaning.filter_complete_cases(silver, []).count() == 6
    assert cleaning.filter_valid_range(silver, "velocity").count() == 4
    assert cleaning.filter_valid_range(silver, "both").count() == 3


def test_modal_country_fallback(spark):
    empty = spark.createDataFrame([(None,)], "origin_country string")
    assert one(metrics.modal_value(empty, "origin_country"))["top_country"] == "No disponible"
    tie = spark.createDataFrame([("b",), ("a",), ("b",), ("a",)], "origin_country string")
    assert one(metrics.modal_value(tie, "origin_country"))["top_country"] == "a"


def test_processing_time_source(spark):
    import datetime as dt

    bronze = layers.bronze_states(None, small_case.landed_files(spark))
    run = dt.datetime(2024, 2, 3, 4, 5, 6, 789000)
    rows = layers.silver_states(bronze, time_source="processing", processing_time=run).collect()
    assert {r["snapshot_time"] for r in rows} == {dt.datetime(2024, 2, 3, 4, 5, 6)}
    assert {r["snapshot_hour"] for r in rows} == {"2024-02-03-04"}
    with pytest.raises(ValueError):
        layers.silver_states(bronze, time_source="processing")
