"""Approximate results within their bounds, and Gold-side reports against pandas."""

import numpy as np
import pandas as pd
import pytest

from contrail.jobs import gold, inputs, states
from tests.conftest import sf_dir


def within_rank_bound(sorted_values, q, result):
    n = len(sorted_values)
    ks = [k for k, v in enumerate(sorted_values, start=1) if v == result]
    return any(abs(k - q * n) <= 0.01 * n + 1 for k in ks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_approx_rank_bound(spark, folder):
    values = sorted(r[0] for r in inputs.silver(spark, sf_dir(folder)).where("velocity IS NOT NULL")
                    .select("velocity").collect())
    got = states.quartiles_approx(spark, sf_dir(folder)).first()
    assert got["p25"] <= got["p50"] <= got["p75"]
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        assert within_rank_bound(values, q, got[name])


def test_hourly_quartiles_rank_bound(spark):
    silver = inputs.silver(spark, sf_dir("sf0.01")).select("snapshot_hour", "velocity").toPandas()
    got = states.hourly_velocity_quartiles_approx(spark, sf_dir("sf0.01")).toPandas()
    assert set(got.snapshot_hour) == set(silver.snapshot_hour)
    for _, row in got.iterrows():
        values = sorted(silver[(silver.snapshot_hour == row.snapshot_hour) & silver.velocity.notna()].velocity)
        assert row.n == len(values)
        if not values:
            assert pd.isna(row.p25) and pd.isna(row.p50) and pd.isna(row.p75)
            continue
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert within_rank_bound(values, q, row[name])


def test_cardinality_approx_within_bound(spark):
    exact = {r["column_name"]: r["n_distinct"] for r in gold.column_cardinality(spark, sf_dir("sf0.01")).collect()}
    approx = {r["column_name"]: r["n_distinct_approx"]
              for r in gold.column_cardinality_approx(spark, sf_dir("sf0.01")).collect()}
    assert exact.keys() == approx.keys()
    for name, n in exact.items():
        assert (approx[name] == 0) == (n == 0)
        assert abs(approx[name] - n) <= 0.15 * n


@pytest.fixture(scope="module")
def gold_frame(spark):
    return inputs.gold(spark, sf_dir("odd")).toPandas()


def test_cardinality_exact_matches_pandas(spark, gold_frame):
    got = {r["column_name"]: r["n_distinct"] for r in gold.column_cardinality(spark, sf_dir("odd")).collect()}
    for c in gold_frame.columns:
        col = gold_frame[c].dropna()
        if col.dtype.kind == "f":
            col = col + 0.0
        assert got[c] == col.nunique(), c


def test_model_speed_stats_match_pandas(spark, gold_frame):
    got = gold.model_velocity_stats(spark, sf_dir("odd")).toPandas().set_index("model")
    g = gold_frame[gold_frame.model.notna()]
    for model, part in g.groupby("model"):
        row = got.loc[model]
        assert row.n == len(part) and row.n_aircraft == part.icao24.dropna().nunique()
        assert row.n_missing == part.velocity.isna().sum()
        if part.velocity.notna().any():
            assert np.isclose(row.mean_velocity, part.velocity.mean()) and row.max_velocity == part.velocity.max()
    assert len(got) == g.model.nunique()


def test_top_manufacturers_match_pandas(spark, gold_frame):
    g = gold_frame[gold_frame.manufacturername.notna()]
    counts = g.groupby("manufacturername").agg(n=("icao24", "size"), n_aircraft=("icao24", "nunique"))
    counts = counts.reset_index()
    counts["key"] = counts.manufacturername.map(lambda s: s.encode("utf-8"))
    expected = counts.sort_values(["n", "key"], ascending=[False, True]).head(10)
    got = gold.top_manufacturers(spark, sf_dir("odd")).toPandas()
    assert list(got["rank"]) == list(range(1, len(expected) + 1))
    assert list(got.manufacturername) == list(expected.manufacturername)
    assert list(got.n) == list(expected.n) and list(got.n_aircraft) == list(expected.n_aircraft)


def test_unmatched_aircraft_match_python(spark):
    silver = inputs.silver(spark, sf_dir("odd")).select("icao24", "snapshot_time").toPandas()
    keys = {r[0] for r in inputs.aircraft(spark, sf_dir("odd")).select("icao24").collect()}
    loose = {k.strip(" \t\n\r\f\v").lower() for k in keys}
    seen = silver[silver.icao24.notna()]
    unmatched = seen[~seen.icao24.isin(keys)]
    got = {r["icao24"]: r for r in gold.unmatched_aircraft(spark, sf_dir("odd")).collect()}
    assert set(got) == set(unmatched.icao24)
    for key, part in unmatched.groupby("icao24"):
        row = got[key]
        assert row["n_rows"] == len(part)
        assert row["first_seen"] == part.snapshot_time.min() and row["last_seen"] == part.snapshot_time.max()
        assert row["near_match"] == (key.strip(" \t\n\r\f\v").lower() in loose)


def test_duplicate_states_match_pandas(spark):
    silver = inputs.silver_unmerged(spark, sf_dir("odd")).toPandas()
    silver["_key"] = silver.icao24.fillna("<null>")
    silver["_batch"] = np.where(silver.payload_id.notna(), "p" + silver.payload_id.astype(str),
                                "h" + silver.extraction_timestamp.astype(str))
    others = [c for c in silver.columns if c not in ("payload_id", "state_index", "extraction_timestamp",
                                                     "_key", "_batch")]
    expected = {}
    for (key, ts), part in silver.groupby(["_key", "snapshot_time"]):
        if len(part) > 1:
            canon = part[others].astype(str)
            expected[(None if key == "<null>" else key, ts)] = (
                len(part), part._batch.nunique(), len(canon.drop_duplicates()) == 1)
    got = {(r["icao24"], pd.Timestamp(r["snapshot_time"])): (r["n_rows"], r["n_batches"], r["identical"])
           for r in states.duplicate_states(spark, sf_dir("odd")).collect()}
    assert got == expected


def test_table_shape(spark):
    shape = {r["table"]: (r["n_rows"], r["n_cols"]) for r in gold.table_shape(spark, sf_dir("odd")).collect()}
    assert {k: v[1] for k, v in shape.items()} == {
        "bronze_registry": 28, "silver_aircraft": 8, "bronze_states": 21, "silver_states": 23, "gold": 20}
    assert shape["gold"][0] == shape["silver_states"][0]
