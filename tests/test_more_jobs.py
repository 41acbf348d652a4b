"""Registry profiles, Gold rebuilds and layer reconciliation against plain pandas."""

import pandas as pd
import pytest

from contrail.jobs import gold, inputs, registry, states
from tests.conftest import rows_of, sf_dir
from tests.test_registry import python_aircraft, python_registry


@pytest.fixture(scope="module")
def raw_registry(spark):
    header, raw = python_registry(spark, sf_dir("odd"))
    return header, raw


def test_registry_null_and_pruning_reports(spark, raw_registry):
    header, raw = raw_registry
    profile = {r["column_name"]: (r["n_null"], r["null_ratio"])
               for r in registry.registry_null_profile(spark, sf_dir("odd")).collect()}
    assert list(profile) == header
    for c in header:
        n_null = int(raw[c].isna().sum())
        assert profile[c][0] == n_null and profile[c][1] == round(n_null / len(raw), 3)
    all_null = {r["column_name"] for r in registry.drop_all_null_columns(spark, sf_dir("odd")).collect()}
    assert all_null == {c for c in header if c != "icao24" and raw[c].isna().all()}
    constant = {r["column_name"]: r["n_distinct"] for r in registry.drop_constant_columns(spark, sf_dir("odd")).collect()}
    assert constant == {c: raw[c].dropna().nunique() for c in header
                        if c != "icao24" and raw[c].dropna().nunique() <= 1}


def test_first_n(spark, raw_registry):
    _, raw = raw_registry
    expected = sorted(python_aircraft(raw).items(), key=lambda kv: kv[0].encode("utf-8"))[:5]
    got = [tuple(r) for r in registry.first_n(spark, sf_dir("odd")).collect()]
    assert got == [v for _, v in expected]


def test_rebuild_gold_takes_updated_attributes(spark):
    folder = sf_dir("sf0.01")
    rebuilt = gold.rebuild_gold_after_update(spark, folder).toPandas()
    silver_rows = inputs.silver(spark, folder).count()
    assert len(rebuilt) == silver_rows
    _, upd = python_registry(spark, folder, update=True)
    update = python_aircraft(upd)
    names = ["manufacturername", "model", "typecode", "built", "owner", "engines"]
    order = ["icao24", "registration", "manufacturername", "model", "typecode", "owner", "built", "engines"]
    hit = rebuilt[rebuilt.icao24.isin(list(update))]
    assert len(hit) > 0
    for _, row in hit.iterrows():
        rec = dict(zip(order, update[row.icao24]))
        assert [None if pd.isna(row[n]) else row[n] for n in names] == [rec[n] for n in names]


def test_layer_reconciliation(spark):
    folder = sf_dir("odd")
    rec = gold.layer_reconciliation(spark, folder).toPandas().set_index("snapshot_hour")
    unmerged = inputs.silver_unmerged(spark, folder).groupBy("snapshot_hour").count().toPandas()
    merged = inputs.silver(spark, folder).groupBy("snapshot_hour").count().toPandas().set_index("snapshot_hour")
    assert set(rec.index) == set(unmerged.snapshot_hour)
    for _, r in unmerged.iterrows():
        row = rec.loc[r.snapshot_hour]
        assert row.silver_rows == r["count"]
        assert row.stored_rows == (merged.loc[r.snapshot_hour, "count"] if r.snapshot_hour in merged.index else 0)
        assert row.gold_rows == row.stored_rows <= row.silver_rows and row.enriched_rows <= row.gold_rows


def test_gold_column_profile_agrees_with_parts(spark):
    folder = sf_dir("sf0.01")
    profile = gold.gold_column_profile(spark, folder).toPandas().set_index("column_name")
    frame = inputs.gold(spark, folder).toPandas()
    assert list(profile.index) == list(frame.columns) and list(profile.position) == list(range(1, 21))
    for c in frame.columns:
        col = frame[c]
        n_null = int(col.isna().sum())
        distinct = (col.dropna() + 0.0).nunique() if col.dtype.kind == "f" else col.dropna().nunique()
        row = profile.loc[c]
        assert row.n_null == n_null and row.null_ratio == round(n_null / len(frame), 3)
        assert row.n_distinct == distinct
        assert bool(row.all_null) == (n_null == len(frame)) and bool(row.constant) == (distinct <= 1)


def test_build_silver_states_stores_every_row(spark):
    folder = sf_dir("odd")
    stored = states.build_silver_states(spark, folder)
    expected = inputs.silver_unmerged(spark, folder)
    assert rows_of(stored.select(*expected.columns)) == rows_of(expected)


def test_silver_partition_layout(spark):
    folder = sf_dir("sf0.01")
    layout = states.silver_partition_layout(spark, folder).toPandas()
    per_hour = inputs.silver(spark, folder).groupBy("snapshot_hour").count().toPandas().set_index("snapshot_hour")
    assert set(layout.snapshot_hour) == set(per_hour.index)
    assert layout.n_rows.sum() == per_hour["count"].sum()
    assert (layout.n_files >= 1).all() and (layout.n_bytes > 0).all()
    for _, r in layout.iterrows():
        assert r.n_rows == per_hour.loc[r.snapshot_hour, "count"]
