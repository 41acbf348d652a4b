"""Library streams over a folder of raw JSON files, landed in two waves with a restart."""

import os

import pytest

from contrail.operators import metrics
from contrail.plans import layers
from contrail.sources import payloads
from contrail.sources.tables import scan_table
from contrail.streaming import ingest
from tests import small_case
from tests.conftest import rows_of

# Made-up third snapshot repeating the first one (a second landing of the same snapshot).
REPEAT = small_case.SNAPSHOT_BODIES[0]


def land(folder, name, body):
    os.makedirs(os.path.join(folder, "feed-a"), exist_ok=True)
    with open(os.path.join(folder, "feed-a", name), "w") as fh:
        fh.write(body)


def two_waves(scratch, run):
    landing = os.path.join(scratch, "landing")
    land(landing, "a.json", small_case.SNAPSHOT_BODIES[0])
    run(landing)
    land(landing, "b.json", small_case.SNAPSHOT_BODIES[1])
    land(landing, "c.json", REPEAT)
    run(landing)
    run(landing)
    return landing


def batch_rows(spark, landing):
    return layers.silver_states(payloads.ingest_snapshots(payloads.read_landed_files(spark, landing)))


def test_hourly_status_stream(spark, scratch_dir):
    state, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    landing = two_waves(scratch_dir, lambda d: ingest.hourly_status_stream(spark, d, state, ckpt, source="json"))
    got = ingest.hourly_status_view(spark, state)
    assert rows_of(got) == rows_of(metrics.hourly_status(batch_rows(spark, landing)).select(*got.columns))


def test_top_countries_stream(spark, scratch_dir):
    result, ckpt = os.path.join(scratch_dir, "result"), os.path.join(scratch_dir, "ckpt")
    landing = two_waves(scratch_dir, lambda d: ingest.top_countries_stream(spark, d, result, ckpt, source="json"))
    got = [tuple(r) for r in ingest.top_countries_view(spark, result).collect()]
    assert got == [tuple(r) for r in metrics.top_k(batch_rows(spark, landing), "origin_country").collect()]
    assert got == [(1, "Spain", 5), (2, "Chile", 3)]


def test_merge_new_states_stream_keeps_first_landing(spark, scratch_dir):
    silver, ckpt = os.path.join(scratch_dir, "silver"), os.path.join(scratch_dir, "ckpt")
    landing = two_waves(scratch_dir, lambda d: ingest.merge_new_states_stream(spark, d, silver, ckpt, source="json"))
    got = scan_table(spark, silver)
    assert got.count() == 6
    expected = layers.first_landing(batch_rows(spark, landing))
    assert rows_of(got.select(*expected.columns)) == rows_of(expected)


def test_enrich_states_stream(spark, scratch_dir):
    from contrail.sources import registry

    aircraft = layers.silver_aircraft(registry.scan_registry(small_case.registry_records(spark)))
    gold, ckpt = os.path.join(scratch_dir, "gold"), os.path.join(scratch_dir, "ckpt")
    landing = two_waves(scratch_dir, lambda d: ingest.enrich_states_stream(spark, d, aircraft, gold, ckpt,
                                                                            source="json"))
    got = spark.read.parquet(gold)
    expected = layers.gold_states_with_ids(batch_rows(spark, landing), aircraft)
    assert got.count() == 9
    assert rows_of(got.select(*expected.columns)) == rows_of(expected)


def test_hourly_status_stream_with_no_aircraft_address(spark, scratch_dir):
    # Made-up snapshot whose only state vector has no address.
    body = '{"time":1704067200,"states":[[null,"X1      ","Spain",1,2,1.0,2.0,3.0,true,0,0,0,null,4,null,false,0]]}'
    landing = os.path.join(scratch_dir, "landing")
    land(landing, "only.json", body)
    state, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    ingest.hourly_status_stream(spark, landing, state, ckpt, source="json")
    rows = [r.asDict() for r in ingest.hourly_status_view(spark, state).collect()]
    assert rows == [{"snapshot_hour": "2024-01-01-00", "n_rows": 1, "n_snapshots": 1, "n_aircraft": 0,
                     "airborne": 0, "grounded": 1, "unknown": 0}]


def test_batches_are_limited_by_bytes_not_by_the_number_of_files(spark, scratch_dir):
    at = lambda name: os.path.join(scratch_dir, name)
    # Made-up snapshots of one state each, many more than there are bytes for a second batch.
    body = '{"time":1704067200,"states":[["abc%03x","X1      ","Spain",1,2,1.0,2.0,3.0,true,0,0,0,null,4,null,false,0]]}'
    for i in range(1100):
        land(at("landing"), f"{i}.json", body % i)
    ingest.hourly_status_stream(spark, at("landing"), at("state"), at("ckpt"), source="json")
    assert [(r.n_rows, r.n_aircraft) for r in ingest.hourly_status_view(spark, at("state")).collect()] == [(1100, 1100)]
    assert [name for name in os.listdir(at("ckpt/commits")) if name.isdigit()] == ["0"]


def test_a_backlog_beyond_the_limit_takes_several_batches(spark, scratch_dir):
    at = lambda name: os.path.join(scratch_dir, name)
    for i, body in enumerate(small_case.SNAPSHOT_BODIES[:2]):
        land(at("landing"), f"{i}.json", body)
    ingest.top_countries_stream(spark, at("landing"), at("result"), at("ckpt"), source="json", max_bytes_per_trigger=1)
    got = [tuple(r) for r in ingest.top_countries_view(spark, at("result")).collect()]
    assert got == [tuple(r) for r in metrics.top_k(batch_rows(spark, at("landing")), "origin_country").collect()]
    assert len([name for name in os.listdir(at("ckpt/commits")) if name.isdigit()]) == 2
