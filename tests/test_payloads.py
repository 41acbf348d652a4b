"""Landed-file parsing against Python's json module, and odd bodies."""

import json
import math

import pytest

from contrail.schemas import STATE_VECTOR_NAMES
from contrail.sources import payloads
from tests import small_case
from tests.conftest import sf_dir


def python_inventory(rows):
    out = {}
    first_of = {}
    for pid, landed_at, body in sorted(rows, key=lambda r: (r[1], r[0])):
        first_of.setdefault(body, pid)
    for pid, landed_at, body in rows:
        try:
            doc = json.loads(body)
            ok_obj = isinstance(doc, dict)
        except ValueError:
            ok_obj = False
        if not ok_obj:
            status, n, short, long_ = "corrupt", 0, 0, 0
        else:
            states = doc.get("states") or []
            status = "ok" if states else "empty"
            n = len(states)
            short = sum(1 for s in states if s is not None and len(s) < 17)
            long_ = sum(1 for s in states if s is not None and len(s) > 17)
        dup = first_of[body] if first_of[body] != pid else None
        out[pid] = (status, n, short, long_, dup)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inventory_matches_json_module(spark, folder):
    landed = spark.read.parquet(f"{sf_dir(folder)}/state_payloads.parquet")
    rows = [(r["payload_id"], r["landed_at"], r["body"]) for r in landed.collect()]
    expected = python_inventory(rows)
    got = {r["payload_id"]: (r["status"], r["n_states"], r["n_short"], r["n_long"], r["duplicate_of"])
           for r in payloads.payload_inventory(landed).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flattened_values_match_json_module(spark, folder):
    landed = spark.read.parquet(f"{sf_dir(folder)}/state_payloads.parquet")
    expected = {}
    for r in landed.collect():
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        for i, vec in enumerate(doc.get("states") or []):
            vec = (list(vec) + [None] * 17)[:17]
            expected[(r["payload_id"], i)] = vec
    got = payloads.ingest_snapshots(landed).collect()
    assert len(got) == len(expected)
    for row in got:
        vec = expected[(row["payload_id"], row["state_index"])]
        for name, raw in zip(STATE_VECTOR_NAMES, vec):
            value = row[name]
            if isinstance(raw, str) and raw == "NaN":
                assert value is None
            elif raw is None:
                assert value is None
            elif name == "sensors":
                assert value == raw
            elif isinstance(raw, float) or name in ("longitude", "latitude", "velocity"):
                assert value is not None and math.isclose(value, float(raw))
            else:
                assert value == raw, (name, value, raw)


def test_odd_bodies(spark):
    bodies = ['{"time":1}', '{"time":1,"states":null}', '{"time":1,"states":[]}', '{"time":1,"states":[["a"',
              "", '{"states":[["abc",null,"X",1,2,1.0,2.0,3,false,"NaN",0,0,null,4,"0012",false,0,99]]}',
              '{\n "time": 5,\n "states": [["x1"]]\n}']
    landed = small_case.landed_files(spark, bodies)
    inv = {r["payload_id"]: r["status"] for r in payloads.payload_inventory(landed).collect()}
    assert inv == {1: "empty", 2: "empty", 3: "empty", 4: "corrupt", 5: "corrupt", 6: "ok", 7: "ok"}
    rows = {r["payload_id"]: r for r in payloads.ingest_snapshots(landed).collect()}
    assert set(rows) == {6, 7}
    assert rows[6]["velocity"] is None and rows[6]["baro_altitude"] == 3.0 and rows[6]["squawk"] == "0012"
    assert rows[6]["server_timestamp"] is None
    assert rows[7]["icao24"] == "x1" and rows[7]["position_source"] is None
    bad = payloads.quarantine(payloads.parse_payloads(landed))
    assert sorted(r["payload_id"] for r in bad.collect()) == [4, 5]


def test_quarantined_payloads_are_the_corrupt_ones(spark):
    from contrail.jobs import states

    folder = sf_dir("odd")
    landed = spark.read.parquet(f"{folder}/state_payloads.parquet")
    corrupt = {r["payload_id"] for r in payloads.payload_inventory(landed).where("status = 'corrupt'").collect()}
    got = states.quarantined_payloads(spark, folder)
    assert got.columns == ["payload_id", "feed", "file_name", "landed_at"]
    assert {r["payload_id"] for r in got.collect()} == corrupt


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_hour_coverage_matches_python(spark, folder):
    import datetime as dt

    from contrail.jobs import states

    landed = spark.read.parquet(f"{sf_dir(folder)}/state_payloads.parquet").collect()
    per = {}
    for r in landed:
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        snap = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=doc["time"]) if "time" in doc else r["landed_at"]
        snap = snap.replace(microsecond=0) if "time" not in doc else snap
        hour = snap.replace(minute=0, second=0, microsecond=0)
        entry = per.setdefault((r["feed"], hour), [0, set(), None])
        entry[0] += 1
        entry[1].add(snap)
        delay = int((r["landed_at"] - snap).total_seconds() // 1)
        entry[2] = delay if entry[2] is None else max(entry[2], delay)
    got = {(r["feed"], r["snapshot_hour"]): (r["n_files"], r["n_snapshots"], r["max_delay_s"])
           for r in states.feed_hour_coverage(spark, sf_dir(folder)).collect()}
    for (feed, hour), (n, snaps, delay) in per.items():
        assert got[(feed, hour.strftime("%Y-%m-%d-%H"))][:2] == (n, len(snaps))
    feeds = {f for f, _ in per}
    for feed in feeds:
        hours = sorted(h for f, h in per if f == feed)
        span = int((hours[-1] - hours[0]).total_seconds() // 3600) + 1
        assert sum(1 for f, _ in got if f == feed) == span
    assert sum(v[0] for v in got.values()) == sum(v[0] for v in per.values())


def test_odd_times_keep_the_file(spark):
    """Made-up bodies whose time is a decimal, text or unreadable, and some that are not JSON objects."""
    vector = '["abc", "NaN", "X"]'
    bodies = [f'{{"time": {t}, "states": [{vector}]}}' for t in ("1704067200", "1704067200.0", '"1704067200"', '"soon"', "null")]
    bodies += ["{'time': 1, 'states': []}", "{", "[]"]
    rows = [(i, b) for i, b in enumerate(bodies)]
    landed = spark.createDataFrame(rows, "payload_id long, body string").selectExpr("*", "timestamp'2024-01-02' landed_at")
    found = {r.payload_id: r for r in payloads.flatten_payloads(landed).selectExpr("*", "unix_timestamp(server_timestamp) t").collect()}
    assert [found[i].t for i in range(5)] == [1704067200] * 3 + [None] * 2
    assert len(found) == 5 and found[0].callsign is None


def test_one_bad_vector_keeps_the_file_and_trailing_content_does_not(spark):
    """Made-up bodies: elements of ``states`` that are no lists, and content after the object."""
    good = '{"time": 60, "states": [["a1"]]}'
    bodies = ['{"time": 60, "states": [["a1", "X"], 5, {"b": 1}, null, ["a2", null, "Y"]]}',
              good + " more", good + good, good + "," + good, good + "]", good + " \n", " "]
    landed = small_case.landed_files(spark, bodies)
    status = {r["payload_id"]: r["status"] for r in payloads.payload_inventory(landed).collect()}
    assert status == {1: "ok", 2: "corrupt", 3: "corrupt", 4: "corrupt", 5: "corrupt", 6: "ok", 7: "corrupt"}
    rows = payloads.ingest_snapshots(landed).selectExpr("*", "unix_timestamp(server_timestamp) t").collect()
    assert sorted((r.payload_id, r.state_index, r.icao24, r.callsign, r.origin_country, r.t) for r in rows
                  if r.icao24) == [(1, 0, "a1", "X", None, 60), (1, 4, "a2", None, "Y", 60), (6, 0, "a1", None, None, 60)]
    assert len(rows) == 6


def test_states_that_are_no_list_and_whole_numbers_with_fractions(spark):
    """Made-up bodies of odd but valid JSON."""
    vector = '["a1", null, null, 1704067195.0, 1.7e9, 1, 2, 3, false, 4, 5, 6, null, 7, "0", false, 0.0]'
    bodies = ['{"time": 60, "states": 5}', '{"time": 60, "states": {"a": 1}}', '{"time": 60, "states": "x"}',
              f'{{"time": 60, "states": [{vector}, ["a2", null, null, 1.5, "x"]]}}']
    landed = small_case.landed_files(spark, bodies)
    assert {r["payload_id"]: r["status"] for r in payloads.payload_inventory(landed).collect()} == {1: "empty", 2: "empty", 3: "empty", 4: "ok"}
    one, two = payloads.ingest_snapshots(landed).orderBy("state_index").collect()
    assert (one.time_position, one.last_contact, one.position_source) == (1704067195, 1700000000, 0)
    assert (two.time_position, two.last_contact) == (None, None)


def test_a_wild_time_does_not_stretch_the_hour_grid(spark):
    """Made-up files, one of which states a time thousands of years ahead."""
    landed = small_case.landed_files(spark, ['{"time": 1704067200, "states": []}', '{"time": 99999999999, "states": []}'])
    found = {r["snapshot_hour"]: r["n_files"] for r in payloads.feed_hour_coverage(landed).collect()}
    assert found == {"2024-01-01-00": 1, "2024-01-01-01": 1}
