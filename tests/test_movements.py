"""Flights and last known states against plain Python. The small cases are made up."""

import datetime as dt
import random

import pytest

from contrail.jobs import inputs, states
from contrail.operators import movements
from contrail.sources.tables import scan_table
from tests.conftest import sf_dir

START = dt.datetime(2024, 1, 1)
SCHEMA = ("icao24 string, snapshot_time timestamp, last_contact timestamp, time_position timestamp, callsign string, origin_country string, "
          "longitude double, latitude double, baro_altitude double, on_ground boolean, velocity double, true_track double, squawk string")


def state(icao24, hours, on_ground, callsign="AA1", altitude=None, contact=None):
    time = START + dt.timedelta(hours=hours)
    return (icao24, time, contact, None, callsign, None, None, None, altitude, on_ground, None, None, None)


def flights_by_loop(rows, gap=dt.timedelta(hours=3)):
    times = {}
    for r in rows:
        if r["icao24"] not in (None, "000000"):
            times.setdefault(r["icao24"], {}).setdefault(r["snapshot_time"], []).append(r)
    found = []
    for icao24, by_time in times.items():
        line = []
        for time in sorted(by_time):
            flags = [r["on_ground"] for r in by_time[time]]
            if True in flags or False in flags:
                line.append((time, True in flags, by_time[time]))
        current = None
        for i, (time, grounded, here) in enumerate(line):
            last = line[i - 1] if i and time - line[i - 1][0] <= gap else None
            if grounded:
                if current and last and not last[1]:
                    current["landed"] = True
                current = None
                continue
            if current is None or last is None:
                current = {"icao24": icao24, "first": time, "n": 0, "off": bool(last and last[1]), "landed": False, "names": set(), "top": None}
                found.append(current)
            current["last"], current["n"] = time, current["n"] + 1
            current["names"] |= {r["callsign"].strip(" ") for r in here if r["callsign"]} - {""}
            heights = [r["baro_altitude"] for r in here if r["baro_altitude"] is not None]
            current["top"] = max([*heights, *([current["top"]] if current["top"] is not None else [])], default=None)
    return sorted((f["icao24"], f["first"], f["last"], f["n"], f["off"], f["landed"], sorted(f["names"]), f["top"]) for f in found)


def as_rows(df):
    return sorted((r.icao24, r.first_seen, r.last_seen, r.n_snapshots, r.took_off, r.landed, list(r.callsigns), r.max_baro_altitude)
                  for r in df.collect())


def test_flights_with_gaps_at_the_limit(spark):
    rows = [state("a", 0, True), state("a", 3, False, "X "), state("a", 6, False, " ", 9.0), state("a", 9.001, False), state("a", 10, None),
            state("a", 12, True), state("a", 15.5, False), state("a", 16, False), state("a", 16, True), state("000000", 1, False),
            state(None, 1, False), state("b", 5, False, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = as_rows(movements.flights(table))
    assert found == flights_by_loop(table.collect())
    at = lambda h: START + dt.timedelta(hours=h)
    assert found[0] == ("a", at(3), at(6), 2, True, False, ["X"], 9.0)
    assert found[1][4:6] == (False, True) and found[2][1:6] == (at(15.5), at(15.5), 1, False, True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flights_match_a_loop(spark, folder):
    silver = inputs.silver(spark, sf_dir(folder)).select("icao24", "snapshot_time", "on_ground", "callsign", "baro_altitude").cache()
    found = as_rows(movements.flights(silver))
    assert found and found == flights_by_loop(silver.collect())


def test_last_known_states_job(spark):
    found = states.last_known_states(spark, sf_dir("odd"))
    silver = inputs.silver(spark, sf_dir("odd"))
    assert found.count() == silver.select("icao24").dropna().distinct().count()
    assert found.join(silver, ["icao24", "snapshot_time"], "left_semi").count() == found.count()
