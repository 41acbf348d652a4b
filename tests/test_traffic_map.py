"""Airfields, routes, flight paths, encounters and alerts against plain Python. Small cases are made up."""

import datetime as dt
import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from contrail.jobs import inputs, registry
from contrail.operators import metrics, movements, traffic_map
from contrail.sources.tables import written
from tests.conftest import sf_dir

START = dt.datetime(2024, 1, 1)
SCHEMA = ("icao24 string, snapshot_time timestamp, last_contact timestamp, on_ground boolean, longitude double, "
          "latitude double, baro_altitude double, callsign string")


def random_states(seed, n=900):
    """Traffic with nulls, wrong coordinates, repeats, and places at the poles and the 180th meridian."""
    rng = random.Random(seed)
    places = [(0.0, 51.0), (179.99, 10.0), (-179.99, 10.02), (180.0, 10.0), (40.0, 89.98), (-140.0, 89.99), (7.0, 90.0), (5.0, -90.0)]
    rows = []
    for _ in range(n):
        lon, lat = rng.choice(places)
        lon += rng.choice([0, 0, 0.03, 0.08, 0.2, -0.05])
        lat += rng.choice([0, 0, 0.05, -0.05, -0.2])
        rows.append((rng.choice(["a", "b", "c", "d", "000000", None]), START + dt.timedelta(hours=rng.randrange(60)),
                     rng.choice([None, START, START + dt.timedelta(hours=1)]), rng.choice([True, False, False, None]),
                     rng.choice([lon, lon, lon, None]), lat, rng.choice([None, 0.0, 300.0, 304.8, 900.0]), None))
    return rows


@pytest.fixture(scope="module", params=[1, 2, "odd", "sf0.01"])
def states(spark, request):
    if isinstance(request.param, int):
        return spark.createDataFrame(random_states(request.param), SCHEMA).cache()
    return written(inputs.silver(spark, sf_dir(request.param)), "silver")


def valid(r):
    return r.longitude is not None and r.latitude is not None and abs(r.longitude) <= 180 and abs(r.latitude) <= 90


def kilometres(a, b):
    (lon1, lat1), (lon2, lat2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def position(rows):
    rows = [r for r in rows if valid(r)]
    if rows:
        best = max(rows, key=lambda r: (r.last_contact is not None, r.last_contact or START, -r.longitude, -r.latitude))
        return best.longitude, best.latitude


def timelines(states):
    """Per aircraft: (time, on the ground, rows), in time order."""
    found = defaultdict(lambda: defaultdict(list))
    for r in states.collect():
        if r.icao24 not in (None, "000000") and r.snapshot_time:
            found[r.icao24][r.snapshot_time].append(r)
    return {k: [(t, any(r.on_ground for r in rows), rows) for t, rows in sorted(times.items())
                if any(r.on_ground is not None for r in rows)] for k, times in found.items()}


def bins(lon, lat, cell=1 / 16):
    return min(math.floor(lon / cell), round(180 / cell) - 1), min(math.floor(lat / cell), round(90 / cell) - 1)


def airfields(states):
    """The main cell of each cell's airfield, by flooding the grid."""
    count = Counter(bins(r.longitude, r.latitude) for r in states.collect() if r.on_ground and valid(r))
    main, width = {}, 360 * 16
    for start in count:
        if start in main:
            continue
        group, open_ = {start}, [start]
        while open_:
            x, y = open_.pop()
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    near = ((x + dx + width // 2) % width - width // 2, y + dy)
                    if near in count and near not in group:
                        group.add(near)
                        open_.append(near)
        best = min(group, key=lambda c: (-count[c], c))
        main |= dict.fromkeys(group, best)
    return main, count


def test_flight_tracks(states):
    lines = {k: {t: rows for t, grounded, rows in line if not grounded} for k, line in timelines(states).items()}
    tracks, flights = traffic_map.flight_tracks(states).collect(), movements.flights(states).collect()
    assert sorted((r.icao24, r.first_seen, r.last_seen) for r in tracks) == sorted((r.icao24, r.first_seen, r.last_seen) for r in flights)
    assert tracks
    for r in tracks:
        points = [(t, position(rows)) for t, rows in sorted(lines[r.icao24].items()) if r.first_seen <= t <= r.last_seen]
        points = [(t, p) for t, p in points if p]
        assert list(zip(r.seen_at, zip(r.longitudes, r.latitudes))) == points
        assert r.distance_km == pytest.approx(sum(kilometres(a[1], b[1]) for a, b in zip(points, points[1:])), abs=0.002)


def test_find_airfields(states):
    main, count = airfields(states)
    aircraft = defaultdict(set)
    for r in states.collect():
        if r.on_ground and valid(r):
            aircraft[main[bins(r.longitude, r.latitude)]].add(r.icao24)
    expected = {(*m, (m[0] + 0.5) / 16, (m[1] + 0.5) / 16, sum(x == m for x in main.values()),
                 sum(n for c, n in count.items() if main[c] == m), len(aircraft[m] - {None})) for m in main.values()}
    found = [tuple(r) for r in traffic_map.find_airfields(states).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_flight_routes(states):
    main, _ = airfields(states)
    gap, flights = dt.timedelta(hours=3), Counter()
    for icao24, line in timelines(states).items():
        start = None
        for (t0, ground0, rows0), (t1, ground1, rows1) in zip(line, line[1:]):
            if t1 - t0 > gap or ground0:
                start = rows0 if t1 - t0 <= gap and not ground1 else None
            elif ground1 and start:
                ends = [position([r for r in rows if r.on_ground]) for rows in (start, rows1)]
                if all(ends):
                    flights[(*main[bins(*ends[0])], *main[bins(*ends[1])], icao24)] += 1
    expected = defaultdict(lambda: [0, 0])
    for key, n in flights.items():
        expected[key[:4]][0] += n
        expected[key[:4]][1] += 1
    assert {tuple(r)[:4]: list(r)[4:] for r in traffic_map.flight_routes(states).collect()} == expected


def test_close_encounters(states):
    by_time, expected = defaultdict(list), {}
    for r in states.collect():
        if r.on_ground is False and r.baro_altitude is not None and valid(r) and r.icao24 not in (None, "000000"):
            by_time[r.snapshot_time].append(r)
    for time, rows in by_time.items():
        for a, b in combinations(sorted(rows, key=lambda r: r.icao24), 2):
            gap = abs(a.baro_altitude - b.baro_altitude)
            if a.icao24 == b.icao24 or gap >= 304.8:
                continue
            apart = kilometres((a.longitude, a.latitude), (b.longitude, b.latitude))
            if apart < 9.26:
                old = expected.get((time, a.icao24, b.icao24), (99, 999))
                expected[time, a.icao24, b.icao24] = min(old[0], apart), min(old[1], gap)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in traffic_map.close_encounters(states).collect()}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=0.006)


def alerts_by_loop(times):
    count = Counter(t.replace(minute=0, second=0, microsecond=0) for t in times)
    hour, found = min(count), set()
    while hour <= max(count):
        usual = statistics.median(count[hour - dt.timedelta(days=d)] for d in range(1, 8))
        if usual and not usual <= 2 * count[hour] <= 4 * usual:
            found.add((f"{hour:%Y-%m-%d-%H}", count[hour], usual, "low" if 2 * count[hour] < usual else "high"))
        hour += dt.timedelta(hours=1)
    return found


def test_traffic_alerts(spark, states):
    rng = random.Random(4)
    days = [START + dt.timedelta(days=d, hours=h, minutes=5) for d in range(20) for h in (0, 7, 23)
            for _ in range(rng.choice([0, 2, 3, 4, 4, 5, 8, 20]))]
    for times in (days, [r[0] for r in states.select("snapshot_time").dropna().collect()]):
        table = spark.createDataFrame([(t,) for t in [*times, None]], "snapshot_time timestamp")
        assert {tuple(r) for r in metrics.traffic_alerts(table).collect()} == alerts_by_loop(times)
    assert alerts_by_loop(days)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_aircraft_by_year_built(spark, folder):
    built = [r.built for r in inputs.aircraft(spark, sf_dir(folder)).select("built").collect()]
    found = registry.registry_built_by_year(spark, sf_dir(folder)).collect()
    assert {r.year: r.n for r in found} == Counter(int(b[:4]) for b in built if b)


def test_no_states(spark):
    none = spark.createDataFrame([], SCHEMA)
    for job in (traffic_map.flight_tracks, traffic_map.find_airfields, traffic_map.flight_routes, traffic_map.close_encounters,
                metrics.traffic_alerts):
        assert job(none).count() == 0
