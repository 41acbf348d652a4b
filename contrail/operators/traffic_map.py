"""The data behind traffic maps: airfields, routes between them, flight paths and close encounters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.graph import components
from contrail.operators.metrics import grid_cell, has_position
from contrail.operators.movements import PLACEHOLDER, in_time, timeline
from contrail.sources.tables import written

EARTH_KM = 6371.0

#: Degrees per cell of the grid that airfields are made of.
AIRFIELD_CELL = 1 / 16


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two structs with longitude and latitude, in degrees; null where one is null."""
    def squared_sine(name: str) -> Column:
        return F.pow(F.sin(F.radians(b[name] - a[name]) / 2), 2)

    part = squared_sine("latitude") + F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])) * squared_sine("longitude")
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(part > 1, 1.0).otherwise(part)))


def newest_position(rows: Column) -> Column:
    """Aggregate: the position with the latest contact among ``rows`` with one.

    Equal contacts go to the least longitude, then the least latitude. Null without a position.
    """
    ordered = F.struct("last_contact", (-F.col("longitude")).alias("west"), (-F.col("latitude")).alias("south"))
    best = F.max(F.when(rows & has_position(), ordered))
    return F.when(best.isNotNull(), F.struct((-best["west"]).alias("longitude"), (-best["south"]).alias("latitude")))


def flight_tracks(states: DataFrame, max_gap_hours: float = 3) -> DataFrame:
    """The path of every flight: its points in time order and its length over the globe."""
    times = timeline(states, max_gap_hours, point=newest_position(F.lit(True))).where(~F.col("grounded"))
    earlier = F.last("point", ignorenulls=True).over(in_time("flight").rowsBetween(Window.unboundedPreceding, -1))
    stop = F.when(F.col("point").isNotNull(), F.struct("snapshot_time", "point"))
    tracks = times.withColumn("leg", distance_km(earlier, F.col("point"))).groupBy("icao24", "flight").agg(
        F.min("snapshot_time").alias("first_seen"), F.max("snapshot_time").alias("last_seen"),
        F.array_sort(F.collect_list(stop)).alias("stops"), F.coalesce(F.sum("leg"), F.lit(0.0)).alias("length"))
    return tracks.select(
        "icao24", "first_seen", "last_seen", F.col("stops.snapshot_time").alias("seen_at"),
        F.col("stops.point.longitude").alias("longitudes"), F.col("stops.point.latitude").alias("latitudes"),
        F.round("length", 3).alias("distance_km"))


def airfield_cells(parked: DataFrame, cell: float) -> DataFrame:
    """The grid cells of ``parked`` (lon_bin, lat_bin, n), each with the main cell of its airfield.

    Cells that touch, at corners and across the 180th meridian too, belong to one airfield.
    """
    west, east, height = int(-180 // cell), int(180 / cell - 1), 2 * int(180 // cell) + 4
    number = lambda lon, lat: (lon - west).cast("long") * height + lat + height // 2
    cells = parked.groupBy("lon_bin", "lat_bin").agg(F.sum("n").alias("n"))
    cells = written(cells.withColumn("node", number(F.col("lon_bin"), F.col("lat_bin"))), "airfield-cells")
    next_lon = F.when(F.col("lon_bin") >= east, F.lit(west)).otherwise(F.col("lon_bin") + 1)
    around = F.array(number(F.col("lon_bin"), F.col("lat_bin") + 1), *(number(next_lon, F.col("lat_bin") + i) for i in (-1, 0, 1)))
    touching = cells.select(F.col("node").alias("a"), F.explode(around).alias("b")).join(
        cells.select(F.col("node").alias("b")), "b", "left_semi")
    placed = cells.join(components(touching), "node", "left").withColumn("airfield", F.coalesce("component", "node"))
    main = placed.groupBy("airfield").agg(F.min(F.struct(-F.col("n"), "lon_bin", "lat_bin")).alias("main"))
    return placed.join(main, "airfield").select(
        "lon_bin", "lat_bin", "n", F.col("main.lon_bin").alias("main_lon"), F.col("main.lat_bin").alias("main_lat"))


def parked_aircraft(states: DataFrame, cell: float) -> DataFrame:
    """Rows on the ground per grid cell and aircraft: lon_bin, lat_bin, icao24 and n."""
    return states.where(F.col("on_ground") & has_position()).groupBy(*grid_cell(cell), "icao24").agg(F.count(F.lit(1)).alias("n"))


def find_airfields(states: DataFrame, cell: float = AIRFIELD_CELL) -> DataFrame:
    """Airfields, found as groups of touching cells in which aircraft stand on the ground.

    Each has the position of its busiest cell, its cells, its rows and its distinct aircraft.
    """
    parked = written(parked_aircraft(states, cell), "parked-aircraft")
    cells = written(airfield_cells(parked, cell), "airfields")
    aircraft = (parked.join(cells.drop("n"), ["lon_bin", "lat_bin"]).groupBy("main_lon", "main_lat")
                .agg(F.count_distinct("icao24").alias("n_aircraft")))
    totals = cells.groupBy("main_lon", "main_lat").agg(F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n_rows"))
    return totals.join(aircraft, ["main_lon", "main_lat"]).select(
        F.col("main_lon").alias("lon_bin"), F.col("main_lat").alias("lat_bin"),
        ((F.col("main_lon") + 0.5) * cell).alias("longitude"), ((F.col("main_lat") + 0.5) * cell).alias("latitude"),
        "n_cells", "n_rows", "n_aircraft")


def flight_routes(states: DataFrame, max_gap_hours: float = 3, cell: float = AIRFIELD_CELL) -> DataFrame:
    """Flights and distinct aircraft per airfield of take-off and airfield of landing.

    Flights count when the aircraft was seen on the ground, with a position, at both ends.
    """
    times = timeline(states, max_gap_hours, stand=newest_position(F.col("on_ground")))
    times = times.withColumns({"origin": F.when(F.col("off"), F.lag("stand").over(in_time())),
                               "destination": F.when(F.col("on"), F.lead("stand").over(in_time()))})
    flights = times.where(~F.col("grounded")).groupBy("icao24", "flight").agg(
        F.max("origin").alias("origin"), F.max("destination").alias("destination")).dropna(subset=["origin", "destination"])
    cells = written(airfield_cells(parked_aircraft(states, cell), cell), "airfields")
    for end, name in (("origin", "from"), ("destination", "to")):
        there = cells.select("lon_bin", "lat_bin", F.col("main_lon").alias(f"{name}_lon_bin"), F.col("main_lat").alias(f"{name}_lat_bin"))
        flights = flights.select("*", *grid_cell(cell, f"{end}.longitude", f"{end}.latitude")).join(
            there, ["lon_bin", "lat_bin"]).drop("lon_bin", "lat_bin")
    return flights.groupBy("from_lon_bin", "from_lat_bin", "to_lon_bin", "to_lat_bin").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count_distinct("icao24").alias("n_aircraft"))


def close_encounters(states: DataFrame, km: float = 9.26, metres: float = 304.8) -> DataFrame:
    """Pairs of aircraft in the air at one time, closer than ``km`` and within ``metres`` of altitude.

    Positions become points in space, so poles and the 180th meridian need no care. Space and
    altitude are cut into cells four times as wide as the reach. One aircraft of a pair looks into
    its own cell, the other is entered in every cell that its reach touches, mostly one to three.
    """
    lon, lat = F.radians("longitude"), F.radians("latitude")
    axes = {"x": (EARTH_KM * F.cos(lat) * F.cos(lon), km), "y": (EARTH_KM * F.cos(lat) * F.sin(lon), km),
            "z": (EARTH_KM * F.sin(lat), km), "h": (F.col("baro_altitude"), metres)}
    flying = states.where(~F.col("on_ground") & F.col("baro_altitude").isNotNull() & has_position() & (F.col("icao24") != PLACEHOLDER))
    flying = flying.select("snapshot_time", "icao24", "baro_altitude", F.struct("longitude", "latitude").alias("at"),
                           *(where.alias(axis) for axis, (where, _) in axes.items()))
    keys = [f"{axis}_cell" for axis in axes]
    cell = lambda axis, reach, shift: F.floor((F.col(axis) + shift * 1.000001 * reach) / (4 * reach))
    a = flying.withColumns({f"{axis}_cell": cell(axis, reach, 0) for axis, (_, reach) in axes.items()}).alias("a")
    b = reduce(lambda rows, axis: rows.withColumn(f"{axis}_cell", F.explode(
        F.sequence(cell(axis, axes[axis][1], -1), cell(axis, axes[axis][1], 1)))), axes, flying).alias("b")
    apart = distance_km(F.col("a.at"), F.col("b.at"))
    gap = F.abs(F.col("a.baro_altitude") - F.col("b.baro_altitude"))
    same = reduce(Column.__and__, (F.col(f"a.{k}") == F.col(f"b.{k}") for k in ["snapshot_time", *keys]))
    met = a.join(b, same & (F.col("a.icao24") < F.col("b.icao24")) & (gap < metres) & (apart < km))
    return met.groupBy(F.col("a.snapshot_time").alias("snapshot_time"), F.col("a.icao24").alias("icao24_a"),
                       F.col("b.icao24").alias("icao24_b")).agg(
        F.round(F.min(apart), 3).alias("distance_km"), F.round(F.min(gap), 2).alias("altitude_gap_m"))
