"""Declared schemas and column orders of every layer table.

Nothing is inferred: payloads, state rows, registry rows and Gold rows each have one
declaration here, and the operators select and cast against it.
"""

from __future__ import annotations

# The 17 values of one state vector, in wire order, with their Bronze types.
STATE_VECTOR_FIELDS: list[tuple[str, str]] = [
    ("icao24", "string"),
    ("callsign", "string"),
    ("origin_country", "string"),
    ("time_position", "bigint"),
    ("last_contact", "bigint"),
    ("longitude", "double"),
    ("latitude", "double"),
    ("baro_altitude", "double"),
    ("on_ground", "boolean"),
    ("velocity", "double"),
    ("true_track", "double"),
    ("vertical_rate", "double"),
    ("sensors", "array<int>"),
    ("geo_altitude", "double"),
    ("squawk", "string"),
    ("spi", "boolean"),
    ("position_source", "int"),
]
STATE_VECTOR_NAMES = [name for name, _ in STATE_VECTOR_FIELDS]
STATE_VECTOR_LENGTH = len(STATE_VECTOR_FIELDS)

#: A landed snapshot file: epoch-second ``time`` and a list of positional state vectors.
#: Every scalar, ``time`` too, is kept as text so that one odd value does not lose the file; ``sensors`` stays JSON text.
PAYLOAD_SCHEMA = "struct<time: string, states: array<array<string>>>"

#: The table of landed files (one row per file, its bytes in ``body``).
LANDED_FILE_SCHEMA = "payload_id bigint, feed string, file_name string, landed_at timestamp_ntz, body string"

#: The raw history table of flattened state vectors.
BRONZE_HISTORY_FIELDS: list[tuple[str, str]] = STATE_VECTOR_FIELDS + [
    ("server_timestamp", "timestamp"),
    ("extraction_timestamp", "timestamp"),
]

#: Bronze state rows: the landed-file coordinates, the 17 fields, and the two batch times.
BRONZE_STATE_FIELDS: list[tuple[str, str]] = (
    [("payload_id", "bigint"), ("state_index", "int")] + BRONZE_HISTORY_FIELDS
)
BRONZE_STATE_COLUMNS = [name for name, _ in BRONZE_STATE_FIELDS]

_SILVER_TYPES = {"time_position": "timestamp", "last_contact": "timestamp"}
#: Silver state rows: epochs become timestamps; snapshot time and hour key are added.
SILVER_STATE_FIELDS: list[tuple[str, str]] = [
    (name, _SILVER_TYPES.get(name, kind)) for name, kind in BRONZE_STATE_FIELDS
] + [("snapshot_time", "timestamp"), ("snapshot_hour", "string")]
SILVER_STATE_COLUMNS = [name for name, _ in SILVER_STATE_FIELDS]

#: Silver aircraft: one row per icao24, all text, built as yyyy-MM-dd.
SILVER_AIRCRAFT_COLUMNS = [
    "icao24", "registration", "manufacturername", "model", "typecode", "owner", "built", "engines",
]

#: The six registry attributes Gold carries.
AIRCRAFT_ATTRIBUTES = ["manufacturername", "model", "typecode", "built", "owner", "engines"]

#: Gold, the 20 analytic columns in order.
GOLD_COLUMNS = [
    "icao24", "callsign", "origin_country", "snapshot_time", "snapshot_hour", "latitude",
    "longitude", "baro_altitude", "geo_altitude", "velocity", "true_track", "vertical_rate",
    "on_ground", "squawk", "manufacturername", "model", "typecode", "built", "owner", "engines",
]

#: The compact 16-column Gold profile.
GOLD_COMPACT_COLUMNS = [
    "icao24", "callsign", "origin_country", "latitude", "longitude", "velocity",
    "baro_altitude", "geo_altitude", "on_ground", "snapshot_time", "manufacturername", "model",
    "typecode", "built", "owner", "engines",
]

#: Text columns of states in which the literal text ``nan`` stands for a missing value.
GOLD_TEXT_COLUMNS = ["icao24", "callsign", "origin_country", "squawk"]
