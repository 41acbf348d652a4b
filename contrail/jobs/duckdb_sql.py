"""DuckDB statements that state what some jobs return, for testing them.

Each ``sql/<name>.sql`` file computes one job's result from the source tables
(``state_payloads``, ``bronze_states``, ``registry_lines``) registered as views. Files
that read ``silver`` are completed with ``sql/silver_states.sql`` as a common table
expression.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

#: Jobs whose statement reads the Silver states view.
OVER_SILVER = [
    "velocity_stats", "altitude_stats", "quartiles_exact", "flight_status_split", "callsign_validity",
    "position_completeness", "modal_country", "executive_summary", "top_countries", "country_status",
    "hourly_status", "distinct_values", "velocity_histogram", "altitude_histogram", "position_density",
    "velocity_altitude_density", "filter_complete_cases", "filter_valid_range", "filter_ground_state",
    "latest_snapshot", "merge_new_states",
]

#: Jobs whose statement reads only the source tables.
STANDALONE = ["payload_inventory"]


def text(name: str) -> str:
    """The raw text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def statement(name: str) -> str:
    """A complete DuckDB statement for job ``name``."""
    if name in STANDALONE:
        return text(name)
    if name in OVER_SILVER:
        body = text(name).lstrip()
        head = f"WITH silver AS (\n{text('silver_states')}\n)"
        if body.upper().startswith("WITH "):
            return f"{head},\n{body[5:]}"
        return f"{head}\n{body}"
    raise KeyError(name)


def statements() -> dict[str, str]:
    """Every job that has a statement, by name."""
    return {name: statement(name) for name in OVER_SILVER + STANDALONE}
