"""Scalar building blocks: null-safe conversions, time keys, date reading and name tidying.

Every function returns a Spark ``Column`` made of built-in expressions, so it stays inside
whole-stage code generation; the two name functions work on plain strings (column names).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds Spark can represent as a timestamp: 0001-01-01 to 9999-12-31 23:59:59.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799

# A calendar date: yyyy, yyyy-MM or yyyy-MM-dd, optionally followed by a space or T and a time.
_CALENDAR_DATE = (
    r"^(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?"
    r"(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}:?\d{2})?)?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other doubles pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def to_double(c: Column | str) -> Column:
    """Text or number to double; text that does not convert, and NaN, become null."""
    return nan_to_null(_col(c).try_cast("double"))


def to_long(c: Column | str) -> Column:
    """Text or number to bigint, null when it does not convert.

    A whole number may be written with a fraction of zero or an exponent, as in ``12.0``.
    """
    number = _col(c).try_cast("double")
    return F.coalesce(_col(c).try_cast("bigint"), F.when(number == F.floor(number), number.try_cast("bigint")))


def to_int(c: Column | str) -> Column:
    """As :func:`to_long`, for values that fit an int."""
    return to_long(c).try_cast("int")


def to_boolean(c: Column | str) -> Column:
    """JSON ``true`` / ``false`` text to boolean; anything else is null."""
    text = F.lower(_col(c).cast("string"))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds to a timestamp; values outside the representable range become null."""
    seconds = _col(c).cast("bigint")
    return F.when(seconds.between(_MIN_EPOCH, _MAX_EPOCH), F.timestamp_seconds(seconds))


def snapshot_time(server: Column | str, extraction: Column | str) -> Column:
    """Server time when present, else extraction time, truncated to the whole second."""
    return F.date_trunc("second", F.coalesce(_col(server), _col(extraction)))


def hour_key(ts: Column | str) -> Column:
    """The hourly partition key ``yyyy-MM-dd-HH`` of a UTC timestamp."""
    return F.date_format(_col(ts), "yyyy-MM-dd-HH")


def parse_calendar_date(text: Column | str) -> Column:
    """Read registry ``built`` text as a date written ``yyyy-MM-dd``.

    ``1998`` gives ``1998-01-01`` and ``1998-05`` gives ``1998-05-01``; a trailing time is
    ignored; impossible dates and any other text (``23/05/1972``, ``unknown``) give null.
    """
    t = _col(text)
    year = F.regexp_extract(t, _CALENDAR_DATE, 1)
    month = F.regexp_extract(t, _CALENDAR_DATE, 2)
    day = F.regexp_extract(t, _CALENDAR_DATE, 3)
    iso = F.concat_ws(
        "-", year, F.when(month == "", F.lit("01")).otherwise(month),
        F.when(day == "", F.lit("01")).otherwise(day),
    )
    parsed = F.try_to_date(iso, "yyyy-MM-dd")
    return F.when(t.rlike(_CALENDAR_DATE), F.date_format(parsed, "yyyy-MM-dd"))


def is_blank(c: Column | str) -> Column:
    """True when text is non-null and holds only white space (or nothing)."""
    return _col(c).isNotNull() & ~_col(c).rlike(r"[^\s]")


def percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half up; null when ``whole`` is zero or null."""
    return F.round(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), digits)


def tidy_name(name: str) -> str:
    """Lower-case, strip, make each white-space run one ``_``, drop all but ``[a-z0-9_]``."""
    collapsed = re.sub(r"\s+", "_", name.lower().strip())
    return re.sub(r"[^a-z0-9_]", "", collapsed)


def standardize_name(name: str) -> str:
    """Lower-case and turn each single space and each dot into ``_``; nothing is removed."""
    return name.lower().replace(" ", "_").replace(".", "_")


def tidy_name_column(name: Column | str) -> Column:
    """:func:`tidy_name` for a column of names."""
    space = r"[\s\x1c-\x1f]"
    stripped = F.regexp_replace(F.lower(_col(name)), rf"(?U)^{space}+|{space}+$", "")
    return F.regexp_replace(F.regexp_replace(stripped, rf"(?U){space}+", "_"), "[^a-z0-9_]", "")


def standardize_name_column(name: Column | str) -> Column:
    """:func:`standardize_name` for a column of names."""
    return F.translate(F.lower(_col(name)), " .", "__")


def to_timestamp_or_null(c: Column | str, fmt: str | None = None) -> Column:
    """Text to a timestamp (optionally with a pattern); null when it does not parse."""
    return F.try_to_timestamp(_col(c), F.lit(fmt)) if fmt else F.try_to_timestamp(_col(c))


def format_day(c: Column | str) -> Column:
    """A date or timestamp written ``yyyy-MM-dd``."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def format_second(c: Column | str) -> Column:
    """A timestamp written ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")
