"""Column expressions shared by the operators; all are built-in Spark expressions."""

from contrail.functions.scalars import (
    epoch_to_timestamp,
    format_day,
    format_second,
    hour_key,
    is_blank,
    nan_to_null,
    parse_calendar_date,
    percent,
    snapshot_time,
    standardize_name,
    standardize_name_column,
    tidy_name,
    tidy_name_column,
    to_timestamp_or_null,
    to_boolean,
    to_double,
    to_int,
    to_long,
)
