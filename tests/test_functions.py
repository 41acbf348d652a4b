"""Scalar functions and small operators."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from contrail.functions import (
    epoch_to_timestamp, format_day, format_second, hour_key, parse_calendar_date, snapshot_time,
    standardize_name, tidy_name, to_double, to_timestamp_or_null,
)
from contrail.operators.columns import (
    coerce_text, conform_types, name_mapping, rename_positional, select_present, stamp_extraction_time,
)
from contrail.sources.registry import read_registry_csv


def test_calendar_dates(spark):
    cases = ["1998", "1998-05", "2001-05-01", "2010-05-07 00:00:00", "2010-05-07T12:30:00Z", "23/05/1972",
             "unknown", "0000-00-00", "2001-02-30", "19xx", None]
    df = spark.createDataFrame([(c,) for c in cases], "b string")
    got = [r[0] for r in df.select(parse_calendar_date("b")).collect()]
    assert got == ["1998-01-01", "1998-05-01", "2001-05-01", "2010-05-07", "2010-05-07", None, None, None,
                   None, None, None]


def test_conversions(spark):
    df = spark.createDataFrame([("NaN", 1704067200, None), ("12", None, None), ("x", 99999999999999, None)],
                               "v string, t bigint, n string")
    rows = df.select(to_double("v").alias("d"), epoch_to_timestamp("t").alias("ts")).collect()
    assert [r["d"] for r in rows] == [None, 12.0, None]
    assert rows[0]["ts"] == dt.datetime(2024, 1, 1) and rows[1]["ts"] is None and rows[2]["ts"] is None


def test_snapshot_time_and_hour(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(None, dt.datetime(2024, 1, 1, 5, 6, 7, 890000))], "s timestamp, e timestamp")
    row = df.select(snapshot_time("s", "e").alias("t")).select("t", hour_key("t").alias("h"),
                                                            format_second("t").alias("f"),
                                                            format_day("t").alias("d")).first()
    assert row["t"] == dt.datetime(2024, 1, 1, 5, 6, 7) and row["h"] == "2024-01-01-05"
    assert row["f"] == "2024-01-01 05:06:07" and row["d"] == "2024-01-01"
    parsed = spark.range(1).select(to_timestamp_or_null(F.lit("nope")).alias("x")).first()["x"]
    assert parsed is None


def test_name_rules():
    assert tidy_name(" Owner ") == "owner" and tidy_name("Line Number#") == "line_number"
    assert tidy_name("categoryDescription") == "categorydescription"
    assert tidy_name(tidy_name("a  b.c")) == tidy_name("a  b.c")
    assert standardize_name(" Owner ") == "_owner_" and standardize_name("a.b c") == "a_b_c"
    assert [v for _, _, v in name_mapping(["A b", "a_b", "###"])] == [False, False, False]


def test_column_operators(spark):
    df = spark.createDataFrame([(1, "x", 2.5)], "a int, b string, c double")
    assert rename_positional(df, ["p", "q", "r"]).columns == ["p", "q", "r"]
    assert select_present(df, ["c", "zz", "a"]).columns == ["c", "a"]
    typed = conform_types(df, [("a", "bigint"), ("missing", "string"), ("b", "int")])
    assert typed.dtypes == [("a", "bigint"), ("missing", "string"), ("b", "int")]
    assert typed.first()["b"] is None
    assert coerce_text(df, ["a", "c"]).dtypes == [("a", "string"), ("b", "string"), ("c", "string")]
    stamped = stamp_extraction_time(df, dt.datetime(2024, 1, 1, 0, 0, 1))
    assert stamped.first()["extraction_timestamp"] == dt.datetime(2024, 1, 1, 0, 0, 1)


def test_registry_csv_files(spark, scratch_dir):
    # A made-up two-record registry file with a quoted comma, doubled quotes and a line break.
    path = f"{scratch_dir}/reg.csv"
    with open(path, "w") as fh:
        fh.write('icao24, Owner ,notes\n abc,"A ""B"", C","two\nlines"\nddd,,\n')
    rows = read_registry_csv(spark, path).collect()
    assert rows[0][" Owner "] == 'A "B", C' and rows[0]["icao24"] == " abc" and rows[0]["notes"] == "two\nlines"
    assert rows[1][" Owner "] is None


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_exact_quantiles_match_numpy(spark, buckets):
    import numpy as np

    from contrail.operators.metrics import exact_quantiles

    rng = np.random.default_rng(7)
    values = list(np.round(rng.normal(100, 40, 500), 2)) + [0.0] * 300 + [-5.5, 1e6]
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    qs = [0.0, 0.25, 0.5, 0.75, 1.0, 0.333]
    got = exact_quantiles(df, "v", qs, buckets=buckets)
    ordered = np.sort(np.array(values))
    for q, g in zip(qs, got):
        pos = q * (len(ordered) - 1)
        i = int(pos)
        lo, hi = ordered[i], ordered[min(i + 1, len(ordered) - 1)]
        assert g == lo + (pos - i) * (hi - lo)
    assert exact_quantiles(df.where("v IS NULL"), "v", [0.5]) == [None]


def test_one_row_at_most_for_each_wanted_rank(spark):
    from contrail.operators.metrics import values_at

    counts = spark.range(10_000).selectExpr("cast(id % 2 as int) bucket", "cast(id as double) x", "2L c")
    found = values_at(counts, [(0, 0), (0, 1), (1, 5001)]).collect()
    assert sorted((r["bucket"], r["x"], r["before"]) for r in found) == [(0, 0.0, 0), (1, 5001.0, 5000)]
