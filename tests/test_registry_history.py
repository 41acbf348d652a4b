"""Versions of registry records and the join to the one valid at a time. Dumps are made up."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from contrail.jobs import gold, inputs, registry
from contrail.operators.validity import join_as_of, merge_versions
from contrail.plans import layers
from tests.conftest import sf_dir

DAYS = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]


def dump(spark, rows):
    return spark.createDataFrame(rows, "icao24 string, model string, owner string")


def contents(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_restored_gold(spark):
    first, second, third = (r.asDict() for r in gold.restore_gold_version(spark, sf_dir("odd")).orderBy("version").collect())
    assert (first["n_rows"], first["n_enriched"]) == (third["n_rows"], third["n_enriched"]) and second["n_rows"] == first["n_rows"]
    assert [r["restored_from"] for r in (first, second, third)] == [None, None, 1]
    assert [r["is_current"] for r in (first, second, third)] == [False, False, True]
