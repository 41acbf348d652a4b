"""Plan shape guards: the Silver merge shuffles once and each payload body is parsed once."""

import re

from contrail.jobs import inputs
from contrail.sources import payloads
from tests.conftest import sf_dir


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_merge_shuffles_once(spark):
    plan = physical(inputs.silver(spark, sf_dir("sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Scan parquet") == 2 or plan.count("FileScan parquet") == 2


def test_each_body_is_parsed_once(spark):
    landed = spark.read.parquet(f"{sf_dir('sf0.01')}/state_payloads.parquet")
    plan = physical(payloads.flatten_payloads(landed))
    # A second parse stands behind a condition: it reads only bodies that the first one rejects.
    parse = "from_json(StructField(file"
    assert plan.count(parse) == 2
    assert len(re.findall(r"WHEN isnotnull\(_strict#\d+\._corrupt_record\) THEN " + re.escape(parse), plan)) == 1
    assert plan.index(parse) > plan.index("Generate")


def test_a_ranking_shuffles_only_what_it_uses(spark):
    ranking = inputs.silver(spark, sf_dir("sf0.01")).groupBy("origin_country").count()
    plan = spark._jvm.PythonSQLUtils.explainString(ranking._jdf.queryExecution(), "formatted")
    carried = re.search(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(icao24", plan)[1]
    assert {c.split("#")[0] for c in carried.split(", ")} == {
        "icao24", "origin_country", "extraction_timestamp", "snapshot_time", "_digest", "_second"}
