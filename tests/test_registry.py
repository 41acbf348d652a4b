"""Registry jobs against a plain-Python reading of the same CSV records."""

import csv
import io
import re
from collections import Counter

import pandas as pd
import pytest

from contrail.functions import tidy_name, tidy_name_column
from contrail.jobs import inputs, registry
from contrail.operators.columns import name_mapping, name_report
from contrail.sources import registry as registry_source
from tests.conftest import sf_dir


def python_registry(spark, folder, update=False):
    recs = spark.read.parquet(f"{folder}/registry_lines.parquet").toPandas()
    recs = recs[recs.file_name.str.contains("-update/") == update].sort_values("line_id")
    out = []
    header = None
    for _, r in recs.iterrows():
        values = next(csv.reader(io.StringIO(r.record)))
        if r.line_no == 1:
            header = values
            continue
        row = {name: (v if v != "" else None) for name, v in zip(header, values + [""] * (len(header) - len(values)))}
        row["line_id"] = r.line_id
        out.append(row)
    return header, pd.DataFrame(out)


def python_built(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}:?\d{2})?)?", text)
    if not m:
        return None
    try:
        d = pd.Timestamp(year=int(m.group(1)), month=int(m.group(2) or 1), day=int(m.group(3) or 1))
    except ValueError:
        return None
    return d.strftime("%Y-%m-%d")


def python_aircraft(raw):
    tidy = raw.rename(columns={c: tidy_name(c) for c in raw.columns})
    keyed = tidy[tidy.icao24.notna()].sort_values("line_id").drop_duplicates("icao24", keep="first")
    cols = ["icao24", "registration", "manufacturername", "model", "typecode", "owner", "built", "engines"]
    keyed = keyed.assign(built=keyed.built.map(python_built))
    return {r["icao24"]: tuple(None if pd.isna(r[c]) else r[c] for c in cols) for _, r in keyed.iterrows()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bronze_registry_matches_csv_module(spark, folder):
    header, raw = python_registry(spark, sf_dir(folder))
    bronze = inputs.bronze_registry(spark, sf_dir(folder))
    assert bronze.columns == ["line_id"] + header
    got = bronze.toPandas().sort_values("line_id").reset_index(drop=True)
    exp = raw[["line_id"] + header].sort_values("line_id").reset_index(drop=True)
    assert got.astype(object).where(got.notna(), None).values.tolist() == \
        exp.astype(object).where(exp.notna(), None).values.tolist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silver_aircraft_matches_python(spark, folder):
    _, raw = python_registry(spark, sf_dir(folder))
    expected = python_aircraft(raw)
    got = {r["icao24"]: tuple(r) for r in inputs.aircraft(spark, sf_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_key_audit_matches_python(spark, folder):
    _, raw = python_registry(spark, sf_dir(folder))
    audit = {r["stage"]: r.asDict() for r in registry.registry_key_audit(spark, sf_dir(folder)).collect()}
    keys = raw.icao24
    counts = Counter(k for k in keys if k is not None)
    assert audit["raw"]["n_rows"] == len(raw)
    assert audit["raw"]["null_keys"] == int(keys.isna().sum())
    assert audit["raw"]["blank_keys"] == sum(1 for k in keys if k is not None and k.strip(" \t\n\r\f\v") == "")
    assert audit["raw"]["duplicated_keys"] == sum(1 for n in counts.values() if n > 1)
    assert audit["raw"]["surplus_rows"] == sum(n - 1 for n in counts.values())
    assert (audit["clean"]["null_keys"], audit["clean"]["duplicated_keys"], audit["clean"]["surplus_rows"]) == (0, 0, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_list_duplicate_rows_and_sort(spark, folder):
    _, raw = python_registry(spark, sf_dir(folder))
    counts = Counter(k for k in raw.icao24 if k is not None)
    expected = sorted(int(r.line_id) for _, r in raw.iterrows() if r.icao24 is not None and counts[r.icao24] > 1)
    got = registry.list_duplicate_rows(spark, sf_dir(folder))
    assert sorted(r["line_id"] for r in got.collect()) == expected
    ordered = [r["line_id"] for r in registry.sort_by_key(spark, sf_dir(folder)).collect()]
    keyed = sorted(((r.icao24 is None, (r.icao24 or "").encode("utf-8"), r.line_id) for _, r in raw.iterrows()))
    assert ordered == [int(t[2]) for t in keyed]


def test_built_audit_counts_sum(spark):
    audit = registry.built_parse_audit(spark, sf_dir("sf0.01")).collect()
    assert [r["outcome"] for r in audit] == ["empty", "year_only", "date", "rejected"]
    total = inputs.bronze_registry(spark, sf_dir("sf0.01")).count()
    assert sum(r["n_rows"] for r in audit) == total
    assert audit[0]["example"] is None


def test_name_reports(spark):
    names = {(r["raw_name"], r["clean_name"]) for r in registry.sanitize_names(spark, sf_dir("sf0.01")).collect()}
    assert (" Owner ", "owner") in names and ("Line Number#", "line_number") in names
    std = {(r["raw_name"], r["std_name"]) for r in registry.standardize_names(spark, sf_dir("sf0.01")).collect()}
    assert (" Owner ", "_owner_") in std and ("Line Number#", "line_number#") in std


def test_null_tokens_raise_nulls_by_their_counts(spark):
    folder = sf_dir("odd")
    records = inputs.registry_records(spark, folder)
    dump = inputs.full_dump(records)
    counted = {}
    for r in registry.registry_null_tokens(spark, folder).collect():
        counted[r["column_name"]] = counted.get(r["column_name"], 0) + r["n"]
    assert counted
    plain, strict = (registry_source.scan_registry(records, dump, tokens).toPandas() for tokens in ((), registry_source.NULL_TOKENS))
    assert {c: n for c in plain if (n := strict[c].isna().sum() - plain[c].isna().sum())} == counted


def test_header_names_match_a_csv_parser(spark):
    heads = ["a, Owner ,\"x, \"\"y\"\"\",Line  Number#,,A", "one", "a,b,", '"q"']
    rows = [(f"f{i}", 1, head) for i, head in enumerate(heads)] + [("f9", 1, heads[0]), ("f0", 2, "data,row")]
    names = registry_source.header_names(spark.createDataFrame(rows, "file_name string, line_no int, record string"))
    found = {(r["file_name"], r["position"]): tuple(r)[2:] for r in name_report(names, tidy_name_column("raw_name")).collect()}
    expected = {}
    for file_name, line, record in rows:
        if line == 1:
            for place, mapped in enumerate(name_mapping(registry_source.parse_csv_record(record)), 1):
                expected[file_name, place] = mapped
    assert found == expected
