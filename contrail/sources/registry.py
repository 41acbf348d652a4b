"""Aircraft-registry dumps stored as CSV records, one row per record.

Each dump is a folder of CSV files with a header record (``line_no`` 1). Records are
parsed on the executors with ``from_csv`` (comma separated, double-quote quoting, doubled
quotes inside, only empty fields null, white space kept); only the header records, one per
file, are read on the driver to name the columns.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts that common CSV readers take as missing unless told otherwise.
NULL_TOKENS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
               "NULL", "NaN", "None", "n/a", "nan", "null"]

CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_csv_record(record: str) -> list[str]:
    """Split one CSV record (used for header records only)."""
    return next(csv.reader(io.StringIO(record)), [])


def dump_folder(file_name: F.Column) -> F.Column:
    """The dump a file belongs to: its path up to and including the last ``/``."""
    return F.regexp_extract(file_name, r"^(.*/)[^/]*$", 1)


def list_dumps(records: DataFrame) -> list[str]:
    """Dump folders present, in name order (dates sort chronologically)."""
    rows = records.where(F.col("line_no") == 1).select(dump_folder(F.col("file_name")).alias("d"))
    return sorted(r["d"] for r in rows.distinct().collect())


def dump_date(dump: str) -> dt.date:
    """The date in the name of a dump folder."""
    found = re.search(r"\d{4}-\d{2}-\d{2}", dump.rstrip("/").rsplit("/", 1)[-1])
    if not found:
        raise ValueError(f"no date in the name of dump {dump!r}")
    return dt.date.fromisoformat(found[0])


def headers(records: DataFrame, dump: str | None = None) -> dict[str, list[str]]:
    """Header names of each file (of one dump folder, when given)."""
    head = records.where(F.col("line_no") == 1)
    if dump is not None:
        head = head.where(F.col("file_name").startswith(dump))
    return {r["file_name"]: parse_csv_record(r["record"]) for r in head.select("file_name", "record").collect()}


def scan_registry(records: DataFrame, dump: str | None = None, null_tokens: Iterable[str] = ()) -> DataFrame:
    """Bronze registry of one dump: ``line_id`` plus every header column, named as spelled.

    Files of the dump that share a header are parsed together; files with different
    headers are aligned by name, with absent columns null. A field that is exactly one of
    ``null_tokens`` is read as null, as an empty one always is.
    """
    tokens = list(null_tokens)
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file_name, names in sorted(headers(records, dump).items()):
        by_header.setdefault(tuple(names), []).append(file_name)
    if not by_header:
        raise ValueError(f"no registry header found for dump {dump!r}")
    parts = []
    for names, files in by_header.items():
        schema = ", ".join(f"c{i} string" for i in range(len(names)))
        body = records.where(F.col("file_name").isin(files) & (F.col("line_no") > 1))
        parsed = body.select("line_id", F.from_csv("record", schema, CSV_OPTIONS).alias("_r"))
        parts.append(parsed.select(
            F.col("line_id").cast("bigint").alias("line_id"),
            *[_field(F.col(f"_r.c{i}"), tokens).alias(name) for i, name in enumerate(names)],
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def _field(text: Column, null_tokens: list[str]) -> Column:
    return F.when(~text.isin(null_tokens), text) if null_tokens else text


def token_counts(bronze: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """How often a field is exactly one of the tokens, per column and token that occurs.

    Only the fields that match leave their row, so one pass counts all columns.
    """
    tokens = list(tokens)
    names = [c for c in bronze.columns if c != "line_id"]
    fields = F.array(*[F.when(F.col(f"`{name}`").isin(tokens), F.struct(
        F.lit(name).alias("column_name"), F.col(f"`{name}`").alias("token"))) for name in names])
    return bronze.select(F.inline(F.array_compact(fields))).groupBy("column_name", "token").agg(
        F.count(F.lit(1)).alias("n"))


def header_names(records: DataFrame) -> DataFrame:
    """``file_name``, ``position`` (from 1) and ``raw_name`` of every header name of every file.

    Each distinct header is split once. A field is quoted text with doubled quotes, or text up
    to the next comma.
    """
    heads = records.where(F.col("line_no") == 1).select("file_name", "record")
    field = r',("(?:[^"]|"")*"|[^,]*)'
    fields = F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(field), F.lit(1))
    split = heads.select("record").distinct().select("record", F.posexplode(fields).alias("_at", "_raw"))
    quoted = F.col("_raw").startswith('"')
    raw = F.when(quoted, F.replace(F.expr("substring(_raw, 2, length(_raw) - 2)"), F.lit('""'), F.lit('"'))).otherwise(F.col("_raw"))
    return heads.join(split, "record").select("file_name", (F.col("_at") + 1).alias("position"), raw.alias("raw_name"))


def read_registry_csv(spark, path: str) -> DataFrame:
    """Read registry CSV files on disk with their header, every column as text.

    Same conventions as the record parser: double-quote quoting with doubled quotes inside,
    quoted line breaks allowed, white space kept, only empty fields null.
    """
    return (spark.read.option("header", "true").option("multiLine", "true")
            .options(**CSV_OPTIONS).csv(path))
