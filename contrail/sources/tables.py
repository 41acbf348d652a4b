"""Layer tables on shared storage: scans, guarded writes and exports.

Layer tables are folders addressed by path that keep their versions
(:mod:`contrail.sources.versions`), so a write that fails or stops leaves the table as it
was. Writes are guarded too: an empty stage never replaces a table. Exports are plain
folders for other programs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators.cleaning import require_non_empty
from contrail.session import run_folder
from contrail.sources import versions


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a stored table."""
    return bool(versions.numbers(spark, path))


def scan_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Read a layer table, as it is now or as of an earlier version."""
    return versions.read(spark, path, version)


def written(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a new folder under the shared root and read them back.

    Such an intermediate table outlives a lost executor.
    """
    folder = run_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def sink_overwrite(df: DataFrame, path: str, stage: str, partition_by: list[str] | None = None,
                   guard: DataFrame | None = None, notes: dict | None = None) -> int:
    """Replace a table with ``df``; an empty ``df`` raises before anything is written.

    ``guard`` is an optional cheaper frame that is empty exactly when ``df`` is (such as
    the stored input of a row-preserving join); checking it avoids evaluating ``df`` twice.
    Returns the number of rows written.
    """
    require_non_empty(df if guard is None else guard, stage)
    versions.overwrite(df, path, partition_by, notes)
    return scan_table(df.sparkSession, path).count()


def sink_append(df: DataFrame, path: str, stage: str, partition_by: list[str] | None = None,
                guard: DataFrame | None = None, notes: dict | None = None) -> None:
    """Append ``df`` to a table (created when missing); an empty ``df`` raises first.

    ``guard`` is as in :func:`sink_overwrite`.
    """
    require_non_empty(df if guard is None else guard, stage)
    versions.append(df, path, partition_by, notes)


def export_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a Parquet folder, replacing it, and return the folder's rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


#: CSV conventions that keep null, empty text and padded text apart, and quote by doubling.
CSV_EXPORT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

#: Reading back: an unquoted empty field is null and a quoted ``""`` is empty text. The
#: reader compares each field with ``nullValue`` after unquoting, so a NUL character (which
#: never occurs in the exported text) stands for the unquoted empty field.
CSV_IMPORT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a folder of CSV files with a header, replacing the folder.

    Nulls are empty unquoted fields and empty text is ``""``; white space is kept;
    timestamps are written ``yyyy-MM-dd HH:mm:ss`` and doubles in Spark's shortest
    round-trip form. ``single_file`` funnels the rows through one task (small exports only).
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_EXPORT_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with the same conventions, every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(**CSV_IMPORT_OPTIONS).csv(path)


def partition_layout(spark: SparkSession, path: str, partition: str) -> DataFrame:
    """Rows, files and bytes per partition value of a stored table, from file metadata.

    Watches for small files and oversized partitions; one pass over the table's rows.
    """
    files = scan_table(spark, path).select(partition, F.col("_metadata.file_path").alias("_file"),
                                           F.col("_metadata.file_size").alias("_size"))
    per_file = files.groupBy(partition, "_file").agg(F.count(F.lit(1)).alias("_rows"), F.max("_size").alias("_size"))
    return per_file.groupBy(partition).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.sum("_size").cast("bigint").alias("n_bytes"),
    )


def _file_rows(rows: DataFrame, partition: str) -> DataFrame:
    """Rows of each data file, with the rows of the partition's files before it."""
    counted = rows.groupBy(partition, F.col("_metadata.file_path").alias("_file")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(partition).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    return counted.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))


def compact_partitions(spark: SparkSession, path: str, partition: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite each partition that has more files than it needs, or too long ones.

    Afterwards every partition lies in as few files as ``rows_per_file`` allows. A row's place
    among the files of its partition decides its new file, so a large partition is written by
    several tasks. Partitions that are compact already are not touched, and readers see the old
    files until all new ones are complete. Returns rows and files per partition, before and
    after; the values of the partitions to rewrite are listed on the driver.
    """
    based_on = versions.version(spark, path)
    stored = scan_table(spark, path, based_on.number)
    files = _file_rows(stored, partition).persist()
    try:
        needed = F.ceil(F.sum("_rows") / rows_per_file)
        layout = files.groupBy(partition).agg(
            F.sum("_rows").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("files_before"),
            needed.cast("bigint").alias("_needed"), F.max("_rows").alias("_longest")).persist()
        loose = F.col("_longest") > rows_per_file
        values = [r[0] for r in layout.where((F.col("files_before") > F.col("_needed")) | loose).select(partition).collect()]
        if values:
            placed = stored.where(F.col(partition).isin(values)).withColumns({
                "_file": F.col("_metadata.file_path"), "_index": F.col("_metadata.row_index")})
            placed = placed.join(files.select("_file", "_before"), "_file")
            target = F.floor((F.col("_before") + F.col("_index")) / rows_per_file)
            # Only a partition's last new file is short, so tasks that get several still cut them alike.
            dealt = placed.withColumn("_target", target).repartition(partition, "_target").select(*stored.columns)
            versions.rewrite_partitions(dealt, path, values, based_on, rows_per_file)
    finally:
        layout.unpersist()
        files.unpersist()
    # The old version stays readable, so what it looked like can still be counted.
    after = partition_layout(spark, path, partition)
    return after.join(layout.select(partition, "files_before"), partition).select(partition, "n_rows", "files_before", F.col("n_files").alias("files_after"))


def version_report(spark: SparkSession, path: str, figures: dict[str, Column]) -> DataFrame:
    """One row per version of a table: what it restores, its rows and other figures, and whether it is current."""
    numbers = versions.numbers(spark, path)
    parts = []
    for number in numbers:
        parts.append(scan_table(spark, path, number).agg(
            F.lit(number).alias("version"),
            F.lit(versions.version(spark, path, number).restored_from).cast("int").alias("restored_from"),
            F.count(F.lit(1)).alias("n_rows"), *[figure.alias(name) for name, figure in figures.items()],
            F.lit(number == numbers[-1]).alias("is_current")))
    return reduce(DataFrame.unionByName, parts)
