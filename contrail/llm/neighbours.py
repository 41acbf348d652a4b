"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times over) turns a unit
vector, and its bucket is the nearest signed axis. Every table turns vectors its own way. A
query looks into the buckets of its several nearest axes in each table, and what it finds
there is ranked by exact inner products of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.sources.tables import written

#: Vectors of one bucket that a task holds at a time, about.
HELD = 100_000


def rotated(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """One pseudo-rotation of the rows, padded to a power of two."""
    n, width = len(vectors), 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((n, width), np.float32)
    out[:, :vectors.shape[1]] = vectors
    for _ in range(3):
        out *= rng.choice(np.array([-1, 1], np.float32), width)
        half = 1
        while half < width:
            pairs = out.reshape(n, -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
            half *= 2
        out /= np.float32(np.sqrt(width))
    return out


def nearest_axes(vectors: np.ndarray, table: int, hashes: int, probes: int) -> np.ndarray:
    """The buckets of each row in one table, the likeliest first: ``probes`` of them at most."""
    codes, scores = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1), np.float32)
    for number in range(hashes):
        turned = rotated(vectors, np.random.default_rng([table, number]))
        signed = np.concatenate([turned, -turned], axis=1)
        axes = np.argsort(-signed, axis=1, kind="stable")[:, :probes]
        reach = np.take_along_axis(signed, axes, axis=1)
        codes = (codes[:, :, None] * signed.shape[1] + axes[:, None, :]).reshape(len(vectors), -1)
        scores = (scores[:, :, None] + reach[:, None, :]).reshape(len(vectors), -1)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :probes]
        codes, scores = np.take_along_axis(codes, best, axis=1), np.take_along_axis(scores, best, axis=1)
    return codes


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def hashed(vectors: DataFrame, tables: int, hashes: int, probes: int) -> DataFrame:
    """One row per vector, table and probed bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(sizes):
                part = batch.filter(pa.array(sizes == width)) if len(np.unique(sizes)) > 1 else batch
                values = matrix(part.column("vector"), width).astype(np.float64)
                unit = values / np.linalg.norm(values, axis=1, keepdims=True)
                for table in range(tables):
                    codes = nearest_axes(unit, table, hashes, probes)
                    rows = pa.array(np.repeat(np.arange(len(unit)), codes.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(rows), part.column("vector").take(rows),
                         pa.array(np.full(codes.size, table, np.int32)), pa.array(codes.reshape(-1))],
                        ["id", "vector", "table", "bucket"])

    return vectors.select("id", "vector").mapInArrow(run, "id long, vector array<double>, table int, bucket long"
                                                     if dict(vectors.dtypes)["vector"] == "array<double>" else
                                                     "id long, vector array<float>, table int, bucket long")


def usable(vectors: DataFrame) -> DataFrame:
    """id and vector of the rows that can be searched; an id that repeats keeps its smallest vector."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def top(wanted: np.ndarray, asking: np.ndarray, ids: np.ndarray, found: np.ndarray, n: int) -> tuple:
    """Query, neighbour and score of the ``n`` largest inner products of each query; ``ids`` ascend."""
    scores, n = asking @ found.T, min(n, len(ids))
    # What may tie with the last place stays until its score is summed in one fixed order.
    limit = -np.partition(-scores, n - 1, axis=1)[:, n - 1:n]
    row, column = np.nonzero(scores >= limit - 1e-12 * (1 + np.abs(limit)))
    exact = np.einsum("ij,ij->i", asking[row], found[column])
    order = np.lexsort((column, -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < n
    return wanted[row[first]], ids[column[first]], exact[first]


def search(vectors: DataFrame, asked: F.Column, k: int = 20, tables: int = 16, probes: int = 8,
           hashes: int = 1) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``asked`` selects.

    ``vectors`` has id and vector. Returns query_id, rank (from 1), vec_id and score, the
    inner product in double precision; ties go to the smaller vec_id, and a row is never its
    own neighbour. Rows with a null id, and vectors that are null, zero or hold null or
    non-finite components take no part; vectors of different lengths never meet. With fewer than
    ``k`` other rows, all of them are returned. A table has
    twice the padded width to the power of ``hashes`` buckets: give ``hashes`` 2 for more than
    some ten million vectors, so that buckets stay small.
    """
    known = written(usable(vectors), "vectors")
    # Equal vectors have equal answers. They are searched once, and no more than k + 1 of
    # them can be among the answers.
    same = Window.partitionBy("vector").orderBy("id")
    index = known.withColumn("_copy", F.row_number().over(same)).filter(F.col("_copy") <= k + 1)
    queries = known.filter(asked)
    classes = queries.groupBy("vector").agg(F.min("id").alias("id"))

    stored = written(hashed(index, tables, hashes, 1), "vector-index")
    # A task holds some buckets of one table; a bucket that alone is too large is cut in parts.
    sizes = stored.groupBy("table", "bucket").count().agg(F.max("count"), F.sum("count")).first()
    slices, parts = (max(1, -(-(n or 0) // HELD)) for n in ((sizes[1] or 0) // tables, sizes[0]))
    stored = stored.withColumns({"part": F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"), "query": F.lit(False)})
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def rank(group: pa.Table) -> pa.Table:
        group = group.sort_by([("bucket", "ascending"), ("id", "ascending")])
        is_query = group.column("query").combine_chunks()
        there, here = group.filter(pc.invert(is_query)), group.filter(is_query)
        tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(there) and len(here):
            width = len(here.column("vector")[0])
            ids, found = there.column("id").to_numpy(), matrix(there.column("vector"), width).astype(np.float64)
            wanted, asking = here.column("id").to_numpy(), matrix(here.column("vector"), width).astype(np.float64)
            buckets, full = here.column("bucket").to_numpy(), there.column("bucket").to_numpy()
            for bucket in np.unique(buckets):
                a, b = np.searchsorted(full, [bucket, bucket + 1])
                first, last = np.searchsorted(buckets, [bucket, bucket + 1])
                for at in range(first, last if b > a else first, 256):
                    rows = slice(at, min(at + 256, last))
                    tops.append(top(wanted[rows], asking[rows], ids[a:b], found[a:b], k + 1))
        return pa.table([np.concatenate(p) for p in zip(*tops)], names=["query", "vec_id", "score"])

    def nearest(rows: DataFrame, asking: DataFrame, among: int, probed: int) -> DataFrame:
        """The best k + 1 rows in the probed buckets of the first ``among`` tables."""
        looked = hashed(asking, among, hashes, probed).withColumn("part", every).withColumn("query", F.lit(True))
        both = rows.unionByName(looked).withColumns({
            "width": F.size("vector"), "slice": F.pmod(F.xxhash64("bucket"), F.lit(slices))})
        found = both.groupBy("table", "slice", "part", "width").applyInArrow(rank, "query long, vec_id long, score double")
        found = found.groupBy("query", "vec_id").agg(F.first("score").alias("score"))
        best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("_place", F.row_number().over(best)).filter(F.col("_place") <= k + 1)

    found = written(nearest(stored, classes, tables, probes), "neighbours")
    # Where the probed buckets hold too few rows, as in small tables, all buckets of one table are searched.
    enough = found.groupBy(F.col("query").alias("id")).count().filter(F.col("count") > k)
    few = written(classes.join(enough, "id", "left_anti"), "few-neighbours")
    if not few.isEmpty():
        again = nearest(stored.filter("table = 0"), few, 1, np.iinfo(np.int32).max)
        found = found.join(few.select(F.col("id").alias("query")), "query", "left_anti").unionByName(again)
    members = queries.join(classes.withColumnRenamed("id", "query"), "vector").select("id", "query")
    answers = members.join(found, "query").filter("id != vec_id")
    own = Window.partitionBy("id").orderBy(F.desc("score"), "vec_id")
    return (answers.withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= k)
            .select(F.col("id").alias("query_id"), "rank", "vec_id", "score"))
