"""Hard negatives: rows of another label that score just below an anchor's own positives.

Scores are inner products of whole-number vectors. Vectors lie in buckets of similar length,
and each bucket holds, for every coordinate in use, its rows sorted by that coordinate. To
reach a score, a row's direction may only be so far from the anchor's, which bounds its value
in the anchor's largest coordinates. Rows inside all of these ranges are scored exactly, so
nothing that counts is missed.

Anchors are dealt into blocks, and one task handles one block against one bucket. Buckets
whose longest vector can't reach an anchor's least useful score are left out before any row
is copied. Ids should be unique; of rows that share one, the least by label and vector
counts. Rows with a null id, label, vector or component and empty vectors take no part, and
vectors of different dimensions never meet. Inner products must stay below 2^53 to be exact.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.sources.tables import written

#: Vectors in a bucket and anchors in a block, about. They bound the memory of a task.
BUCKET, BLOCK = 8192, 16384
#: Largest coordinates of an anchor that must fit, and rows scored first to find a useful bound.
FOCUS, FIRST = 4, 256
#: Lengths within a factor of 2^(1/4) go together.
LENGTHS_PER_DOUBLING = 4


class Bucket:
    """Vectors of similar length with their rows sorted by each coordinate that is asked for."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.vectors = _matrix(rows["vector"])
        lengths = np.sqrt((self.vectors ** 2).sum(1))
        self.longest = lengths.max()
        self.directions = np.ascontiguousarray((self.vectors / np.where(lengths, lengths, 1)[:, None]).T)
        self.lists = {}

    def within(self, vector: np.ndarray, least: float) -> np.ndarray:
        """Rows that may have an inner product of ``least`` or more with ``vector``."""
        length = np.sqrt(vector @ vector)
        if least <= 0 or not length or not self.longest:
            return np.arange(len(self.ids)) if least <= 0 else np.array([], int)
        cosine = least / (length * self.longest)
        if cosine > 1 + 1e-9:
            return np.array([], int)
        angle = np.arccos(min(1, cosine))
        focus = np.argsort(-np.abs(vector), kind="stable")[:FOCUS]
        own = np.arccos(np.clip(vector[focus] / length, -1, 1))
        low = np.cos(np.minimum(np.pi, own + angle)) - 1e-9
        high = np.cos(np.maximum(0, own - angle)) + 1e-9
        spans = []
        for place, coordinate in enumerate(focus):
            if coordinate not in self.lists:
                order = np.argsort(self.directions[coordinate], kind="stable")
                self.lists[coordinate] = order, self.directions[coordinate][order]
            start, end = np.searchsorted(self.lists[coordinate][1], [low[place], high[place]])
            spans.append((end - start, start, end, coordinate))
        _, start, end, shortest = min(spans)
        rows = self.lists[shortest][0][start:end]
        for place, coordinate in enumerate(focus):
            if coordinate != shortest:
                values = self.directions[coordinate][rows]
                rows = rows[(values >= low[place]) & (values <= high[place])]
        return rows

    def reaching(self, vector: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows with an inner product of ``least`` or more, and these products."""
        rows = self.within(vector, least)
        if 4 * len(rows) > len(self.ids):  # copying so many rows would cost more than scoring the others too
            scores = self.vectors @ vector
            rows = np.flatnonzero(scores >= least)
            return rows, scores[rows]
        scores = self.vectors[rows] @ vector
        return rows[scores >= least], scores[scores >= least]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(values), -1)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _positives(_key, anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The best rows of an anchor's own label in one bucket."""
    found = []
    if anchors.num_rows and rows.num_rows:
        bucket = Bucket(rows)
        by_label = {label: np.flatnonzero(bucket.labels == label) for label in np.unique(bucket.labels)}
        for anchor, label, vector in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors["vector"])):
            same = by_label.get(label, np.array([], int))
            first = bucket.vectors[same[:FIRST]] @ vector
            # One of the first rows can be the anchor itself, so one more is needed for a bound.
            least = np.sort(first)[-k - 1] if len(first) > k else -np.inf
            near, scores = bucket.reaching(vector, least)
            own = (bucket.labels[near] == label) & (bucket.ids[near] != anchor)
            near, scores = near[own], scores[own]
            for place in _best(bucket.ids[near], scores, k):
                found.append((anchor, int(bucket.ids[near[place]]), int(scores[place])))
    return _table(found, ["anchor_id", "positive_id", "positive_score"])


def _negatives(_key, anchors: pa.Table, rows: pa.Table, k: int, low: int, high: int) -> pa.Table:
    """For each positive of an anchor, the best rows of other labels that score in its range."""
    found = []
    if anchors.num_rows and rows.num_rows:
        bucket = Bucket(rows)
        some = np.arange(min(FIRST, len(bucket.ids)))
        for anchor, label, vector, positives in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(),
                                                    _matrix(anchors["vector"]), anchors["positives"].to_pylist()):
            # A row is only of use if it beats the k-th of those that fit among the first rows.
            first = (bucket.vectors[some] @ vector)[bucket.labels[some] != label]
            least = []
            for positive in positives:
                score = positive["positive_score"]
                fits = first[(100 * first >= low * score) & (100 * first <= high * score)]
                least.append(np.partition(fits, -k)[-k] if len(fits) >= k else low * score / 100)
            near, scores = bucket.reaching(vector, min(least))
            other = bucket.labels[near] != label
            near, scores = near[other], scores[other]
            for positive in positives:
                score = positive["positive_score"]
                fits = np.flatnonzero((100 * scores >= low * score) & (100 * scores <= high * score))
                for place in fits[_best(bucket.ids[near[fits]], scores[fits], k)]:
                    found.append((anchor, positive["positive_id"], score, int(bucket.ids[near[place]]), int(scores[place])))
    return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})


def _met(anchors: DataFrame, vectors: DataFrame, least: Column, task, schema: str) -> DataFrame:
    """Run ``task`` for every block of anchors and every bucket that can reach ``least``."""
    buckets = vectors.groupBy("dimensions", "bucket").agg(F.max("length").alias("longest"))
    blocks = -(-anchors.count() // BLOCK) or 1
    dealt = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    reached = dealt.join(buckets, "dimensions").where(F.col("length") * F.col("longest") * (1 + 1e-9) >= least)
    copied = vectors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # New names for both sides of the same rows.
    reached = reached.select(*[F.col(c).alias(c) for c in reached.columns])
    keys = ["block", "dimensions", "bucket"]
    return reached.groupBy(*keys).cogroup(copied.groupBy(*keys)).applyInArrow(task, schema)


def _top(rows: DataFrame, by: list[str], score: str, row: str, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.col(score).desc(), row)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column | str, positives: int = 5, negatives: int = 3,
         low: int = 50, high: int = 95) -> DataFrame:
    """Negatives for each anchor and each of its positives.

    ``vectors`` has id, label (a whole number) and vector (an array of whole numbers);
    ``anchors`` is a condition on its columns. An anchor's positives are the other rows of its
    label with the highest scores. Their negatives are rows of other labels whose score lies
    between ``low`` and ``high`` percent of the positive's, the highest first. Ties go to the
    smaller id. Returns anchor_id, positive_id, rank (from 1), negative_id and both scores.
    """
    whole = vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                           F.col("vector").cast("array<long>").alias("vector"), F.expr(anchors).alias("anchor")
                           if isinstance(anchors, str) else anchors.alias("anchor"))
    whole = whole.dropna(subset=["id", "label", "vector"]).where(
        (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))
    whole = whole.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    whole = whole.withColumns({"dimensions": F.size("vector"), "length": F.sqrt(squares)})
    whole = written(whole.withColumn("lengths", F.coalesce(
        F.floor(F.log2("length") * LENGTHS_PER_DOUBLING), F.lit(-1)).cast("int")), "vectors")
    # One row for each dimension and range of lengths, of which there are few.
    parts = whole.groupBy("dimensions", "lengths").agg(F.ceil(F.count("*") / BUCKET).alias("parts"))
    rows = whole.join(parts, ["dimensions", "lengths"]).withColumn("bucket", F.struct(
        "lengths", F.pmod(F.xxhash64("id", F.lit(1)), "parts").alias("part")))
    rows = rows.select("id", "label", "vector", "anchor", "dimensions", "length", "bucket")
    chosen = whole.where("anchor").select("id", "label", "vector", "dimensions", "length")

    near = _met(chosen, rows, F.lit(-1.0), partial(_positives, k=positives),
                "anchor_id long, positive_id long, positive_score long")
    near = written(_top(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    lists = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"),
        F.min("positive_score").alias("lowest"))
    found = _met(chosen.join(lists, "id"), rows, F.col("lowest") * low / 100,
                 partial(_negatives, k=negatives, low=low, high=high),
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _top(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
