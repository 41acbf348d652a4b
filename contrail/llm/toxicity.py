"""Toxicity scores from a logistic regression trained by FTRL-proximal.

Features are hashed word unigrams, bigrams and skip-grams, each counted once per text. The
learning rate is set per coordinate, and the L1 penalty leaves few weights to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.columns import keeps_columns
from contrail.llm.words import chunks, grams, owners, word_hashes

#: Weights are addressed by this many bits of a feature's hash.
BITS = 20
#: Labelled texts that the model is fitted on, at most.
SAMPLE = 20_000
#: Word distances of the features: single words, neighbours, and pairs with a word between.
SHAPES = ((0,), (0, 1), (0, 2))


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The text and the weight address of every feature occurrence."""
    hashes, limits = word_hashes(texts)
    owner, rows, places = owners(limits), [], []
    for salt, steps in enumerate(SHAPES):
        found = grams(hashes + np.uint64(salt), *steps)
        same = owner[:len(found)] == owner[steps[-1]:]
        rows.append(owner[:len(found)][same])
        places.append((found[same] >> np.uint64(64 - BITS)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(places)


def fit(examples: list[tuple[np.ndarray, float]], passes: int = 4, alpha: float = 1.0, beta: float = 1.0,
        l1: float = 8.0, l2: float = 0.0) -> np.ndarray:
    """Weights for feature sets and their labels; the last weight is the bias."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    for _ in range(passes):
        for places, label in examples:
            w = weights(z[places], n[places], alpha, beta, l1, l2)
            w[-1] = -z[-1] / ((beta + np.sqrt(n[-1])) / alpha)  # the bias is not penalized
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            grown = np.sqrt(n[places] + error * error)
            z[places] += error - (grown - np.sqrt(n[places])) / alpha * w
            n[places] += error * error
    out = weights(z, n, alpha, beta, l1, l2)
    out[-1] = -z[-1] / ((beta + np.sqrt(n[-1])) / alpha)
    return out


def weights(z: np.ndarray, n: np.ndarray, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))


def example(text: bytes) -> np.ndarray:
    """A text's distinct feature addresses, with the bias last."""
    return np.append(np.unique(features([text])[1]), 1 << BITS).astype(np.int32)


def held_out() -> F.Column:
    """Rows whose labels are never learned: a fifth, by the CRC-32 of doc_id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list:
    """Non-zero (place, weight) rows, fitted on up to ``sample`` labelled documents.

    The sample takes the labels with the smallest hashes of doc_id, so it is the same in
    every run. A document that is labelled twice counts as toxic if either label says so.
    """
    known = (labels.filter("doc_id is not null and toxic is not null").filter(~held_out())
             .groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = (documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
             .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("_toxic").alias("_toxic")))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples: list[tuple[np.ndarray, float]] = []
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                examples.append((example((text or "").encode()), float(label)))
        found = fit(examples) if examples else np.zeros(0)
        places = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(found[places])], ["place", "weight"])

    ordered = texts.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(sample).select("text", "_toxic")
    return ordered.mapInArrow(learn, "place long, weight double").collect()


def score(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Per row of ``documents``: doc_id, held_out, score (0 to 1) and predicted (0 or 1).

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic; other columns are ignored.
    Scores see the whole text and nothing else. A null or empty text gets the score of the
    bias alone; without any labelled document every score is 0.
    """
    scored = with_scores(documents.select("doc_id", "text"), labels, sample)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


@keeps_columns("doc_id", "text")
def keep_clean(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The rows of ``documents`` whose score stays below 0.5, with their columns."""
    return with_scores(documents, labels, sample).filter("score < 0.5").drop("score")


def with_scores(documents: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """``documents`` with a score for each text."""
    found = train(documents, labels, sample)
    places = np.array([r["place"] for r in found], np.int64)
    values = np.array([r["weight"] for r in found])
    shared = documents.sparkSession.sparkContext.broadcast((places, values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << BITS) + 1)
        table[shared.value[0]] = shared.value[1]
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            sums = np.full(len(texts), table[-1] if len(shared.value[0]) else -np.inf)
            for a, b in chunks(texts):
                rows, at = features(texts[a:b])
                useful = np.flatnonzero(table[at])
                once = np.unique((rows[useful] << (BITS + 1)) | at[useful])
                sums[a:b] += np.bincount(once >> (BITS + 1), table[once & ((1 << (BITS + 1)) - 1)], b - a)
            with np.errstate(over="ignore"):
                scores = 1 / (1 + np.exp(-sums))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return documents.mapInArrow(run, T.StructType([*documents.schema.fields, T.StructField("score", T.DoubleType())]))
