"""SimHash fingerprints of documents, and the search for fingerprints within a Hamming radius.

Every word and every pair of neighbouring words votes on 64 signed bits with the bits of its
hash, pairs with twice the weight. Similar texts share most votes and so most bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import chunks, grams, owners, word_hashes

BITS = 64
#: Word distances of the terms, and their weights.
TERMS = (((0,), 1), ((0, 1), 2))
#: Fewest and most ranges of doc_id that documents are put in order by, and the documents of one
#: range in between. Every task holds the limits of all ranges.
FEWEST, MOST, IN_RANGE = 256, 20_000, 4_000


def simhash(texts: list[bytes]) -> np.ndarray:
    """A 64-bit fingerprint per text; a text without words has fingerprint 0."""
    out = np.zeros(len(texts), np.uint64)
    for first, last in chunks(texts):
        hashes, limits = word_hashes(texts[first:last])
        owner = owners(limits)
        votes, weight = np.zeros((last - first, BITS), np.int64), np.zeros(last - first, np.int64)
        for steps, worth in TERMS:
            terms = grams(hashes, *steps)
            own = owner[:len(terms)]
            same = own == owner[steps[-1]:]
            terms, own = terms[same], own[same]
            if len(terms):
                bits = np.unpackbits(terms.view(np.uint8)).reshape(-1, BITS)
                starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                votes[own[starts]] += worth * np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
                weight += worth * np.bincount(own, minlength=last - first)
        out[first:last] = np.packbits(2 * votes > weight[:, None], axis=1).view(np.uint64)[:, 0]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits."""
    return 1 - np.bitwise_count(a ^ b) / BITS


def in_order(documents: DataFrame) -> DataFrame:
    """Partitions of whole doc_id ranges in order, each followed by the document after it.

    Adds _range and _ahead, which marks the rows that only follow a range. The first document
    follows the last one. Rows without doc_id come last; equal doc_ids are ordered by text.
    """
    ranges = min(max(documents.count() // IN_RANGE, FEWEST), MOST)
    points = documents.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    points = np.array(sorted({int(p) for p in points}), np.int64)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(points, ids.to_numpy(np.int64), side="right"))

    place = F.when(F.col("doc_id").isNull(), len(points) + 1).otherwise(range_of(F.coalesce("doc_id", F.lit(0))))
    placed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("_range"))
    firsts = sorted((r["_range"], r["first"]) for r in
                    placed.groupBy("_range").agg(F.min("doc_id").alias("first")).collect())
    if firsts:
        table = documents.sparkSession.createDataFrame(
            [(first, before) for (before, _), (_, first) in zip([firsts[-1], *firsts], firsts)],
            "_first long, _before int")
        ahead = (placed.join(F.broadcast(table), F.col("doc_id").eqNullSafe(F.col("_first")))
                 .select("doc_id", "text", F.col("_before").alias("_range"), F.lit(True).alias("_ahead")))
        placed = placed.withColumn("_ahead", F.lit(False)).unionByName(ahead)
    else:
        placed = placed.withColumn("_ahead", F.lit(False))
    return placed.repartition("_range").sortWithinPartitions("_range", "_ahead", F.col("doc_id").asc_nulls_last(), "text")


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the beginning of the following document."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of whole texts and of their edited texts, one row per document.

    ``documents`` has doc_id and text; other columns are ignored, a null text counts as empty
    and repeated rows are documents of their own. The edited text ends in the beginning of
    the next document by doc_id. Returns doc_id, n_chars, edited_sha256, fingerprint and
    edited_fingerprint (16 hex digits), near_edited and near_next (shares of equal bits).
    """
    def rows(ids: list, texts: list[str]) -> pa.RecordBatch:
        """For all of ``texts`` but the last, which only follows."""
        changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
        own = simhash([t.encode() for t in texts])
        changed = [t.encode() for t in changed]
        other = simhash(changed)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
             pa.array([hashlib.sha256(t).hexdigest() for t in changed], pa.string()),
             pa.array([f"{f:016x}" for f in own[:-1].tolist()], pa.string()),
             pa.array([f"{f:016x}" for f in other.tolist()], pa.string()),
             pa.array(likeness(own[:-1], other)), pa.array(likeness(own[:-1], own[1:]))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, closed = [], [], None
        for batch in batches:
            for doc, text, place, ahead in zip(*(c.to_pylist() for c in batch.columns)):
                if place == closed:
                    continue  # only the first document after a range follows it
                texts.append(text)
                if ahead:
                    closed = place
                else:
                    ids.append(doc)
                if ahead or len(ids) > 500:
                    if ahead:
                        yield rows(ids, texts)
                        ids, texts = [], []
                    else:
                        yield rows(ids[:-1], texts)
                        ids, texts = ids[-1:], texts[-1:]

    return in_order(documents).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def meetings(fingerprints: DataFrame, radius: int, spare: int) -> DataFrame:
    """Ordered pairs (a, b) of different fingerprints that differ in up to ``radius`` bits, each once.

    The bits are cut into ``radius + spare`` blocks. Two fingerprints within the radius agree in
    at least ``spare`` blocks, so they meet in the table that is keyed by those blocks. Where
    they meet in several tables, only the first counts.
    """
    blocks = radius + spare
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    keys = [sum(kept) for kept in combinations(masks, spare)]
    keys = [k - (1 << 64) if k >> 63 else k for k in keys]
    known = fingerprints.select("fingerprint").filter("fingerprint is not null").distinct()
    tables = known.select("fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(k)) for k in keys))).alias("table", "key"))
    a, b = tables.alias("a"), tables.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    first = F.coalesce(*(F.when(differ.bitwiseAND(F.lit(k)) == 0, i) for i, k in enumerate(keys)))
    return a.join(b, (F.col("a.table") == F.col("b.table")) & (F.col("a.key") == F.col("b.key")) & (differ != 0)
                  & (F.bit_count(differ) <= radius) & (F.col("a.table") == first)
                  ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def within_radius(fingerprints: DataFrame, radius: int = 3, spare: int = 2) -> DataFrame:
    """All pairs (a, b) of different fingerprints, a < b, that differ in up to ``radius`` bits.

    ``fingerprints`` has a long column fingerprint; nulls are ignored and repeats count once.
    """
    return meetings(fingerprints, radius, spare).filter("a < b")


def with_near_counts(documents: DataFrame, radius: int = 3, spare: int = 2) -> DataFrame:
    """``documents`` with n_near: how many other fingerprints lie within ``radius`` bits of a row's own.

    ``documents`` is a stored result of ``fingerprint_documents``. Pairs are counted where they
    meet and never written, so a block that very many fingerprints share costs time alone.
    """
    number = F.conv("fingerprint", 16, -10).cast("long")
    counts = meetings(documents.select(number.alias("fingerprint")), radius, spare).groupBy("a").agg(F.count("*").alias("n_near"))
    return (documents.withColumn("a", number).join(counts, "a", "left")
            .select(*documents.columns, F.coalesce("n_near", F.lit(0)).alias("n_near")))
