"""Packing token sequences into fixed-length training sequences by bulk-synchronous best fit.

Pieces of equal length are interchangeable, and so are open sequences with equal gaps. The
supersteps therefore run on size classes: Spark counts and ranks the pieces of each length,
the sweeps match classes of lengths with classes of gaps, and a join on length and rank
hands every piece its place. What the driver holds depends on the capacity alone.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.spread import row_hash, running_start
from contrail.llm.tokens import word_ids
from contrail.sources.tables import written

#: Texts that are tokenized at a time.
CHUNK = 1000


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end: int) -> DataFrame:
    """Cut each document's ids, closed by id ``end``, into pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start, length and ids_crc32. Only longer documents are
    cut; their first piece takes the remainder, so that all others fill a sequence. A null or
    empty text is the id ``end`` alone. Repeated rows give repeated pieces.
    """
    closing = end.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                found: list[list[int]] = [[], [], [], [], []]
                for row, ids in enumerate(encoder.ids([t or "" for t in part.column("text").to_pylist()])):
                    ids += closing
                    total = len(ids) // 4
                    cuts = [0, *range(total % capacity or capacity, total, capacity), total]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        for column, value in zip(found, (row, piece, a, b - a, zlib.crc32(ids[a * 4:b * 4]))):
                            column.append(value)
                rows, piece, *rest = found
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                     *(pa.array(c, pa.int64()) for c in rest)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def sweep(gaps: dict[int, int], pieces: dict[int, int]) -> list[tuple[int, int, int]]:
    """Match each gap with the largest piece that fits and that no smaller gap has taken.

    ``gaps`` and ``pieces`` count the members of each size. Returns (gap, length, count).
    """
    matched, waiting, sizes = [], [], sorted(pieces)
    at = 0
    for gap in sorted(gaps):
        while at < len(sizes) and sizes[at] <= gap:
            waiting.append([sizes[at], pieces[sizes[at]]])
            at += 1
        free = gaps[gap]
        while free and waiting:
            length, left = waiting[-1]
            n = min(free, left)
            matched.append((gap, length, n))
            free -= n
            waiting[-1][1] -= n
            if not waiting[-1][1]:
                waiting.pop()
    return matched


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length, as ranges of equal treatment.

    Each result (length, rank, count, sequence, offset) puts the ``count`` pieces of that
    length from ``rank`` on into as many sequences from number ``sequence`` on, at ``offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    ranks: dict[int, int] = defaultdict(int)
    open_: dict[int, list[list[int]]] = defaultdict(list)  # gap -> [first sequence, count]
    plan, sequences = [], 0

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        plan.append((length, ranks[length], n, sequence, offset))
        ranks[length] += n
        left[length] -= n
        if not left[length]:
            del left[length]
        if capacity - offset - length:
            open_[capacity - offset - length].append([sequence, n])

    while left:
        # As many new sequences as the remaining tokens need, begun by the largest pieces.
        new = -(-sum(length * n for length, n in left.items()) // capacity)
        for length in sorted(left, reverse=True):
            n = min(new, left[length])
            if n:
                place(length, n, sequences, 0)
                sequences += n
                new -= n
        while matches := sweep({gap: sum(n for _, n in found) for gap, found in open_.items()}, left):
            taken = []
            for gap, length, n in matches:
                while n:
                    first, size = open_[gap][-1]
                    part = min(n, size)
                    taken.append((length, part, first + size - part, capacity - gap))
                    n -= part
                    open_[gap][-1][1] -= part
                    if not open_[gap][-1][1]:
                        open_[gap].pop()
                if not open_[gap]:
                    del open_[gap]
            for step in taken:
                place(*step)
    return plan


def pack(pieces: DataFrame, capacity: int = 1024, seed: int = 31) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, whose length is from 1 to ``capacity``.

    The pieces of a sequence lie without gaps from offset 0. ``pieces`` is read twice, so
    costly ones should be written first. An empty table stays empty.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        best_fit_plan(counts, capacity), "length long, _rank long, _count long, _sequence long, offset long")
    ranked = running_start(pieces.withColumn("_order", row_hash(seed, *pieces.columns)), ["length"], "_order",
                           F.lit(1), "_place", ties=pieces.columns)
    # Long ranges are common, so a piece meets few ranges of its length.
    inside = (F.col("_place") >= F.col("_rank")) & (F.col("_place") < F.col("_rank") + F.col("_count"))
    joined = ranked.alias("p").join(F.broadcast(plan).alias("q"), (F.col("p.length") == F.col("q.length")) & inside)
    return joined.select(*(f"p.{c}" for c in pieces.columns),
                         (F.col("_sequence") + F.col("_place") - F.col("_rank")).alias("sequence_id"), "q.offset")


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Tokenize documents and pack their pieces; ``tokenizer`` defaults to one in TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(written(token_pieces(documents, tokenizer, capacity, end), "token-pieces"), capacity)
