"""Removal of long byte strings that repeat anywhere in a corpus.

Every string of ``length`` bytes belongs to the smallest hash among the shorter strings inside
it, its minimizer. Neighbouring strings with the same minimizer form a stretch of text, and all
copies of a string lie in stretches of one minimizer. So a stretch whose minimizer occurs once
holds nothing repeated, equal stretches are one with a weight, and the rest meet by minimizer.

There the texts of many stretches are joined and their suffixes sorted. Breadth-first backward
extension on the Burrows-Wheeler transform finds where neighbouring suffixes have 0, 1, 2, ...
bytes in common and stops below ``length``: what it leaves unsplit shares at least that much.

Where too many different stretches share a minimizer, as around a very common line, their texts
go through the same steps again with longer strings as minimizers, which tell them apart by what
surrounds that line. At full length a minimizer is one string and its copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.columns import keeps_columns
from contrail.llm.words import Substrings, chunks
from contrail.sources.tables import written

LENGTH = 200
#: Bytes of the strings whose smallest hash is the minimizer, at first.
INNER = 48
#: Bytes of text whose suffixes are sorted together.
BATCH = 1 << 19
#: Distinct stretches of one minimizer that a task compares; larger groups are divided again.
GROUP = 10_000
#: Ends every stretch; UTF-8 never holds this byte.
STOP = 0xFF


def sliding(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - (width - step)], values[width - step:]) if step < width else values


def stretches(texts: list[bytes], length: int, inner: int) -> tuple[np.ndarray, ...]:
    """Text, minimizer, digest, start and size of every stretch, and if it holds its minimizer twice."""
    sizes = np.array([len(t) for t in texts])
    kept = np.flatnonzero(sizes >= length)
    none = np.zeros(0, np.int64)
    if not len(kept):
        return none, none, none, none, none, none.astype(bool)
    data = np.frombuffer(b"".join([texts[i] for i in kept]), np.uint8)
    limits = np.r_[0, np.cumsum(sizes[kept])]
    strings = Substrings(data)
    hashes = (strings.sums[inner:] - strings.sums[:-inner]) * strings.back[:len(data) - inner + 1]
    smallest = sliding(hashes, length - inner + 1)
    # Strings that reach into the next text belong to no stretch.
    starts = np.union1d(np.flatnonzero(smallest[1:] != smallest[:-1]) + 1, np.r_[limits[:-1], limits[1:] - length + 1])
    starts = starts[starts < len(smallest)]
    # Long runs of one minimizer, as in rows of dashes, become equal pieces of ``length`` strings.
    pieces = -(-np.diff(np.r_[starts, len(smallest)]) // length)
    starts = np.repeat(starts, pieces) + length * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    owner = np.searchsorted(limits, starts, side="right") - 1
    ends = np.r_[starts[1:], len(smallest)] - 1 + length
    inside = ends <= limits[owner + 1]
    starts, ends, owner = starts[inside], ends[inside], owner[inside]
    # Where one inner string begins twice, the stretch can repeat a part of itself.
    width = np.arange(length - inner + 1)
    least = smallest[starts][:, None]
    first = starts + (hashes[starts[:, None] + width] == least).argmax(axis=1)
    last = ends - inner - (hashes[(ends - inner)[:, None] - width] == least).argmax(axis=1)
    return (kept[owner], smallest[starts].view(np.int64), strings.hashes(starts, ends).view(np.int64),
            starts - limits[owner], ends - starts, first != last)


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes ordered by their first ``depth`` bytes, and their common bytes below 4 (else -1).

    The text is read as a circle. Known orders of short prefixes combine into longer ones.
    """
    n = len(text)
    wide = np.r_[text, np.resize(text, 4)].astype(np.uint64)
    key = (wide[:n] << np.uint64(24)) | (wide[1:n + 1] << np.uint64(16)) | (wide[2:n + 2] << np.uint64(8)) | wide[3:n + 3]
    low = np.uint64(0xFFFFFFFF)
    packed = np.sort((key << np.uint64(32)) | np.arange(n, dtype=np.uint64))
    order, key = (packed & low).astype(np.int64), packed >> np.uint64(32)
    differ = np.r_[np.uint64(1 << 31), key[1:] ^ key[:-1]]
    common = np.where(differ == 0, -1, (differ < 1 << 24).astype(np.int64) + (differ < 1 << 16) + (differ < 1 << 8))
    new, rank, known = differ != 0, np.empty(n, np.int64), 4
    while True:
        first = np.flatnonzero(new)
        rank[order] = np.repeat(first, np.diff(np.r_[first, n]))
        if known >= depth or len(first) == n:
            return order, common
        step = min(known, depth - known)
        before = order - step
        before[before < 0] += n
        packed = np.sort((rank[before].astype(np.uint64) << np.uint64(32)) | np.arange(n, dtype=np.uint64))
        order = before[(packed & low).astype(np.int64)]
        after = order + step
        after[after >= n] -= n
        a, b = rank[order], rank[after]
        new = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]
        known += step


def shared_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order, and the group of each suffix: groups share at least ``length`` bytes."""
    order, common = suffix_order(text, length)
    n = len(text)
    last = text[order - 1]  # the transform: what stands before each suffix
    by_byte = np.argsort(last, kind="stable")
    back = np.empty(n, np.int64)
    back[by_byte] = np.arange(n)
    earlier = np.full(n, -1)
    same = last[by_byte[1:]] == last[by_byte[:-1]]
    earlier[by_byte[1:][same]] = by_byte[:-1][same]
    split = common >= 0
    level, fresh = 4, np.flatnonzero(common == 3)
    while level < length and len(fresh):
        # A fresh split begins an interval of suffixes with ``level`` bytes in common. One more
        # byte to the left splits off an interval for each byte that stands before it.
        splits = np.append(np.flatnonzero(split), n)
        size = splits[np.searchsorted(splits, fresh, side="right")] - fresh
        start = np.repeat(fresh, size)
        inside = start + np.arange(len(start)) - np.repeat(np.cumsum(size) - size, size)
        found = back[inside[earlier[inside] < start]]
        fresh = np.sort(found[~split[found]])
        split[fresh] = True
        level += 1
    return order, np.cumsum(split) - 1


def repeated_parts(parts: list[bytes], weights: np.ndarray, length: int) -> list[list[int]]:
    """For each of ``parts`` the ends of the runs (from, to, ...) that repeated strings cover.

    A part counts as often as its weight says.
    """
    text = np.frombuffer(b"".join([p + bytes([STOP]) for p in parts]), np.uint8)
    order, group = shared_prefixes(text, length)
    sizes = np.array([len(p) + 1 for p in parts])
    starts = np.cumsum(sizes) - sizes
    weight = np.repeat(weights, sizes)
    room = np.repeat(starts + sizes - 1, sizes) - np.arange(len(text))
    weight[room < length] = 0
    total = np.bincount(group, weight[order])
    repeated = np.zeros(len(text), bool)
    repeated[order[total[group] >= 2]] = True
    repeated &= room >= length
    at = np.flatnonzero(repeated)
    owner = np.searchsorted(starts, at, side="right") - 1
    return covered(at - starts[owner], owner, len(parts), length)


def covered(at: np.ndarray, owner: np.ndarray, n: int, length: int) -> list[list[int]]:
    """Runs covered by strings of ``length`` bytes that begin at ``at``, for each owner."""
    out: list[list[int]] = [[] for _ in range(n)]
    if len(at):
        new = np.r_[True, (owner[1:] != owner[:-1]) | (at[1:] > at[:-1] + length)]
        first = np.flatnonzero(new)
        for o, a, b in zip(owner[first].tolist(), at[first].tolist(), (at[np.r_[first[1:], len(at)] - 1] + length).tolist()):
            out[o] += [a, b]
    return out


def find_stretches(texts: DataFrame, length: int, inner: int) -> DataFrame:
    """The stretches of each text, which count as often as the text's weight says."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in chunks(texts):
                row, *found = stretches(texts[a:b], length, inner)
                rows = pa.array(row + a)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(rows), batch.column("text_key").take(rows), batch.column("weight").take(rows),
                     *(pa.array(c, kind) for c, kind in zip(found, [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]))],
                    ["doc", "text_key", "weight", "minimizer", "digest", "start", "size", "twice"])

    return texts.select("doc", "text_key", "weight", "text").mapInArrow(
        run, "doc long, text_key long, weight long, minimizer long, digest long, start int, size int, twice boolean")


def cut_out(held: DataFrame) -> DataFrame:
    """The text of each wanted stretch of a document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], []]
            for data, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
                for w in wanted:
                    for column, value in zip(out, (w["minimizer"], w["digest"], w["weight"], data[w["start"]:w["start"] + w["size"]])):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in out[:3]), pa.array(out[3], pa.binary())],
                ["minimizer", "digest", "weight", "part"])

    return held.select("text", "wanted").mapInArrow(run, "minimizer long, digest long, weight long, part binary")


def compare(parts: DataFrame, length: int) -> DataFrame:
    """Runs of repeated text in each stretch, for groups that fit a task."""
    def found(rows: list[tuple]) -> pa.RecordBatch:
        unique = list({(m, d): (m, d, w, p) for m, d, w, p in rows}.values())
        runs = repeated_parts([r[3] for r in unique], np.array([r[2] for r in unique]), length) if unique else []
        kept = [(r[0], r[1], x) for r, x in zip(unique, runs) if x]
        return pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in kept], pa.int64()), pa.array([k[1] for k in kept], pa.int64()),
             pa.array([k[2] for k in kept], pa.list_(pa.int32()))], ["minimizer", "digest", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held > BATCH and row[0] != rows[-1][0]:
                    yield found(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[3])
        yield found(rows)

    return (parts.repartition("minimizer").sortWithinPartitions("minimizer")
            .mapInArrow(run, "minimizer long, digest long, runs array<int>"))


def repeated_spans(texts: DataFrame, length: int, inner: int = INNER, group: int = GROUP) -> DataFrame:
    """Ends of the repeated runs of each text: doc, text_key and runs (from, to, ... in any order).

    ``texts`` has doc and text_key, which together name a text, its bytes in text, and weight,
    how often the row counts.
    """
    inner = min(inner, length)
    every = written(find_stretches(texts, length, inner), "stretches")
    again = (every.groupBy("minimizer").agg(F.sum("weight").alias("n"), F.max("twice").alias("twice"))
             .filter("n > 1 or twice").select("minimizer"))
    places = written(every.join(again, "minimizer"), "shared-stretches")

    distinct = places.groupBy("minimizer", "digest").agg(
        F.sum("weight").alias("weight"), F.min(F.struct("text_key", "doc", "start", "size")).alias("at"))
    wanted = distinct.groupBy("at.text_key", "at.doc").agg(F.collect_list(F.struct(
        "minimizer", "digest", "weight", "at.start", "at.size")).alias("wanted"))
    parts = written(cut_out(texts.join(wanted, ["text_key", "doc"])), "stretch-texts")
    large = parts.groupBy("minimizer").agg(F.count("*").alias("n")).filter(F.col("n") > group).select("minimizer")
    if inner == length or (large := written(large, "large-groups")).isEmpty():
        runs = compare(parts, length)
    else:
        crowded = parts.join(large, "minimizer", "left_semi").dropDuplicates(["minimizer", "digest"])
        crowded = crowded.select(F.col("minimizer").alias("doc"), F.col("digest").alias("text_key"), "weight", F.col("part").alias("text"))
        divided = repeated_spans(written(crowded, "crowded-stretches"), length, 2 * inner, group)
        runs = compare(parts.join(large, "minimizer", "left_anti"), length).unionByName(
            divided.select(F.col("doc").alias("minimizer"), F.col("text_key").alias("digest"), "runs"))

    return places.join(written(runs, "repeated-runs"), ["minimizer", "digest"]).groupBy("doc", "text_key").agg(
        F.flatten(F.collect_set(F.transform("runs", lambda r: r + F.col("start")))).alias("runs"))


def with_spans(documents: DataFrame, length: int) -> DataFrame:
    """``documents`` with the runs to remove."""
    texts = documents.withColumns({
        "text": F.coalesce("text", F.lit("")), "doc": F.coalesce("doc_id", F.lit(-(1 << 63)))}).withColumn(
        "text_key", F.xxhash64("text"))
    data = texts.select("doc", "text_key", F.col("text").cast("binary").alias("text"), F.lit(1).cast("long").alias("weight"))
    return texts.join(repeated_spans(data, length), ["doc", "text_key"], "left")


def without(data: bytes, runs: list[int] | None) -> tuple[bytes, int]:
    """``data`` without the bytes in ``runs``, and how many maximal spans that removes."""
    kept, end, spans = [], 0, 0
    for a, b in sorted(zip(runs[::2], runs[1::2])) if runs else ():
        if a > end or not spans:
            spans += 1
            kept.append(data[end:a])
        end = max(end, b)
    return b"".join([*kept, data[end:]]), spans


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256.

    ``documents`` has doc_id and text; other columns are ignored. Texts are UTF-8 bytes, null
    ones empty. Every byte is removed that is covered by a string of ``length`` bytes which
    also starts anywhere else, in any document. Spans are maximal runs of removed bytes. Rows
    that repeat a document are documents of their own, so they remove each other.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], []]
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                data = text.encode()
                kept, spans = without(data, runs)
                for column, value in zip(out, (len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest())):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in out[:3]), pa.array(out[3], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = with_spans(documents.select("doc_id", "text"), length)
    return found.select("doc_id", "text", "runs").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


@keeps_columns("doc_id", "text")
def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` with the repeated strings cut from their texts.

    A cut inside a character takes all of that character. Documents that the cuts leave empty
    are dropped, others stay, and null texts become empty ones.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [without(t.encode(), r)[0].decode(errors="ignore") if r else t
                     for t, r in zip(batch.column(at).to_pylist(), batch.column("runs").to_pylist())]
            batch = batch.set_column(at, "text", pa.array(texts, pa.string()))
            empty = pa.array([not t and bool(r) for t, r in zip(texts, batch.column("runs").to_pylist())])
            yield batch.filter(pc.invert(empty)).drop_columns(["runs"])

    found = with_spans(documents, length).select(*documents.columns, "runs")
    return found.mapInArrow(cut, documents.schema)
