"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Equal shingle sets are one class. The 64 values of a class's signature are cut into 16 chunks
of 4. Two signatures that differ in up to 31 values differ in at most one value of some
chunk, so both hold one of that chunk's four keys with a value left out. What shares a key is
compared by signature distance; groups of close signatures are then linked by their full
shingle sets. No step writes out all pairs of a group: links form a spanning forest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.llm.columns import keeps_columns
from contrail.llm.spread import row_hash
from contrail.llm.words import ODD, chunks, grams, mixed, word_hashes
from contrail.operators.graph import components
from contrail.sources.tables import written

WIDTH = 5
VALUES, CHUNKS = 64, 16
#: Signatures with more different values than this are not compared further; for sets with a
#: similarity of 0.75 that happens about five times in a million.
DISTANCE = 2 * CHUNKS - 1
#: Signatures of a group that meet in one task. Larger groups are cut into blocks, and each two
#: blocks meet.
BLOCK = 10_000
#: The same for the full sets of a group, counted in shingles, as texts may be of any length.
SHINGLES = 2_000_000

_turns = np.random.default_rng(11).integers(0, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes], width: int = WIDTH) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    With fewer words than ``width`` the whole sequence is one shingle; without words there is none.
    """
    out = []
    for first, last in chunks(texts):
        hashes, limits = word_hashes(texts[first:last])
        whole = grams(hashes, *range(width))
        for a, b in zip(limits.tolist(), limits[1:].tolist()):
            if b - a >= width:
                out.append(np.unique(whole[a:b - width + 1]))
            elif b > a:
                out.append(grams(hashes[a:b], *range(b - a))[:1])
            else:
                out.append(np.zeros(0, np.uint64))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One byte for each of the ``VALUES`` smallest hashes of every set, none of which is empty."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), VALUES), np.uint8)
    for i, turn in enumerate(_turns):
        out[:, i] = (np.minimum.reduceat(joined * turn, starts) * ODD) >> np.uint64(56)
    return out


def described(documents: DataFrame, keys: list[str]) -> DataFrame:
    """Per document: ``keys``, text_key, n_shingles, node (a digest of the shingle set) and signature."""
    added = StructType.fromDDL("text_key long, n_shingles long, node long, signature binary")
    schema = StructType([*documents.select(*keys).schema, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = shingle_sets([(t or "").encode() for t in part.column("text").to_pylist()])
                found = [s if len(s) else np.zeros(1, np.uint64) for s in sets]
                nodes = [int(mixed(s).sum().view(np.int64)) if len(s) else 0 for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, keys), part.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(nodes, pa.int64()), pa.array([s.tobytes() for s in signatures(found)], pa.binary())],
                    schema.names)

    return documents.select(*keys, "text", F.xxhash64("text").alias("text_key")).mapInArrow(run, schema)


def chunk_keys(classes: DataFrame) -> DataFrame:
    """node and key: for every chunk of the signature, each choice of all its values but one."""
    size = VALUES // CHUNKS
    kept = np.array([[i for i in range(size) if i != left] for left in range(size)])
    salt = np.arange(CHUNKS * size, dtype=np.uint64).reshape(CHUNKS, size) << np.uint64(32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8)
                values = values.reshape(-1, CHUNKS, size).astype(np.uint64)
                keys = np.zeros((len(values), CHUNKS, size), np.uint64) + salt
                for i in range(size - 1):
                    keys |= values[:, :, kept[:, i]] << np.uint64(8 * i)
                nodes = np.repeat(np.arange(len(values)), CHUNKS * size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").take(pa.array(nodes)), pa.array(keys.reshape(-1).view(np.int64))], ["node", "key"])

    return classes.select("node", "signature").mapInArrow(run, "node long, key long")


def in_blocks(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """Copies of ``rows`` (grp, n, node) such that each two members of a group meet.

    Adds ``task``. ``n`` is the size of the whole group. Up to ``block`` it has one task, beyond
    that a task for each two of its blocks, where the members of one block meet as well.
    """
    parts = F.ceil(F.col("n") / block).cast("long")
    own = F.pmod(F.xxhash64("node"), parts)
    others = F.filter(F.sequence(F.lit(0).cast("long"), parts - 1), lambda x: (parts == 1) | (x != own))
    met = F.transform(others, lambda x: F.least(own, x) * parts + F.greatest(own, x))
    return rows.withColumn("task", F.explode(met))


def by_group(rows: DataFrame, value: str, link: Callable[[np.ndarray, list], list[tuple[int, int]]],
             close: Callable[[np.ndarray, list], np.ndarray] | None = None) -> DataFrame:
    """Links (a, b) that ``link`` finds among the members of each (grp, task).

    Groups stream through sorted partitions, so a task holds a batch and one group at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            grp, task = held.column("grp").to_numpy(), held.column("task").to_numpy()
            # The last group may go on in the next batch.
            last = np.flatnonzero((grp != grp[-1]) | (task != task[-1]))
            done = last[-1] + 1 if len(last) else 0
            if done:
                yield links(held.slice(0, done))
                held = held.slice(done).combine_chunks()
        if held is not None and held.num_rows:
            yield links(held)

    def links(table: pa.Table) -> pa.RecordBatch:
        grp, task = table.column("grp").to_numpy(), table.column("task").to_numpy()
        nodes, values = table.column("node").to_numpy(), table.column(value).to_pylist()
        new = np.r_[True, (grp[1:] != grp[:-1]) | (task[1:] != task[:-1])]
        starts = np.flatnonzero(new)
        ends = np.r_[starts[1:], len(nodes)]
        found: list[tuple[int, int]] = []
        if close is not None:
            # Most groups are one cluster around their first member.
            first = starts[np.cumsum(new) - 1]
            near = close(first, values)
            whole = np.logical_and.reduceat(near, starts)
            rows = np.flatnonzero(np.repeat(whole, ends - starts) & ~new)
            found.extend(zip(nodes[first[rows]].tolist(), nodes[rows].tolist()))
            starts, ends = starts[~whole], ends[~whole]
        for a, b in zip(starts.tolist(), ends.tolist()):
            if b - a > 1:
                found.extend((int(nodes[a + i]), int(nodes[a + j])) for i, j in link(nodes[a:b], values[a:b]))
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return (rows.select("grp", "task", "node", value).repartition("grp", "task")
            .sortWithinPartitions("grp", "task", "node").mapInArrow(run, "a long, b long"))


def as_matrix(values: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint8).reshape(-1, VALUES)


def close_to_first(first: np.ndarray, values: list[bytes]) -> np.ndarray:
    matrix = as_matrix(values)
    return (matrix != matrix[first]).sum(axis=1) <= DISTANCE


def forest(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join what is near each other, found breadth first.

    ``near(i, rest)`` says which of ``rest`` are near member ``i``. Members that have been
    reached are not compared again.
    """
    rest, found = np.arange(n), []
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = near(i, rest)
            found.extend((i, j) for j in rest[hit].tolist())
            queue.extend(rest[hit].tolist())
            rest = rest[~hit]
    return found


def signature_links(nodes: np.ndarray, values: list[bytes]) -> list[tuple[int, int]]:
    matrix = as_matrix(values)
    return forest(len(nodes), lambda i, rest: (matrix[rest] != matrix[i]).sum(axis=1) <= DISTANCE)


def set_links(percent: int, width: int) -> Callable[[np.ndarray, list[str]], list[tuple[int, int]]]:
    """Links by the similarity of full shingle sets, at least ``percent`` of their union."""
    def link(nodes: np.ndarray, texts: list[str]) -> list[tuple[int, int]]:
        sets = shingle_sets([t.encode() for t in texts], width)
        sizes = np.array([len(s) for s in sets])
        _, terms = np.unique(np.concatenate(sets), return_inverse=True)
        limits = np.r_[0, np.cumsum(sizes)]
        owner = np.repeat(np.arange(len(sets)), sizes)
        lists = {"left": 2 * len(sets)}

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            if 2 * len(rest) <= lists["left"]:  # drop the members that have been reached
                there = np.zeros(len(sets), bool)
                there[rest] = True
                kept = there[owner]
                order = np.argsort(terms[kept], kind="stable")
                lists.update(left=len(rest), owner=owner[kept][order],
                             starts=np.r_[0, np.cumsum(np.bincount(terms[kept], minlength=terms.max() + 1))])
            mine = terms[limits[i]:limits[i + 1]]
            a, b = lists["starts"][mine], lists["starts"][mine + 1]
            at = np.repeat(a - np.r_[0, np.cumsum(b - a)[:-1]], b - a) + np.arange((b - a).sum())
            common = np.bincount(lists["owner"][at], minlength=len(sets))[rest]
            return 100 * common >= percent * (sizes[i] + sizes[rest] - common)

        return forest(len(sets), near)

    return link


def placed_documents(documents: DataFrame, keys: list[str], percent: int, width: int) -> DataFrame:
    """Per document: ``keys``, text_key, n_shingles and component, a number that linked documents share.

    The component of a text without words means nothing.
    """
    sets = written(described(documents, keys), "shingle-sets")
    classes = sets.filter("n_shingles > 0").groupBy("node").agg(
        F.first("signature").alias("signature"), F.min("text_key").alias("text_key"), F.max("n_shingles").alias("n_shingles"))
    keyed = chunk_keys(classes)
    # Keys with the same members are one bucket.
    buckets = keyed.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").bitwiseAND((1 << 40) - 1)).alias("sum"),
                                       F.bit_xor(F.xxhash64("node", F.lit(1))).alias("xor")).filter("n > 1")
    buckets = buckets.select("key", "n", F.xxhash64("n", "sum", "xor").alias("grp"))
    members = keyed.join(buckets, "key").select("grp", "n", "node").distinct()
    close = by_group(in_blocks(members.join(classes.select("node", "signature"), "node")), "signature",
                     signature_links, close_to_first)
    groups = written(components(close), "signature-groups")

    grouped = groups.join(classes.select("node", "text_key", "n_shingles"), "node")
    sizes = grouped.groupBy("component").agg(F.sum("n_shingles").alias("n"))
    wanted = grouped.join(sizes, "component").select("node", F.col("component").alias("grp"), "n", "text_key")
    wanted = written(wanted, "candidates")
    # The candidates grow with the documents, so they are never broadcast.
    texts = documents.select("text", F.xxhash64("text").alias("text_key")).join(wanted.hint("merge"), "text_key")
    texts = texts.groupBy("node", "grp", "n").agg(F.first("text").alias("text"))
    linked = components(by_group(in_blocks(texts, SHINGLES), "text", set_links(percent, width)))

    return sets.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicates(documents: DataFrame, percent: int = 75, width: int = WIDTH) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept, with text_key (xxhash64 of the text).

    ``documents`` has doc_id and text; other columns are ignored. Documents are linked when
    their sets of ``width``-word shingles share at least ``percent`` of their union, and
    component_id is the smallest doc_id that links reach. Texts without words, null ones
    included, are linked with nothing. A row without doc_id belongs to its component but is
    never its smallest; where no row of a component has one, component_id is null and kept false.
    """
    placed = placed_documents(documents, ["doc_id"], percent, width)
    smallest = placed.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (placed.join(smallest, "component", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"), "text_key"))


@keeps_columns("doc_id", "text")
def without_near_duplicates(documents: DataFrame, percent: int = 75, width: int = WIDTH) -> DataFrame:
    """``documents`` with exactly one row of each component, the one with the smallest doc_id.

    Rows without doc_id come last. Among rows with the same doc_id a hash of all columns
    decides, and of equal rows any one stays. Texts without words belong to no component and
    all stay.
    """
    rows = written(documents.withColumns({"_hash": row_hash(0, *documents.columns),
                                          "_row": F.monotonically_increasing_id()}), "numbered-documents")
    placed = placed_documents(rows, ["doc_id", "_hash", "_row"], percent, width)
    alone = F.when(F.col("n_shingles") == 0, F.col("_row"))
    group = F.when(F.col("n_shingles") > 0, F.col("component"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_hash", "_row"))
    kept = placed.groupBy(group.alias("group"), alone.alias("alone")).agg(first.alias("first"))
    kept = written(kept.select("first._row"), "kept-documents")
    return rows.join(kept.hint("merge"), "_row", "left_semi").select(*documents.columns)
