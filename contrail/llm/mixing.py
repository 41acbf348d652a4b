"""Mixing sources to target weights with a low-discrepancy schedule.

Slot ``j`` of the mix belongs to the source whose stretch of the cumulative weights holds
the fractional part of ``j`` times the golden ratio, so every stretch of the mix keeps the
weights closely. The ``r``-th slot of a source takes the ``r``-th block of words of that
source's shuffled documents; after its last document a source starts again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.columns import keeps_columns
from contrail.llm.spread import row_hash, running_start
from contrail.sources.tables import written

GOLDEN = 0.6180339887498949
WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sizes: dict, weights: dict, most: float = 3.0) -> dict:
    """Share the total size by weight; no source gets over ``most`` times its own size.

    What a capped source leaves is shared again by weight among the others.
    """
    targets, open_, left = {}, {s for s in sizes}, float(sum(sizes.values()))
    while open_:
        whole = sum(weights[s] for s in open_)
        over = {s for s in open_ if left * weights[s] / whole > most * sizes[s]}
        if not over:
            return targets | {s: left * weights[s] / whole for s in open_}
        for s in over:
            targets[s] = most * sizes[s]
            left -= targets[s]
        open_ -= over
    return targets


def source_targets(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """One row per source: source, source_size, target, low and high cumulative share, and number.

    ``documents`` has source and size. Sources in code-point order, null last, take the
    weights in turn. The sources, which are few, are put in order on the driver.
    """
    spark: SparkSession = documents.sparkSession
    found = documents.groupBy("source").agg(F.sum("size").alias("n")).collect()
    sizes = {r["source"]: r["n"] for r in found}
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = capped_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(ordered)}, most)
    whole, low, rows = sum(targets[s] for s in ordered) or 1.0, 0.0, []
    for number, s in enumerate(ordered):
        high = 1.0 if s == ordered[-1] else low + targets[s] / whole
        rows.append((s, sizes[s], float(targets[s]), low, high, number))
        low = high
    return spark.createDataFrame(rows, "source string, source_size long, target double, low double, high double, number int")


def mix(documents: DataFrame, seed: int = 23, block: int = 256, weights: tuple[float, ...] = (5, 2, 1),
        most: float = 3.0) -> DataFrame:
    """The mix as pieces: ``documents``' columns, with slot, first and words.

    ``documents`` needs doc_id, source, size (its words; null counts as 0), text_key (a hash of
    the text) and row (a stored number of the row), and no columns named slot, first, words,
    source_size or target. A piece is the ``words`` words from word ``first`` of the document,
    taken by mix slot ``slot``. Repeats of a document are further pieces. A document without
    words, and one that the mix leaves out, has no piece. The same documents give the same mix
    however their rows are numbered: ``row`` only tells rows apart that are equal in all else.
    """
    keys = documents.columns
    documents = documents.withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
    targets = source_targets(documents, weights, most).withColumn("_source", F.struct(F.col("source").isNull(), "source"))
    spark = documents.sparkSession
    # Copies of a document are counted through, so that each has its own place in the order. The
    # high bits of a row number are the part of the table that the row was read in.
    whole = row_hash(seed, *(k for k in keys if k != "row"))
    rows = documents.filter("size > 0").withColumns({
        "_same": row_hash(seed, "doc_id", "source", "size", "text_key"),
        "_stretch": F.struct(whole.alias("whole"), F.shiftright("row", 33).alias("part"))})
    rows = rank_in_parts(rows, "_same", "_stretch", "row", "_copy").withColumn("_order", row_hash(seed, "_same", "_copy"))
    streams = running_start(rows.drop("_stretch"), ["source"], "_order", F.col("size"), "_start", ties=["_same", "_copy"])
    narrow = targets.drop("source")
    streams = (streams.withColumn("_source", F.struct(F.col("source").isNull(), "source"))
               .join(F.broadcast(narrow.select("_source", "source_size", "target")), "_source"))

    total = documents.agg(F.sum("size")).first()[0] or 0
    needed = -(-total // block)
    slots = spark.range(needed)
    slots = slots.withColumn("_point", (F.col("id") * GOLDEN) % 1.0)
    slots = (slots.join(F.broadcast(narrow), (F.col("_point") >= F.col("low")) & (F.col("_point") < F.col("high")))
             .select("id", "_source", "source_size", "target"))
    # The rank runs over the slot numbers, a stretch of them at a time.
    slots = slots.withColumn("_part", F.floor(F.col("id") / max(1, needed // 512)))
    ranked = rank_in_parts(slots, "_source", "_part", "id", "_rank").select("_source", "source_size", "target", "id", "_rank")
    # The schedule may give a source too few slots for its target, a rare one none at all. What
    # is missing follows in turn after the last slot.
    given, wanted = F.coalesce("_given", F.lit(0)), F.ceil(F.round("target") / block)
    missing = (narrow.join(slots.groupBy("_source").agg(F.count("*").alias("_given")), "_source", "left")
               .filter(given < wanted).withColumn("_rank", F.explode(F.sequence(given, wanted - 1)))
               .withColumn("id", needed + F.col("_rank") * targets.count() + F.col("number")))
    ranked = ranked.unionByName(missing.select(*ranked.columns))
    blocks = (ranked.withColumn("_from", F.col("_rank") * block)
              .withColumn("_to", F.least(F.col("_from") + block, F.round("target").cast("long")))
              .filter("_from < _to"))

    # A block of the endless stream covers words of one or more passes over the source.
    passes = F.sequence(F.floor(F.col("_from") / F.col("source_size")),
                        F.floor((F.col("_to") - 1) / F.col("source_size")))
    cuts = blocks.withColumn("_pass", F.explode(passes)).select(
        "_source", F.col("id").alias("slot"),
        F.greatest(F.col("_from") - F.col("_pass") * F.col("source_size"), F.lit(0)).alias("_a"),
        F.least(F.col("_to") - F.col("_pass") * F.col("source_size"), F.col("source_size")).alias("_b"))
    # Both sides are cut at multiples of the block, so the overlap becomes an equality.
    cuts = cuts.withColumn("_cell", F.explode(F.sequence(F.floor(F.col("_a") / block), F.floor((F.col("_b") - 1) / block))))
    cells = F.sequence(F.floor(F.col("_start") / block), F.floor((F.col("_start") + F.col("size") - 1) / block))
    located = streams.withColumn("_cell", F.explode(cells))
    a = F.greatest(F.col("_a"), F.col("_start"), F.col("_cell") * block)
    b = F.least(F.col("_b"), F.col("_start") + F.col("size"), (F.col("_cell") + 1) * block)
    return (located.join(cuts, ["_source", "_cell"])
            .withColumns({"first": a - F.col("_start"), "words": b - a}).filter("words > 0")
            .select(*keys, "source_size", "target", "slot", "first", "words"))


def rank_in_parts(rows: DataFrame, group: str, part: str, order: str, name: str) -> DataFrame:
    """Add the rank (from 0) by ``order`` in each group, where ``part`` grows with ``order``."""
    counts = rows.groupBy(group, part).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(group, part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    inner = F.row_number().over(Window.partitionBy(group, part).orderBy(order)) - 1
    return rows.withColumn("_inner", inner).join(counts, [group, part]).withColumn(
        name, F.col("_base") + F.col("_inner")).drop("_inner", "_base")


def word_count(text: str) -> F.Column:
    """Words of a text: runs of other characters than the space and 0x09 to 0x0D; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def taken_words(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, size (its words), source_size, target (its source's) and taken.

    ``documents`` has doc_id, text and source; other columns are ignored. ``taken`` counts the
    words that the mix takes, repeats included. Rows that repeat a document are documents of
    their own.
    """
    narrow = written(documents.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("text_key"),
                                      F.monotonically_increasing_id().alias("row")), "word-counts")
    taken = mix(narrow).groupBy("row").agg(F.sum("words").alias("taken"))
    sources = source_targets(narrow).withColumn("_source", F.struct(F.col("source").isNull(), "source"))
    sources = sources.select("_source", "source_size", "target")
    return (narrow.withColumn("_source", F.struct(F.col("source").isNull(), "source"))
            .join(F.broadcast(sources), "_source").join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


@keeps_columns("doc_id", "text", "source")
def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix as documents: a row for each pass over a document, with the words that the pass takes.

    ``documents`` has doc_id, text and source; its columns are returned. The mix is that of
    ``taken_words``. A document taken whole keeps its text as it is. Where the mix stops inside
    a document, the text ends with the last word taken. Documents without words are left out.
    """
    rows = written(documents.withColumns({
        "size": word_count("text"), "text_key": F.xxhash64("text"), "all_key": row_hash(0, *documents.columns),
        "row": F.monotonically_increasing_id()}), "mix-input")
    narrow = rows.select("doc_id", "source", "size", "text_key", "all_key", "row")
    taken = mix(narrow).groupBy("row").agg(F.sum("words").alias("taken"))
    passes = F.transform(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size"))),
                         lambda i: F.least(F.col("size"), F.col("taken") - (i - 1) * F.col("size")))
    repeated = rows.join(taken, "row").withColumn("_words", F.explode(passes))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text if words == size else first_words(text, words) for text, words, size in
                     zip(*(batch.column(c).to_pylist() for c in ("text", "_words", "_size")))]
            batch = batch.drop_columns(["_words", "_size"])
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return repeated.select(*documents.columns, "_words", F.col("size").alias("_size")).mapInArrow(cut, documents.schema)


def first_words(text: str, n: int) -> str:
    """``text`` up to the end of its ``n``-th word."""
    return text[:next(islice(re.finditer(WORD, text), n - 1, None)).end()]
