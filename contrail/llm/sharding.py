"""A uniform shuffle of rows into shards of exact size.

Rows fall into source blocks by a hash. A communication matrix says how many rows each
block sends to each shard; it is drawn from the multivariate hypergeometric law, which is
what a uniform permutation of all rows would give. Blocks permute their rows and deal them
out by the matrix, and each shard permutes what it received.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.spread import row_hash, running_start


def hypergeometric(rng: random.Random, wanted: int, others: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken without return, are among the ``wanted`` ones.

    Inversion of the distribution function outward from the mode, whose steps are about the
    standard deviation of the draw.
    """
    low, high = max(0, drawn - others), min(wanted, drawn)
    if low == high:
        return low
    total = wanted + others
    mode = min(high, max(low, (drawn + 1) * (wanted + 1) // (total + 2)))

    def choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    up = down = mode
    p_up = p_down = math.exp(choose(wanted, mode) + choose(others, drawn - mode) - choose(total, drawn))
    left = rng.random() - p_up
    while left > 0:
        if up == high and down == low:
            return mode
        if up < high:
            p_up *= (wanted - up) * (drawn - up) / ((up + 1) * (others - drawn + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (others - drawn + down) / ((wanted - down + 1) * (drawn - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
        if p_up < 1e-300 and p_down < 1e-300:
            return mode
    return mode


def communication_matrix(counts: list[int], sizes: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; its margins are ``counts`` and ``sizes``."""
    rng, room, matrix = random.Random(seed), list(sizes), []
    for count in counts:
        sent, left, free = [], count, sum(room)
        for shard, space in enumerate(room):
            free -= space
            n = hypergeometric(rng, space, free, left)
            sent.append(n)
            room[shard] -= n
            left -= n
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, keys: list[str], seed: int = 17,
                        blocks: int = 256) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Every row is kept, whatever its values. Shard sizes differ by one at most. ``keys`` are
    the columns whose values seed the permutation: the same rows give the same shards, and
    rows equal in all of them are interchangeable. Only ``blocks`` counts reach the driver.
    An empty table stays empty. Columns named shard or slot are replaced.
    """
    spark: SparkSession = rows.sparkSession
    rows = rows.drop("shard", "slot").withColumn("_first", row_hash(seed, *keys))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(F.col("_first"), F.lit(seed)), F.lit(blocks)).cast("int"))
    found = {r["_block"]: r["n"] for r in rows.groupBy("_block").agg(F.count("*").alias("n")).collect()}
    counts = [found.get(b, 0) for b in range(blocks)]
    total = sum(counts)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    ends = []
    for sent in communication_matrix(counts, sizes, seed):
        ends.append([sum(sent[:s + 1]) for s in range(shards)])
    listed = ",".join(f"({b},array({','.join(f'{e}L' for e in row)}))" for b, row in enumerate(ends))
    matrix = spark.sql(f"SELECT * FROM VALUES {listed} AS t(_block, _ends)")
    local = running_start(rows, ["_block"], "_first", F.lit(1), "_place", ties=keys, parts=64)
    dealt = local.join(F.broadcast(matrix), "_block").withColumn(
        "shard", F.size(F.filter("_ends", lambda e: e <= F.col("_place"))).cast("int"))
    dealt = dealt.withColumn("_second", F.xxhash64(F.col("_first"), F.lit(seed + 1), F.col("_place")))
    return (running_start(dealt, ["shard"], "_second", F.lit(1), "slot", ties=["_block", "_place"])
            .drop("_first", "_second", "_block", "_place", "_ends"))
