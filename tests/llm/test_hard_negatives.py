"""Hard negatives against a full comparison. The vectors are made up."""

import numpy as np
import pyarrow as pa

from contrail.llm import hard_negatives

SCHEMA = "id long, label int, vector array<long>, rank string"


def compared(rows, every):
    """All negatives by comparing each anchor with each row."""
    rows = {i: (label, np.array(vector)) for i, label, vector in rows}
    found = set()
    for anchor in (i for i in rows if i % every == 0):
        label, vector = rows[anchor]
        score = {i: int(v @ vector) for i, (_, v) in rows.items() if i != anchor and len(v) == len(vector)}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if rows[i][0] == label][:5]:
            fits = [i for i in order if rows[i][0] != label and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            found |= {(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(fits[:3], 1)}
    return found


def test_finds_what_a_full_comparison_finds(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BUCKET", 300)
    monkeypatch.setattr(hard_negatives, "BLOCK", 20)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    points = centres[rng.integers(0, 12, 1500)] + 0.6 * rng.normal(size=(1500, 24))
    points *= rng.choice([0.2, 1, 1, 5], 1500)[:, None]
    whole = np.floor(points * 40).astype(int)
    whole[70:90] = whole[70]
    whole[100:103] = 0
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(whole)]
    rows += [(2000 + i, i % 2, [i, 1 - i]) for i in range(8)]
    odd = [(3000, None, [1] * 24), (3050, 1, None), (3100, 1, [None] * 24), (None, 1, [1] * 24), (3150, 1, []), (0, *rows[0][1:])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    found = hard_negatives.mine(table, "id % 25 = 0").collect()
    assert {tuple(r) for r in found} == compared(rows, 25) and len(found) == len({tuple(r) for r in found})


def test_ranges_leave_out_most_rows_and_lose_none():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 8))
    vectors = np.floor(vectors * 1000 / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(int)
    bucket = hard_negatives.Bucket(pa.table({"id": range(4000), "label": [0] * 4000, "vector": vectors.tolist()}))
    kept = []
    for anchor in vectors[:50].astype(float):
        scores = vectors @ anchor
        least = np.sort(scores)[-10]
        near = bucket.within(anchor, least)
        assert set(np.flatnonzero(scores >= least)) <= set(near)
        kept.append(len(near))
    assert np.mean(kept) < 1500


def test_no_vectors(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), "id % 25 = 0").count() == 0
