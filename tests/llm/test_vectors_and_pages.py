"""Nearest neighbours against an exact search, and WARC archives read back."""

import hashlib
import math

import numpy as np

from contrail.llm import archives, neighbours


def test_search_finds_most_exact_neighbours(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 48)) + 2 * rng.normal(size=(10, 48))[rng.integers(0, 10, 3000)]
    rows = [(i, p.tolist()) for i, p in enumerate(points / np.linalg.norm(points, axis=1, keepdims=True))]
    vectors = np.array([r[1] for r in rows])
    found = neighbours.search(spark.createDataFrame(rows, "id long, vector array<double>"), "id % 20 = 0").toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -9
        hits += len(set(group.vec_id) & set(np.argsort(-scores)[:20]))
        assert sorted(group["rank"]) == list(range(1, 21))
        assert np.allclose(group.score, scores[group.vec_id])
    assert hits >= 0.9 * 20 * 150


def test_small_tables_give_every_candidate(spark):
    for n in (12, 21, 30):
        points = np.random.default_rng(n).normal(size=(n, 64))
        rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(100, [1.0, 2.0]), (101, [1.0, 3.0])]
        found = neighbours.search(spark.createDataFrame(rows, "id long, vector array<double>"), "id % 20 = 0").collect()
        for query in range(0, n, 20):
            scores = points @ points[query]
            expected = [i for i in np.argsort(-scores) if i != query][:20]
            assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == expected
        assert [r.vec_id for r in found if r.query_id == 100] == [101]


def test_search_with_odd_vectors(spark):
    nan, inf = math.nan, math.inf
    rows = [(i, [1.0, 0.0]) for i in range(30)] + [(0, [1.0, 0.0]), (None, [1.0, 0.0]), (40, None), (41, []), (42, [0.0, 0.0]),
            (43, [nan, 1.0]), (44, [inf, 1.0]), (45, [None, 1.0]), (60, [1.0, 1.0, 1.0])]
    found = neighbours.search(spark.createDataFrame(rows, "id long, vector array<float>"), "id % 20 = 0", k=5).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [
        (0, i, i, 1.0) for i in range(1, 6)] + [(20, i + 1, i, 1.0) for i in range(5)]
    none = spark.createDataFrame([], "id long, vector array<float>")
    assert neighbours.search(none, "id % 20 = 0").count() == 0


def test_archives_keep_every_page(spark):
    """Made-up pages, some of which hold the text of WARC records."""
    record = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    same = "<p>" + "same " * 400
    pages = [(0, "http://a/ b", "x"), (1, None, None), (2, "u", ""), (3, "u", record), (4, "u", "a" + record * 3 + "WARC/1.0\r\n"),
             (5, "u\r\nX: y", same), (9, "u", same), (7, "u", same), (None, "u", same), (11, "u", "small"), (12, "u", "small"),
             (13, "u", "WARC/1.0\r\n" * 200), (14, "u", "é\r\n\r\n漢字" * 300)]
    pages += [(100 + i, "u", f"{i} {record} " * (i % 7)) for i in range(150)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload_digest string")
    expected = set()
    for page, _, html in pages:
        data = (html or "").encode()
        again = html == same and page != 9
        expected.add((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", 9 if again else None))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")  # records that cross splits
    try:
        found = [tuple(r) for r in archives.archive_pages(table.repartition(2)).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(found) == len(pages) and set(found) == expected


def test_no_pages_give_no_records(spark):
    assert archives.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
