"""Operators on documents against brute force, with odd rows and empty tables."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from contrail.llm import (fingerprints, mixing, near_duplicates, packing, repeats, sharding,
                          token_counts, toxicity)
from contrail.operators.graph import components
from contrail.llm.spread import running_start

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts_of(documents):
    return [(r.doc_id, r.text or "") for r in documents.collect()]


def test_every_operator_takes_an_empty_table(no_documents, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert near_duplicates.near_duplicates(no_documents).count() == 0
    assert near_duplicates.without_near_duplicates(no_documents).count() == 0
    assert repeats.remove_repeats(no_documents).count() == 0
    assert repeats.without_repeats(no_documents).count() == 0
    assert sharding.shuffle_into_shards(no_documents, 8, ["doc_id"]).count() == 0
    assert fingerprints.fingerprint_documents(no_documents).count() == 0
    assert mixing.taken_words(no_documents).count() == 0
    assert mixing.mixed_documents(no_documents).count() == 0
    assert packing.pack_documents(no_documents).count() == 0
    assert token_counts.count_tokens(no_documents, model("piece_bpe_32k.model")).count() == 0
    assert toxicity.score(no_documents, labels).count() == 0


def test_columns_with_any_name_are_carried_along(spark, odd_documents):
    """The other columns bear names that the operators use inside."""
    names = ["doc", "text_key", "runs", "size", "row", "all_key", "taken", "_words", "_size", "_hash", "_row", "score", "node", "component",
             "source_size", "target", "slot", "words", "minimizer", "carried_0", "a.b"]
    documents = odd_documents.select("doc_id", "text", "source").toDF("doc_id", "Text", "source")
    documents = documents.select("*", *(F.lit(n).alias(n) for n in names))
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    plain = documents.select("doc_id", "Text", "source")
    for operator in (lambda d: toxicity.keep_clean(d, labels), near_duplicates.without_near_duplicates, repeats.without_repeats,
                     mixing.mixed_documents):
        found = operator(documents)
        assert found.columns == documents.columns
        rows = found.collect()
        assert rows and all(list(r[3:]) == names for r in rows)
        assert len(rows) == operator(plain).count()


# Near duplicates

def brute_components(rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for _, text in rows:
        words = WORD.findall(text.translate(lower))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = defaultdict(lambda: None)
    for (doc, _), g in zip(rows, group):
        if doc is not None and (least[g] is None or doc < least[g]):
            least[g] = doc
    return Counter((doc, len(s), least[g] if s else doc) for (doc, _), s, g in zip(rows, sets, group))


def found_components(documents):
    found = near_duplicates.near_duplicates(documents).collect()
    assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in found)
    return Counter((r.doc_id, r.n_shingles, r.component_id) for r in found)


def test_near_duplicates_of_odd_documents(odd_documents):
    assert found_components(odd_documents) == brute_components(texts_of(odd_documents))


def test_near_duplicates_in_loose_groups(spark, monkeypatch):
    """Copies with random edits, many of which are linked only through other copies."""
    rng = random.Random(5)
    rows = []
    for group in range(6):
        base = [f"w{group}x{i}" for i in range(120)]
        for _ in range(25):
            words = [w if rng.random() > rng.choice([0.0, 0.02, 0.04, 0.06]) else f"e{rng.random()}" for w in base]
            rows.append((len(rows), " ".join(words)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    expected = brute_components(rows)
    assert found_components(documents) == expected
    monkeypatch.setattr(near_duplicates.in_blocks, "__defaults__", (7,))  # groups that fill several blocks
    monkeypatch.setattr(near_duplicates, "SHINGLES", 300)
    assert found_components(documents) == expected


def test_one_copy_of_repeated_rows_stays_in_the_corpus(spark):
    texts = [" ".join(f"{name}{i}" for i in range(90)) for name in ("same", "none", "near", "both", "only")]
    rows = [(1, texts[0])] * 3 + [(None, texts[1])] * 4 + [(7, texts[2] + " end"), (6, texts[2]), (None, texts[2])]
    rows += [(1, texts[3]), (1, texts[3] + " end"), (9, texts[4]), (8, None), (8, None), (None, " ")]
    documents = spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows],
                                      "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents.repartition(3), "")
    found = Counter((r.doc_id, (r.text or "").removesuffix(" end")) for r in kept.collect())
    assert found == Counter([(1, texts[0]), (None, texts[1]), (6, texts[2]), (1, texts[3]), (9, texts[4]), (8, ""), (8, ""), (None, " ")])
    left = corpus_pipeline.drop_repeated_text(spark, kept, "").filter("n_chars > 1")
    assert sorted(r.text.removesuffix(" end") for r in left.collect()) == sorted(texts)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 10) for i in range(10, 41)} | {(i, 100) for i in range(100, 140)}


# Repeated text

def brute_repeats(rows, length):
    data = [(doc, text.encode()) for doc, text in rows]
    seen = Counter(b[i:i + length] for _, b in data for i in range(len(b) - length + 1))
    out = Counter()
    for doc, b in data:
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out[(doc, len(b), len(b) - len(kept), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
             hashlib.sha256(kept).hexdigest())] += 1
    return out


@pytest.mark.parametrize("length", [20, 200])
def test_repeats_match_a_count_of_all_strings(odd_documents, length):
    found = Counter(map(tuple, repeats.remove_repeats(odd_documents, length).collect()))
    assert found == brute_repeats(texts_of(odd_documents), length)


def test_large_groups_are_divided(odd_documents, spark, monkeypatch):
    """Among them one very common line, with and without the same surroundings, and rows of dashes."""
    rng = random.Random(8)
    line, ends = "this line stands in almost every document of the table ", ["same end " * 4, "other end " * 5]
    rows = [(i, f"{rng.random()} {rng.choice(['before ', ''])}{line}{rng.choice([*ends, str(rng.random()) * 3])}" + "-" * (i * 3)) for i in range(120)]
    monkeypatch.setattr(repeats.repeated_spans, "__defaults__", (12, 3))
    for documents in (odd_documents, spark.createDataFrame(rows, "doc_id long, text string")):
        found = Counter(map(tuple, repeats.remove_repeats(documents, 50).collect()))
        assert found == brute_repeats(texts_of(documents), 50)


def test_cut_texts_keep_whole_characters_and_columns(odd_documents):
    left = repeats.without_repeats(odd_documents, 50)
    assert left.columns == odd_documents.columns
    assert "one" in {r.text for r in left.collect()}


# Sharding

def test_shards_are_exact_and_reproducible(odd_documents, spark):
    for rows, keys in ((odd_documents, ["doc_id", "text"]), (spark.range(1000).withColumnRenamed("id", "doc_id"), ["doc_id"])):
        found = sharding.shuffle_into_shards(rows, 8, keys)
        shards = defaultdict(list)
        for r in found.collect():
            shards[r.shard].append(r.slot)
        assert max(map(len, shards.values())) - min(len(shards[s]) for s in range(8)) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in shards.values())
        again = sharding.shuffle_into_shards(rows.repartition(5), 8, keys)
        assert Counter((r.doc_id, r.shard, r.slot) for r in found.collect()) == Counter(
            (r.doc_id, r.shard, r.slot) for r in again.collect())


def test_communication_matrix_has_its_margins_and_mean():
    counts, sizes = [30, 0, 50, 20], [40, 35, 25]
    total = np.zeros((4, 3))
    for seed in range(400):
        matrix = np.array(sharding.communication_matrix(counts, sizes, seed))
        assert matrix.sum(axis=1).tolist() == counts and matrix.sum(axis=0).tolist() == sizes
        total += matrix
    assert np.abs(total / 400 - np.outer(counts, sizes) / 100).max() < 0.6


def test_running_start_adds_up_what_comes_before(spark):
    rows = spark.range(500).selectExpr("id", "if(id % 3 = 0, null, id % 2) g", "xxhash64(id) h")
    seen = defaultdict(int)
    for r in running_start(rows, ["g"], "h", rows["id"], "start").orderBy("h").collect():
        assert r.start == seen[r.g]
        seen[r.g] += r.id


# Fingerprints

def test_fingerprints_use_the_next_document(odd_documents):
    rows = sorted(texts_of(odd_documents), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    expected = Counter()
    for (doc, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        expected[(doc, len(text), hashlib.sha256(edited.encode()).hexdigest(),
                  *(f"{f:016x}" for f in fingerprints.simhash([text.encode(), edited.encode()]).tolist()))] += 1
    found = fingerprints.fingerprint_documents(odd_documents).collect()
    assert Counter(tuple(r)[:5] for r in found) == expected
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)


def test_all_fingerprints_within_the_radius_are_found(spark):
    rng = np.random.default_rng(2)
    prints = rng.integers(-2**63, 2**63 - 1, 60)
    prints = np.r_[prints, [p ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 6), False)) for p in prints]]
    expected = {(min(a, b), max(a, b)) for i, a in enumerate(prints.tolist()) for b in prints[:i].tolist()
                if a != b and bin((a ^ b) & (2**64 - 1)).count("1") <= 3}
    rows = spark.createDataFrame([(p,) for p in prints.tolist()] + [(None,), (int(prints[0]),)], "fingerprint long")
    found = [(r.a, r.b) for r in fingerprints.within_radius(rows, 3).collect()]
    assert len(found) == len(expected) and set(found) == expected
    near = Counter(p for pair in expected for p in pair)
    named = rows.dropna().selectExpr("lpad(lower(hex(fingerprint)), 16, '0') fingerprint", "fingerprint number")
    counted = fingerprints.with_near_counts(named).collect()
    assert len(counted) == len(prints) + 1 and max(near.values()) > 0
    assert all(r.n_near == near[r.number] for r in counted)


def test_documents_are_ordered_alike_in_any_number_of_ranges(spark, monkeypatch):
    rows = [(i * 7919 % 100_003, f"text {i} " * (i % 5)) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(fingerprints.fingerprint_documents(documents).collect())
    monkeypatch.setattr(fingerprints, "FEWEST", 3)
    assert Counter(fingerprints.fingerprint_documents(documents).collect()) == found


# Mixing

def test_mix_reaches_its_targets(spark, odd_documents):
    rows = [(i, " ".join(["w"] * (i % 90 + 1)), f"s{i % 7 if i % 3 else 0}" if i % 11 else None) for i in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.taken_words(documents).toPandas()
    found["source"] = found.doc_id.map({i: s for i, _, s in rows}).fillna("-")
    for _, group in found.groupby("source"):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= 1
        assert group["size"].sum() == group.source_size.iloc[0]
    assert (found.taken <= 3 * found["size"]).all()
    again = mixing.taken_words(documents.repartition(3)).toPandas()
    assert abs(again.taken.sum() - found.taken.sum()) <= 8
    odd = mixing.taken_words(odd_documents).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.taken <= 3 * r["size"] for r in odd)


def test_rare_sources_reach_their_targets(spark):
    rows = [(i, "w " * 400, f"a{i % 3}") for i in range(300)] + [(1000 + i, "w " * (5 + i), f"rare{i}") for i in range(40)]
    found = mixing.taken_words(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    rare = found[found.doc_id >= 1000]
    assert len(rare) == 40 and (rare.taken == 3 * rare["size"]).all()
    common = found[found.doc_id < 1000].groupby(found.doc_id % 3)
    assert all(abs(g.taken.sum() - g.target.iloc[0]) <= 1 for _, g in common)


def test_the_mix_does_not_depend_on_how_the_table_is_split(spark):
    rows = [(i // 2 if i % 5 else None, " ".join(["w"] * (i % 90 + 1)), f"s{i % 3}", i % 4) for i in range(1500)]
    documents = spark.createDataFrame(rows + rows[:300], "doc_id long, text string, source string, other int")
    split = [documents.coalesce(1), documents.repartition(3), documents.repartition(7, "text")]
    taken = [Counter(map(tuple, mixing.taken_words(d).collect())) for d in split]
    assert taken[0] == taken[1] == taken[2]
    mixed = [Counter(map(tuple, mixing.mixed_documents(d).collect())) for d in split[:2]]
    assert mixed[0] == mixed[1]
    words = Counter()
    for (doc, text, _, _), n in mixed[0].items():
        words[doc] += n * len(WORD.findall(text))
    assert words == sum((Counter({r[0]: r[4] * n}) for r, n in taken[0].items()), Counter())


def test_mixed_documents_hold_the_words_taken(odd_documents):
    taken = sum(r.taken for r in mixing.taken_words(odd_documents).collect())
    mixed = mixing.mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == taken


def test_targets_stop_at_three_times_the_source():
    targets = mixing.capped_targets({"a": 10, "b": 100, "c": 890}, {"a": 5, "b": 2, "c": 1})
    assert targets == {"a": 30.0, "b": 300.0, "c": 670.0}


# Tokens

def test_packed_pieces_rebuild_every_document(odd_documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(model("byte_bpe_50k.json"))
    expected = Counter()
    for doc, text in texts_of(odd_documents):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        first = len(ids) % 1024 or 1024
        cuts = [0, *range(first, len(ids), 1024), len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[(doc, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))] += 1
    found = packing.pack_documents(odd_documents).collect()
    assert Counter(tuple(r)[:5] for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= -(-sum(r.length for r in found) // 1024) + 1


def test_best_fit_plan_wastes_little():
    rng = random.Random(1)
    lengths = [rng.randint(1, 1024) for _ in range(20000)]
    plan = packing.best_fit_plan(Counter(lengths), 1024)
    assert Counter({n: sum(p[2] for p in plan if p[0] == n) for n in set(lengths)}) == Counter(lengths)
    assert max(p[3] + p[2] for p in plan) <= 1.005 * sum(lengths) / 1024 + 1


def test_token_counts_equal_the_library(odd_documents):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model("piece_bpe_32k.model"))
    found = token_counts.count_tokens(odd_documents, model("piece_bpe_32k.model"), limit=100).collect()
    assert Counter(map(tuple, found)) == Counter(
        (doc, len(t.encode()), len(library.encode(t)), len(library.encode(t)) > 100) for doc, t in texts_of(odd_documents))
    counter, rng = token_counts.counter(model("piece_bpe_32k.model")), random.Random(4)
    texts = ["".join(rng.choice("the ingato\n▁éß0 ") for _ in range(n)) for n in range(300)] + [" " * n + "a" for n in range(50)]
    assert counter.count(texts) == [len(library.encode(t)) for t in texts]


# Toxicity

def test_toxicity_learns_from_the_training_rows_only(spark):
    """Made-up texts, where one invented word marks the toxic ones."""
    rng = random.Random(9)
    rows = []
    for i in range(1500):
        words, toxic = [f"w{rng.randint(0, 300)}" for _ in range(40)], int(rng.random() < 0.2)
        if toxic:
            words[rng.randint(0, 39)] = "grobbish"
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lying = table.selectExpr("doc_id", "if(crc32(cast(cast(doc_id as string) as binary)) % 5 = 0, 1 - toxic, toxic) toxic")
    found = toxicity.score(table, lying).toPandas().merge(table.toPandas(), on="doc_id")
    assert (found.held_out == [zlib.crc32(str(i).encode()) % 5 == 0 for i in found.doc_id]).all()
    held = found[found.held_out]
    assert (held.predicted == held.toxic).mean() > 0.97
    assert (found.predicted == (found.score >= 0.5)).all()


def test_toxicity_without_labels_rejects_nothing(odd_documents, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score(odd_documents, labels).collect()} == {0.0}
    assert toxicity.keep_clean(odd_documents, labels).count() == odd_documents.count()
