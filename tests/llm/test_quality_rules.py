"""Quality rules against counts in plain Python."""

import re
from collections import Counter

from contrail.llm import quality_rules
from tests.conftest import sf_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
            len(lines))


def test_measurements_match_plain_counts(spark, odd_documents):
    documents = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet")
    for table in (odd_documents, documents):
        expected = sorted((str(r.doc_id), *counted(r.text)) for r in table.select("doc_id", "text").collect())
        found = quality_rules.measured(table).collect()
        assert sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_lines)
                      for r in found) == expected


def test_ledger_and_policies(spark, no_documents):
    prose = " ".join(f"some{i} words{i * 7 % 100}" for i in range(60))
    texts = [prose, "short", prose + " # * #" * 30, "again and again " * 40, (prose + "\n") * 9]
    entries = quality_rules.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).cache()
    names = list(quality_rules.RULES)
    failed = {r.doc_id: [n for i, n in enumerate(names) if r.failures >> i & 1] for r in entries.collect()}
    assert failed == {0: [], 1: ["few_words"], 2: ["symbols"], 3: ["repeated_words"],
                      4: ["repeated_words", "repeated_lines"]}
    assert [r.doc_id for r in entries.where(quality_rules.passes()).collect()] == [0]
    effect = {r["rule"]: (r.n_failed, r.n_failed_alone) for r in quality_rules.ablation(entries).collect()}
    assert effect == {"few_words": (1, 1), "repeated_words": (2, 1), "symbols": (1, 1), "word_length": (0, 0), "repeated_lines": (1, 0)}
    assert quality_rules.ledger(no_documents).count() == 0


def test_no_python_in_the_plan(spark, odd_documents):
    plan = quality_rules.ledger(odd_documents)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan.replace("InMemoryRelation", "").split("InMemoryTableScan")[0]
