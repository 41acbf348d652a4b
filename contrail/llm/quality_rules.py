"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once. The ledger holds the measurements and one long whose bits say
which rules a document fails. Policies are named sets of rules, so another policy, or the
effect of one rule, is read from the ledger without touching a text again.

All steps are SQL functions on one row, without a shuffle. Words are runs of characters other
than the space and 0x09 to 0x0D. Null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Rules by name, each true for a document that fails it. A rule's place is its bit; new ones go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}

#: Versions of the decision what to keep. A version never changes once it has been used.
POLICIES = {
    "length-and-repetition-1": ["few_words", "repeated_words"],
    "prose-1": ["few_words", "repeated_words", "symbols", "word_length", "repeated_lines"],
}
CURRENT = "prose-1"


def mask(policy: str = CURRENT) -> int:
    """The bits of the rules in a policy."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, "")).cast("long")


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id`` and six counts for every document.

    n_words; word_chars: characters in words; n_symbols: characters of ``#*$%&|<>``; n_lines:
    lines with a word; n_dup_lines: those equal to an earlier one; n_repeat_words: words inside
    windows of three words that occur twice or more in the text. Windows are compared by the
    64-bit hashes of their words. Repeats are found by sorting the windows of a text, so long
    texts take little more time a word than short ones.
    """
    text = F.col("_text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANK)) != "")
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    rows = rows.select(
        "doc_id", _without(text, BLANK).alias("word_chars"), (F.length(text) - _without(text, SYMBOLS)).alias("n_symbols"),
        lines.alias("_lines"), F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("_words"))
    rows = rows.select(
        "doc_id", "word_chars", "n_symbols", F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_first"))
    kept = ["doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]

    n = F.size("_first")
    windows = F.slice(F.arrays_zip(
        "_first", F.slice("_first", 2, n).alias("_second"), F.slice("_first", 3, n).alias("_third"),
        F.sequence(F.lit(0), n).alias("_at")), 1, F.greatest(n - 2, F.lit(0)))
    rows = rows.select(*kept, F.sort_array(windows).alias("_windows"))
    # Equal windows are neighbours now; each pair of them gives two places.
    pairs = F.arrays_zip("_windows", F.slice("_windows", 2, F.size("_windows")).alias("_next"))
    same = F.filter(pairs, lambda p: (p["_windows"]["_first"] == p["_next"]["_first"])
                    & (p["_windows"]["_second"] == p["_next"]["_second"])
                    & (p["_windows"]["_third"] == p["_next"]["_third"]))
    places = F.flatten(F.transform(same, lambda p: F.array(p["_windows"]["_at"], p["_next"]["_at"])))
    rows = rows.select(*kept, F.sort_array(F.array_distinct(places)).alias("_places"))
    # A window adds its three words, less those that the next repeated window covers too.
    steps = F.arrays_zip("_places", F.slice("_places", 2, F.size("_places")).alias("_next"))
    covered = F.aggregate(steps, F.lit(0).cast("long"), lambda total, p: total + F.least(
        F.coalesce(p["_next"] - p["_places"], F.lit(3)), F.lit(3)))
    return rows.select(*kept, covered.alias("n_repeat_words"))


def ledger(documents: DataFrame) -> DataFrame:
    """The measurements of every document and ``failures``, the bits of the rules it fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured(documents).withColumn("failures", failures.cast("long"))


def passes(policy: str = CURRENT) -> Column:
    """True for ledger rows that fail no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(entries: DataFrame, policy: str = CURRENT) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``n_failed`` and ``n_failed_alone``.

    n_failed_alone counts the documents that would be kept without that rule. The ledger is
    first reduced to one row for each set of failed rules.
    """
    failed = F.col("failures").bitwiseAND(F.lit(mask(policy)))
    sets = entries.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    names = list(RULES)
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long").alias("bit"))
                      for rule in POLICIES[policy]])
    each = sets.select("failed", "n", F.inline(rules))
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_failed_alone"))
