import os

import pytest

# One thread per Python worker, as on executors.
os.environ.setdefault("OMP_NUM_THREADS", "1")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, score string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls in every column, empty, blank, long and repeated texts, and
    extra columns with clashing names."""
    line = "the quick brown fox jumps over the lazy dog and runs away again "
    long = " ".join(f"word{i % 997}x{i}" for i in range(4000))
    texts = [line * 6, line * 6, None, "", " \n\t ", "one", "one two three", long, long + " end", "ünï çødé 漢字 😀" * 9,
             line * 5 + "tail", "a  b   c\n d" * 40, "x" * 3000]
    rows = [(i, t, "en", f"s{i % 4}", None, "x", "y") for i, t in enumerate(texts)]
    rows += [(None, line * 3, None, None, None, None, None), (5, "one", "en", "s1", 3, "x", "y"),
             (5, "one", "en", "s1", 3, "x", "y"), (30, "A b C d E f g", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
