"""Corpora made up for the tests, with the odd rows that every step has to take."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, target string"


def sentence(rng, words=12):
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and repeated ids, null, empty, blank, short and long texts, repeated rows, clashing column names."""
    rng = random.Random(5)
    long = "\n".join(sentence(rng) for _ in range(400))
    shared = "\n".join(sentence(rng) for _ in range(4))
    texts = [None, "", " \n\t ", "one", "é", long, long, shared, shared + "\nnew", "x" * 5000, "日本語 " * 50, shared]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, None, i, "t") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, long, "en", "s1", 1, 1, "t"), (None, None, None, None, None, None, None), (3, "other text", "en", "s", 1, 1, "")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
