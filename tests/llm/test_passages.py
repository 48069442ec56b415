"""Repeated passages against brute force on small corpora."""

import random

import numpy as np
from conftest import sentence

from servq.llm import repeated_passages, text_hashing


def _without_earlier_passages(rows, n):
    first = {}
    split = {doc_id: (text or "").encode().split() for doc_id, text in rows}
    for doc_id in sorted(split):
        for i in range(len(split[doc_id]) - n + 1):
            first.setdefault(tuple(split[doc_id][i : i + n]), doc_id)
    out = {}
    for doc_id, words in split.items():
        covered = {i + k for i in range(len(words) - n + 1) if first[tuple(words[i : i + n])] < doc_id for k in range(n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in covered).decode()
        out[doc_id] = (len(words), len(covered), kept)
    return out


def _corpus(seed):
    rng = random.Random(seed)
    base = sentence(rng, 400).split()
    rows = []
    for i in range(120):
        at = rng.randint(0, 380)
        rows.append((i * 7 % 120, rng.choice([" ", "\n", "\t "]).join(base[at : at + rng.randint(0, 60)]) + " " + sentence(rng, rng.randint(0, 30))))
    few = " ".join(rng.choice("ab") for _ in range(200))
    return rows + [(500, few), (501, few[7:]), (502, "a " * 60), (503, "a " * 13), (504, "a " * 12), (505, None), (506, " "), (507, "é b " * 20), (508, "é b " * 20)]


def test_repeated_passages_equal_brute_force(spark):
    for n in (13, 30):
        rows = _corpus(n)
        result = repeated_passages.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), n)
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in result.collect()} == _without_earlier_passages(rows, n)


def test_levels_double_up_to_the_full_length():
    assert repeated_passages.levels(13) == [7, 13]
    assert repeated_passages.levels(50) == [7, 13, 25, 50]
    assert repeated_passages.levels(3) == [3]


def test_windows_are_represented_by_shorter_ones_inside_them():
    words = text_hashing.mixed(np.arange(100, dtype=np.uint64) % np.uint64(40))
    places, hashes = repeated_passages.windows_by_level(words, np.array([0, 50, 50, 100]), [4, 7, 13])
    assert places[2].tolist() == [*range(38), *range(50, 88)]
    for shorter, longer, length, room in ((0, 1, 4, 7), (1, 2, 7, 13)):
        assert (places[shorter] >= places[longer]).all() and (places[shorter] + length <= places[longer] + room).all()
    same = hashes[2][:, None] == hashes[2][None, :]
    assert same.sum() > len(same) and all((h[:, None] == h[None, :])[same].all() for h in hashes)


def test_repeated_passages_of_odd_and_no_rows(odd_docs, no_docs):
    rows = repeated_passages.without_repeated_passages(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.n_words == r.n_removed + len(r.kept.encode().split()) for r in rows)
    assert {r.n_removed == r.n_words for r in rows if r.doc_id == 5} == {True}  # the null id is earlier
    assert repeated_passages.without_repeated_passages(no_docs).count() == 0
