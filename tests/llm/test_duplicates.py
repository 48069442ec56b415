"""Repeated strings, repeated lines and near copies, against brute force on small corpora."""

import random
import time
from collections import Counter

import numpy as np
from conftest import sentence

from servq.llm import components, line_windows, near_duplicates, repeated_strings


def _without_earlier_strings(rows, n=100):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = text.encode()
        cover = bytearray(len(data))
        for i in range(len(data) - n + 1):
            if data[i : i + n] in seen:
                cover[i : i + n] = b"\1" * n
            seen.add(data[i : i + n])
        kept = bytes(b for b, c in zip(data, cover) if not c)
        out[doc_id] = (len(data) - len(kept), sum(c and not (i and cover[i - 1]) for i, c in enumerate(cover)), kept)
    return out


def test_repeated_strings_equal_brute_force(spark):
    rng = random.Random(1)
    base = "".join(rng.choice("abcdé ") for _ in range(2000))
    rows = []
    for i in range(150):
        start = rng.randint(0, 1900)
        rows.append((i, base[start : start + rng.randint(0, 600)] + sentence(rng, rng.randint(0, 9))))
    rows += [(500, "a" * 900), (501, "ab" * 300), (502, "a" * 99), (503, "a" * 100), (504, ""), (505, base), (506, base)]
    result = repeated_strings.without_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in result} == _without_earlier_strings(rows)


def test_strings_around_a_common_phrase_are_split_by_a_second_anchor(spark, monkeypatch):
    monkeypatch.setattr(repeated_strings, "HOT_BYTES", 2000)  # so that a few dozen documents suffice
    rng = random.Random(7)
    phrase = sentence(rng, 30)[:60]
    surroundings = [sentence(rng, 20) for _ in range(40)]
    rows = [(i, f"{rng.choice(surroundings)} {phrase} {rng.choice(surroundings)}") for i in range(300)]
    result = repeated_strings.without_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in result} == _without_earlier_strings(rows)


def test_second_anchors_cut_runs_into_small_shares():
    rng = random.Random(8)
    phrase = sentence(rng, 30)[:60]
    texts = [f"{sentence(rng, 30)} {phrase} {sentence(rng, 30)}".encode() for _ in range(300)]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    anchor, at, _, begins, ends = repeated_strings.anchored_runs(data, offsets)
    common, times = np.unique(anchor, return_counts=True)
    hot = anchor == common[times.argmax()]
    assert hot.sum() > 150
    second, run, begin, end = repeated_strings.runs_by_second_anchor(data, at[hot], begins[hot], ends[hot])
    starts = lambda b, e: sorted(s for x, y in zip(b, e) for s in range(x, y - 99))
    assert starts(begin, end) == starts(begins[hot], ends[hot])  # the same strings, each once
    sizes = {k: int((end - begin)[second == k].sum()) for k in set(second.tolist())}
    assert max(sizes.values()) < 0.4 * (ends - begins)[hot].sum()


def test_common_prefixes_equal_sorted_suffixes():
    rng = np.random.default_rng(2)
    for n in range(2, 90):
        text = np.append(rng.integers(1, 4, n), 0).astype(np.uint8)
        order, shared = repeated_strings.common_prefix_classes(text, 5)
        data = text.tobytes()
        for before, here, same in zip(order, order[1:], shared[1:]):
            a, b = data[before : before + 5], data[here : here + 5]
            assert same == (a == b and len(a) == 5)


def test_long_common_prefixes_equal_sorted_suffixes():
    rng = np.random.default_rng(3)
    for length in (1, 8, 9, 12, 30):
        for n in range(2, 120, 3):
            half = rng.integers(1, 3, n)
            text = np.concatenate([half, half, [0]]).astype(np.uint8)
            order, shared = repeated_strings.common_prefix_classes(text, length)
            data = text.tobytes()
            for before, here, same in zip(order, order[1:], shared[1:]):
                a, b = data[before : before + length], data[here : here + length]
                assert same == (a == b and len(a) == length)


def test_common_prefixes_take_few_sorts_worth_of_time():
    rng = random.Random(5)
    text = " ".join(sentence(rng, 12) for _ in range(2500))[:150_000] * 2
    text = np.append(np.frombuffer(text.encode(), np.uint8), 0).astype(np.uint8)
    numbers = np.random.default_rng(5).permutation(len(text))

    def seconds(work):
        begin = time.process_time()
        work()
        return time.process_time() - begin

    sort = min(seconds(lambda: np.sort(numbers, kind="stable")) for _ in range(5))
    assert min(seconds(lambda: repeated_strings.common_prefix_classes(text)) for _ in range(5)) < 11 * sort


def test_repeated_strings_of_odd_and_no_rows(odd_docs, no_docs):
    rows = repeated_strings.without_repeated_strings(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.n_bytes == r.n_removed + len(r.kept) for r in rows)
    assert {r.n_removed for r in rows if r.doc_id == 5} == {next(r.n_bytes for r in rows if r.doc_id == 5)}  # the null id is earlier
    assert repeated_strings.without_repeated_strings(no_docs).count() == 0


def test_repeated_lines_leave_the_first_place(spark):
    docs = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "a\nb"), (4, "\n\n\n\n"), (5, "q\nq\nq\nq\nq"), (6, "\n\n\n\n"), (7, None)]
    result = line_windows.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in result.collect()} == {
        1: "a\nb\nc\nd", 2: "x\ny", 3: "a\nb", 4: "\n\n\n\n", 5: "q", 6: "\n\n\n\n", 7: None}


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(11)
    lines = ["a", "b", "c", "", " ", "\t", "\r", "d e"]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 12)))) for i in range(200)]
    seen, expected = set(), {}
    for doc_id, text in docs:
        own = text.split("\n")
        removed = set()
        for i in range(len(own) - 2):
            window = tuple(own[i : i + 3])
            if window in seen:
                removed |= {i, i + 1, i + 2}
            if "".join(window).strip():
                seen.add(window)
        expected[doc_id] = "\n".join(line for i, line in enumerate(own) if i not in removed)
    result = line_windows.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in result} == expected


def test_repeated_lines_of_odd_and_no_rows(odd_docs, no_docs):
    result = line_windows.remove_repeated_lines(odd_docs)
    assert result.count() == odd_docs.count() and set(odd_docs.columns) <= set(result.columns)
    assert line_windows.remove_repeated_lines(no_docs).count() == 0


def _bag(text):
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_copies_form_the_classes_of_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        words = sentence(rng, 120).split()
        for edits in (0, 0, 1, 1, 2, 3, 6, 15):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = sentence(rng, 1)
            texts.append(" ".join(copy))
    bags, root = [_bag(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sum((bags[i] & bags[j]).values()) >= 0.8 * sum((bags[i] | bags[j]).values()):
                old, new = sorted((root[i], root[j]), reverse=True)
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == dict(enumerate(root))


def test_copies_that_are_alike_only_through_their_original_form_one_class(spark):
    rng = random.Random(6)
    docs, classes = [], {}
    for group in range(3):
        words = sentence(rng, 400).split()
        texts = [" ".join(words)]
        for _ in range(80):
            at = rng.randrange(370)
            texts.append(" ".join(words[:at] + sentence(rng, 28).split() + words[at + 28 :]))
        rng.shuffle(texts)
        classes |= {len(docs) + i: len(docs) for i in range(len(texts))}
        docs += enumerate(texts, len(docs))
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == classes


def test_near_copies_are_found_among_many_unlike_texts_with_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)  # so that bands have several blocks
    rng = random.Random(8)
    passage = sentence(rng, 150)
    texts = [f"{passage} {sentence(rng, 75)}" for _ in range(300)]
    chains = []
    for i in range(0, 300, 10):  # a copy with a new end, and a copy of that with a new beginning
        words = texts[i].split()
        copy = words[:-18] + sentence(rng, 18).split()
        chains.append((i, len(texts), len(texts) + 1))
        texts += [" ".join(copy), " ".join(sentence(rng, 18).split() + copy[18:])]
    bags = [_bag(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = sum((bags[i] & bags[j]).values())
            if common >= 0.8 * (sum(bags[i].values()) + sum(bags[j].values()) - common):
                old, new = sorted((root[i], root[j]), reverse=True)
                root = [new if r == old else r for r in root]
    assert all(root[a] == root[b] == root[c] for a, b, c in chains) and len(set(root)) == 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == dict(enumerate(root))


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(4)
    common = np.repeat(rng.integers(0, 2**63, 300, dtype=np.uint64), rng.integers(1, 9, 300))
    own = [np.repeat(rng.integers(0, 2**63, 100, dtype=np.uint64), 3) for _ in range(2)]
    bags = [np.concatenate([common, o]) for o in own]
    both = near_duplicates.signatures(np.concatenate(bags), np.repeat([0, 1], [len(b) for b in bags]), 2, slots=4000)
    assert abs((both[0] == both[1]).mean() - len(common) / (len(common) + 600)) < 0.03


def test_near_copies_of_odd_and_no_rows(odd_docs, no_docs):
    classes = near_duplicates.near_duplicate_classes(odd_docs)
    assert classes.count() == odd_docs.count()
    kept = near_duplicates.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.where("doc_id in (5, 6)").count() == 1
    assert near_duplicates.without_near_duplicates(no_docs).count() == 0


def test_components_follow_long_paths(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}
