"""The conversation trie against a plain count of all beginnings."""

import hashlib
import random

import numpy as np

from servq.llm import conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def beginnings(conversations):
    """(conv_id, depth, ...) of every distinct beginning of ``conversations``, id -> [(role, text), ...]."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    children, rows = {}, set()
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        found = [below(c) for c in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(f[0] for f in found) or 1, own + sum(f[1] for f in found)

    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), len(children.get(node, [])), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_conversations(seed, n=300):
    """Invented chats of a few short turns, many with the same beginning."""
    rng = random.Random(seed)
    out = {}
    for i in range(n):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["hi", "é?", "no", ""])) for _ in range(rng.randint(0, 6))]
        out[i * 3 - 100] = [("system", "be kind")] * rng.choice([0, 1, 1, 7]) + turns
    return out


def test_trie_equals_plain_count(spark):
    conversations = made_up_conversations(1)
    rows = [(c, d, role, text) for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    found = conversation_trie.prefix_trie(conversation_trie.conversation_turns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ))
    with_turns = {c: turns for c, turns in conversations.items() if turns}
    assert {tuple(r) for r in found.select(COLUMNS).collect()} == beginnings(with_turns)


def test_exit_nodes_are_the_longest_beginnings_in_the_trie():
    rng, trie, kept = random.Random(2), conversation_trie.ZFastTrie(), set()
    for _ in range(120):
        turns = tuple([7] * rng.choice([0, 5, 33]) + [rng.randint(0, 2) for _ in range(rng.randint(0, 9))])
        path = conversation_trie.prefix_hashes(np.array(turns, np.uint64))
        node = trie.exit_node(path)
        ends = {k[:d] for k in kept for d in range(len(k) + 1) if k[:d] in kept or len({o[: d + 1] for o in kept if o[:d] == k[:d]}) > 1} | {()}
        assert node.depth == max(len(e) for e in ends if turns[: len(e)] == e)
        if turns not in kept:
            trie.insert(path, [0] * len(path), (0, 1, ""))
            kept.add(turns)


def test_two_fattest_is_divisible_by_the_highest_power_of_two():
    power = lambda x: x & -x
    for a in range(40):
        for b in range(a + 1, 41):
            assert power(conversation_trie.two_fattest(a, b)) == max(power(x) for x in range(a + 1, b + 1))


def test_odd_and_no_conversations(spark):
    schema = "conv_id long, turn long, role string, text string, node long, turns string"
    long = "word " * 50_000
    rows = [
        (1, None, None, None, 1, ""), (1, 0, "user", long, 1, ""), (1, 0, "user", long, 1, ""), (2, 3, "", "", 1, ""),
        (None, 1, "user", "lost", 1, ""), (3, 1, "a", "b", None, None), (3, 1, "a", "b", None, None),
    ]
    turns = conversation_trie.conversation_turns(spark.createDataFrame(rows, schema))
    found = {tuple(r) for r in conversation_trie.prefix_trie(turns).select(COLUMNS).collect()}
    assert found == beginnings({1: [("", ""), ("user", long), ("user", long)], 2: [("", "")], 3: [("a", "b")] * 2})
    assert conversation_trie.prefix_trie(conversation_trie.conversation_turns(spark.createDataFrame([], schema))).count() == 0
