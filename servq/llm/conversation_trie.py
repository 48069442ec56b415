"""A prefix trie of conversations, for training that computes shared beginnings once.

Each task builds a z-fast trie of the conversations of one range of the sort
order.  The trie is compacted: a node stands for a whole edge, and a
dictionary finds it by the hash of its handle, the beginning whose length is
the two-fattest number on the edge.  A fat binary search over these handles
finds where a conversation leaves the trie in a logarithm of its length.
Expanding the edges gives one row for each distinct beginning; beginnings that
neighbouring ranges share are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from servq.llm.tables import saved
from servq.llm.text_hashing import mixed

#: A task's trie holds about so many turns.
TASK_TURNS = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def prefix_hashes(turns: np.ndarray) -> list[int]:
    """Hashes of the first 0, 1, 2, ... turns, given a hash of each turn."""
    powers = np.cumprod(np.full(len(turns), _STEP))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(turns) * powers, dtype=np.uint64)])
    return mixed(sums + np.arange(len(sums), dtype=np.uint64)).view(np.int64).tolist()


def two_fattest(above: int, to: int) -> int:
    """The number in (above, to] that is divisible by the highest power of two."""
    return to & (-1 << (above ^ to).bit_length() - 1)


class Node:
    """An edge of the trie with the node at its end: the turns of one conversation between two depths."""

    __slots__ = ("top", "depth", "path", "sizes", "end", "children", "conv_id", "members", "leaves", "below")

    def __init__(self, top: int, depth: int, path: list[int], sizes: list[int]):
        self.top, self.depth, self.path, self.sizes = top, depth, path, sizes
        self.end: tuple[int, int, str] | None = None  # smallest id, number and digest of the conversations that end here
        self.children: dict[int, Node] = {}

    def handle(self) -> int:
        return self.path[two_fattest(self.top, self.depth)] if self.depth else self.path[0]

    def add_up(self) -> None:
        """Totals of the subtree; those of the children are there already."""
        children = self.children.values()
        first_ids = [c.conv_id for c in children] + ([self.end[0]] if self.end else [])
        self.conv_id = min(first_ids, default=None)
        self.members = sum(c.members for c in children) + (self.end[1] if self.end else 0)
        self.leaves = sum(c.leaves for c in children) or 1
        self.below = sum(c.below + (c.members - 1) * sum(c.sizes[c.top + 1 : c.depth + 1]) for c in children)


class ZFastTrie:
    """A compacted trie of sequences, each given by the hashes of its beginnings."""

    def __init__(self):
        self.root = Node(0, 0, prefix_hashes(np.zeros(0, np.uint64)), [0])
        self.by_handle = {self.root.handle(): self.root}

    def exit_node(self, path: list[int]) -> Node:
        """The deepest node that ``path`` goes all the way through, by fat binary search."""
        found, above = self.root, len(path) - 1
        while found.depth < above:
            fattest = two_fattest(found.depth, above)
            node = self.by_handle.get(path[fattest])
            if node is not None and node.depth < len(path) and node.path[node.depth] == path[node.depth]:
                found = node
            else:
                above = fattest - 1
        return found

    def insert(self, path: list[int], sizes: list[int], end: tuple[int, int, str]) -> None:
        """Adds a sequence that is not in the trie yet."""
        node = self.exit_node(path)
        edge = node.children.get(path[node.depth + 1]) if node.depth < len(path) - 1 else None
        if edge is not None:
            node = self._split(node, edge, path)
        if node.depth < len(path) - 1:
            leaf = Node(node.depth, len(path) - 1, path, sizes)
            node.children[path[node.depth + 1]] = self.by_handle[leaf.handle()] = leaf
            node = leaf
        node.end = end

    def _split(self, parent: Node, edge: Node, path: list[int]) -> Node:
        """A new node where ``path`` leaves ``edge``, found by halving."""
        same, differs = parent.depth + 1, min(edge.depth, len(path))
        while differs - same > 1:
            middle = (same + differs) // 2
            same, differs = (middle, differs) if edge.path[middle] == path[middle] else (same, middle)
        del self.by_handle[edge.handle()]
        upper = Node(parent.depth, same, edge.path, edge.sizes)
        parent.children[edge.path[parent.depth + 1]] = upper
        upper.children[edge.path[same + 1]] = edge
        edge.top = same
        self.by_handle[upper.handle()], self.by_handle[edge.handle()] = upper, edge
        return upper

    def expanded(self) -> Iterator[tuple]:
        """One row for each distinct beginning, with the columns of ``_NODE``."""
        nodes = [(self.root, None)]
        for node, _ in nodes:  # the list grows on the way, parents first
            nodes += [(child, node) for child in node.children.values()]
        for node, _ in reversed(nodes):
            node.add_up()
        for node, parent in nodes:
            children, digest, total = len(node.children), node.end and node.end[2], node.below
            for depth in range(node.depth, node.top if parent else -1, -1):
                total += (node.members - 1) * node.sizes[depth]
                above = parent.conv_id if parent and depth == node.top + 1 else node.conv_id
                yield (
                    node.path[depth], depth, node.path[depth - 1] if depth else None, node.conv_id, above if depth else None,
                    node.members, children, node.leaves, total, digest,
                )
                children, digest = 1, None


_NODE = {
    "node": "long", "depth": "long", "parent": "long", "conv_id": "long", "parent_conv_id": "long", "n_convs": "long",
    "n_children": "long", "n_leaves": "long", "saved_bytes": "long", "ends_sha256": "string",
}
_TASK = {"task": "long", "first": "array<long>", "last": "array<long>", "last_sizes": "array<long>"}
_ARROW = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _batch(rows: list[tuple], columns: dict[str, str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, _ARROW[k]) for c, k in zip(zip(*rows), columns.values())], names=list(columns))


def _tries(sequences: DataFrame) -> DataFrame:
    """The expanded tries of all tasks; the row of a task's root also has its first and last sequence in sort order."""
    columns = _NODE | _TASK

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, task, first, last = ZFastTrie(), TaskContext.get().partitionId(), None, None
        for batch in batches:
            for turns, sizes, *end in zip(*(batch[c].to_pylist() for c in ("turns", "sizes", "conv_id", "n", "ends_sha256"))):
                trie.insert(prefix_hashes(np.array(turns, np.int64).view(np.uint64)), [0, *sizes], tuple(end))
                first = turns if first is None else min(first, turns)
                last = (turns, sizes) if last is None else max(last, (turns, sizes))
        if first is None:
            return
        edges = {0: (first, *last)}
        rows = ((*row, task, *edges.get(row[1], (None, None, None))) for row in trie.expanded())
        while some := list(islice(rows, 20_000)):
            yield _batch(some, columns)

    return sequences.mapInArrow(build, _schema(columns))


def _shared_by_neighbours(tries: DataFrame) -> DataFrame:
    """What neighbouring tasks both count of the beginnings that they share, with the sign that takes it off.

    The last sequence of the one task and the first of the next share them.
    There is one row to compare for each task.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for last, sizes, following in zip(*(batch[c].to_pylist() for c in ("last", "last_sizes", "following"))):
                common = next((i for i, (a, b) in enumerate(zip(last, following)) if a != b), min(len(last), len(following)))
                path, total = prefix_hashes(np.array(last[:common], np.int64).view(np.uint64)), 0
                goes_on = common == len(last)  # a beginning of the next sequence, and so no leaf
                for depth in range(common, -1, -1):
                    total += sizes[depth - 1] if depth else 0
                    rows.append((path[depth], depth, -int(depth < common), -int(goes_on), total))
            if rows:
                yield _batch(rows, columns)

    columns = {k: _NODE[k] for k in ("node", "depth", "n_children", "n_leaves", "saved_bytes")}
    following = F.lead("first").over(Window.orderBy("task")).alias("following")
    pairs = tries.where("depth = 0").select("last", "last_sizes", following).where("following is not null")
    return pairs.mapInArrow(compare, _schema(columns))


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """One row (conv_id, turns, sizes) for each conversation of rows (conv_id, turn, role, text).

    ``turns`` are hashes of role and text in the order of ``turn``, null first;
    equal ones go by role, then hash.  ``sizes`` are the texts' UTF-8 bytes.
    Null roles and texts count as empty; rows without a conv_id are left out,
    and other columns are not used.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("hash"), F.octet_length(text).cast("long").alias("size"))
    ordered = conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("all")
    )
    return ordered.select("conv_id", F.col("all.hash").alias("turns"), F.col("all.size").alias("sizes"))


def _members(conversations: DataFrame) -> DataFrame:
    """For each distinct conversation (key): the smallest id, the number of ids, and their digest.

    A digest reads its ids in order, so one task has to go through all ids of a
    conversation; it gets them in strings of many and holds one at a time.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch["key"].to_numpy(), batch["conv_id"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            rows = [(int(keys[a]), int(ids[a]), b - a, ",".join(map(str, ids[a:b].tolist()))) for a, b in zip(cuts, cuts[1:]) if b > a]
            if rows:
                yield _batch(rows, columns | {"ids": "string"})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one: tuple | None = None
        for batch in batches:
            rows = []
            for key, first, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if open_one and open_one[0] == key:
                    open_one[3].update(f",{ids}".encode())
                    open_one = (key, open_one[1], open_one[2] + n, open_one[3])
                    continue
                if open_one:
                    rows.append((*open_one[:3], open_one[3].hexdigest()))
                open_one = (key, first, n, hashlib.sha256(ids.encode()))
            if rows:
                yield _batch(rows, columns | {"ends_sha256": "string"})
        if open_one:
            yield _batch([(*open_one[:3], open_one[3].hexdigest())], columns | {"ends_sha256": "string"})

    columns = {"key": "long", "conv_id": "long", "n": "long"}
    strings = (
        conversations.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
        .mapInArrow(join, _schema(columns | {"ids": "string"}))
    )
    return strings.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(
        digest, _schema(columns | {"ends_sha256": "string"})
    )


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations (conv_id, turns, sizes), the empty one included.

    Columns: ``conv_id``, the smallest of the conversations that begin so;
    ``depth`` in turns; ``parent_conv_id``, the ``conv_id`` of the beginning one
    turn shorter; ``n_convs``; ``n_children``, ways in which they go on;
    ``n_leaves``, beginnings at or below this one that none goes on from;
    ``saved_bytes``, text that need not be read again at or below this one;
    ``ends_sha256`` of the ids, in order and joined by commas, of those that
    end here.  Each conv_id has one row; no conversations give no beginnings.
    """
    spark = conversations.sparkSession
    rows = saved(conversations.withColumn("key", F.xxhash64(F.size("turns"), "turns")), "conversations")
    distinct = rows.groupBy("key").agg(F.first("turns").alias("turns"), F.first("sizes").alias("sizes"))
    n_turns = rows.agg(F.sum(F.size("turns"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_turns // TASK_TURNS)
    tries = saved(_tries(distinct.join(_members(rows), "key").drop("key").repartitionByRange(tasks, "turns")), "tries")
    counted = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
    nodes = saved(
        tries.drop("first", "last", "last_sizes").unionByName(_shared_by_neighbours(tries), allowMissingColumns=True)
        .groupBy("node", "depth")
        .agg(
            F.count("task").alias("tasks"), F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
            F.min("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in counted],
            F.coalesce(F.max("ends_sha256"), F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        ),
        "trie-nodes",
    )
    # A task knows its own conversations only; what several tasks begin with is a small part of the trie.
    spread = nodes.where("tasks > 1").select(
        F.col("node").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("of_all")
    )
    return nodes.join(spread, ["parent", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("of_all", "parent_conv_id").alias("parent_conv_id"), *counted, "ends_sha256"
    )
