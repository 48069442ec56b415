"""Removing text that repeats earlier text over 100 bytes or more.

Which strings repeat is read off a Burrows-Wheeler transform.  Breadth-first
backward extension visits the intervals of suffixes with a common prefix by
growing length and so gives the common prefixes of neighbouring suffixes in
increasing order; it stops at the minimum length, and neighbours without a
value by then share at least that much.

A corpus is too large for one transform.  Every string of the minimum length
has an anchor, the range in it whose hash is smallest.  Equal strings have
equal anchors, so strings are dealt to transforms by their anchors' hashes,
and text around anchors that occur once in the corpus is left out.  Where a
phrase is so common that the text around it would be too much for one task,
its strings are dealt by a second anchor too, which lies outside the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servq.llm.shares import deal, joined, parts, spread
from servq.llm.tables import hand_over_in_small_batches, saved
from servq.llm.text_hashing import RangeHashes, mixed, texts_as_bytes

MIN_BYTES = 100
ANCHOR_BYTES = 40
SECOND_ANCHOR_BYTES = 20
#: Strings of an anchor with about so much text around it are dealt by a second one.  There is at most one
#: such anchor for so much text, so their list, which all tasks get, takes a millionth of the corpus or less.
HOT_BYTES = 8 << 20
#: The corpus is dealt to shares of about so much text; the text around repeated anchors is a part of that.
_SHARE_BYTES = 24 << 20
#: Text for one transform; more only if one anchor has more.
_TRANSFORM_BYTES = 3 << 20
_NO_ID = -(2**63)
_POSITION = np.uint64(2**31 - 1)


def common_prefix_classes(text: np.ndarray, min_bytes: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``text`` in order, and for each whether it shares ``min_bytes`` with the one before.

    ``text`` is an array of small numbers.  The order is only needed up to
    ``min_bytes`` and is arbitrary beyond.
    """
    n = len(text)
    beginning = _first_eight(text)
    order, shared = _sorted_suffixes(beginning, min_bytes), np.zeros(n, bool)
    # Backward extension by a character maps positions to positions, in order for each character.  The transform,
    # text[order - 1], is what precedes each suffix; ``source`` is the position that each one is the extension of.
    source = np.argsort(text[order - 1], kind="stable").astype(np.int32)
    extended = np.empty(n, np.int32)
    extended[source] = np.arange(n, dtype=np.int32)
    initial = text[order]
    other_initial = np.ones(n + 1, bool)
    other_initial[1:n] = initial[1:] != initial[:-1]
    # The first intervals are those of up to eight characters, which the sort has compared at once.
    depth = min(8, min_bytes)
    beginning = beginning[order] >> np.uint64(8 * (8 - depth))
    open_ends = np.zeros(n + 1, bool)  # ends of intervals whose common prefix with what follows is not known yet
    open_ends[1:n] = beginning[1:] == beginning[:-1]
    begins, ends = np.flatnonzero(~open_ends[:n]), np.flatnonzero(~open_ends)[1:]
    beginning >>= np.uint64(8)
    newest = beginning[ends[:-1]] == beginning[ends[:-1] - 1]  # all but the last character in common
    begins, ends = begins[:-1][newest], ends[:-1][newest]
    for _ in range(min_bytes - depth):
        if not len(ends):
            break
        # A new interval is a run of neighbours from one interval and by one character.
        sizes, number = ends - begins, np.arange(1, len(begins) + 1, dtype=np.int32)
        if sizes.sum() * 8 > n:  # most positions take part: each looks up the interval it comes from, 0 for none
            of = np.zeros(2 * len(begins) + 1, np.int32)
            of[1::2] = number
            of = np.repeat(of, np.diff(np.stack([begins, ends], 1).ravel(), prepend=0, append=n))[source]
            first = other_initial.copy()
            first[1:n] |= of[1:] != of[:-1]
            cuts = np.flatnonzero(first)
            some = of[cuts[:-1]] > 0
            begins, ends = cuts[:-1][some], cuts[1:][some]
        else:
            inside = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            both = np.sort(extended[inside].astype(np.int64) << 32 | np.repeat(number, sizes))
            to, of = both >> 32, both.astype(np.int32)
            first = other_initial[to]
            first[:1] = True
            first[1:] |= (np.diff(to) != 1) | (of[1:] != of[:-1])
            begins, ends = to[first], to[np.append(first[1:], True)] + 1
        new = open_ends[ends]
        begins, ends = begins[new], ends[new]
        open_ends[ends] = False
    shared[1:] = open_ends[1:n]
    return order, shared


def _first_eight(text: np.ndarray) -> np.ndarray:
    """The first eight characters of every suffix as one number, with zeros after the end."""
    key = np.append(text, np.zeros(7, np.uint8)).astype(np.uint64)
    for k in (1, 2, 4):
        key = key[:-k] << np.uint64(8 * k) | key[k:]
    return key


def _sorted_suffixes(beginning: np.ndarray, depth: int) -> np.ndarray:
    """Suffix starts ordered by at least ``depth`` characters (less at the end): ranks of doubled length, ties only.

    ``beginning`` has the first eight characters of every suffix.
    """
    n = len(beginning)
    order = np.argsort(beginning).astype(np.int32)
    key = beginning[order]
    rank = np.zeros(n + 1, np.uint32)  # from 1; the empty suffix comes first
    new = np.ones(n, bool)
    new[1:] = key[1:] != key[:-1]
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(1, n + 1), 0))
    length = 8
    while length < depth:
        tied = ~new
        tied[:-1] |= tied[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        suffix = order[at]
        # Both ranks in one number, which sorts several times faster than two columns.
        key = rank[suffix].astype(np.uint64) << np.uint64(32) | rank[np.minimum(suffix + length, n)]
        by = np.argsort(key)
        suffix, key = suffix[by], key[by]
        differs = np.ones(len(at), bool)
        differs[1:] = key[1:] != key[:-1]
        order[at], new[at] = suffix, differs
        rank[suffix] = np.maximum.accumulate(np.where(differs, at + 1, 0))
        length *= 2
    return order


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """All strings of the minimum length in the texts of ``data``, neighbours with an equal anchor together.

    Returns for each run the anchor's hash and place in ``data``, the text's
    index, where the run's first string starts, and where its last one ends.
    """
    anchors = MIN_BYTES - ANCHOR_BYTES + 1
    none = np.zeros(0, np.int64)
    if len(data) < MIN_BYTES:
        return none.astype(np.uint64), none, none, none, none
    hashes = RangeHashes(data).of_every(ANCHOR_BYTES)
    # Hash first, then position: the leftmost of equal anchors counts, and each place has runs of its own.
    least, span = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64), 1
    while span * 2 <= anchors:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    n = len(data) - MIN_BYTES + 1
    least = np.minimum(least[:n], least[anchors - span : anchors - span + n])
    begins = np.unique(np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1, offsets[offsets < n]]))
    text = np.searchsorted(offsets, begins, "right") - 1
    ends = np.minimum(np.append(begins[1:], n) + MIN_BYTES - 1, offsets[text + 1])
    whole = ends - begins >= MIN_BYTES
    at = (least[begins[whole]] & _POSITION).astype(np.int64)
    return hashes[at], at, text[whole], begins[whole], ends[whole]


def runs_by_second_anchor(data: np.ndarray, at: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs with anchors at ``at`` again, cut where the second anchor changes.

    That is the range outside the first anchor with the smallest hash.
    Returns its hash, the index of the run that each new one is a part of, and
    the new begins and ends.
    """
    found = []
    strings = MIN_BYTES - ANCHOR_BYTES + 1
    for a in range(0, len(at), 1000):
        some = slice(a, a + 1000)
        reach = begins[some, None] + np.arange(strings + MIN_BYTES - SECOND_ANCHOR_BYTES)
        inside = reach + SECOND_ANCHOR_BYTES <= ends[some, None]
        window = data[np.minimum(reach[:, :, None] + np.arange(SECOND_ANCHOR_BYTES), len(data) - 1)]
        hashes = RangeHashes(window.reshape(-1)).of(*(SECOND_ANCHOR_BYTES * (np.arange(reach.size) + k) for k in (0, 1)))
        outside = (reach + SECOND_ANCHOR_BYTES <= at[some, None]) | (reach >= at[some, None] + ANCHOR_BYTES)
        hashes = np.where(inside & outside, hashes.reshape(reach.shape), np.uint64(2**64 - 1))
        second = np.stack([hashes[:, t : t + MIN_BYTES - SECOND_ANCHOR_BYTES + 1].min(1) for t in range(strings)], 1)
        there = begins[some, None] + np.arange(strings) + MIN_BYTES <= ends[some, None]
        new = there.copy()
        new[:, 1:] &= second[:, 1:] != second[:, :-1]
        run, first = np.nonzero(new)
        begin = begins[some][run] + first
        last = np.append(run[1:] != run[:-1], True)
        end = np.where(last, ends[some][run], np.append(begin[1:], 0) + MIN_BYTES - 1)
        found.append((second[run, first], run + a, begin, end))
    return tuple(np.concatenate(c) for c in zip(*found))


def _repeated_anchors(docs: DataFrame, shares: int) -> DataFrame:
    """(id, start) of every run whose anchor occurs more than once in the corpus, and ``hot``, once for each hot anchor.

    Of the runs of one part of the input with the same anchor only one is sent
    to the anchor's share; the others are known to repeat and go anywhere, so
    a passage that a third of all documents hold does not gather in one task.
    """
    hot_bytes = HOT_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            data, offsets = texts_as_bytes(part["text"])
            anchor, _, text, begins, _ = anchored_runs(data, offsets)
            by = np.argsort(anchor, kind="stable")
            again = np.zeros(len(by), bool)
            again[1:] = anchor[by[1:]] == anchor[by[:-1]]
            firsts = np.flatnonzero(~again)
            magnitude = np.zeros(len(by), np.uint8)  # how often the anchor occurs here, as a power of two
            magnitude[firsts] = np.log2(np.diff(np.append(firsts, len(by))))
            repeats = again.copy()
            repeats[:-1] |= again[1:]
            by_text = np.argsort(by)  # back in text order, where neighbours compress well
            again, repeats, magnitude = again[by_text], repeats[by_text], magnitude[by_text]
            start = (begins - offsets[text]).astype(np.int32)
            share = np.where(again, mixed(begins.astype(np.uint64)), anchor >> np.uint64(20)) % np.uint64(shares)
            state = magnitude * 4 + again.astype(np.uint8) * 2 + repeats
            ids = part["id"].to_numpy()[text]
            yield deal(share.astype(np.int32), {"anchor": anchor, "id": ids, "start": start, "state": state})

    def find(share: pa.Table) -> pa.Table:
        anchor, state = joined(share["anchor"], np.uint64), joined(share["state"], np.uint8)
        by = np.argsort(anchor)
        sent = by[state[by] & 2 == 0]
        same = anchor[sent[1:]] == anchor[sent[:-1]]
        repeats = state & 3 > 0
        repeats[sent[1:][same]] = True
        repeats[sent[:-1][same]] = True
        firsts = np.flatnonzero(np.append(True, ~same)[: len(sent)])
        times = np.add.reduceat(np.exp2((state[sent] >> 2).astype(float)), firsts) if len(sent) else np.zeros(0)
        hot = anchor[sent[firsts[times * MIN_BYTES >= hot_bytes]]].view(np.int64)
        n = int(repeats.sum())
        return pa.table({
            "id": pa.array(np.append(joined(share["id"], np.int64)[repeats], np.zeros(len(hot), np.int64))),
            "start": pa.array(np.append(joined(share["start"], np.int32)[repeats], np.zeros(len(hot), np.int32))),
            "hot": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(hot)]),
        })

    dealt = docs.select("id", "text").mapInArrow(run, "share int, anchor binary, id binary, start binary, state binary")
    return dealt.groupBy("share").applyInArrow(find, "id long, start int, hot long")


def _after_first(content: np.ndarray, place: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which pieces have equal content at an earlier place, and which stand for their content."""
    by = np.lexsort((*reversed(place), content))
    new = np.ones(len(by), bool)
    new[1:] = content[by[1:]] != content[by[:-1]]
    first = by[np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))]
    later = np.zeros(len(by), bool)
    later[by] = np.any([p[by] != p[first] for p in place], axis=0) if len(by) else later
    return later, by[new]


def _repeats_in(text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of ``text``, pieces of these sizes in order of place, covered by strings that an earlier piece or place has.

    Returns the piece, and begin and end in the piece, of each range.
    """
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
    marked = np.zeros(offsets[-1], np.uint8)  # each piece ends with a 0, which no text contains after adding 1
    marked[spread(offsets[:-1], sizes)] = text + 1  # UTF-8 has no byte 255
    order, shared = common_prefix_classes(marked)
    classes = np.flatnonzero(~shared)
    earliest = np.minimum.reduceat(order, classes)
    room = np.repeat(offsets[1:] - 1, sizes + 1) - np.arange(len(marked)) >= MIN_BYTES
    repeated = np.zeros(len(marked), bool)
    repeated[order] = order != np.repeat(earliest, np.diff(np.append(classes, len(order))))
    at = np.flatnonzero(repeated & room)
    new = np.ones(len(at), bool)
    new[1:] = np.diff(at) > 1
    first = at[new]
    last = at[np.append(new[1:], True)] if len(at) else at
    piece = np.searchsorted(offsets, first, "right") - 1
    return piece, first - offsets[piece], last + MIN_BYTES - offsets[piece]


def _covered(docs: DataFrame, starts: DataFrame, hot: np.ndarray, shares: int) -> DataFrame:
    """Ranges (id, text_hash, begin, end) of the documents that repeat an earlier place.

    Text around repeated anchors is dealt by anchor, around ``hot`` ones by both anchors.  Equal pieces are sent
    once from each part of the input, as all but the first are covered whole.
    """
    hot_anchors = docs.sparkSession.sparkContext.broadcast(np.sort(hot.view(np.uint64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            data, offsets = texts_as_bytes(part["text"])
            anchor, at, text, begins, ends = anchored_runs(data, offsets)
            wanted = part["starts"].combine_chunks() if isinstance(part["starts"], pa.ChunkedArray) else part["starts"]
            of = np.repeat(np.arange(len(part)), wanted.value_lengths().fill_null(0).to_numpy())
            chosen = np.isin(begins, offsets[of] + wanted.flatten().to_numpy())
            anchor, at, text, begins, ends = (x[chosen] for x in (anchor, at, text, begins, ends))
            is_hot = np.isin(anchor, hot_anchors.value)
            if is_hot.any():
                second, run, begin, end = runs_by_second_anchor(data, at[is_hot], begins[is_hot], ends[is_hot])
                both = mixed(anchor[is_hot][run] ^ second)
                anchor, text = np.append(anchor[~is_hot], both), np.append(text[~is_hot], text[is_hot][run])
                begins, ends = np.append(begins[~is_hot], begin), np.append(ends[~is_hot], end)
            ids, hashes = part["id"].to_numpy()[text], part["text_hash"].to_numpy()[text]
            start = (begins - offsets[text]).astype(np.int32)
            later, _ = _after_first(RangeHashes(data).of(begins, ends), [ids, hashes, start])
            share = (np.where(later, mixed(begins.astype(np.uint64)), anchor >> np.uint64(20)) % np.uint64(shares)).astype(np.int32)
            size = (ends - begins).astype(np.int32)
            out = deal(share, {"anchor": anchor, "id": ids, "text_hash": hashes, "start": start, "size": size, "later": later})
            by = np.argsort(share, kind="stable")
            by = by[~later[by]]
            cuts = np.searchsorted(share[by], out["share"].to_numpy())
            pieces = [data[spread(begins[by[a:b]], size[by[a:b]])].tobytes() for a, b in zip(cuts, [*cuts[1:], len(by)])]
            lengths = pa.array([len(p) for p in pieces], pa.int64())
            yield pa.record_batch(
                [*out.columns, pa.array([pa.compress(p, "zstd", asbytes=True) for p in pieces], pa.binary()), lengths],
                names=[*out.schema.names, "pieces", "pieces_size"],
            )

    def compare(share: pa.Table) -> pa.Table:
        ids, hashes = joined(share["id"], np.int64), joined(share["text_hash"], np.int64)
        start, size, later = joined(share["start"], np.int32), joined(share["size"], np.int32), joined(share["later"], bool)
        found = [(ids[later], hashes[later], start[later], (start + size)[later])]
        ids, hashes, start, size = ids[~later], hashes[~later], start[~later].astype(np.int64), size[~later].astype(np.int64)
        anchor = joined(share["anchor"], np.uint64)[~later]
        text = np.frombuffer(b"".join(
            pa.decompress(p, n, "zstd", asbytes=True) if n else b""
            for p, n in zip(share["pieces"].to_pylist(), share["pieces_size"].to_pylist())
        ), np.uint8)
        begins = np.concatenate([[0], np.cumsum(size)])[:-1]
        content = np.concatenate([
            RangeHashes(text[begins[a] : begins[b - 1] + size[b - 1]]).of(begins[a:b] - begins[a], begins[a:b] - begins[a] + size[a:b])
            for a, b in _groups(size, _TRANSFORM_BYTES)
        ] or [anchor])
        later, distinct = _after_first(content, [ids, hashes, start])
        found.append((ids[later], hashes[later], start[later], (start + size)[later]))
        distinct = distinct[np.argsort(anchor[distinct], kind="stable")]
        for a, b in _groups(size[distinct], _TRANSFORM_BYTES, anchor[distinct]):
            some = distinct[a:b]
            some = some[np.lexsort((start[some], hashes[some], ids[some]))]
            piece, begin, end = _repeats_in(text[spread(begins[some], size[some])], size[some])
            piece = some[piece]
            found.append((ids[piece], hashes[piece], start[piece] + begin, start[piece] + end))
        columns = [np.concatenate(c) for c in zip(*found)]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["id", "text_hash", "begin", "end"])

    dealt = docs.join(starts, "id").select("id", "text_hash", "text", "starts").mapInArrow(
        run,
        "share int, anchor binary, id binary, text_hash binary, start binary, size binary, later binary, "
        "pieces binary, pieces_size long",
    )
    return dealt.groupBy("share").applyInArrow(compare, "id long, text_hash long, begin long, end long")


def _groups(sizes: np.ndarray, most: int, together: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Index ranges that hold about ``most`` in total; neighbours equal in ``together`` stay in one."""
    if not len(sizes):
        return
    group = np.cumsum(sizes) // most
    if together is not None:
        new = np.ones(len(sizes), bool)
        new[1:] = together[1:] != together[:-1]
        group = group[np.maximum.accumulate(np.where(new, np.arange(len(sizes)), 0))]
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(sizes)]
    yield from zip(cuts, cuts[1:])


@F.pandas_udf(T.StructType([
    T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())
]))
def _cut(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """What is left of each text without the ranges."""
    rows = []
    for text, begin, end in zip(texts, begins, ends):
        text = text.encode()
        if begin is None or not len(begin):
            rows.append((0, 0, text))
            continue
        by = np.argsort(begin)
        begin, reach = begin[by], np.maximum.accumulate(end[by])
        new = np.append(True, begin[1:] > reach[:-1])
        first, last = begin[new], reach[np.append(new[1:], True)]
        kept = b"".join(text[a:b] for a, b in zip([0, *last], [*first, len(text)]))
        rows.append((len(text) - len(kept), len(first), kept))
    return pd.DataFrame(rows, texts.index, ["n_removed", "n_spans", "kept"])


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """Removes every byte covered by a string of 100 bytes that also starts earlier in the corpus.

    Earlier means in a document of smaller doc_id (null before all) or further
    ahead in the same one; strings are judged on the texts as given and lie
    within one document.  Returns doc_id, n_bytes, n_removed, n_spans (removed
    runs) and ``kept``, the remaining bytes.  Null texts count as empty.  Rows
    equal in doc_id and text do not repeat each other; different texts of one
    doc_id do, in a fixed order.  Other columns are not used.
    """
    hand_over_in_small_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(
        F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash")
    )
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = 1 + total // _SHARE_BYTES
    anchors = saved(_repeated_anchors(docs, shares), "repeated-anchors")
    hot = np.array([r["hot"] for r in anchors.select("hot").where("hot is not null").collect()], np.int64)
    starts = anchors.where("hot is null").groupBy("id").agg(F.collect_list("start").alias("starts"))
    covered = _covered(docs, starts, hot, shares).groupBy("id").agg(F.collect_list(F.struct("text_hash", "begin", "end")).alias("ranges"))
    own = F.filter("ranges", lambda r: r["text_hash"] == F.col("text_hash"))
    return (
        docs.join(covered, "id", "left")
        .withColumn("own", own)
        .withColumn("cut", _cut("text", "own.begin", "own.end"))
        .select(
            F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"),
            F.octet_length("text").cast("long").alias("n_bytes"),
            "cut.*",
        )
    )
