"""Finding near-duplicate documents by the weighted overlap of their word shingles.

A document is a bag of five-word shingles.  Each shingle runs Poisson
processes over its weight range, cut at powers of two; the earliest point in
each of a number of slots is the signature.  Two signatures agree in a slot
with the probability of the bags' weighted Jaccard similarity.  Documents that
agree in a whole band of slots are compared exactly, unless they are linked
already, and documents linked by a similarity of 0.8 or more form a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servq.llm.components import connected_components
from servq.llm.tables import hand_over_in_small_batches, saved
from servq.llm.text_hashing import mixed, word_shingles

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With 20 bands of 4 slots a pair of similarity 0.8 shares no band once in 40,000 cases.
BANDS = 20
BAND_SLOTS = 4
#: Texts of a band are compared in blocks of about so many, two blocks at a time, to bound a task's memory.
BLOCK_TEXTS = 512
#: Small enough for numpy to reuse its memory from one part to the next.
_PART_CHARACTERS = 200_000
_CODES_AT_ONCE = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _counted(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (document, shingle) pairs with how often each occurs."""
    order = np.lexsort((hashes, docs))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    first = np.flatnonzero(new)
    return hashes[first], docs[first], np.diff(np.append(first, len(hashes)))


def signatures(hashes: np.ndarray, docs: np.ndarray, n_docs: int, slots: int = BANDS * BAND_SLOTS) -> np.ndarray:
    """BagMinHash signatures (n_docs, slots) of bags given as one (hash, document) for each occurrence.

    The weight range is cut into [0, 1), [1, 2), [2, 4), ...  Each part has
    one process, whose rate is its length; every point has a place in the
    part, and counts for a bag whose weight reaches beyond it.  A process
    stops once it is later than all slots of its document.
    """
    hashes, docs, weights = _counted(hashes, docs)
    earliest = np.full(n_docs * slots, np.inf)
    part = 0
    states = []
    while len(hashes):
        begin, length = (0, 1) if part == 0 else (1 << (part - 1), 1 << (part - 1))
        reached = np.minimum((weights - begin) / length, 1.0)
        states.append((mixed(hashes + np.uint64(part * int(_STEP) % 2**64)), docs, np.full(len(docs), float(length)), reached))
        more = weights > begin + length
        hashes, docs, weights = hashes[more], docs[more], weights[more]
        part += 1
    if not states:
        return earliest.reshape(n_docs, slots)
    state, doc, rate, reached = (np.concatenate(x) for x in zip(*states))
    time = np.zeros(len(doc))
    while len(doc):
        state = mixed(state + _STEP)
        time = time - np.log1p(-((state >> np.uint64(11)) * 2.0**-53)) / rate
        place = mixed(state ^ _STEP)
        counts = (place >> np.uint64(32)) * 2.0**-32 < reached
        slot = doc * slots + (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % slots
        np.minimum.at(earliest, slot[counts], time[counts])
        latest = earliest.reshape(n_docs, slots).max(1)
        on = time < latest[doc]
        state, doc, rate, reached, time = state[on], doc[on], rate[on], reached[on], time[on]
    return earliest.reshape(n_docs, slots)


def _band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    values = signature.view(np.uint64).reshape(len(signature), BANDS, BAND_SLOTS)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :] * _STEP
    for k in range(BAND_SLOTS):
        keys = mixed(keys * _STEP + values[:, :, k])
    return keys.view(np.int64)


def _parts(texts: pd.Series) -> Iterator[pa.Array]:
    """The texts in order, in arrays of about ``_PART_CHARACTERS`` characters."""
    sizes = texts.str.len().fillna(0).cumsum() // _PART_CHARACTERS
    for _, part in texts.groupby(sizes.to_numpy(), sort=True):
        yield pa.array(part, pa.large_string())


@F.pandas_udf(T.ArrayType(T.LongType()))
def band_keys(texts: pd.Series) -> pd.Series:
    """Band keys of each text; null for a text without words."""
    out: list[np.ndarray | None] = []
    for part in _parts(texts):
        shingles, offsets = word_shingles(part, SHINGLE_WORDS)
        n = np.diff(offsets)
        keys = _band_keys(signatures(shingles, np.repeat(np.arange(len(part)), n), len(part)))
        out += [k if some else None for k, some in zip(keys, n > 0)]
    return pd.Series(out, texts.index, dtype=object)


@F.pandas_udf(T.BinaryType())
def shingle_bag(texts: pd.Series) -> pd.Series:
    """Sorted 32-bit codes of each text's shingles; the second occurrence of one has a code of its own, and so on."""
    out: list[bytes] = []
    for part in _parts(texts):
        shingles, offsets = word_shingles(part, SHINGLE_WORDS)
        for a, b in zip(offsets[:-1], offsets[1:]):
            bag = np.sort(shingles[a:b])
            run = np.arange(len(bag)) - np.searchsorted(bag, bag)
            out.append(np.unique((mixed(bag + run.astype(np.uint64) * _STEP) >> np.uint64(32)).astype("<u4")).tobytes())
    return pd.Series(out, texts.index, dtype=object)


@F.pandas_udf(T.DoubleType())
def bag_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two bags."""
    def one(a: bytes, b: bytes) -> float:
        x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
        both = np.sort(np.concatenate([x, y]))
        common = int((both[1:] == both[:-1]).sum())
        return common / (len(both) - common) if len(both) else 1.0

    return pd.Series([one(a, b) for a, b in zip(left, right)], left.index, dtype=float)


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _meetings(texts: DataFrame) -> DataFrame:
    """Rows (key, band, met) for the bands in which different texts meet.

    ``met`` is how many texts a text meets in all its bands.  It is largest for
    the text that the others of a group were made from.
    """
    banded = texts.select("key", F.explode("bands").alias("band"))
    crowds = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = banded.join(crowds, "band")
    return shared.join(shared.groupBy("key").agg(F.sum("n").alias("met")), "key").select("key", "band", "met")


def _pairs_with_hubs(meetings: DataFrame) -> DataFrame:
    """Pairs (a, b) of each text with the one text of all its bands that meets the most others."""
    hub = F.struct((-F.col("met")).alias("place"), F.col("key").alias("key"))
    hubs = meetings.groupBy("band").agg(F.min(hub).alias("hub"))
    of_text = meetings.join(hubs, "band").groupBy("key").agg(F.min("hub").alias("hub")).where("key != hub.key")
    return of_text.select(F.least("key", "hub.key").alias("a"), F.greatest("key", "hub.key").alias("b")).distinct()


def _blocks_to_compare(members: DataFrame) -> DataFrame:
    """Rows (band, x, y, key) that put all texts of different components of a band together in some pair of blocks (x, y).

    ``members`` has the columns key, band and component.  Bands inside one
    component are left out, and of bands with the same texts all but one.  A
    component that fills blocks has its own, which do not meet each other.
    """
    bands = (
        members.groupBy("band")
        .agg(F.min("component").alias("one"), F.max("component").alias("other"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("texts"))
        .where("one != other").groupBy("n", "texts").agg(F.min("band").alias("band"))
    )
    members = members.join(bands.select("band"), "band")
    own = F.when(F.count("*") >= BLOCK_TEXTS, F.col("component")).otherwise(F.lit(b""))
    owners = members.groupBy("band", "component").agg(F.count("*").alias("n"), own.alias("owner"))
    parts = owners.groupBy("band", "owner").agg(F.ceil(F.sum("n") / BLOCK_TEXTS).cast("int").alias("parts"))
    placed = members.join(owners.drop("n"), ["band", "component"]).join(parts, ["band", "owner"]).select(
        "band", "key", F.struct("owner", F.pmod(F.xxhash64("key"), "parts").cast("int").alias("part")).alias("block")
    )
    blocks = parts.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "band", F.struct("owner", "part").alias("x"), ((F.col("owner") == b"") & (F.col("parts") == 1)).alias("alone")
    )
    pairs = blocks.join(blocks.select("band", F.col("x").alias("y")), "band").where(
        "x < y and (x.owner != y.owner or x.owner = X'') or x = y and alone"
    )
    ends = pairs.select("band", "x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    return placed.join(ends, ["band", "block"]).select("band", "x", "y", "key")


def linked_bags(bags: list[bytes], similarity: float) -> np.ndarray:
    """For each bag the first one that it is linked to, directly or through others, by weighted Jaccard similarities."""
    sizes = np.array([len(bag) // 4 for bag in bags])
    codes, at, n = np.unique(np.frombuffer(b"".join(bags), "<u4"), return_inverse=True, return_counts=True)
    bag = np.repeat(np.arange(len(bags)), sizes)
    shared = n[at] > 1
    bag, at = bag[shared], (np.cumsum(n > 1) - 1)[at[shared]]
    by = np.argsort(at, kind="stable")
    bag, at = bag[by], at[by]
    common = np.zeros((len(bags), len(bags)), np.float32)
    for begin in range(0, int((n > 1).sum()), _CODES_AT_ONCE):
        a, b = np.searchsorted(at, [begin, begin + _CODES_AT_ONCE])
        holds = np.zeros((len(bags), min(_CODES_AT_ONCE, at[-1] + 1 - begin)), np.float32)
        holds[bag[a:b], at[a:b] - begin] = 1
        common += holds @ holds.T
    common = common.astype(float)
    linked = common / (sizes[:, None] + sizes - common) >= similarity
    np.fill_diagonal(linked, True)
    first = np.arange(len(bags))
    while True:
        then = np.where(linked, first, len(bags)).min(1)
        if (then == first).all():
            return first
        first = then


def _links_in_bands(members: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join all texts of common bands whose similarity reaches ``similarity``."""
    def compare(block: pa.Table) -> pa.Table:
        first = linked_bags(block["bag"].to_pylist(), similarity)
        moved = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"a": block["key"].take(moved), "b": block["key"].take(first[moved])})

    blocks = _blocks_to_compare(members).join(bags, "key")
    return blocks.groupBy("band", "x", "y").applyInArrow(compare, "a binary, b binary").distinct()


def _text_components(texts: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Rows (node, component) for the texts that are linked to others.

    Every text is first compared with the one it shares a band with that meets
    the most others, which links most copies at little cost.  Then all texts
    of a band that are still in different components are compared.
    """
    meetings = saved(_meetings(texts), "near-duplicate-bands")
    bags = docs.select(_text_key(F.col("text")).alias("key"), shingle_bag("text").alias("bag"))
    bags = bags.join(meetings.select("key").distinct(), "key").groupBy("key").agg(F.first("bag").alias("bag"))
    bags = saved(bags, "near-duplicate-bags")
    links = saved(
        _pairs_with_hubs(meetings)
        .join(bags.select(F.col("key").alias("a"), F.col("bag").alias("bag_a")), "a")
        .join(bags.select(F.col("key").alias("b"), F.col("bag").alias("bag_b")), "b")
        .where(bag_similarity("bag_a", "bag_b") >= similarity)
        .select("a", "b"),
        "near-duplicate-links",
    )
    known = saved(connected_components(links), "near-duplicate-components")
    members = saved(
        meetings.join(known.withColumnRenamed("node", "key"), "key", "left")
        .select("key", "band", F.coalesce("component", "key").alias("component")),
        "near-duplicate-members",
    )
    return connected_components(_links_in_bands(members, bags, similarity).union(known))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row (doc_id, text_key, class_id, first_of_class) for each row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest doc_id of the documents that are linked by
    equal texts or by similarities of ``similarity`` or more.  Equal texts are
    compared once.  All texts that share a band and are not linked otherwise
    are compared, however many a band has.  A text of fewer than five words is one shingle; texts
    without words (null counts as empty) are in a class only with equal ones.
    ``first_of_class`` is true for the document that stands for its class;
    rows equal in doc_id and text all have it or not.  Null ids count as
    larger than others; other columns are not used.
    """
    hand_over_in_small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    keyed = saved(
        docs.select("doc_id", _text_key(F.col("text")).alias("key"), band_keys("text").alias("bands")), "near-duplicate-bands"
    )
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")
    texts = keyed.groupBy("key").agg(F.first("bands").alias("bands"), F.min(order).alias("first"))
    roots = _text_components(texts.select("key", "bands"), docs, similarity)
    firsts = (
        texts.select("key", "first").join(roots.withColumnRenamed("node", "key"), "key", "left")
        .select("key", "first", F.coalesce("component", "key").alias("component"))
    )
    classes = firsts.groupBy("component").agg(F.min("first").alias("class_first"))
    of_text = firsts.join(classes, "component").select("key", "class_first")
    return keyed.select("doc_id", "key").join(of_text, "key").select(
        "doc_id",
        F.col("key").alias("text_key"),
        F.col("class_first.doc_id").alias("class_id"),
        (F.col("doc_id").eqNullSafe(F.col("class_first.doc_id")) & (F.col("key") == F.col("class_first.key"))).alias("first_of_class"),
    )


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` (doc_id, text, any other columns) with one document of each class, the first; equal rows stay once."""
    kept = near_duplicate_classes(docs, similarity).where("first_of_class").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")
    ).distinct()
    keyed = docs.withColumn("_text_key", _text_key(F.col("text")))
    joined = keyed.join(kept, (F.col("_text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return joined.dropDuplicates(["_text_key", "doc_id"]).drop("_text_key")
