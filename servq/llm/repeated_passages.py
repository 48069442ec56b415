"""Removing passages of thirteen words or more that an earlier document has.

Windows are compared level by level.  The first level takes windows of half
the length: every long window is represented by the half-length window in it
with the smallest hash, which equal windows share, so only about one word in
four starts a window that has to be compared.  Only where such a window occurs
in other documents too is it extended to the windows of twice its length
around it, until the full length is reached or no candidate is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servq.llm.shares import deal, joined, parts
from servq.llm.tables import hand_over_in_small_batches, saved
from servq.llm.text_hashing import RangeHashes, mixed, word_hashes

PASSAGE_WORDS = 13
#: Windows are doubled from at least so many words; shorter ones repeat everywhere.
FIRST_WORDS = 6
_SHARE_BYTES = 24 << 20
_NO_ID = -(2**63)
_POSITION = np.uint64(2**31 - 1)
_WINDOWS = "share int, hash binary, id binary, row binary, start binary, known binary"


def levels(words: int) -> list[int]:
    """Window lengths from the shortest to ``words``, each half of the next, rounded up."""
    lengths = [words]
    while (lengths[0] + 1) // 2 >= FIRST_WORDS:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _least_in_reach(hashes: np.ndarray, reach: int) -> np.ndarray:
    """For every position the place of the smallest hash among the ``reach`` from there on."""
    least, span = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64), 1
    while span * 2 <= reach:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    n = len(hashes) - reach + 1
    return (np.minimum(least[:n], least[reach - span : reach - span + n]) & _POSITION).astype(np.int64)


def windows_by_level(words: np.ndarray, offsets: np.ndarray, lengths: list[int]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The windows of full length in each text, as the places and the hashes that stand for them at every level."""
    if len(words) < lengths[-1]:
        return [np.zeros(0, np.int64) for _ in lengths], [np.zeros(0, np.uint64) for _ in lengths]
    ranges = RangeHashes(words)
    every = [ranges.of_every(length) for length in lengths]
    start = np.arange(len(words) - lengths[-1] + 1)
    text_end = offsets[np.searchsorted(offsets, start, "right")]
    places = [start[start + lengths[-1] <= text_end]]
    for shorter, longer, hashes in zip(lengths[-2::-1], lengths[:0:-1], every[-2::-1]):
        places.insert(0, _least_in_reach(hashes, longer - shorter + 1)[places[0]])
    return places, [hashes[at] for hashes, at in zip(every, places)]


def _repeated_windows(docs: DataFrame, lengths: list[int], level: int, shares: int) -> DataFrame:
    """(row, start) of the windows of one level that repeat.

    At the last level these are the windows that a document of smaller id has,
    at the others those that occur in more than one text.  ``docs`` has, from
    the second level on, the ``starts`` of the candidates of the level before.
    Of equal windows in one part of the input only those of its first document
    are sent to the window's share; the answer for the others is known.
    """
    last = level == len(lengths) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            words, offsets = word_hashes(part["text"])
            places, hashes = windows_by_level(words, offsets, lengths)
            if level:
                starts = part["starts"]
                of = np.repeat(np.arange(len(part)), starts.value_lengths().fill_null(0).to_numpy())
                wanted = np.zeros(len(words) + 1, bool)
                wanted[offsets[of] + starts.flatten().to_numpy()] = True
                chosen = wanted[places[level - 1]]
                places, hashes = [p[chosen] for p in places], [h[chosen] for h in hashes]
            at, first = np.unique(places[level], return_index=True)
            window = hashes[level][first]
            text = np.searchsorted(offsets, at, "right") - 1
            ids, rows = part["id"].to_numpy()[text], part["row"].to_numpy()[text]
            owner = ids if last else rows
            by = np.lexsort((owner, window))
            new = np.ones(len(by), bool)
            new[1:] = window[by[1:]] != window[by[:-1]]
            group = np.cumsum(new) - 1
            later = np.zeros(len(by), bool)
            later[by] = owner[by] != owner[by[new]][group] if len(by) else False
            known = later.copy()
            if not last and len(by):
                known[by] = np.logical_or.reduceat(later[by], np.flatnonzero(new))[group]
            share = np.where(later, mixed(at.astype(np.uint64)), window >> np.uint64(20)) % np.uint64(shares)
            yield deal(share.astype(np.int32), {
                "hash": window, "id": ids, "row": rows, "start": (at - offsets[text]).astype(np.int32),
                "known": later.astype(np.uint8) * 2 + known,
            })

    def find(share: pa.Table) -> pa.Table:
        window, known = joined(share["hash"], np.uint64), joined(share["known"], np.uint8)
        rows = joined(share["row"], np.int64)
        owner = joined(share["id"], np.int64) if last else rows
        sent = np.flatnonzero(known < 2)
        by = sent[np.lexsort((owner[sent], window[sent]))]
        repeats = known > 0
        if len(by):
            new = np.ones(len(by), bool)
            new[1:] = window[by[1:]] != window[by[:-1]]
            firsts, group = np.flatnonzero(new), np.cumsum(new) - 1
            differs = owner[by] != owner[by[firsts]][group]
            repeats[by] |= differs if last else np.logical_or.reduceat(differs, firsts)[group]
        return pa.table({"row": rows[repeats], "start": joined(share["start"], np.int32)[repeats]})

    return docs.mapInArrow(run, _WINDOWS).groupBy("share").applyInArrow(find, "row long, start int")


def _without(length: int):
    @F.pandas_udf(T.StructType([
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())
    ]))
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        """The words outside the windows that begin at ``starts``, joined by single spaces."""
        rows = []
        for text, begins in zip(texts, starts):
            words = text.encode().split()
            if begins is None or not len(begins):
                rows.append((len(words), 0, b" ".join(words).decode()))
                continue
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, begins, 1)
            np.add.at(depth, begins + length, -1)
            kept = [w for w, d in zip(words, np.cumsum(depth)) if not d]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, texts.index, ["n_words", "n_removed", "kept"])

    return cut


def without_repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Removes every word covered by ``words`` consecutive words that also start in a document of smaller doc_id.

    Words are runs of characters other than ASCII white space, compared as
    they are; windows are judged on the texts as given and lie within one
    document.  Returns doc_id, n_words, n_removed and ``kept``, the remaining
    words joined by single spaces.  Null texts count as empty and a null
    doc_id as smaller than others.  Repeats within a document and between rows
    of one doc_id stay.  Other columns are not used.
    """
    hand_over_in_small_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("id"), text.alias("text"))
    docs = docs.withColumn("row", F.xxhash64("id", "text"))
    shares = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _SHARE_BYTES
    lengths = levels(words)
    candidates = docs
    for level in range(len(lengths)):
        repeated = saved(_repeated_windows(candidates, lengths, level, shares), f"windows-of-{lengths[level]}-words")
        starts = repeated.groupBy("row").agg(F.collect_list("start").alias("starts"))
        if repeated.isEmpty():
            break
        candidates = docs.join(starts, "row")
    return (
        docs.join(starts, "row", "left")
        .withColumn("cut", _without(words)("text", "starts"))
        .select(F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"), "cut.*")
    )
