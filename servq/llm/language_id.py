"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes with the counts
of what followed them.  The code length of a byte comes from the longest
context in which the language has seen it; every longer context that the
language knows costs an escape.  The language that codes a text in the fewest
bits is the prediction.

Counts are frozen after learning, so a byte's code length is a sum of fixed
weights: one for each context that is known and one for each context in which
the byte was seen.  Only these are stored, so the model is as large as the
distinct strings of up to four bytes in the sample, whatever the number of
languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from servq.llm.tables import hand_over_in_small_batches
from servq.llm.text_hashing import texts_as_bytes

UNKNOWN = "und"
#: Learning takes at most so many documents of each language, their texts whole.
SAMPLE_DOCUMENTS = 300
CONTEXT_BYTES = 3
_LETTER = regex.compile(r"\p{L}")
#: Texts are coded in blocks of so many bytes and so many languages, to bound the tables made from them.
_BLOCK_BYTES = 1 << 18
_BLOCK_LANGUAGES = 16


def _strings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte the number made of the three before it in its text (0 where there is none) and itself."""
    wide = data.astype(np.uint32)
    codes = wide.copy()
    for k in range(1, CONTEXT_BYTES + 1):
        codes[k:] |= wide[:-k] << np.uint32(8 * k)
    for k in range(CONTEXT_BYTES):
        at = offsets[:-1][offsets[:-1] + k < offsets[1:]] + k
        codes[at] &= np.uint32((1 << 8 * (k + 1)) - 1)
    return codes


def _blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The strings of all bytes, block by block, each with the place of its first byte."""
    for begin in range(0, len(data), _BLOCK_BYTES):
        before = min(begin, CONTEXT_BYTES)
        end = min(len(data), begin + _BLOCK_BYTES)
        texts = np.clip(offsets, begin - before, end) - (begin - before)
        yield begin, _strings(data[begin - before : end], texts)[before:]


@dataclass(frozen=True)
class Weights:
    """Bits to add for a language where ``codes`` occurs; sorted, one entry for each language that knows the string."""

    codes: np.ndarray
    languages: np.ndarray
    bits: np.ndarray

    def add_to(self, total: np.ndarray, strings: np.ndarray, first: int) -> None:
        """Adds the weights of ``strings`` for the languages from ``first`` on, one row each."""
        begins = np.searchsorted(self.codes, strings)
        n = np.searchsorted(self.codes, strings, "right") - begins
        row = np.repeat(np.arange(len(strings)), n)
        at = np.repeat(begins - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(len(row))
        language = self.languages[at] - first
        own = (language >= 0) & (language < total.shape[1])
        total[row[own], language[own]] += self.bits[at[own]]


@dataclass(frozen=True)
class LanguageModel:
    """Weights of known contexts and of strings seen, by length of the context."""

    languages: list[str]
    contexts: list[Weights]
    strings: list[Weights]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each text takes in each language."""
        data, offsets = texts_as_bytes(texts)
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        for begin, codes in _blocks(data, offsets):
            distinct, at = np.unique(codes, return_inverse=True)
            cuts = np.unique(np.append(offsets[(offsets > begin) & (offsets < begin + len(codes))], begin)) - begin
            text = np.searchsorted(offsets, begin + cuts, "right") - 1
            for first in range(0, len(self.languages), _BLOCK_LANGUAGES):
                bits = np.full((len(distinct), min(_BLOCK_LANGUAGES, len(self.languages) - first)), 8.0, np.float32)
                for k in range(CONTEXT_BYTES + 1):
                    length = np.uint32((1 << 8 * k) - 1)
                    self.contexts[k].add_to(bits, (distinct >> np.uint32(8)) & length, first)
                    self.strings[k].add_to(bits, distinct & ((length << np.uint32(8)) | np.uint32(255)), first)
                out[text, first : first + bits.shape[1]] += np.add.reduceat(bits[at], cuts, axis=0, dtype=np.float64)
        return out


def fit(counts: pd.DataFrame) -> LanguageModel:
    """The model of rows (lang, code, n): how often a language's sample has each string of a byte and the three before it.

    A context seen n times with d different bytes gives a byte seen c times
    there c / (n + d), and the escape to the next shorter context d / (n + d).
    """
    languages = sorted(counts["lang"].unique())
    found: list[tuple[list, list]] = [([], []) for _ in range(CONTEXT_BYTES + 1)]
    for index, language in enumerate(languages):
        own = counts[counts["lang"] == language]
        codes, n = own["code"].to_numpy(np.int64), own["n"].to_numpy(float)
        shorter = np.full(1, 8.0)  # no context: each of 256 bytes takes as much
        at_shorter = np.zeros(1, np.int64)
        for k in range(CONTEXT_BYTES + 1):
            strings, of = np.unique(codes & ((1 << 8 * (k + 1)) - 1), return_inverse=True)
            seen = np.bincount(of, n)
            contexts, context = np.unique(strings >> 8, return_inverse=True)
            total, distinct = np.bincount(context, seen), np.bincount(context)
            escape = -np.log2(distinct / (total + distinct))
            bits = -np.log2(seen / (total + distinct)[context])
            without = shorter[np.searchsorted(at_shorter, strings & ((1 << 8 * k) - 1))]
            found[k][0].append((contexts, np.full(len(contexts), index), escape))
            found[k][1].append((strings, np.full(len(strings), index), bits - escape[context] - without))
            shorter, at_shorter = bits, strings

    def table(parts: list) -> Weights:
        code, language, bits = (np.concatenate(c) for c in zip(*parts)) if parts else (np.zeros(0),) * 3
        by = np.argsort(code, kind="stable")
        return Weights(code[by].astype(np.uint32), language[by].astype(np.int32), bits[by].astype(np.float32))

    return LanguageModel(languages, [table(c) for c, _ in found], [table(s) for _, s in found])


def learn(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learns from ``docs`` (doc_id, text, lang), of each language the ``documents`` first by a hash of doc_id.

    Tasks count the strings of the chosen texts; the driver gets one row for
    each distinct string of four bytes and language.  Rows with a null id,
    text or language are not learned from.
    """
    hand_over_in_small_batches(docs.sparkSession)
    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.select("doc_id", "lang").withColumn("_turn", F.row_number().over(order)).where(F.col("_turn") <= documents)
    ).select("doc_id", "lang").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                for _, codes in _blocks(*texts_as_bytes(pa.array([text.as_py()], pa.large_string()))):
                    code, n = np.unique(codes, return_counts=True)
                    yield pa.record_batch({
                        "lang": pa.array([lang] * len(code), pa.string()), "code": pa.array(code, pa.int64()), "n": pa.array(n, pa.int64())
                    })

    sample = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
    counts = sample.select("lang", "text").mapInArrow(count, "lang string, code long, n long")
    return fit(counts.groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to ``docs``; whole texts are scored.

    ``score`` is the posterior probability of the language among those
    learned.  A text that is null or has no letter is ``und`` with score 0,
    as is every text if no language was learned.  Equal code lengths go to the
    language first in order.  Input columns with these names are replaced.
    """
    hand_over_in_small_batches(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(astuple(model))

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, *weights = shared.value
        model = LanguageModel(languages, *[[Weights(*w) for w in of_length] for of_length in weights])
        for texts in batches:
            has_letter = np.array([t is not None and _LETTER.search(t) is not None for t in texts], bool)
            names = np.full(len(texts), UNKNOWN, object)
            score = np.zeros(len(texts))
            if model.languages and len(texts):
                bits = np.concatenate([model.code_lengths(part) for part in _parts(texts)])
                best = bits.argmin(1)
                odds = np.exp2(np.clip(bits.min(1, keepdims=True) - bits, -1000, 0)).sum(1)
                names[has_letter] = np.array(model.languages, object)[best[has_letter]]
                score[has_letter] = 1 / odds[has_letter]
            yield pd.DataFrame({"lang_pred": names, "score": score})

    return docs.withColumn("_judged", judge("text")).select("*", "_judged.*").drop("_judged")


def _parts(texts: pd.Series, most: int = 250_000) -> Iterator[pa.Array]:
    """The texts in order, in arrays of about ``most`` characters, to bound the tables made from them."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= most:
            yield pa.array(part, pa.large_string())
            part, size = [], 0
    if part:
        yield pa.array(part, pa.large_string())


def held_out(doc_id: Column, parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept from learning: by the CRC-32 of its id's digits."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))
