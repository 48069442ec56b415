"""Packing tokenised documents into training sequences of equal cost.

The cost of a sequence is linear in its tokens plus quadratic in each piece's
length, as attention within a document is.  Documents go, longest first, to
the sequence of lowest cost that still has room; one that does not fit is cut
and goes on in the next.  Tasks pack the documents they read, pool by pool, so
nothing is shuffled, and only a task's last pool leaves a sequence part empty.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.llm.tables import hand_over_in_small_batches

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
#: A pool is packed once it holds so many tokens; it bounds the memory of a task.
POOL_TOKENS = 1 << 22
LINEAR_COST = 1.0
QUADRATIC_COST = 1 / 512
#: How the byte-level vocabulary splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: tiktoken runs out of stack on very long white space.
_LONG_BLANK = re.compile(r"(?<!\s)\s{1000}")

Piece = tuple[int, int, int, int, int]  # document, start, length, sequence, offset


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself where it prints, else from 256 on."""
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenBytes:
    """Token ids of texts as little-endian 32-bit numbers, for a byte-level BPE file of the tokenizers library.

    The vocabulary is run by tiktoken, which gives the same ids in a quarter
    of the time.  That needs ids in merge order, so another file is refused.
    Texts that hold a special token's string, or a thousand white-space
    characters in a row, go through tokenizers itself.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        merged = [model["vocab"]["".join(m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's ids are not in the order of its merges")
        byte_of = _byte_characters()
        ranks = {bytes(byte_of[c] for c in t): i for t, i in model["vocab"].items() if t not in self._special}
        self._fast = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def of(self, text: str) -> bytes:
        if any(s in text for s in self._special) or _LONG_BLANK.search(text):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self._fast.encode_ordinary(text)).tobytes()


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[Piece]:
    """Places documents of these lengths into as few sequences as can hold them.

    Equal lengths keep their order; equal costs go to the first sequence.
    """
    n_sequences = -(-sum(lengths) // capacity)
    cheapest = [(0.0, s) for s in range(n_sequences)]
    filled = [0] * n_sequences
    pieces = []
    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        start = 0
        while start < lengths[doc]:
            cost, s = cheapest[0]
            n = min(lengths[doc] - start, capacity - filled[s])
            pieces.append((doc, start, n, s, filled[s]))
            start, filled[s] = start + n, filled[s] + n
            if filled[s] == capacity:
                heapq.heappop(cheapest)
            else:
                heapq.heapreplace(cheapest, (cost + LINEAR_COST * n + QUADRATIC_COST * n * n, s))
    return pieces


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of a document of ``docs`` (doc_id, text) in a training sequence.

    Columns: doc_id; ``start`` and ``length`` of the piece in the document's
    tokens; ``ids``, the piece's token ids as little-endian 32-bit numbers;
    ``doc_tokens``; ``sequence_id``; ``offset`` in the sequence.  Documents end
    with id 0; a null text counts as empty and is that id alone.  Equal rows
    are packed as separate documents, and other columns are not used.  The
    driver reads ``tokenizer_file`` and sends it to the tasks.
    """
    hand_over_in_small_batches(docs.sparkSession)
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = END_OF_DOCUMENT.to_bytes(4, "little")
    schema = pa.schema([
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ])

    def packed(ids: list[int | None], tokens: list[bytes], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        pieces = pack([len(t) // 4 for t in tokens], capacity)
        columns = [
            [ids[d] for d, *_ in pieces],
            [start for _, start, *_ in pieces],
            [n for _, _, n, *_ in pieces],
            [tokens[d][4 * start : 4 * (start + n)] for d, start, n, *_ in pieces],
            [len(tokens[d]) // 4 for d, *_ in pieces],
            [first_sequence + s for *_, s, _ in pieces],
            [offset for *_, offset in pieces],
        ]
        batch = pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        return batch, first_sequence + max((s for *_, s, _ in pieces), default=-1) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = TokenBytes(tokenizer.value)
        sequence = TaskContext.get().partitionId() << 36
        ids, tokens, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc_id)
                tokens.append(token_bytes.of(text or "") + end)
                size += len(tokens[-1]) // 4
                if size >= POOL_TOKENS:
                    out, sequence = packed(ids, tokens, sequence)
                    yield out
                    ids, tokens, size = [], [], 0
        if ids:
            yield packed(ids, tokens, sequence)[0]

    types = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, types)
