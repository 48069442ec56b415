"""Dealing many small values of each task to shares, packed into one row for each share.

Rows of a few bytes would cost more to shuffle than the texts they come from.
Packed, they take their own size and compress well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_PART_CHARACTERS = 3 << 20


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about three million characters of text (column ``text``)."""
    for batch in batches:
        sizes = np.cumsum(batch["text"].cast(pa.large_string()).fill_null("").to_pandas().str.len().to_numpy())
        cuts = np.searchsorted(sizes, np.arange(0, (sizes[-1] if len(sizes) else 0) + 1, _PART_CHARACTERS))
        for a, b in zip(cuts, [*cuts[1:], len(batch)]):
            if b > a:
                yield batch.slice(a, b - a)


def deal(share: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each share with its part of every column, as bytes."""
    by = np.argsort(share, kind="stable")
    shares, first = np.unique(share[by], return_index=True)
    cuts = [*first, len(by)]
    packed = {name: values[by] for name, values in columns.items()}
    return pa.record_batch({
        "share": pa.array(shares, pa.int32()),
        **{name: pa.array([v[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for name, v in packed.items()},
    })


def joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of ranges, one range after the other."""
    return np.repeat(begins - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
