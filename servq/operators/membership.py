"""Dropping most rows without a partner before an expensive step, with a filter of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter.  It has at most one row for each 64, about 8 MB in every executor.
FILTER_BITS = 1 << 24


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))


def possibly_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` may occur in ``wanted``; none that does is lost.

    Each wanted key sets one bit of a Bloom filter with a single hash.  The
    filter is joined as a broadcast table, so ``rows`` are not shuffled.  The
    share of other rows that pass is the share of bits set: a million keys let
    one row in seventeen through, far more keys than bits let all pass.
    """
    bits = wanted.where(F.col(key).isNotNull()).select(_place(key).alias("place"))
    words = bits.groupBy(F.shiftright("place", 6).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))).alias("_bits")
    )
    mine = _place(key)
    is_set = F.call_function("bit_get", F.col("_bits"), (mine % 64).cast("int")) == 1
    return rows.join(F.broadcast(words), (F.shiftright(mine, 6) == F.col("_word")) & is_set, "left_semi")
