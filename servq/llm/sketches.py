"""Document fingerprints that estimate containment between texts of any length.

A fingerprint holds every word-shingle hash below a fixed fraction of the hash
range.  It therefore grows with the text, the union of two fingerprints is the
fingerprint of both texts, and the share of one found in another estimates how
much of the one text the other contains.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from servq.llm.expressions import let

SHINGLE_WORDS = 5
#: One hash in 2 ** FRACTION_BITS is kept.
FRACTION_BITS = 2


def fingerprint(text: Column) -> Column:
    """Sorted distinct shingle hashes of ``text`` that fall below the threshold, as numbers of 32 bits.

    A text of fewer than five words is one shingle; null counts as a text
    without words, which has none.  A short text may have no hash below the
    threshold, and so an empty fingerprint.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")

    def of_words(w: Column) -> Column:
        shingle = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)])
        return (
            F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
            .when(F.size(w) < SHINGLE_WORDS, F.array(F.xxhash64(w)))
            .otherwise(F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS), shingle))
        )

    def below(hashes: Column) -> Column:
        kept = F.filter(hashes, lambda h: F.shiftrightunsigned(h, 64 - FRACTION_BITS) == 0)
        return F.array_sort(F.array_distinct(F.transform(kept, lambda h: F.shiftrightunsigned(h, 32 - FRACTION_BITS))))

    return let(let(words, of_words), below)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the text behind ``part`` that the text behind ``whole`` contains, 0 to 1.

    Two empty fingerprints are equal and give 1; otherwise an empty ``part`` gives 0.
    """
    both_empty = (F.size(part) == 0) & (F.size(whole) == 0)
    return F.when(both_empty, 1.0).when(F.size(part) == 0, 0.0).otherwise(
        F.size(F.array_intersect(part, whole)) / F.size(part)
    )


def as_text(hashes: Column) -> Column:
    """A fingerprint as one string, 8 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 8, "0")), "")


def merged(left: Column, right: Column) -> Column:
    """The fingerprint of two texts' shingles together."""
    return F.array_sort(F.array_union(left, right))
