"""Column expressions shared by the metrics: labels, amounts, scores, buckets, carrier names.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config


def _c(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def decode_major(code: str | Column) -> Column:
    """Shop main line of business code -> label; other codes and NULL are 未知 (unknown)."""
    c = _c(code).cast("long")
    expr = None
    for k, label in config.MAJOR_LABELS.items():
        expr = F.when(c == k, label) if expr is None else expr.when(c == k, label)
    return expr.otherwise(config.UNKNOWN_MAJOR)


def settled_amount(apply: str | Column = "refund_price_apply", deal: str | Column = "refund_price_deal") -> Column:
    """Amount actually refunded: the requested amount where no arbitration happened (deal = 0),
    else the arbitrated amount.  A NULL arbitrated amount stays NULL; it is not replaced."""
    d = _c(deal)
    return F.when(d == 0, _c(apply)).otherwise(d)


def composite_score(
    fast: str | Column = "fast",
    accord: str | Column = "accord",
    quality: str | Column = "quality",
    attitude: str | Column = "attitude",
) -> Column:
    """Mean of the four seller scores when ``accord`` > 0, else of the other three.

    A NULL ``accord`` selects the three-score form; any other NULL term gives NULL.
    """
    f, a, q, t = (_c(x).cast("double") for x in (fast, accord, quality, attitude))
    return F.when(a > 0, (f + a + q + t) / 4).otherwise((f + q + t) / 3)


def reason_code(reason: str | Column = "select_reason_id") -> Column:
    """Base reason code: truncated remainder by 100, sign kept (not ``pmod``)."""
    return _c(reason) % config.REASON_FOLD_MODULUS


def classify_refund(reason: str | Column, exempt_rows: str | Column, fold: bool) -> Column:
    """Seller-side reason bucket of a refund: 'SHIP', 'DESC', 'QUAL', 'NONE' or NULL.

    With-reason buckets need no valid waiver, a code below 200 and the code in
    the bucket's set.  ``fold`` tests ``code % 100`` against the sets (the
    daily metrics); without it the raw code is tested (the 90-day metrics, so
    a variant such as 147 lands in no 90-day bucket).  'NONE' is the same in
    both: code >= 200, or ``code % 100`` outside every set, or waived.  A NULL
    code that is not waived is in no bucket, so 'NONE' is not the complement
    of the with-reason buckets.
    """
    r = _c(reason)
    ex = F.coalesce(_c(exempt_rows), F.lit(0))
    tested = reason_code(r) if fold else r
    open_ = (ex == 0) & (r < config.REASON_VARIANT_FLOOR)
    return (
        F.when(open_ & tested.isin(*config.SHIP_REASONS), "SHIP")
        .when(open_ & tested.isin(*config.DESC_REASONS), "DESC")
        .when(open_ & tested.isin(*config.QUAL_REASONS), "QUAL")
        .when(
            (r >= config.REASON_VARIANT_FLOOR) | ~reason_code(r).isin(*config.ALL_REASONS) | (ex > 0),
            "NONE",
        )
    )


def normalize_carrier(name: str | Column, rules=config.CARRIER_RULES) -> Column:
    """Canonical carrier name: the ordered regex rewrites folded over the typed name.

    Each rule rewrites the previous rule's output and replaces every match, so
    order matters and a first-match CASE would not be equivalent.
    """
    return reduce(lambda acc, rule: F.regexp_replace(acc, rule[0], rule[1]), rules, _c(name))


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """``end - start`` when ``end > start``, else NULL."""
    s, e = _c(start), _c(end)
    return F.when(e > s, e - s)


def within_deadline(seconds: Column, limit: int = config.SHIP_DEADLINE_SECONDS) -> Column:
    """``0 < seconds <= limit``; NULL comparisons fail."""
    return (seconds > 0) & (seconds <= limit)
