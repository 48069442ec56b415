"""Day spines and interval sums over stat days.

A metric that, for every stat day ``s``, sums the rows whose validity window
contains ``s`` (the 90-day refund metrics) is computed without repeating the
join per day: each contributing row emits ``+value`` at the first day of its
window and ``-value`` after the last, the deltas are summed per day (a tiny
table, bounded by the number of days), and a running sum over the days gives
every day's total.  Decimal and integer deltas are exact, so the result equals
the per-day sum bit for bit.  A count of non-NULL contributions runs alongside,
so a day with nothing summed is NULL rather than 0.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import as_date


def day_spine(spark: SparkSession, first, last, name: str = "stat_date") -> DataFrame:
    """One row per day ``first..last`` inclusive (a parameter range, never data-sized)."""
    lo, hi = as_date(first), as_date(last)
    n = (hi - lo).days + 1
    if n <= 0:
        raise ValueError(f"empty day range {lo}..{hi}")
    return spark.range(n).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias(name))


def clip_window(lo: Column, hi: Column, first, last) -> tuple[Column, Column]:
    """Window ``lo..hi`` intersected with the stat days ``first..last``."""
    return F.greatest(lo, F.lit(as_date(first))), F.least(hi, F.lit(as_date(last)))


def interval_deltas(
    df: DataFrame, lo: Column, hi: Column, keys: list[str], values: dict[str, Column]
) -> DataFrame:
    """Per-day deltas of ``values`` for rows valid on days ``lo..hi`` (empty windows dropped).

    Returns ``stat_date, *keys`` and, per value, ``d_<name>`` (sum of deltas)
    and ``n_<name>`` (delta of the non-NULL contribution count).
    """
    base = df.select(
        lo.alias("_lo"), hi.alias("_hi"), *[F.col(k) for k in keys], *[v.alias(n) for n, v in values.items()]
    ).where(F.col("_lo") <= F.col("_hi"))
    edges = F.explode(
        F.array(
            F.struct(F.col("_lo").alias("day"), F.lit(1).alias("sign")),
            F.struct(F.date_add(F.col("_hi"), 1).alias("day"), F.lit(-1).alias("sign")),
        )
    ).alias("edge")
    ex = base.select(*keys, *values.keys(), edges)
    aggs = []
    for n in values:
        aggs.append(F.sum(F.col(n) * F.col("edge.sign")).alias(f"d_{n}"))
        aggs.append(F.sum(F.when(F.col(n).isNotNull(), F.col("edge.sign"))).alias(f"n_{n}"))
    return ex.groupBy(F.col("edge.day").alias("stat_date"), *keys).agg(*aggs)


def running_totals(spine: DataFrame, deltas: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Totals per stat day of the spine from :func:`interval_deltas` output; NULL where nothing is summed.

    ``spine`` holds ``stat_date`` and ``keys`` (the full grid of days and groups).
    """
    joined = spine.join(deltas, ["stat_date", *keys], "left")
    w = Window.partitionBy(*keys).orderBy("stat_date").rowsBetween(Window.unboundedPreceding, 0)
    out = [F.col("stat_date"), *[F.col(k) for k in keys]]
    for n in values:
        total = F.sum(F.coalesce(F.col(f"d_{n}"), F.lit(0))).over(w)
        count = F.sum(F.coalesce(F.col(f"n_{n}"), F.lit(0))).over(w)
        out.append(F.when(count > 0, total).alias(n))
    return joined.select(*out)


def days_before(day, n: int) -> _dt.date:
    return as_date(day) - _dt.timedelta(days=n)
