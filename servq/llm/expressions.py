"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` needs it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Every element combined with all before it, as in running totals.

    Each pass combines an element with the one 1, 2, 4, ... places before it,
    so the work grows with n log n.  ``values`` is an array without nulls.
    """
    def step(so_far: Column, k: Column) -> Column:
        back = F.pow(F.lit(2.0), k).cast("int")
        before = lambda i: F.get(so_far, i - back)
        return F.transform(so_far, lambda v, i: F.when(i < back, v).otherwise(combine(v, before(i))))

    def all_passes(x: Column) -> Column:
        last = F.greatest(F.ceil(F.log2(F.size(x))).cast("int") - 1, F.lit(0))
        return F.aggregate(F.sequence(F.lit(0), last), x, step)

    return let(values, all_passes)
