"""Joining a large table with one row per key when a few keys hold much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that are looked for; any key on more than a thousandth of the rows is among them.
HOT_KEYS = 1000
#: Tasks over which the rows of one hot key are spread.
PARTS = 256


def frequent_values(rows: DataFrame, key: str) -> list:
    """The most frequent values of ``key``, at most ``HOT_KEYS``, from a sketch of fixed size."""
    top = rows.where(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k({key}, {HOT_KEYS})").alias("top")).first()
    return [entry["item"] for entry in top["top"] or []]


def spread_join(rows: DataFrame, facts: DataFrame, keys: list[str], spread_by: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``facts`` on ``keys``, the rows of a hot first key spread over many tasks by ``spread_by``.

    The facts of a hot key are repeated for each of its parts, so ``facts``
    should have few rows per key.  Which keys are hot is decided once, before
    the join is planned, so a part that is computed again meets the same facts.
    """
    is_hot = F.coalesce(F.col(keys[0]).isin(frequent_values(rows, keys[0])), F.lit(False))
    part = F.when(is_hot, F.pmod(F.hash(spread_by), F.lit(PARTS))).otherwise(0)
    parts = F.when(is_hot, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    return rows.withColumn("_part", part).join(
        facts.withColumn("_part", F.explode(parts)), [*keys, "_part"], how
    ).drop("_part")
