"""Rows that are exported again when they change, each taken once, as its latest export shows it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """``key`` and ``columns`` of every key's row with the latest ``dt``; repeated rows change nothing.

    All columns have a fixed width in practice (ids, times, money), so each
    task keeps one small running row per key and sends only that.
    """
    return rows.groupBy(key).agg(*[F.max_by(c, "dt").alias(c) for c in columns])
