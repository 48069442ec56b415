"""Tables stored bucketed by a key, so that later joins and aggregations on it need no shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def replace_bucketed(rows: DataFrame, table: str, folder: str, key: str, buckets: int | None = None) -> DataFrame:
    """Store ``rows`` as ``table``, bucketed and sorted by ``key``, in place of all its rows; return the stored table.

    Each run writes a new folder under ``folder``; the catalog's table moves
    there once all is written, so a run that fails leaves the old rows in use.
    Folders of earlier runs stay for their readers; remove them when none is
    left.  ``buckets`` is by default the session's number of shuffle
    partitions: rows that were just joined on ``key`` are then written as they
    lie, one file per bucket.  A table that holds its own files, not made
    here, is refused, since replacing it would delete them.
    """
    spark = rows.sparkSession
    exists = spark.catalog.tableExists(table)
    if exists and spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"table {table} was not stored by this function")
    run = uuid.uuid4().hex[:12]
    staged = f"{table}_{run}"
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(count, key).sortBy(key).option("path", f"{folder.rstrip('/')}/{run}").saveAsTable(staged)
    if exists:
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
    return spark.table(table)
