"""Stored dashboard report tables: Parquet partitioned by ``stat_date``.

Three write modes, all day-granular and safe to rerun:

* :func:`write_replace_day` — each written day replaces that day's stored
  rows as a whole (dynamic partition overwrite); other days survive.
* :func:`write_insert_day` — only ids not stored yet are added.
* :func:`write_update_day` — chosen columns of stored ids are set; ids not
  stored are ignored.  The merged days are cut from the table's lineage with
  a reliable checkpoint before they overwrite their partitions, because a job
  must not overwrite the files it is reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.tables import _path_exists
from .workspace import ensure_checkpoint_dir


def read_report_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored rows of a report table (empty when the table does not exist yet)."""
    if not _path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(path)
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _write(df: DataFrame, path: str, mode: str) -> None:
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("stat_date")
        .parquet(path)
    )


def write_replace_day(report: DataFrame, path: str) -> None:
    """Store ``report`` so every stat_date it holds is replaced by exactly its rows."""
    _write(report, path, "overwrite")


def write_insert_day(report: DataFrame, path: str, schema: StructType) -> None:
    """Append the rows of ``report`` whose id is not stored yet; stored rows never change."""
    spark = report.sparkSession
    stored_ids = read_report_table(spark, path, schema).select("id")
    fresh = report.join(stored_ids, "id", "left_anti").select(*[f.name for f in schema.fields])
    _write(fresh, path, "append")


def write_update_day(changes: DataFrame, path: str, schema: StructType) -> None:
    """Set the columns ``changes`` carries (besides ``id``) on the stored rows with those ids.

    A change's NULL is written as NULL.  Only the days holding a changed id are
    rewritten, each as a whole; ids that are not stored add nothing.
    """
    spark = changes.sparkSession
    stored = read_report_table(spark, path, schema)
    carried = [c for c in changes.columns if c != "id"]
    unknown = set(carried) - {f.name for f in schema.fields}
    if unknown or "stat_date" in carried:
        raise ValueError(f"cannot update columns {sorted(unknown | ({'stat_date'} & set(carried)))}")
    ch = changes.select("id", *[F.col(c).alias(f"_new_{c}") for c in carried]).withColumn("_hit", F.lit(True))
    touched_days = stored.join(ch.select("id"), "id", "left_semi").select("stat_date").distinct()
    day_rows = stored.join(touched_days, "stat_date", "left_semi")
    merged = day_rows.join(ch, "id", "left").select(
        *[
            (
                F.when(F.col("_hit"), F.col(f"_new_{f.name}")).otherwise(F.col(f.name))
                if f.name in carried
                else F.col(f.name)
            ).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    ensure_checkpoint_dir(spark)
    _write(merged.checkpoint(eager=True), path, "overwrite")
