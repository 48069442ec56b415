"""Reading the corpus tables, and saving a step's result for the steps after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servq.sinks.workspace import run_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then read files that every executor sees, so a lost executor
    costs only its running tasks, and nothing upstream is computed twice.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hand_over_in_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Texts are long, so tasks pass them to Python in batches of ``rows``; a smaller session setting stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(setting)) > rows:
        spark.conf.set(setting, rows)
