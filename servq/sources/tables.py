"""Reading the day-partitioned marketplace exports.

A table is found under a root folder either as one Parquet file
``<root>/<name>.parquet`` or as a folder ``<root>/<name>`` (for example
partitioned by ``dt``); both are read with the declared schema.  Day filters
are plain comparisons on ``dt`` so Catalyst turns them into partition filters
on a partitioned export and into Parquet row-group filters on a flat one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import INPUT_SCHEMAS


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` if present, else the folder ``name``."""
    single = f"{root.rstrip('/')}/{name}.parquet"
    if _path_exists(spark, single):
        return single
    return f"{root.rstrip('/')}/{name}"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a whole table with its declared schema (a dimension or an unbounded fact read)."""
    reader = spark.read
    schema = INPUT_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(spark, root, name))


def as_date(day) -> _dt.date:
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day))


def day_is(column: str | Column, day) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return c == F.lit(as_date(day))


def day_between(column: str | Column, lo, hi) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return c.between(F.lit(as_date(lo)), F.lit(as_date(hi)))


def scan_day(df: DataFrame, day, column: str = "dt") -> DataFrame:
    """Rows of one export day."""
    return df.where(day_is(column, day))


def scan_day_range(df: DataFrame, lo, hi, column: str = "dt") -> DataFrame:
    """Rows of the export days ``lo..hi`` inclusive."""
    return df.where(day_between(column, lo, hi))


class Tables:
    """Lazy access to the marketplace exports under one root folder.

    ``tables["refund"]`` reads the table on first use; the DataFrame is lazy,
    so nothing is scanned until a metric runs.  A mapping of names to
    DataFrames can be passed instead of a root, which is how tests feed
    hand-made rows.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not given")
            self._frames[name] = scan_table(self.spark, self.root, name)
        return self._frames[name]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)


def as_tables(spark: SparkSession, source) -> Tables:
    if isinstance(source, Tables):
        return source
    if isinstance(source, dict):
        return Tables(spark, None, source)
    return Tables(spark, str(source))


def export_day_span(tables: Tables, name: str = "sales_order") -> tuple[_dt.date, _dt.date]:
    """First and last export day of a table (one small aggregate, answered from Parquet statistics)."""
    row = tables[name].agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).first()
    if row is None or row["hi"] is None:
        raise ValueError(f"table {name} has no export day")
    return row["lo"], row["hi"]


def default_run_date(tables: Tables) -> _dt.date:
    """Run date of the newest complete export: the day after the last ``dt`` of ``sales_order``.

    A session setting ``servq.run_date`` (ISO date) takes precedence.
    """
    configured = tables.spark.conf.get("servq.run_date", None)
    if configured:
        return as_date(configured)
    return export_day_span(tables)[1] + _dt.timedelta(days=1)
