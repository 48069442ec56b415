"""The metric log: every run's metric values, as tab-separated text partitioned by run date.

Each run appends its rows under a new ``run_seq``; earlier rows are never
rewritten, so the log keeps the history of reruns and the loader takes the
latest run per key.  A line end within a text field is written as ``\\n`` or
``\\r`` and a backslash as two, so every row is one line.  NULL is written as the text ``NULL`` and an empty group
as a quoted empty field, so both survive the round trip.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import METRIC_LOG_SCHEMA
from ..sources.tables import _path_exists, as_date

log = logging.getLogger(__name__)

_CSV = {
    "sep": "\t",
    "nullValue": "NULL",
    "header": "false",
    # Groups such as a category name with a trailing blank must survive the round trip.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TEXT_FIELDS = ("metric", "grp", "field")
_LINE_SCHEMA = "run_seq string, metric string, grp string, field string, value string, _corrupt_record string"


def with_run(long: DataFrame, run_date, run_seq: int) -> DataFrame:
    """Long metric rows stamped with their run date and sequence, in log column order."""
    return long.select(
        F.lit(as_date(run_date)).alias("run_date"), F.lit(int(run_seq)).cast("long").alias("run_seq"),
        "metric", "grp", "field", F.col("value").cast("double").alias("value"),
    )


def _escaped(text):
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def _unescaped(text):
    # Doubled backslashes step aside for the mark U+0000, which no text line holds, while line ends return.
    kept = F.replace(text, F.lit("\\\\"), F.lit("\0"))
    ends = F.replace(F.replace(kept, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    return F.replace(ends, F.lit("\0"), F.lit("\\"))


def append_metric_log(rows: DataFrame, path: str) -> None:
    """Append log rows (``run_date, run_seq, metric, grp, field, value``) to the log at ``path``."""
    cols = [f.name for f in METRIC_LOG_SCHEMA.fields]
    one_line = {c: _escaped(F.col(c)) for c in _TEXT_FIELDS}
    writer = rows.select(*cols).withColumns(one_line).write.mode("append").partitionBy("run_date")
    for k, v in _CSV.items():
        writer = writer.option(k, v)
    writer.csv(path)


def _raw(spark: SparkSession, path: str) -> DataFrame:
    """Log lines split into their fields, ``_corrupt_record`` set on a wrong field count.

    Lines are read as text and parsed with ``from_csv`` rather than by the CSV
    source: the source skips the field-count check for columns a query does
    not use, so a damaged line would count in one query and not in another.
    """
    options = dict(_CSV, mode="PERMISSIVE", columnNameOfCorruptRecord="_corrupt_record")
    options.pop("header")
    lines = spark.read.schema("value string, run_date string").text(path)
    return lines.select(F.from_csv("value", _LINE_SCHEMA, options).alias("r"), "run_date").select("r.*", "run_date")


def _parsed(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.try_to_date("run_date").alias("run_date"),
        F.col("run_seq").try_cast("long").alias("run_seq"),
        *[_unescaped(F.col(c)).alias(c) for c in _TEXT_FIELDS],
        F.col("value").try_cast("double").alias("value"),
        F.col("value").alias("_value_text"),
        F.col("_corrupt_record"),
    )


def _well_formed():
    return (
        F.col("_corrupt_record").isNull()
        & F.col("run_date").isNotNull()
        & F.col("run_seq").isNotNull()
        & (F.col("_value_text").isNull() | F.col("value").isNotNull())
    )


def read_metric_log(spark: SparkSession, path: str) -> DataFrame:
    """Typed log rows; lines with a wrong field count or an unparsable run date, sequence or
    value are dropped (see :func:`dropped_log_lines`)."""
    if not _path_exists(spark, path):
        return spark.createDataFrame([], METRIC_LOG_SCHEMA)
    parsed = _parsed(_raw(spark, path))
    return parsed.where(_well_formed()).select(*[f.name for f in METRIC_LOG_SCHEMA.fields])


def dropped_log_lines(spark: SparkSession, path: str) -> int:
    """Number of damaged log lines that :func:`read_metric_log` drops (logged as a warning)."""
    if not _path_exists(spark, path):
        return 0
    n = _parsed(_raw(spark, path)).where(~_well_formed()).count()
    if n:
        log.warning("metric log %s: %d damaged line(s) dropped", path, n)
    return n


def next_run_seq(spark: SparkSession, path: str, run_date) -> int:
    """A run sequence larger than every logged run of ``run_date``."""
    logged = read_metric_log(spark, path).where(F.col("run_date") == F.lit(as_date(run_date)))
    top = logged.agg(F.max("run_seq")).first()[0]
    return 1 if top is None else int(top) + 1
