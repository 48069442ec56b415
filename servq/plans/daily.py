"""The daily job, the metric-log loader and the resumable backfill.

Flow of one run date ``D`` (as the dashboard has always been fed):

1. compute every metric value of ``D`` in long form;
2. append them to the metric log under a new run sequence — the first and
   only action that computes metrics, so a failing metric fails the run
   before anything is stored;
3. read the logged rows back (the written log cuts the lineage), keep the
   latest run per key, map the keys onto the 90 published values (absent
   keys 0, logged NULL stays NULL);
4. replace the day's row in each of the three report tables.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import dates
from ..schemas import REPORT_SCHEMAS
from ..sinks import metric_log, report_store
from ..sources.tables import Tables, _path_exists, as_date
from . import reports

_LAG = {"review": config.REPORT_DAY_LAG, "refund": config.REPORT_DAY_LAG, "delivery": config.DELIVERY_DAY_LAG}


@dataclass(frozen=True)
class ReportStore:
    """Folder layout of the stored reports and the metric log under one root."""

    root: str

    def report(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/report_{name}"

    @property
    def log(self) -> str:
        return f"{self.root.rstrip('/')}/metric_log"

    def marker(self, first, last) -> str:
        return f"{self.root.rstrip('/')}/_backfill_done/{as_date(first)}_{as_date(last)}"


def published_values_by_run(spark: SparkSession, long: DataFrame, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """The 90 published values of every run date in ``long`` (run_date, metric, grp, field, value):
    (run_date, report, field, stat_date, id, value, position).

    The spec is expanded per run date with ``explode`` (90 literal rows each),
    then the logged keys are left-joined onto it.
    """
    keys = config.published_keys()
    spec_items = F.array(
        *[
            F.struct(F.lit(k.report).alias("report"), F.lit(k.field).alias("field"), F.lit(k.metric).alias("metric"),
                     F.lit(k.grp).alias("grp"), F.lit(k.key_field).alias("key_field"),
                     F.lit(k.position).alias("position"))
            for k in keys
        ]
    )
    runs = long.select("run_date").distinct()
    spec = runs.select("run_date", F.explode(spec_items).alias("k")).select("run_date", "k.*")
    values = long.groupBy("run_date", "metric", "grp", "field").agg(
        F.max("value").alias("value"), F.max(F.lit(True)).alias("present")
    ).withColumnRenamed("metric", "l_metric").withColumnRenamed("grp", "l_grp").withColumnRenamed("field", "l_field")
    key = (
        (spec["run_date"] == values["run_date"]) & (spec["metric"] == values["l_metric"])
        & spec["grp"].eqNullSafe(values["l_grp"]) & (spec["key_field"] == values["l_field"])
    )
    joined = spec.join(values, key, "left")
    lag = F.when(F.col("report") == "delivery", config.DELIVERY_DAY_LAG).otherwise(config.REPORT_DAY_LAG)
    stat = F.date_sub(spec["run_date"], lag)
    return joined.select(
        spec["run_date"], "report", "field", stat.alias("stat_date"),
        dates.local_day_to_midnight_epoch(stat, tz).alias("id"),
        F.when(F.col("present").isNull(), F.lit(0.0)).otherwise(F.col("value")).alias("value"),
        "position",
    )


def wide_reports(published: DataFrame) -> dict[str, DataFrame]:
    """The stored rows of each report, one per stat day, from published values."""
    out = {}
    for name, schema in REPORT_SCHEMAS.items():
        part = published.where(F.col("report") == name)
        fields = [f for f in schema.fields if f.name not in ("id", "stat_date")]
        wide = part.groupBy("id", "stat_date").agg(
            *[F.max(F.when(F.col("field") == f.name, F.col("value"))).cast(f.dataType).alias(f.name) for f in fields]
        )
        out[name] = wide.select(*[f.name for f in schema.fields])
    return out


def load_metric_log(spark: SparkSession, log_path: str, store: ReportStore | None = None,
                    tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Turn a metric log into report rows: latest run per key, 90 published values per run date.

    With ``store`` the three report tables are written, each run date's
    stat_date replaced.  Logged keys outside the published layout are
    counted and logged as a warning; damaged lines are dropped.
    """
    metric_log.dropped_log_lines(spark, log_path)
    latest = reports.latest_metric(metric_log.read_metric_log(spark, log_path))
    unknown = reports.unknown_metrics(spark, latest.select("metric", "grp", "field"))
    n_unknown = unknown.count()
    if n_unknown:
        metric_log.log.warning("metric log %s: %d key(s) outside the published reports", log_path, n_unknown)
    published = published_values_by_run(spark, latest, tz)
    if store is not None:
        for name, wide in wide_reports(published).items():
            report_store.write_replace_day(wide, store.report(name))
    return published.drop("position")


def alerts(values: DataFrame, first, days: int = 7) -> DataFrame:
    """Published values of run dates from ``first`` on that are missing or far outside the ``days`` run dates before.

    ``values`` has one row (run_date, report, field, value) for every run date,
    also for the ``days`` before ``first``.  A value is 'missing' when it is
    NULL, 'high' above twice the largest and 'low' below half the smallest
    value of those days.  Without any value before there is nothing to compare.
    """
    week = Window.partitionBy("report", "field").orderBy("run_date").rowsBetween(-days, -1)
    alert = (
        F.when(F.col("value").isNull(), "missing")
        .when(F.col("value") > 2 * F.col("week_max"), "high")
        .when(F.col("value") < F.col("week_min") / 2, "low")
    )
    return (
        values.withColumn("week_min", F.min("value").over(week)).withColumn("week_max", F.max("value").over(week))
        .where((F.col("run_date") >= F.lit(as_date(first))) & F.col("week_max").isNotNull())
        .withColumn("alert", alert).where("alert is not null")
        .select("run_date", "report", "field", "alert", "value", "week_min", "week_max")
    )


def report_alerts(tables: Tables, first, last, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Alerts of run dates ``first..last``; all their values and those of the week before are computed in one pass."""
    week_before = as_date(first) - _dt.timedelta(days=7)
    long = reports.metrics_long_by_run(tables, week_before, last, tz)
    return alerts(published_values_by_run(tables.spark, long, tz), first)


def _compute_and_store(tables: Tables, first, last, store: ReportStore, tz: str) -> int:
    """Metrics of run dates ``first..last`` -> log -> stored reports.  Returns the run sequence."""
    spark = tables.spark
    long = reports.metrics_long_by_run(tables, first, last, tz)
    seq = _next_seq(spark, store.log, first, last)
    stamped = long.select(
        "run_date", F.lit(seq).cast("long").alias("run_seq"), "metric", "grp", "field", "value"
    )
    metric_log.append_metric_log(stamped, store.log)
    logged = metric_log.read_metric_log(spark, store.log).where(
        F.col("run_date").between(F.lit(as_date(first)), F.lit(as_date(last))) & (F.col("run_seq") == seq)
    )
    published = published_values_by_run(spark, logged.drop("run_seq"), tz)
    for name, wide in wide_reports(published).items():
        report_store.write_replace_day(wide, store.report(name))
    return seq


def _next_seq(spark: SparkSession, log_path: str, first, last) -> int:
    logged = metric_log.read_metric_log(spark, log_path).where(
        F.col("run_date").between(F.lit(as_date(first)), F.lit(as_date(last)))
    )
    top = logged.agg(F.max("run_seq")).first()[0]
    return 1 if top is None else int(top) + 1


def stored_rows_by_run(spark: SparkSession, store: ReportStore, first, last) -> DataFrame:
    """Stored report values of run dates ``first..last`` in long form with their run date."""
    parts = []
    lo, hi = as_date(first), as_date(last)
    for name, schema in REPORT_SCHEMAS.items():
        lag = _LAG[name]
        stored = report_store.read_report_table(spark, store.report(name), schema).where(
            F.col("stat_date").between(F.lit(lo - _dt.timedelta(days=lag)), F.lit(hi - _dt.timedelta(days=lag)))
        )
        rows = reports.report_rows_long({name: stored})
        parts.append(rows.withColumn("run_date", F.date_add(F.col("stat_date"), lag)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("run_date", "report", "field", "stat_date", "id", "value")


def daily_service_report(tables: Tables, run_date, store: ReportStore, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Run the daily job for ``run_date``: log every metric, store the three report rows,
    return the 90 stored values (report, field, stat_date, id, value)."""
    _compute_and_store(tables, run_date, run_date, store, tz)
    return stored_rows_by_run(tables.spark, store, run_date, run_date).drop("run_date")


def report_backfill(tables: Tables, first, last, store: ReportStore, tz: str = config.DEFAULT_TZ,
                    chunk_days: int = 31) -> DataFrame:
    """Compute and store the reports of every run date ``first..last``, resumably.

    Run dates are processed in chunks; each chunk is computed in one set of
    jobs (all its days together), stored by replacing its stat days, and then
    marked done.  A restarted backfill skips marked chunks and redoes an
    unmarked one, which replaces the same days again, so the tables end up as
    after an uninterrupted run.
    """
    spark = tables.spark
    lo, hi = as_date(first), as_date(last)
    day = lo
    while day <= hi:
        end = min(hi, day + _dt.timedelta(days=chunk_days - 1))
        marker = store.marker(day, end)
        if not _path_exists(spark, marker):
            _compute_and_store(tables, day, end, store, tz)
            spark.createDataFrame([(day, end)], "first date, last date").write.mode("overwrite").parquet(marker)
        day = end + _dt.timedelta(days=1)
    return stored_rows_by_run(spark, store, lo, hi)


__all__ = [
    "ReportStore",
    "alerts",
    "daily_service_report",
    "load_metric_log",
    "published_values_by_run",
    "report_alerts",
    "report_backfill",
    "stored_rows_by_run",
    "wide_reports",
]
