"""The three stored dashboard rows and the long, keyed form of every metric value.

A report row gathers values from several small aggregates.  They are put side
by side without a join: each aggregate is a one-row frame with its own
columns, the frames are unioned (missing columns NULL) and a single ``max``
per column collapses them into one row.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from .. import config
from ..functions import dates
from ..operators import delivery, refunds, reviews
from ..schemas import REPORT_SCHEMAS
from ..sources.tables import Tables


def side_by_side(frames: list[DataFrame]) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row (no cross join)."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


def _stamp(df: DataFrame, report: str, day, tz: str) -> DataFrame:
    schema = REPORT_SCHEMAS[report]
    stamped = df.select(
        F.lit(dates.local_midnight(day, tz)).cast("long").alias("id"), F.lit(day).alias("stat_date"), "*"
    )
    return stamped.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _present(flag_col, value_col, default):
    return F.when(F.max(flag_col).isNull(), F.lit(default)).otherwise(F.max(value_col))


def review_report(tables: Tables, run_date, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """The stored review row of run date ``D``, dated ``D-1``."""
    s = dates.report_dates(run_date, tz).d1
    counts = reviews.review_counts_by_day(tables, s, s).drop("stat_date")
    cats = reviews.category_counts_by_day(tables, s, s)
    cat_row = cats.agg(
        *[
            F.coalesce(F.max(F.when(F.col("catalog1") == label, F.col("cnt_all"))), F.lit(0)).alias(
                f"leimu_comment_{c}"
            )
            for c, label in config.REPORT_CATEGORIES
        ],
        *[
            F.coalesce(
                F.max(F.when((F.col("catalog1") == label) & (F.col("cnt_favourable") > 0), F.col("cnt_favourable"))),
                F.lit(0),
            ).alias(f"leimu_haoping_comment_{c}")
            for c, label in config.REPORT_CATEGORIES
        ],
    )
    majors = reviews.dsr_by_major_by_day(tables, s, s)
    site = reviews.dsr_site_by_day(tables, s, s)
    groups = majors.select("major", *config.DSR_SCORES, "avg_dsr").unionByName(
        site.select("major", *config.DSR_SCORES, "avg_dsr")
    )
    dsr_cols = []
    for g, label in config.REPORT_DSR_GROUPS:
        here = F.col("major") == label
        for score, src in [(x, x) for x in config.DSR_SCORES] + [("avg", "avg_dsr")]:
            dsr_cols.append(
                _present(F.when(here, F.lit(1)), F.when(here, F.col(src)), 0.0).alias(f"dsr_{g}_{score}")
            )
    dsr_row = groups.agg(*dsr_cols)
    return _stamp(side_by_side([counts, cat_row, dsr_row]), "review", s, tz)


def refund_report(tables: Tables, run_date, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """The stored refund row of run date ``D``, dated ``D-1``."""
    s = dates.report_dates(run_date, tz).d1
    values = refund_values_by_day(refunds.refund_grid(tables, s, s, tz)).drop("stat_date")
    return _stamp(values, "refund", s, tz)


def delivery_report(tables: Tables, run_date, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """The stored delivery row of run date ``D``, dated ``D-4`` (the cohort's payment day)."""
    s = dates.report_dates(run_date, tz).d4
    metrics = delivery.delivery_day_metrics(tables, s, s, tz).drop("stat_date")
    return _stamp(metrics, "delivery", s, tz)


def delivery_reports_by_run(tables: Tables, first, last, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Stored delivery rows of every run date ``first..last`` (stat days ``first-4..last-4``)."""
    lag = _dt.timedelta(days=config.DELIVERY_DAY_LAG)
    lo, hi = dates.as_date(first) - lag, dates.as_date(last) - lag
    metrics = delivery.delivery_day_metrics(tables, lo, hi, tz)
    schema = REPORT_SCHEMAS["delivery"]
    stamped = metrics.select(dates.local_day_to_midnight_epoch(F.col("stat_date"), tz).alias("id"), "*")
    return stamped.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def refund_reports_by_run(tables: Tables, first, last, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Stored refund rows of every run date ``first..last`` (stat days ``first-1..last-1``), one pass."""
    lag = _dt.timedelta(days=config.REPORT_DAY_LAG)
    lo, hi = dates.as_date(first) - lag, dates.as_date(last) - lag
    values = refund_values_by_day(refunds.refund_grid(tables, lo, hi, tz))
    schema = REPORT_SCHEMAS["refund"]
    stamped = values.select(dates.local_day_to_midnight_epoch(F.col("stat_date"), tz).alias("id"), "*")
    return stamped.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ---------------------------------------------------------------- long form


def refund_values_by_day(grid: DataFrame) -> DataFrame:
    """The 32 refund report values per stat day of a refund grid."""
    cols = []
    for basis in refunds.BASES:
        for measure in ("qty", "money"):
            for bucket in config.REFUND_BUCKETS:
                hit = (F.col("basis") == basis) & (F.col("bucket") == bucket.upper())
                cols.append(F.max(F.when(hit, F.col(measure))).alias(config.refund_metric_id(basis, measure, bucket)))
    paid = (F.col("basis") == "90d") & (F.col("bucket") == "PAID")
    cols.append(F.max(F.when(paid, F.col("qty"))).alias("mount_all_order_90day"))
    cols.append(F.max(F.when(paid, F.col("money"))).alias("money_all_order_90day"))
    return grid.groupBy("stat_date").agg(*cols)


def _run_of(lag: int):
    return F.date_add(F.col("stat_date"), lag).alias("run_date")


def _long_by_run(df: DataFrame, lag: int, metric, grp, fields) -> DataFrame:
    g = grp if isinstance(grp, F.Column) else F.lit(grp)
    items = [
        F.struct(
            F.lit(metric if metric is not None else col).alias("metric"),
            g.cast("string").alias("grp"),
            F.lit(name).alias("field"),
            F.col(col).cast(DoubleType()).alias("value"),
        )
        for col, name in fields
    ]
    return df.select(_run_of(lag), F.explode(F.array(*items)).alias("r")).select("run_date", "r.*")


def metrics_long_by_run(tables: Tables, first, last, tz: str = config.DEFAULT_TZ,
                        category_cap: int | None = None) -> DataFrame:
    """Every metric value of every run date ``first..last``: (run_date, metric, grp, field, value).

    All run dates are computed together: review and refund metrics group by
    their stat day ``D-1``, delivery metrics by the payment day ``D-4``.
    """
    lo, hi = dates.as_date(first), dates.as_date(last)
    s1 = (lo - _dt.timedelta(days=config.REPORT_DAY_LAG), hi - _dt.timedelta(days=config.REPORT_DAY_LAG))
    s4 = (lo - _dt.timedelta(days=config.DELIVERY_DAY_LAG), hi - _dt.timedelta(days=config.DELIVERY_DAY_LAG))
    lag1, lag4 = config.REPORT_DAY_LAG, config.DELIVERY_DAY_LAG
    counts = reviews.review_counts_by_day(tables, *s1)
    parts = [_long_by_run(counts, lag1, None, "", [(f, "value") for f in config.REVIEW_COUNT_FIELDS])]
    rv = refund_values_by_day(refunds.refund_grid(tables, *s1, tz))
    parts.append(_long_by_run(rv, lag1, None, "", [(f, "value") for f in config.REFUND_REPORT_FIELDS]))
    cats = reviews.category_counts_by_day(tables, *s1)
    for metric, col in (("leimu_comment", "cnt_all"), ("leimu_haoping_comment", "cnt_favourable")):
        parts.append(_long_by_run(reviews.present_groups(cats, col, category_cap), lag1, metric, F.col("catalog1"), [(col, "count")]))
    dsr_fields = [(x, x) for x in config.DSR_SCORES] + [("avg_dsr", "avg_dsr")]
    parts.append(_long_by_run(reviews.dsr_site_by_day(tables, *s1), lag1, "DSR", F.col("major"), dsr_fields))
    parts.append(_long_by_run(reviews.dsr_by_major_by_day(tables, *s1), lag1, "DSR", F.col("major"), dsr_fields))
    dm = delivery.delivery_day_metrics(tables, *s4, tz)
    parts.append(_long_by_run(dm, lag4, "send_before_refund", "", [(f, f) for f in config.SHIPPING_FIELDS]))
    parts.append(_long_by_run(dm, lag4, "send_time", "", [(f, f) for f in config.DELAY_FIELDS]))
    return reduce(DataFrame.unionByName, parts)


def metrics_to_long(tables: Tables, run_date, tz: str = config.DEFAULT_TZ,
                    category_cap: int | None = None) -> DataFrame:
    """Every metric value of run date ``D`` as (metric, grp, field, value DOUBLE)."""
    return metrics_long_by_run(tables, run_date, run_date, tz, category_cap).drop("run_date")


def published_spec(spark) -> DataFrame:
    """The 90 published report values and their long-form keys (a fixed table)."""
    rows = [(k.report, k.field, k.metric, k.grp, k.key_field, k.position) for k in config.published_keys()]
    return spark.createDataFrame(
        rows, "report string, field string, metric string, grp string, key_field string, position int"
    )


def _spec_key(spec: DataFrame, long: DataFrame):
    return (
        (spec["metric"] == long["metric"])
        & spec["grp"].eqNullSafe(long["grp"])
        & (spec["key_field"] == long["field"])
    )


def pivot_with_defaults(spark, long: DataFrame) -> DataFrame:
    """The 90 published values from long metric rows: (report, field, value).

    A published key without a row gives 0; a row with a NULL value gives NULL;
    other keys are ignored.  Repeated keys take the largest value.
    """
    spec = F.broadcast(published_spec(spark))
    values = long.groupBy("metric", "grp", "field").agg(
        F.max("value").alias("value"), F.max(F.lit(True)).alias("present")
    )
    joined = spec.join(values, _spec_key(spec, values), "left")
    return joined.select(
        spec["report"], spec["field"],
        F.when(values["present"].isNull(), F.lit(0.0)).otherwise(values["value"]).alias("value"),
        spec["position"],
    )


def unknown_metrics(spark, long: DataFrame) -> DataFrame:
    """Distinct long-form keys outside the published layout (never stored)."""
    spec = F.broadcast(published_spec(spark))
    keys = long.select("metric", "grp", "field").distinct()
    return keys.join(spec, _spec_key(spec, keys), "left_anti")


def latest_metric(log: DataFrame) -> DataFrame:
    """Per (run_date, metric, grp, field): run_seq and value of the latest run.

    A NULL value of the latest run wins over older values; repeated keys of
    one run take the largest value, NULL lowest.
    """
    best = F.max(F.struct("run_seq", "value")).alias("best")
    return log.groupBy("run_date", "metric", "grp", "field").agg(best).select(
        "run_date", "metric", "grp", "field", F.col("best.run_seq").alias("run_seq"),
        F.col("best.value").alias("value"),
    )


def report_dates_table(tables: Tables, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Window bounds and day keys for the run date after every export day of the orders."""
    days = tables["sales_order"].select(F.col("dt").alias("d1")).distinct()
    run = F.date_add(F.col("d1"), 1)
    return days.select(
        "d1",
        F.date_sub(run, 4).alias("d4"),
        F.date_sub(run, 10).alias("d10"),
        F.date_sub(run, 90).alias("d90"),
        F.date_sub(run, 100).alias("d100"),
        dates.local_day_to_midnight_epoch(F.col("d1"), tz).alias("id_d1"),
        dates.local_day_to_midnight_epoch(F.date_sub(run, 4), tz).alias("id_d4"),
        dates.local_day_to_midnight_epoch(run, tz).alias("end_d1"),
    )


def report_rows_long(reports: dict[str, DataFrame]) -> DataFrame:
    """Stored report rows as (report, field, stat_date, id, value DOUBLE)."""
    parts = []
    for name, df in reports.items():
        fields = [f.name for f in REPORT_SCHEMAS[name].fields if f.name not in ("id", "stat_date")]
        items = [
            F.struct(F.lit(name).alias("report"), F.lit(f).alias("field"), F.col("stat_date"), F.col("id"),
                     F.col(f).cast(DoubleType()).alias("value"))
            for f in fields
        ]
        parts.append(df.select(F.explode(F.array(*items)).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)
