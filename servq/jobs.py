"""Ready-to-run jobs over an export folder: ``job(spark, tables_root) -> DataFrame``.

Each job reads the marketplace exports under ``tables_root`` and runs one
metric for the default run date (the day after the newest order export, or
the session setting ``servq.run_date``) or, for the history jobs, for every
day the order export covers (``servq.first_day`` / ``servq.last_day``
override the range).  Jobs that store something keep it under the folder in
``servq.store_dir``, where their next run finds it and goes on; without that
setting every run has a new folder.  The functions in :mod:`servq.operators` and
:mod:`servq.plans` take explicit dates for scheduled runs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

from . import config
from .operators import carriers, delivery, refunds, reviews, search, sellers
from .operators.goods_quality import goods_quality_record
from .operators.order_facts import order_facts
from .operators.refund_development import refund_development
from .plans import daily, reports
from .sinks.bucketed_table import replace_bucketed
from .sinks.workspace import run_folder
from .sources.files import read_text_tree, script_table
from .sources.tables import Tables, as_date, default_run_date, export_day_span

# Pattern and table list of the default search jobs.
DEFAULT_DOCUMENT_PATTERN = "(?i)licen[sc]e"
DEFAULT_SCRIPT_PATTERN = r"(?i)(from|join)[ \t]+ods_after_sale_refund"
DEFAULT_USAGE_TABLES = (
    "ods_trade_order",
    "ods_trade_order_goods",
    "ods_after_sale_refund",
    "ods_risk_refund_waiver",
    "ods_goods_base",
    "ods_goods_review",
    "ods_shop_base",
    "ods_shop_review",
)


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _run_date(t: Tables) -> _dt.date:
    return default_run_date(t)


def history_span(t: Tables) -> tuple[_dt.date, _dt.date]:
    """Stat days of the history jobs: the order export's span unless set in the session."""
    lo, hi = export_day_span(t)
    first = t.spark.conf.get("servq.first_day", None)
    last = t.spark.conf.get("servq.last_day", None)
    return (as_date(first) if first else lo), (as_date(last) if last else hi)


def _job_folder(spark: SparkSession, name: str) -> str:
    """Where job ``name`` stores its tables and progress."""
    kept = spark.conf.get("servq.store_dir", None)
    return f"{kept.rstrip('/')}/{name}" if kept else run_folder(spark, name)


# ---------------------------------------------------------------- refunds


def refund_classification_job(spark, root):
    return refunds.refund_classification(_tables(spark, root))


def settled_refund_amount_job(spark, root):
    return refunds.settled_refund_amount(_tables(spark, root))


def refund_item_quantity_job(spark, root):
    return refunds.refund_item_quantity(_tables(spark, root))


def refund_qty_applied_job(spark, root):
    t = _tables(spark, root)
    return refunds.refund_qty_applied(t, _run_date(t))


def refund_money_applied_job(spark, root):
    t = _tables(spark, root)
    return refunds.refund_money_applied(t, _run_date(t))


def refund_qty_finished_job(spark, root):
    t = _tables(spark, root)
    return refunds.refund_qty_finished(t, _run_date(t))


def refund_money_finished_job(spark, root):
    t = _tables(spark, root)
    return refunds.refund_money_finished(t, _run_date(t))


def refund_qty_90day_job(spark, root):
    t = _tables(spark, root)
    return refunds.refund_qty_90day(t, _run_date(t))


def refund_money_90day_job(spark, root):
    t = _tables(spark, root)
    return refunds.refund_money_90day(t, _run_date(t))


def paid_orders_90day_job(spark, root):
    t = _tables(spark, root)
    return refunds.paid_orders_90day(t, _run_date(t))


def refund_grid_by_day_job(spark, root):
    t = _tables(spark, root)
    return refunds.refund_grid_by_day(t, *history_span(t))


def refund_rate_90day_by_day_job(spark, root):
    t = _tables(spark, root)
    return refunds.refund_rate_90day_by_day(t, *history_span(t))


def shop_refund_rate_90day_job(spark, root):
    t = _tables(spark, root)
    return refunds.shop_refund_rate_90day(t, _run_date(t))


def refund_development_job(spark, root):
    t = _tables(spark, root)
    return refund_development(t, _run_date(t))


def goods_quality_record_job(spark, root):
    t = _tables(spark, root)
    return goods_quality_record(t, _run_date(t))


def category_refund_counts_job(spark, root):
    return refunds.category_refund_counts(_tables(spark, root))


def refund_backlog_by_day_job(spark, root):
    t = _tables(spark, root)
    return refunds.refund_backlog_by_day(t, *history_span(t))


def refund_report_by_run_job(spark, root):
    """Stored refund rows for the run dates whose stat day is in the history span."""
    t = _tables(spark, root)
    lo, hi = history_span(t)
    lag = _dt.timedelta(days=1)
    return reports.refund_reports_by_run(t, lo + lag, hi + lag)


def delivery_report_by_run_job(spark, root):
    """Stored delivery rows for the run dates whose cohort payment day is in the history span."""
    t = _tables(spark, root)
    lo, hi = history_span(t)
    lag = _dt.timedelta(days=4)
    return reports.delivery_reports_by_run(t, lo + lag, hi + lag)


def refund_report_job(spark, root):
    t = _tables(spark, root)
    return reports.refund_report(t, _run_date(t))


# ---------------------------------------------------------------- reviews


def review_counts_job(spark, root):
    t = _tables(spark, root)
    return reviews.review_counts(t, _run_date(t))


def goods_category_dim_job(spark, root):
    return reviews.goods_category_dim(_tables(spark, root))


def category_review_counts_job(spark, root):
    t = _tables(spark, root)
    return reviews.category_review_counts(t, _run_date(t), config.CATEGORY_GROUP_CAP)


def category_favourable_counts_job(spark, root):
    t = _tables(spark, root)
    return reviews.category_favourable_counts(t, _run_date(t), config.CATEGORY_GROUP_CAP)


def dsr_site_job(spark, root):
    t = _tables(spark, root)
    return reviews.dsr_site(t, _run_date(t))


def dsr_by_major_job(spark, root):
    t = _tables(spark, root)
    return reviews.dsr_by_major(t, _run_date(t))


def shop_major_label_job(spark, root):
    return reviews.shop_major_label(_tables(spark, root))


def composite_score_job(spark, root):
    return reviews.order_review_composite(_tables(spark, root))


def review_metrics_by_day_job(spark, root):
    t = _tables(spark, root)
    return reviews.review_counts_by_day(t, *history_span(t))


def all_category_counts_by_day_job(spark, root):
    """Shown and favourable reviews of every category and day, however many categories there are."""
    t = _tables(spark, root)
    return reviews.category_counts_by_day(t, *history_span(t))


def category_review_levels_job(spark, root):
    return reviews.category_review_levels(_tables(spark, root))


def dsr_by_major_by_day_job(spark, root):
    t = _tables(spark, root)
    return reviews.dsr_trend_by_day(t, *history_span(t))


def dsr_by_shop_by_day_job(spark, root):
    t = _tables(spark, root)
    return reviews.dsr_by_shop_by_day(t, *history_span(t))


def category_review_counts_by_day_job(spark, root):
    t = _tables(spark, root)
    return reviews.category_review_counts_by_day(t, *history_span(t), config.CATEGORY_GROUP_CAP)


def review_report_job(spark, root):
    t = _tables(spark, root)
    return reports.review_report(t, _run_date(t))


# ---------------------------------------------------------------- delivery


def carrier_name_normalized_job(spark, root):
    return delivery.carrier_name_normalized(_tables(spark, root))


def first_parcel_scan_job(spark, root):
    return delivery.first_parcel_scan(_tables(spark, root))


def parcel_scan_validated_job(spark, root):
    """Stores usable and unusable scans in two tables under the checkpoint folder and returns all of them."""
    return delivery.store_validated_scans(_tables(spark, root), run_folder(spark, "parcel_scan_validated"))


def delivery_cohort_job(spark, root):
    t = _tables(spark, root)
    return delivery.delivery_cohort(t, _run_date(t))


def shipping_compliance_job(spark, root):
    t = _tables(spark, root)
    return delivery.shipping_compliance(t, _run_date(t))


def delivery_delay_job(spark, root):
    t = _tables(spark, root)
    return delivery.delivery_delay(t, _run_date(t))


def order_ship_elapsed_job(spark, root):
    return delivery.order_ship_elapsed(_tables(spark, root))


def delivery_metrics_by_day_job(spark, root):
    t = _tables(spark, root)
    return delivery.delivery_metrics_by_day(t, *history_span(t))


def delivery_metrics_by_carrier_job(spark, root):
    t = _tables(spark, root)
    return delivery.delivery_metrics_by_carrier(t, *history_span(t))


def suspect_shipments_job(spark, root):
    t = _tables(spark, root)
    return delivery.suspect_shipments(t, *history_span(t))


def carrier_transit_job(spark, root):
    return carriers.carrier_transit(_tables(spark, root))


def carrier_rule_gaps_job(spark, root):
    return carriers.carrier_rule_gaps(_tables(spark, root))


def dispatch_worklist_job(spark, root):
    t = _tables(spark, root)
    return sellers.dispatch_worklist(t, _run_date(t))


def seller_scorecard_job(spark, root):
    t = _tables(spark, root)
    return sellers.seller_scorecard(t, _run_date(t))


def delivery_report_job(spark, root):
    t = _tables(spark, root)
    return reports.delivery_report(t, _run_date(t))


# ---------------------------------------------------------------- report shaping


def metrics_to_long_job(spark, root):
    t = _tables(spark, root)
    return reports.metrics_to_long(t, _run_date(t), category_cap=config.CATEGORY_GROUP_CAP)


def pivot_with_defaults_job(spark, root):
    t = _tables(spark, root)
    long = reports.metrics_to_long(t, _run_date(t), category_cap=config.CATEGORY_GROUP_CAP)
    return reports.pivot_with_defaults(spark, long).drop("position")


def unknown_metrics_job(spark, root):
    t = _tables(spark, root)
    return reports.unknown_metrics(spark, reports.metrics_to_long(t, _run_date(t), category_cap=config.CATEGORY_GROUP_CAP))


def report_dates_job(spark, root):
    return reports.report_dates_table(_tables(spark, root))


def epoch_to_local_job(spark, root):
    from pyspark.sql import functions as F

    from .functions.dates import epoch_to_local_text

    r = _tables(spark, root)["refund"]
    return r.select("rid", "dt", "apply_time", epoch_to_local_text(F.col("apply_time")).alias("apply_local"))


# ---------------------------------------------------------------- search


def script_search_job(spark, root):
    return search.script_search(_tables(spark, root)["job_script"], DEFAULT_SCRIPT_PATTERN)


def script_search_tree_job(spark, folder, pattern=DEFAULT_SCRIPT_PATTERN):
    """Scripts kept as files under ``folder`` (any depth) with a line matching ``pattern``."""
    return search.script_search(script_table(read_text_tree(spark, folder)), pattern)


def document_search_job(spark, root):
    return search.document_search(_tables(spark, root)["documents"], DEFAULT_DOCUMENT_PATTERN)


def table_usage_index_job(spark, root):
    return search.table_usage_index(_tables(spark, root)["job_script"], DEFAULT_USAGE_TABLES)


# ---------------------------------------------------------------- stored reports


def daily_service_report_job(spark, root):
    """Daily job for the default run date: logs every metric and stores the three report rows."""
    t = _tables(spark, root)
    store = daily.ReportStore(_job_folder(spark, "service_report"))
    return daily.daily_service_report(t, _run_date(t), store)


def report_backfill_job(spark, root):
    """Backfill of every run date the order export covers (the day after each export day)."""
    t = _tables(spark, root)
    lo, hi = history_span(t)
    one = _dt.timedelta(days=1)
    store = daily.ReportStore(_job_folder(spark, "service_report"))
    return daily.report_backfill(t, lo + one, hi + one, store)


def order_facts_job(spark, root):
    """Stores one row per order as the table ``order_facts`` of the session's catalog, in place of an earlier run's."""
    return replace_bucketed(order_facts(_tables(spark, root)), "order_facts", _job_folder(spark, "order_facts"), "order_id")


def report_alerts_job(spark, root):
    """Alerts for the run date after every export day."""
    t = _tables(spark, root)
    lo, hi = history_span(t)
    one = _dt.timedelta(days=1)
    return daily.report_alerts(t, lo + one, hi + one)


# ---------------------------------------------------------------- streams


def _run_stream(spark, start, result, name: str, root: str):
    out = _job_folder(spark, name)
    query = start(spark, root, out, available_now=True)
    query.awaitTermination()
    return result(spark, out)


def first_scan_stream_job(spark, root):
    """Stream the scan feed once through (all files available now) and return the first scans."""
    from .streaming import live

    return _run_stream(spark, live.start_first_scan_stream, live.first_scan_result, "first_scan_stream", root)


def review_stream_daily_counts_job(spark, root):
    from .streaming import live

    return _run_stream(spark, live.start_review_count_stream, live.review_count_result,
                       "review_stream_daily_counts", root)


def refund_stream_daily_grid_job(spark, root):
    from .streaming import live

    return _run_stream(spark, live.start_refund_grid_stream, live.refund_grid_result,
                       "refund_stream_daily_grid", root)
