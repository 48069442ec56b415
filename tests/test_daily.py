"""The daily job and the backfill: reruns and restarts leave exactly one stored row per report and day."""

import datetime as _dt
import os

import pytest
from pyspark.sql import functions as F

from servq.plans import daily
from servq.schemas import REPORT_SCHEMAS
from servq.sinks import metric_log, report_store
from servq.sources.tables import Tables, default_run_date

ONE = _dt.timedelta(days=1)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.001"))


def _stored(spark, store, name):
    return report_store.read_report_table(spark, store.report(name), REPORT_SCHEMAS[name])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_rerun_is_idempotent(spark, tables, scratch):
    store = daily.ReportStore(os.path.join(scratch, "dash"))
    d = default_run_date(tables)
    first = _rows(daily.daily_service_report(tables, d, store))
    second = _rows(daily.daily_service_report(tables, d, store))
    assert first == second
    assert len(first) == 90
    for name in ("review", "refund", "delivery"):
        stored = _stored(spark, store, name)
        assert stored.count() == 1
        assert stored.select("id").distinct().count() == 1
    runs = metric_log.read_metric_log(spark, store.log).where(F.col("run_date") == F.lit(d))
    assert sorted(r.run_seq for r in runs.select("run_seq").distinct().collect()) == [1, 2]


def test_daily_keeps_other_days(spark, tables, scratch):
    store = daily.ReportStore(os.path.join(scratch, "dash"))
    d = default_run_date(tables)
    daily.daily_service_report(tables, d - ONE, store)
    before = _rows(_stored(spark, store, "review"))
    daily.daily_service_report(tables, d, store)
    after = _rows(_stored(spark, store, "review"))
    assert len(after) == 2
    assert before[0] in after


def test_backfill_resumed_equals_uninterrupted_and_single_runs(spark, tables, scratch):
    d = default_run_date(tables)
    lo, hi = d - 2 * ONE, d
    whole = daily.ReportStore(os.path.join(scratch, "whole"))
    resumed = daily.ReportStore(os.path.join(scratch, "resumed"))
    out = daily.report_backfill(tables, lo, hi, whole, chunk_days=2)
    # A run stopped after its first chunk, then started again over the whole range.
    daily.report_backfill(tables, lo, lo + ONE, resumed, chunk_days=2)
    daily.report_backfill(tables, lo, hi, resumed, chunk_days=2)
    daily.report_backfill(tables, lo, hi, resumed, chunk_days=2)
    for name in ("review", "refund", "delivery"):
        assert _rows(_stored(spark, whole, name)) == _rows(_stored(spark, resumed, name))
        assert _stored(spark, resumed, name).count() == 3
    single = daily.ReportStore(os.path.join(scratch, "single"))
    got = _rows(out.where(F.col("run_date") == F.lit(hi)).drop("run_date"))
    assert got == _rows(daily.daily_service_report(tables, hi, single))
