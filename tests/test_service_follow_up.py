"""Alerts, category levels, the refund backlog, and jobs that go on where they stopped."""

import datetime as _dt
import os

from builders import DAY, T0, day, make_tables, money
from pyspark.sql import functions as F

from servq import jobs
from servq.operators import delivery, refunds, reviews
from servq.operators.membership import possibly_among
from servq.plans import daily
from servq.sources.tables import Tables


def test_alerts_compare_with_the_week_before(spark):
    first = _dt.date(2025, 3, 8)
    series = {
        "missing": [5] * 7 + [None], "high": [1, 2, 3, None, 2, 2, 2, 6.5], "low": [4] * 7 + [1.9], "fine": [4, 8] + [5] * 5 + [16],
        "zeros": [0] * 7 + [1], "new": [None] * 7 + [3], "longer ago": [1] + [None] * 7 + [9],
    }
    rows = [
        (first - _dt.timedelta(days=len(values) - 1 - i), "refund", field, None if v is None else float(v))
        for field, values in series.items() for i, v in enumerate(values)
    ]
    found = daily.alerts(spark.createDataFrame(rows, "run_date date, report string, field string, value double"), first)
    assert sorted(tuple(r)[2:] for r in found.collect()) == [
        ("high", "high", 6.5, 1.0, 3.0), ("low", "low", 1.9, 4.0, 4.0), ("missing", "missing", None, 5.0, 5.0), ("zeros", "high", 1.0, 0.0, 0.0),
    ]


def test_alerts_of_the_exports_follow_the_stored_values(spark, data_dir, scratch):
    tables = Tables(spark, os.path.join(data_dir, "sf0.001"))
    last = _dt.date(2025, 6, 20)
    first = last - _dt.timedelta(days=1)
    stored = daily.report_backfill(tables, first - _dt.timedelta(days=7), last, daily.ReportStore(os.path.join(scratch, "dash")))
    expected = []
    values = {(r.run_date, r.report, r.field): r.value for r in stored.collect()}
    for (run, report, field), value in values.items():
        week = [v for n in range(1, 8) if (v := values.get((run - _dt.timedelta(days=n), report, field))) is not None]
        if run >= first and week:
            alert = "missing" if value is None else "high" if value > 2 * max(week) else "low" if value < min(week) / 2 else None
            expected += [(run, report, field, alert)] if alert else []
    found = [tuple(r)[:4] for r in daily.report_alerts(tables, first, last).collect()]
    assert sorted(found) == sorted(expected) and found


def test_category_counts_add_up_from_level_to_level(spark, data_dir):
    rows = reviews.category_review_levels(Tables(spark, os.path.join(data_dir, "odd"))).collect()
    names = ("catalog1", "catalog2", "catalog3")
    counts = {(r.dt, r.depth, *(r[n] for n in names[: r.depth])): (r.cnt_all, r.cnt_favourable) for r in rows}
    assert len(counts) == len(rows) and {k[1] for k in counts} == {0, 1, 2, 3}
    sums = {}
    for (dt, depth, *path), (n, favourable) in counts.items():
        assert favourable <= n
        if depth:
            total = sums.setdefault((dt, depth - 1, *path[:-1]), [0, 0])
            total[0], total[1] = total[0] + n, total[1] + favourable
    assert {k: tuple(v) for k, v in sums.items()} == {k: v for k, v in counts.items() if k[1] < 3}


def test_refund_backlog_counts_each_refund_once(spark):
    base = {"order_id": 1, "mid": 1, "refund_price_apply": money(10)}
    rows = [
        {**base, "rid": 1, "dt": day("2015-01-28"), "refund_status": 11, "apply_time": T0, "finish_time": 0},
        {**base, "rid": 1, "dt": day("2015-01-30"), "refund_status": 41, "apply_time": T0, "finish_time": T0 + 2 * DAY},
        {**base, "rid": 2, "dt": day("2015-01-10"), "refund_status": 11, "apply_time": T0 - 18 * DAY, "finish_time": 0},
        {**base, "rid": 3, "dt": day("2015-01-29"), "refund_status": 21, "apply_time": T0 + DAY, "finish_time": None, "refund_price_apply": None},
        {**base, "rid": 4, "dt": day("2015-01-29"), "refund_status": 41, "apply_time": T0 + DAY, "finish_time": T0 - 9 * DAY},
        {**base, "rid": 5, "dt": day("2015-01-31"), "refund_status": 11, "apply_time": T0 + 3 * DAY, "finish_time": 0},
    ]
    expected = [("28", 1, 0, 2, 20), ("29", 2, 2, 2, 20), ("30", 0, 1, 1, 10)]
    for refund in (rows, rows * 2):
        found = refunds.refund_backlog_by_day(make_tables(spark, refund=refund), "2015-01-28", "2015-01-30").orderBy("stat_date").collect()
        assert [tuple(r) for r in found] == [(day(f"2015-01-{d}"), o, c, n, money(m)) for d, o, c, n, m in expected]


def test_filter_keeps_every_row_with_a_partner(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("key")).union(spark.createDataFrame([(None,)], "key string"))
    kept = {r.key for r in possibly_among(rows, rows.where("key < '2'"), "key").collect()}
    wanted = {str(i) for i in range(20_000) if str(i) < "2"}
    assert wanted <= kept and len(kept) < len(wanted) + 100


def test_scans_are_filtered_before_they_are_reduced(spark, data_dir):
    tables = Tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = delivery.shipping_compliance(tables, "2025-07-01")._jdf.queryExecution().optimizedPlan().toString().split("\n")
    scan = next(i for i, line in enumerate(plan) if "express_time" in line and "Relation" in line)
    reduced = max(i for i, line in enumerate(plan[:scan]) if "Aggregate [express_id" in line and "express_code" in line)
    assert any("Join LeftSemi" in line and "bit_get" in line for line in plan[reduced:scan])


def test_jobs_go_on_in_the_folder_that_the_session_keeps(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    spark.conf.set("servq.store_dir", scratch)
    spark.conf.set("servq.first_day", "2025-06-01")
    spark.conf.set("servq.last_day", "2025-06-02")
    try:
        first = sorted(map(tuple, jobs.report_backfill_job(spark, root).collect()), key=repr)
        log = os.path.join(scratch, "service_report", "metric_log")
        files = sorted(f for _, _, names in os.walk(log) for f in names)
        assert sorted(map(tuple, jobs.report_backfill_job(spark, root).collect()), key=repr) == first and len(first) == 180
        assert sorted(f for _, _, names in os.walk(log) for f in names) == files  # nothing was computed again
        counts = [sorted(map(tuple, jobs.review_stream_daily_counts_job(spark, root).collect()), key=repr) for _ in range(2)]
        assert counts[0] == counts[1] and counts[0]
    finally:
        for name in ("store_dir", "first_day", "last_day"):
            spark.conf.unset(f"servq.{name}")
