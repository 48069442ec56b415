"""Texts, categories and feeds at the edges of what the exports hold (all values are made up for the tests)."""

import datetime as _dt

from builders import RUN_DATE, T0, day, make_tables

from servq.operators import delivery, refunds, search
from servq.plans import daily, reports
from servq.schemas import METRIC_LOG_SCHEMA
from servq.sinks import metric_log
from servq.sources.files import read_text_tree, script_table


def _many_categories(spark):
    names = [f"c{i:02}" for i in range(22)] + ["女包", "女装", "配饰"]
    goods = [dict(goods_id=i, sort_id=i, goods_on_shelf=1) for i in range(len(names))]
    tree = [dict(goods_catalog=i, catalog1=n) for i, n in enumerate(names)]
    reviews = [dict(comment_id=i, goods_id=i, order_id=i, level=5, quality=1, status=0, dt=day("2015-01-27"))
               for i in range(len(names))]
    return make_tables(spark, goods=goods, category_tree=tree, goods_review=reviews)


def test_stored_report_counts_every_category(spark, scratch):
    tables = _many_categories(spark)
    wide = reports.review_report(tables, RUN_DATE).first().asDict()
    stored = daily.daily_service_report(tables, RUN_DATE, daily.ReportStore(f"{scratch}/store"))
    values = {r["field"]: r["value"] for r in stored.where("report = 'review'").collect()}
    assert sum(v == 1 for v in values.values()) >= 6  # three categories, all and favourable reviews
    for field, value in values.items():
        assert value == (None if wide[field] is None else float(wide[field])), field


def test_scans_are_stored_as_clean_and_quarantined(spark, scratch):
    times = ["2015-01-27 10:00:00", "2015-01-27 10:00:00\n", None, "", "1970-01-01 08:00:00", "2015/01/27 10:00"]
    scans = [dict(express_id=str(i), express_code="x", express_time=t) for i, t in enumerate(times)]
    tables = make_tables(spark, parcel_scan=scans)
    rows = delivery.store_validated_scans(tables, f"{scratch}/scans").collect()
    assert {r["express_id"]: r["problem"] for r in rows} == {
        "0": None, "1": "malformed", "2": "missing", "3": "missing", "4": "placeholder", "5": "malformed"}
    clean = spark.read.parquet(f"{scratch}/scans/clean").collect()
    assert [(r["express_id"], r["scan_epoch"]) for r in clean] == [("0", T0 - 14 * 3600)]
    assert spark.read.parquet(f"{scratch}/scans/quarantine").count() == 5


def test_scans_are_reduced_per_parcel_before_they_are_sent(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = make_tables(spark)
        plan = delivery.delivery_cohort(tables, RUN_DATE)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    below_join = plan[plan.index("LeftSemi"):]
    assert "min(" in below_join


def test_requested_refunds_filter_by_export_day_alone(spark):
    plan = refunds.refund_qty_applied(make_tables(spark), RUN_DATE)._jdf.queryExecution().analyzed().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line and "dt#" in line]
    assert filters and not any("finish_time" in line for line in filters)


def test_metric_log_keeps_line_ends_and_backslashes(spark, scratch):
    groups = ["a\nb", "a\r\nb", "\\n", "a\\", "\\\n", "tab\there", " blank ", "", None]
    rows = [(_dt.date(2015, 1, 28), 1, "m", g, "f", float(i)) for i, g in enumerate(groups)]
    metric_log.append_metric_log(spark.createDataFrame(rows, METRIC_LOG_SCHEMA), f"{scratch}/log")
    read = {r["value"]: r["grp"] for r in metric_log.read_metric_log(spark, f"{scratch}/log").collect()}
    assert read == {float(i): g for i, g in enumerate(groups)}


def test_search_reads_files_in_other_encodings(spark, scratch):
    with open(f"{scratch}/old.sh", "wb") as f:
        f.write("# 退款统计\nhive -e 'select * from refund'\n".encode("gbk"))
    found = search.script_search(script_table(read_text_tree(spark, scratch)), "from refund").collect()
    assert len(found) == 1
