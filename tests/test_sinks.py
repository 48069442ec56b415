"""Report store write modes and the metric log: exact round trips on hand-made rows."""

import datetime as _dt
import os

import pytest

from servq.plans import reports
from servq.schemas import METRIC_LOG_SCHEMA, REPORT_SCHEMAS
from servq.sinks import metric_log, report_store

DELIVERY = REPORT_SCHEMAS["delivery"]
D1, D2, D3 = _dt.date(2025, 5, 1), _dt.date(2025, 5, 2), _dt.date(2025, 5, 3)


def _row(day, n, avg=1.5):
    """A made-up delivery report row for ``day`` with every count ``n``."""
    ident = int(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc).timestamp()) - 8 * 3600
    return (ident, day, n, n, n, avg, avg, n, n)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _frame(spark, rows):
    return spark.createDataFrame(rows, DELIVERY)


def test_replace_day_keeps_other_days_and_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "report_delivery")
    report_store.write_replace_day(_frame(spark, [_row(D1, 1), _row(D2, 2)]), path)
    fresh = _frame(spark, [_row(D2, 20, None), _row(D3, 30)])
    report_store.write_replace_day(fresh, path)
    report_store.write_replace_day(fresh, path)
    got = _rows(report_store.read_report_table(spark, path, DELIVERY))
    assert got == sorted([_row(D1, 1), _row(D2, 20, None), _row(D3, 30)])


def test_replace_day_drops_stale_rows_of_a_written_day(spark, scratch):
    path = os.path.join(scratch, "report_delivery")
    stale = _row(D1, 1)
    other_id = (stale[0] + 1,) + stale[1:]
    report_store.write_replace_day(_frame(spark, [stale, other_id]), path)
    report_store.write_replace_day(_frame(spark, [_row(D1, 5)]), path)
    assert _rows(report_store.read_report_table(spark, path, DELIVERY)) == [_row(D1, 5)]


def test_insert_day_never_changes_a_stored_row(spark, scratch):
    path = os.path.join(scratch, "report_delivery")
    report_store.write_insert_day(_frame(spark, [_row(D1, 1)]), path, DELIVERY)
    report_store.write_insert_day(_frame(spark, [_row(D1, 9), _row(D2, 2)]), path, DELIVERY)
    report_store.write_insert_day(_frame(spark, [_row(D2, 7)]), path, DELIVERY)
    assert _rows(report_store.read_report_table(spark, path, DELIVERY)) == sorted([_row(D1, 1), _row(D2, 2)])


def test_update_day_sets_only_carried_columns_of_stored_ids(spark, scratch):
    path = os.path.join(scratch, "report_delivery")
    report_store.write_replace_day(_frame(spark, [_row(D1, 1), _row(D2, 2)]), path)
    changes = spark.createDataFrame(
        [(_row(D1, 0)[0], 100, None), (_row(D3, 0)[0], 300, 3.0)],
        "id bigint, all_orders bigint, express_time_avg double",
    )
    report_store.write_update_day(changes, path, DELIVERY)
    got = _rows(report_store.read_report_table(spark, path, DELIVERY))
    ident, day, _, n2, n3, a1, _, n4, n5 = _row(D1, 1)
    assert got == sorted([(ident, day, 100, n2, n3, a1, None, n4, n5), _row(D2, 2)])


def test_update_day_refuses_unknown_columns(spark, scratch):
    path = os.path.join(scratch, "report_delivery")
    report_store.write_replace_day(_frame(spark, [_row(D1, 1)]), path)
    bad = spark.createDataFrame([(1, 2)], "id bigint, no_such_field bigint")
    with pytest.raises(ValueError):
        report_store.write_update_day(bad, path, DELIVERY)


def test_read_missing_report_table_is_empty(spark, scratch):
    assert report_store.read_report_table(spark, os.path.join(scratch, "nothing"), DELIVERY).count() == 0


LOG_ROWS = [
    (D1, 1, "goods_all_comment", "", "value", 12.0),
    (D1, 1, "DSR", "全站", "fast", 4.25),
    (D1, 1, "send_time", "", "send_time_avg", None),  # a NULL value must stay NULL
    (D1, 1, "leimu_comment", "女装 ", "count", 3.0),  # trailing blank in the group
    (D2, 1, "goods_all_comment", "", "value", 0.0),
]


def test_metric_log_round_trip(spark, scratch):
    path = os.path.join(scratch, "metric_log")
    metric_log.append_metric_log(spark.createDataFrame(LOG_ROWS, METRIC_LOG_SCHEMA), path)
    got = _rows(metric_log.read_metric_log(spark, path))
    assert got == sorted(LOG_ROWS)
    assert metric_log.dropped_log_lines(spark, path) == 0
    assert metric_log.next_run_seq(spark, path, D1) == 2
    assert metric_log.next_run_seq(spark, path, D3) == 1


def test_metric_log_drops_damaged_lines(spark, scratch):
    path = os.path.join(scratch, "metric_log")
    metric_log.append_metric_log(spark.createDataFrame(LOG_ROWS, METRIC_LOG_SCHEMA), path)
    folder = os.path.join(path, "run_date=2025-05-01")
    # Made-up damaged lines: too few fields, too many, a bad sequence and a bad value.
    with open(os.path.join(folder, "part-damaged.csv"), "w", encoding="utf-8") as f:
        f.write("7\tgoods_all_comment\t\"\"\tvalue\n")
        f.write("7\tgoods_all_comment\t\"\"\tvalue\t1.0\textra\n")
        f.write("seven\tgoods_all_comment\t\"\"\tvalue\t1.0\n")
        f.write("7\tgoods_all_comment\t\"\"\tvalue\tmany\n")
    assert metric_log.dropped_log_lines(spark, path) == 4
    assert _rows(metric_log.read_metric_log(spark, path)) == sorted(LOG_ROWS)


def test_latest_metric_matches_brute_force(spark):
    log = [
        (D1, 1, "m", "", "value", 1.0),
        (D1, 2, "m", "", "value", None),  # latest run logged NULL: NULL wins
        (D1, 1, "k", "g", "value", 5.0),
        (D1, 1, "k", "g", "value", 6.0),  # repeated key in one run: largest value
        (D1, 3, "k", "g", "value", 2.0),
        (D2, 1, "k", "g", "value", 9.0),
    ]
    got = _rows(reports.latest_metric(spark.createDataFrame(log, METRIC_LOG_SCHEMA)))
    best = {}
    for run_date, seq, metric, grp, field, value in log:
        key = (run_date, metric, grp, field)
        rank = (seq, float("-inf") if value is None else value)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, seq, value)
    expected = sorted(k + (seq, value) for k, (_, seq, value) in best.items())
    assert got == expected


def test_unknown_and_defaults_of_published_layout(spark):
    long = spark.createDataFrame(
        [("goods_all_comment", "", "value", 4.0), ("no_such_metric", "", "value", 1.0)],
        "metric string, grp string, field string, value double",
    )
    unknown = _rows(reports.unknown_metrics(spark, long).select("metric", "grp", "field"))
    assert unknown == [("no_such_metric", "", "value")]
    wide = {(r["report"], r["field"]): r["value"] for r in reports.pivot_with_defaults(spark, long).collect()}
    assert len(wide) == 90
    assert wide[("review", "goods_all_comment")] == 4.0
    assert wide[("review", "order_all_comment")] == 0.0
