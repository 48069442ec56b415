"""Records of sellers, goods and carriers, and the work that is still open, on hand-worked cases."""

import datetime as _dt

import pytest
from builders import DAY, HOUR, RUN_DATE, T0, day, local_text, make_tables, money

from servq.operators import carriers, sellers
from servq.operators.goods_quality import goods_quality_record
from servq.operators.refund_development import refund_development

WEEK = 7 * DAY


def order(order_id, pay_time, **values):
    return {"order_id": order_id, "shop_id": 1, "order_type": 1000, "pay_time": pay_time, "send_time": 0,
            "total_price": money(10), "dt": day("2015-01-27"), **values}


def test_scorecard_counts_orders_once_and_due_ones_apart(spark):
    paid = T0 - 10 * DAY
    orders = [
        order(1, paid, send_time=paid + 72 * HOUR), order(1, paid, send_time=paid + 73 * HOUR, dt=day("2015-01-26")),
        order(2, paid, send_time=paid + 72 * HOUR + 1), order(3, T0 - 3 * DAY), order(4, paid, order_type=7), order(5, T0 - 91 * DAY),
        order(6, T0 - 3 * DAY, shop_id=2),
    ]
    review = {"shop_id": 1, "status": 0, "fast": 5, "accord": 0, "quality": 4, "attitude": 3, "dt": day("2015-01-02")}
    reviews = [review, review, {**review, "fast": 0}, {**review, "status": 1}, {**review, "dt": RUN_DATE}]
    found = sellers.seller_scorecard(make_tables(spark, sales_order=orders, order_review=reviews), RUN_DATE).orderBy("shop_id")
    assert [tuple(r) for r in found.collect()] == [(1, 4, 2, 1, 0.5, None, 2, 4.0), (2, 1, 0, 0, None, None, 0, None)]


def test_worklist_follows_the_latest_known_export(spark):
    orders = [
        order(1, T0 - 3 * DAY), order(2, T0 - 3 * DAY - 1, send_time=None), order(3, T0 - DAY, send_time=T0), order(4, T0), order(5, 0),
        order(6, T0 - DAY, dt=day("2015-01-26")), order(6, T0 - DAY, send_time=T0 - HOUR),
        order(7, T0 - DAY), order(7, T0 - DAY, send_time=T0 - HOUR, dt=RUN_DATE),
        order(8, T0 - DAY), order(9, T0 - DAY), order(10, T0 - DAY, order_type=None),
    ]
    refunds = [
        {"rid": 1, "order_id": 8, "refund_type": 1, "dt": day("2015-01-27")}, {"rid": 2, "order_id": 9, "refund_type": 1, "dt": RUN_DATE},
        {"rid": 3, "order_id": 9, "refund_type": None, "dt": day("2015-01-27")},
    ]
    for times in (1, 2):
        tables = make_tables(spark, sales_order=orders * times, refund=refunds * times)
        found = sellers.dispatch_worklist(tables, RUN_DATE).orderBy("order_id").collect()
        assert [(r.order_id, r.deadline - T0, r.overdue) for r in found] == [
            (1, 0, False), (2, -1, True), (3, 2 * DAY, False), (7, 2 * DAY, False), (9, 2 * DAY, False),
        ]


def test_refunds_of_a_week_build_up_with_its_age(spark):
    monday = T0 - 23 * DAY  # 5 January 2015, 23 days before the run date: two full weeks of age
    refund = {"refund_status": 41, "refund_price_apply": money(3), "refund_price_deal": money(0), "dt": day("2015-01-20")}
    refunds = [
        {**refund, "rid": 1, "order_id": 1, "finish_time": monday + WEEK - 1}, {**refund, "rid": 2, "order_id": 1, "finish_time": monday + WEEK},
        {**refund, "rid": 3, "order_id": 2, "finish_time": monday + 3 * WEEK + DAY}, {**refund, "rid": 4, "order_id": 2, "finish_time": 0},
        {**refund, "rid": 5, "order_id": 1, "finish_time": monday + DAY}, {**refund, "rid": 5, "order_id": 1, "refund_status": 21, "dt": RUN_DATE},
    ]
    orders = [order(1, monday), order(2, monday + WEEK - 1), order(3, monday - 1, total_price=None), order(4, T0 - 8 * DAY)]
    for times in (1, 2):
        tables = make_tables(spark, sales_order=orders * times, refund=refunds * times)
        found = refund_development(tables, RUN_DATE).orderBy("cohort", "age").collect()
        before = [(day("2014-12-29"), age, 1, money(0), 0, money(0), None) for age in (1, 2, 3)]
        build_up = [(day("2015-01-05"), 1, 2, money(20), 1, money(3), 0.15), (day("2015-01-05"), 2, 2, money(20), 2, money(6), 0.3)]
        assert [tuple(r) for r in found] == [*before, *build_up]


def test_transit_measures_silence_within_and_between_days(spark):
    scan = lambda parcel, hours, status=None, code="a": {
        "express_id": parcel, "express_code": code, "express_time": local_text(T0 + hours * HOUR), "scan_status": status,
    }
    scans = [
        scan("1", 1), scan("1", 7), scan("1", 7), scan("1", 37), scan("1", 49, "已签收"), scan("1", 60, "已签收"),
        scan("2", 2, "已签收。"), scan("2", 2), scan("3", 3, "已签收", "unknown"), {**scan("4", 1), "express_time": "0000-00-00 00:00:00"},
    ]
    names = [{"express_code": "a", "express_company": n} for n in ("A", "A", "B")]
    for times in (1, 2):
        found = carriers.carrier_transit(make_tables(spark, parcel_scan=scans * times, carrier=names)).collect()
        assert {r.express_company: tuple(r)[1:] for r in found} == {
            "A": (RUN_DATE, 2, 1, 2.0, 30 / 24), "B": (RUN_DATE, 2, 1, 2.0, 30 / 24), None: (RUN_DATE, 1, 1, 0.0, None),
        }


def test_rule_gaps_name_the_carrier_that_scanned_most(spark):
    typed = lambda order_id, name, parcel: {**order(order_id, T0), "express_company": name, "express_id": parcel}
    orders = [typed(1, "某某", "1"), typed(1, "某某", "2"), typed(2, "某某", "3"), typed(3, "nobody", "9"), typed(4, "B", "1"), typed(5, None, "1")]
    scans = [{"express_id": p, "express_code": c} for p, c in (("1", "a"), ("2", "a"), ("1", "b"), ("3", "c"), ("3", "d"), ("3", "x"))]
    names = [{"express_code": c, "express_company": n} for c, n in (("a", "A"), ("b", "B"), ("c", "B"), ("d", "C"), ("x", None))]
    for times in (1, 2):
        tables = make_tables(spark, sales_order=orders * times, parcel_scan=scans * times, carrier=names)
        found = sorted(tuple(r) for r in carriers.carrier_rule_gaps(tables).collect())
        assert found == [("nobody", "nobody", 1, None, 0), ("某某", "某某", 2, "B", 2)]


def test_goods_record_keeps_fault_refunds_apart(spark):
    orders = [order(1, T0 - DAY), order(2, T0 - DAY)]
    items = [{"mid": m, "order_id": o, "goods_id": g, "amount": n, "dt": day("2015-01-27")}
             for m, o, g, n in ((1, 1, 7, 4), (2, 2, 7, 1), (3, 2, 8, None), (4, 2, None, 5))]
    refunds = [{"rid": r, "order_id": 1, "mid": 1, "select_reason_id": reason, "refund_status": 41, "dt": day("2015-01-27")}
               for r, reason in ((1, 47), (2, 1), (3, 147), (4, 25))]
    waiver = [{"refund_id": 4, "type": 1, "is_valid": 1}]
    reviews = [{"goods_id": 7, "level": v, "status": 0, "dt": day("2015-01-27")} for v in (0, 3, 4, 4, None)]
    goods = [{"goods_id": 7, "goods_on_shelf": 0}, {"goods_id": 7, "goods_on_shelf": 1}]
    tables = make_tables(spark, sales_order=orders, order_item=items, refund=refunds, refund_exemption=waiver, goods_review=reviews, goods=goods)
    found = goods_quality_record(tables, RUN_DATE).orderBy("goods_id").collect()
    assert [tuple(r) for r in found] == [(7, True, 5, 4, pytest.approx(0.8), 3, 2), (8, False, 0, 0, None, 0, 0)]
