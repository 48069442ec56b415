"""Cases worked out by hand from the metric definitions (run date 2015-01-28, Asia/Shanghai)."""

from decimal import Decimal

import pytest
from builders import DAY, HOUR, RUN_DATE, T0, day, local_text, make_tables, money

from servq.operators import delivery, refunds, reviews
from servq.plans import reports


@pytest.fixture(scope="module")
def refund_case(spark):
    # One order created and paid on 2015-01-20; seven refunds on it, all exported 2015-01-27,
    # paid out and finished at noon that day.  mid = rid.
    paid_at = T0 - 8 * DAY + 10 * HOUR
    finish = T0 - DAY + 12 * HOUR
    spec = [  # rid, reason, item amount, requested, arbitrated
        (1, 1, 1, 10, 0), (2, 147, 2, 20, 15), (3, 25, 4, 40, None), (4, 201, 8, 80, 0),
        (5, 1, 16, 160, 0), (6, None, 32, 320, 0), (7, 3, None, 640, 0),
    ]
    refund_rows = [
        dict(rid=r, order_id=100, mid=r, select_reason_id=reason, refund_status=41, refund_type=2,
             apply_time=finish - HOUR, finish_time=finish, refund_price_apply=money(req),
             refund_price_deal=money(deal), dt=day("2015-01-27"))
        for r, reason, _, req, deal in spec
    ]
    items = [dict(mid=r, order_id=100, goods_id=1, amount=amt, dt=day("2015-01-20"))
             for r, _, amt, _, _ in spec if amt is not None]
    exemption = [dict(refund_id=5, type=1, is_valid=1), dict(refund_id=5, type=1, is_valid=1),
                 dict(refund_id=7, type=2, is_valid=1), dict(refund_id=7, type=1, is_valid=0)]
    order = [dict(order_id=100, shop_id=1, order_type=1000, pay_time=paid_at, send_time=0,
                  total_price=money(2000), express_id="E100", express_company="顺丰", dt=day("2015-01-20"))]
    return make_tables(spark, refund=refund_rows, order_item=items, refund_exemption=exemption, sales_order=order)


def _row(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_applied_grid(refund_case):
    assert _row(refunds.refund_qty_applied(refund_case, RUN_DATE)) == dict(
        qty_all=7, qty_ship=1, qty_desc=2, qty_qual=4, qty_none=40)
    assert _row(refunds.refund_money_applied(refund_case, RUN_DATE)) == dict(
        money_all=Decimal("710.00"), money_ship=Decimal("650.00"), money_desc=Decimal("20.00"),
        money_qual=Decimal("40.00"), money_none=Decimal("400.00"))


def test_finished_grid(refund_case):
    assert _row(refunds.refund_qty_finished(refund_case, RUN_DATE)) == dict(
        qty_all=7, qty_ship=1, qty_desc=2, qty_qual=4, qty_none=40)
    assert _row(refunds.refund_money_finished(refund_case, RUN_DATE)) == dict(
        money_all=Decimal("665.00"), money_ship=Decimal("650.00"), money_desc=Decimal("15.00"),
        money_qual=None, money_none=Decimal("400.00"))


def test_ninety_day_grid(refund_case):
    assert _row(refunds.refund_qty_90day(refund_case, RUN_DATE)) == dict(
        qty_all=5, qty_ship=1, qty_desc=None, qty_qual=4, qty_none=40)
    assert _row(refunds.refund_money_90day(refund_case, RUN_DATE)) == dict(
        money_all=Decimal("650.00"), money_ship=Decimal("650.00"), money_desc=None, money_qual=None,
        money_none=Decimal("400.00"))
    assert _row(refunds.paid_orders_90day(refund_case, RUN_DATE)) == dict(qty_sold=63, sales=Decimal("2000.00"))


def test_ninety_day_rates(refund_case):
    s = day("2015-01-27")
    rows = {r.bucket: r for r in refunds.refund_rate_90day_by_day(refund_case, s, s).collect()}
    assert set(rows) == {"ALL", "SHIP", "DESC", "QUAL", "NONE"}
    assert rows["QUAL"].refund_qty == 4 and rows["QUAL"].sold_qty == 63
    assert rows["QUAL"].qty_rate == 4 / 63
    assert rows["NONE"].money_rate == 400 / 2000
    assert rows["DESC"].qty_rate is None and rows["DESC"].money_rate is None
    assert rows["QUAL"].money_rate is None


def test_rates_without_sales_are_null(spark):
    # A paid-out refund whose order has no row in the export: nothing sold, so no rate.
    finish = T0 - DAY + 12 * HOUR
    tables = make_tables(spark, refund=[dict(
        rid=1, order_id=5, mid=1, select_reason_id=1, refund_status=41, refund_type=2, apply_time=finish - HOUR,
        finish_time=finish, refund_price_apply=money(10), refund_price_deal=money(0), dt=day("2015-01-27"))])
    rows = refunds.refund_rate_90day_by_day(tables, day("2015-01-27"), day("2015-01-27")).collect()
    assert len(rows) == 5
    assert all(r.qty_rate is None and r.money_rate is None and r.sold_qty is None for r in rows)


def test_refund_report_row(refund_case):
    row = _row(reports.refund_report(refund_case, RUN_DATE))
    assert row["id"] == 1422288000 and row["stat_date"] == day("2015-01-27")
    assert row["mount_youliyou"] == 7 and row["mount_wuliyou_success_90day"] == 40
    assert row["money_youliyou_zhiliang_success"] is None
    assert row["mount_all_order_90day"] == 63 and row["money_all_order_90day"] == Decimal("2000.00")


def test_classification(refund_case):
    got = {r["rid"]: (r["exempt_rows"], r["bucket_daily"], r["bucket_90day"])
           for r in refunds.refund_classification(refund_case).collect()}
    assert got[2] == (0, "DESC", None)
    assert got[4] == (0, "NONE", "NONE")
    assert got[5] == (2, "NONE", "NONE")
    assert got[6] == (0, None, None)
    assert got[7] == (0, "SHIP", "SHIP")


@pytest.fixture(scope="module")
def review_case(spark):
    goods = [
        dict(goods_id=1, sort_id=1, goods_price=money(10), goods_on_shelf=1, goods_img="a.jpg"),
        dict(goods_id=1, sort_id=1, goods_price=money(10), goods_on_shelf=1, goods_img="b.jpg"),
        dict(goods_id=2, sort_id=2, goods_price=money(10), goods_on_shelf=1, goods_img="c.jpg"),
        dict(goods_id=2, sort_id=2, goods_price=money(11), goods_on_shelf=1, goods_img="c.jpg"),
    ]
    tree = [dict(goods_catalog=1, catalog1="女装", catalog2="x", catalog3="y"),
            dict(goods_catalog=2, catalog1="女鞋", catalog2="x", catalog3="y")]
    d1 = day("2015-01-27")
    greviews = [dict(comment_id=i, goods_id=g, order_id=i, level=lv, quality=q, status=st, dt=d1)
                for i, (g, lv, q, st) in enumerate([(1, 5, 5, 0), (2, 4, 0, 0), (2, 0, 0, 0), (3, 3, 3, 0), (1, 5, 5, 1)])]
    oreviews = [dict(comment_id=i, order_id=i, shop_id=s, fast=f, accord=a, quality=q, attitude=t, status=0, dt=d1)
                for i, (s, f, a, q, t) in enumerate([(1, 5, 4, 5, 5), (1, 3, 0, 4, 0), (1, 0, 5, 5, 5),
                                                      (2, 4, 0, 2, 3), (9, 2, 2, 1, 4)])]
    shops = [dict(shop_id=1, mayjor=1), dict(shop_id=2, mayjor=2)]
    return make_tables(spark, goods=goods, category_tree=tree, goods_review=greviews, order_review=oreviews,
                       shop=shops)


def test_review_counts(review_case):
    assert _row(reviews.review_counts(review_case, RUN_DATE)) == dict(
        goods_initiative_comment=2, goods_all_comment=4, order_all_comment=4, goods_favourable_comment=2)


def test_category_counts(review_case):
    allc = {r["catalog1"]: r["cnt"] for r in reviews.category_review_counts(review_case, RUN_DATE).collect()}
    fav = {r["catalog1"]: r["cnt"] for r in reviews.category_favourable_counts(review_case, RUN_DATE).collect()}
    assert allc == {"女装": 2, "女鞋": 2, None: 1}
    assert fav == {"女装": 2, "女鞋": 1}


def test_seller_ratings(review_case):
    site = _row(reviews.dsr_site(review_case, RUN_DATE))
    assert (site["fast"], site["accord"], site["quality"], site["attitude"], site["avg_dsr"]) == (3.5, 3.0, 3.0, 4.0, 3.375)
    by = {r["major"]: r for r in reviews.dsr_by_major(review_case, RUN_DATE).collect()}
    assert set(by) == {"衣服", "鞋子"}
    c = by["衣服"]
    assert (c["fast"], c["accord"], c["quality"], c["attitude"], c["avg_dsr"]) == (4.0, 4.0, 4.5, 5.0, 4.375)
    s = by["鞋子"]
    assert (s["fast"], s["accord"], s["quality"], s["attitude"], s["avg_dsr"]) == (4.0, None, 2.0, 3.0, 3.0)


def test_review_report_defaults(review_case):
    row = _row(reports.review_report(review_case, RUN_DATE))
    assert row["dsr_shoes_accord"] is None
    assert row["dsr_bags_fast"] == 0.0 and row["dsr_home_avg"] == 0.0
    assert row["dsr_clothes_avg"] == 4.375 and row["dsr_site_avg"] == 3.375
    assert row["leimu_comment_clothes"] == 2 and row["leimu_comment_bags"] == 0
    assert row["leimu_haoping_comment_shoes"] == 1


@pytest.fixture(scope="module")
def delivery_case(spark):
    paid = T0 - 4 * DAY  # 2015-01-24 00:00:00 local
    spec = [  # order, carrier text, sent (hours), first scan (hours), refund requests (hours)
        (1, "顺丰", 24, 48, []), (2, "顺丰", 72, 72, []), (3, "顺丰", 84, None, []),
        (4, "顺丰", 12, 6, [10]), (5, "顺丰", None, None, [10, 80]), (6, "百世汇通", 24, 30, []),
    ]
    orders, scans, refund_rows = [], [], []
    for oid, text, sent, scan, asks in spec:
        orders.append(dict(order_id=oid, shop_id=1, order_type=1000, pay_time=paid,
                           send_time=0 if sent is None else paid + sent * HOUR, total_price=money(1),
                           express_id=f"E{oid}", express_company=text, dt=day("2015-01-24")))
        if scan is not None:
            code = "huitong" if "汇通" in text else "sf"
            scans.append(dict(express_id=f"E{oid}", express_code=code, express_time=local_text(paid + scan * HOUR)))
            scans.append(dict(express_id=f"E{oid}", express_code=code, express_time=local_text(paid + (scan + 5) * HOUR)))
        for k, h in enumerate(asks):
            at = paid + h * HOUR
            refund_rows.append(dict(rid=oid * 10 + k, order_id=oid, mid=oid, select_reason_id=1, refund_status=11,
                                    refund_type=1, apply_time=at, finish_time=0, refund_price_apply=money(1),
                                    refund_price_deal=money(0), dt=day(local_text(at)[:10])))
    carrier = [dict(express_code="sf", express_company="顺丰速运"), dict(express_code="huitong", express_company="汇通快运")]
    return make_tables(spark, sales_order=orders, parcel_scan=scans, refund=refund_rows, carrier=carrier)


def test_shipping_compliance(delivery_case):
    assert _row(delivery.shipping_compliance(delivery_case, RUN_DATE)) == dict(
        all_orders=5, send_intime_orders=3, express_intime_orders=2)


def test_delivery_delay(delivery_case):
    row = _row(delivery.delivery_delay(delivery_case, RUN_DATE))
    assert row["send_time_avg"] == pytest.approx(1.8) and row["express_time_avg"] == pytest.approx(1.75)
    assert (row["non_express_num"], row["bad_express_num"]) == (2, 2)


def test_delivery_report_row(delivery_case):
    row = _row(reports.delivery_report(delivery_case, RUN_DATE))
    assert row["id"] == 1422028800 and row["stat_date"] == day("2015-01-24")


def test_empty_input(spark):
    t = make_tables(spark)
    assert _row(reviews.review_counts(t, RUN_DATE)) == dict(
        goods_initiative_comment=0, goods_all_comment=0, order_all_comment=0, goods_favourable_comment=0)
    assert reviews.category_review_counts(t, RUN_DATE).count() == 0
    assert reviews.dsr_by_major(t, RUN_DATE).count() == 0
    assert set(_row(refunds.refund_qty_applied(t, RUN_DATE)).values()) == {None}
    assert set(_row(refunds.refund_money_90day(t, RUN_DATE)).values()) == {None}
    assert _row(delivery.shipping_compliance(t, RUN_DATE)) == dict(all_orders=0, send_intime_orders=0,
                                                                   express_intime_orders=0)
    rr = _row(reports.review_report(t, RUN_DATE))
    assert rr["dsr_site_fast"] is None and rr["dsr_clothes_fast"] == 0.0
    for make in (reports.refund_report, reports.delivery_report):
        assert make(t, RUN_DATE).count() == 1


@pytest.mark.parametrize("finish,counted", [(1422288000, True), (1422374399, True), (1422287999, False),
                                            (1422374400, False)])
def test_finish_day_bounds(spark, finish, counted):
    t = make_tables(spark, refund=[dict(rid=1, order_id=1, mid=1, select_reason_id=1, refund_status=41, refund_type=2,
                                        apply_time=finish, finish_time=finish, refund_price_apply=money(5),
                                        refund_price_deal=money(0), dt=day("2015-01-01"))])
    got = _row(refunds.refund_money_finished(t, RUN_DATE))["money_ship"]
    assert got == (Decimal("5.00") if counted else None)
