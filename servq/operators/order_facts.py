"""One clean row per order, merged from the daily exports: the base table for service analysis.

Orders and refunds are exported again when they change, and every export can
repeat rows.  The latest export of an order or refund counts, and every order
line and rating counts once, so repeated input rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.expressions import composite_score, normalize_carrier, settled_amount
from ..sources.tables import Tables
from .delivery import named_first_scans
from .hot_keys import spread_join

ORDER_COLUMNS = ("shop_id", "order_type", "pay_time", "send_time", "total_price")


def latest_orders(orders: DataFrame) -> DataFrame:
    """Each order as its latest export shows it."""
    row = F.struct("dt", *ORDER_COLUMNS, "express_id", "express_company")
    return orders.groupBy("order_id").agg(F.max(row).alias("o")).select("order_id", "o.*")


def _items(order_item: DataFrame) -> DataFrame:
    """Items per order.  The lines are shuffled once, by order, for both steps and the join after them."""
    lines = order_item.select("order_id", "mid", "amount").repartition("order_id")
    once = lines.groupBy("order_id", "mid").agg(F.max("amount").alias("amount"))
    return once.groupBy("order_id").agg(F.sum("amount").alias("qty"))


def _refunds(refund: DataFrame) -> DataFrame:
    """Refund requests per order and the money paid out for them."""
    row = F.struct("dt", "order_id", "refund_status", settled_amount().alias("settled"))
    latest = refund.groupBy("rid").agg(F.max(row).alias("r")).select("r.*")
    paid = F.when(F.col("refund_status") == config.REFUND_SUCCESS_STATUS, F.col("settled"))
    return latest.groupBy("order_id").agg(F.count(F.lit(1)).alias("refunds"), F.sum(paid).alias("refunded"))


def _ratings(order_review: DataFrame) -> DataFrame:
    """Mean composite score of the shown, rated reviews per order."""
    rated = order_review.where((F.col("status") == config.SHOWN_REVIEW_STATUS) & (F.col("fast") != 0))
    scores = rated.select("order_id", "comment_id", composite_score().alias("score")).repartition("order_id")
    once = scores.groupBy("order_id", "comment_id").agg(F.max("score").alias("score"))
    return once.groupBy("order_id").agg(F.avg("score").alias("rating"))


def _first_scans(tables: Tables, orders: DataFrame, tz: str) -> DataFrame:
    """First scan per order by a carrier of the name on the order; orders without one have no row."""
    sent = orders.where(F.col("express_id").isNotNull()).select(
        "order_id", "express_id", normalize_carrier("express_company").alias("scan_carrier")
    )
    scans = named_first_scans(tables, tz).groupBy("express_id", "scan_carrier").agg(F.min("first_scan").alias("first_scan"))
    return spread_join(sent, scans, ["express_id", "scan_carrier"], "order_id").select("order_id", "first_scan")


def order_facts(tables: Tables, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Per order: its latest state, items, refund requests, refunded money, first carrier scan and rating.

    ``refunds`` is 0 without requests; the other merged values are NULL when
    there is nothing to take.  Every part arrives partitioned by order, so the
    joins shuffle nothing again.
    """
    orders = latest_orders(tables["sales_order"])
    parts = (_items(tables["order_item"]), _refunds(tables["refund"]), _first_scans(tables, orders, tz),
             _ratings(tables["order_review"]))
    merged = orders
    for part in parts:
        merged = merged.join(part, "order_id", "left")
    return merged.select(
        "order_id", *ORDER_COLUMNS, F.col("qty").cast("long").alias("qty"),
        F.coalesce("refunds", F.lit(0)).cast("long").alias("refunds"),
        F.col("refunded").cast("decimal(28,2)").alias("refunded"), "first_scan", "rating",
    )
