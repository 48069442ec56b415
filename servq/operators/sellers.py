"""What sellers have to be told: their service record, and the orders they still have to ship."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import dates
from ..functions.expressions import within_deadline
from ..sources.tables import Tables, as_date
from .latest import latest_rows
from .refunds import ninety_day_rows, shop_refund_rate_90day
from .reviews import shop_ratings


def seller_scorecard(tables: Tables, run_date, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Per seller with a paid order in the 90 days before ``run_date``: dispatch, refunds and rating.

    ``due_orders`` are the ordinary orders whose 72-hour deadline has passed,
    ``intime_orders`` those of them sent within it.  Rates and ratings are
    NULL where there is nothing to take them from.  Order rows are reduced per
    order first, so a very large seller is spread over all tasks until the
    last count.
    """
    d = dates.report_dates(run_date, tz)
    due = (F.col("order_type") == config.ORDINARY_ORDER_TYPE) & dates.epoch_on_days("pay_time", d.d90, d.d4, tz)
    in_time = due & within_deadline(F.col("send_time") - F.col("pay_time"))
    counts = (
        tables["sales_order"].where(ninety_day_rows(d.d1, tz).paid)
        .groupBy("shop_id", "order_id").agg(F.max(due).alias("due"), F.max(in_time).alias("in_time"))
        .groupBy("shop_id").agg(
            F.count(F.lit(1)).alias("orders"), F.count_if("due").alias("due_orders"), F.count_if("in_time").alias("intime_orders"),
        )
    )
    refunds = shop_refund_rate_90day(tables, run_date, tz).select("shop_id", F.col("rate_reason").alias("refund_rate"))
    ratings = shop_ratings(tables, d.d90, d.d1).select("shop_id", "rated_reviews", "avg_dsr")
    return counts.join(refunds, "shop_id", "left").join(ratings, "shop_id", "left").select(
        "shop_id", "orders", "due_orders", "intime_orders",
        F.try_divide(F.col("intime_orders").cast("double"), F.col("due_orders")).alias("intime_rate"),
        "refund_rate", F.coalesce("rated_reviews", F.lit(0)).cast("long").alias("reviews"), "avg_dsr",
    )


def dispatch_worklist(tables: Tables, run_date, tz: str = config.DEFAULT_TZ,
                      deadline: int = config.SHIP_DEADLINE_SECONDS) -> DataFrame:
    """Every ordinary order paid but not sent at the start of ``run_date``, and until when it must be.

    Only exports before ``run_date`` are read, and each order counts as the
    latest of them shows it.  A refund-only request, whatever became of it,
    lifts the duty to ship.  However old an order is, it stays on the list.
    """
    now = dates.local_midnight(run_date, tz)
    known = F.col("dt") <= F.lit(as_date(run_date) - _dt.timedelta(days=1))
    orders = latest_rows(
        tables["sales_order"].where(known), "order_id", "shop_id", "order_type", "pay_time", "send_time", "total_price"
    )
    unsent = F.col("send_time").isNull() | (F.col("send_time") <= 0) | (F.col("send_time") >= now)
    paid = (F.col("pay_time") > 0) & (F.col("pay_time") < now)
    given_up = tables["refund"].where(known & (F.col("refund_type") == config.REFUND_ONLY_TYPE)).select("order_id")
    until = F.col("pay_time") + deadline
    return (
        orders.where((F.col("order_type") == config.ORDINARY_ORDER_TYPE) & paid & unsent)
        .join(given_up, "order_id", "left_anti")
        .select("order_id", "shop_id", "total_price", until.alias("deadline"), (until < now).alias("overdue"))
    )
