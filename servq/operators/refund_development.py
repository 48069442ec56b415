"""How refunds build up as the orders of a week grow older."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import dates
from ..functions.expressions import settled_amount
from ..schemas import MONEY_SUM
from ..sources.tables import Tables, as_date
from .latest import latest_rows

WEEK = 7 * config.SECONDS_PER_DAY


def refund_development(tables: Tables, run_date, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Refunds paid out up to every age in weeks, per payment week (``cohort``, its Monday), and their share of sales.

    A week is listed up to the age that all its orders have reached at the
    start of ``run_date``, so recent weeks can be held against older ones of
    the same age.  Each order and refund counts once, as its latest export
    shows it.  A refund is summed at the first age that includes it, and a
    running total over the ages of a week gives the rest.
    """
    run = as_date(run_date)
    monday = F.date_sub(F.next_day(dates.epoch_to_local_day(F.col("pay_time"), tz), "Mon"), 7)
    orders = (
        latest_rows(tables["sales_order"], "order_id", "pay_time", "total_price")
        .where(F.col("pay_time") > 0).withColumn("cohort", monday)
        .where(F.col("cohort") <= F.lit(run - _dt.timedelta(days=14)))
    )
    ages = F.sequence(F.lit(1), F.floor(F.date_diff(F.lit(run), F.col("cohort")) / 7).cast("int") - 1)
    weeks = orders.groupBy("cohort").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("sales"))
    paid_out = latest_rows(
        tables["refund"], "rid", "order_id", "refund_status", "finish_time", "refund_price_apply", "refund_price_deal"
    ).where((F.col("refund_status") == config.REFUND_SUCCESS_STATUS) & (F.col("finish_time") > 0))
    first_age = F.greatest(F.lit(1), F.floor((F.col("finish_time") - F.col("pay_time")) / WEEK) + 1)
    new = (
        paid_out.join(orders.select("order_id", "pay_time", "cohort"), "order_id")
        .groupBy("cohort", first_age.cast("int").alias("age"))
        .agg(F.count(F.lit(1)).alias("refunds"), F.sum(settled_amount()).alias("refunded"))
    )
    so_far = Window.partitionBy("cohort").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    return (
        weeks.withColumn("age", F.explode(ages)).join(new, ["cohort", "age"], "left")
        .select(
            "cohort", "age", "orders", F.coalesce("sales", F.lit(0)).cast(MONEY_SUM).alias("sales"),
            total("refunds").cast("long").alias("refunds"), total("refunded").cast(MONEY_SUM).alias("refunded"),
        )
        .withColumn("share", F.try_divide(F.col("refunded").cast("double"), F.col("sales").cast("double")))
    )
