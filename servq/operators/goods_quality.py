"""Which goods disappoint their buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import dates
from ..sources.tables import Tables, day_between
from .refunds import classify_refunds, ninety_day_rows


def goods_quality_record(tables: Tables, run_date, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Per goods sold in the 90 days before ``run_date``: items sold, items refunded for faults, and reviews.

    Faults are the seller-side reasons quality and description; they count by
    the rules of the 90-day refund quantities.  Default reviews are left out.
    Rows are summed per order line before any join, and per goods right after
    it, so the lines of one very popular goods are spread over all tasks.
    """
    d = dates.report_dates(run_date, tz)
    window = ninety_day_rows(d.d1, tz)
    paid = tables["sales_order"].where(window.paid).groupBy("order_id").agg(F.count(F.lit(1)).alias("n_paid"))
    items = (
        tables["order_item"].where(window.items & F.col("goods_id").isNotNull())
        .groupBy("order_id", "mid", "goods_id").agg(F.sum("amount").alias("qty"))
    )
    sold = items.join(paid, "order_id").groupBy("goods_id").agg(F.sum(F.col("qty") * F.col("n_paid")).alias("qty_sold"))
    faults = (
        classify_refunds(tables["refund"].where(window.refunds), tables["refund_exemption"])
        .where(F.col("bucket_90day").isin("DESC", "QUAL"))
        .join(paid, "order_id")
        .groupBy("mid").agg(F.sum(F.col("weight") * F.col("n_paid")).alias("times"))
        .join(items.select("mid", "goods_id", "qty"), "mid")
        .groupBy("goods_id").agg(F.sum(F.col("times") * F.col("qty")).alias("qty_fault"))
    )
    reviews = (
        tables["goods_review"]
        .where(day_between("dt", d.d90, d.d1) & (F.col("status") == config.SHOWN_REVIEW_STATUS) & (F.col("level") != 0))
        .groupBy("goods_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("level") >= config.FAVOURABLE_LEVEL).alias("favourable"))
    )
    on_shelf = tables["goods"].where(F.col("goods_on_shelf") == 1).select("goods_id", F.lit(True).alias("on_shelf")).distinct()
    merged = sold
    for part in (faults, reviews, on_shelf):
        merged = merged.join(part, "goods_id", "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return merged.select(
        "goods_id", F.coalesce("on_shelf", F.lit(False)).alias("on_shelf"), number("qty_sold"), number("qty_fault"),
        number("reviews"), number("favourable"),
    ).select(
        "goods_id", "on_shelf", "qty_sold", "qty_fault",
        F.try_divide(F.col("qty_fault").cast("double"), F.col("qty_sold")).alias("fault_rate"), "reviews", "favourable",
    )
