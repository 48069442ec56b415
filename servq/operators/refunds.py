"""Refund quantity and money by seller-side reason bucket, over three time bases.

Bases (for a stat day ``s``, the day before run date ``D = s + 1``):

* ``applied``  — refund rows exported on ``s``, any status; money is the
  requested amount.
* ``finished`` — refund rows of any export day, paid out (status 41) with
  ``finish_time`` on local day ``s``; money is the settled amount.
* ``90d``      — paid-out refund rows exported on ``s-89..s`` whose order has
  a row exported on ``s-99..s`` and paid on ``s-89..s``; items must be
  exported on ``s-99..s``.  The with-reason buckets test the raw reason code
  here, not the folded one (the published 90-day definition, kept so numbers stay
  comparable with earlier dashboards).

Quantities join the refunded order line(s) by ``mid``; money never goes
through the item join, so a refund without a line still counts its money.
Valid waivers are counted, not deduplicated: a refund with ``k`` waivers
counts ``k`` times in the 'NONE' bucket.  A bucket with nothing summed is
NULL, never 0.

Every basis is computed for a whole range of stat days at once: ``applied``
and ``finished`` group by their day; ``90d`` rows carry a window of days they
count towards and are folded with :mod:`servq.operators.windows`.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from .. import config
from ..functions import dates
from ..functions.expressions import classify_refund, settled_amount
from ..schemas import MONEY_SUM
from ..sources.tables import Tables, as_date, day_between
from .windows import clip_window, day_spine, days_before, interval_deltas, running_totals

WITH_REASON = ("SHIP", "DESC", "QUAL")
BUCKETS = ("ALL", "SHIP", "DESC", "QUAL", "NONE")
BASES = ("applied", "finished", "90d")
#: What the 90-day basis is summed from; each part reads only its own tables.
NINETY_DAY_PARTS = ("refund_money", "refund_qty", "sales", "sold")


def exemption_counts(exemption: DataFrame) -> DataFrame:
    """Valid with-reason waivers per refund id (repeated rows count): ``rid, exempt_rows``."""
    return (
        exemption.where(
            (F.col("type") == config.EXEMPTION_WAIVER_TYPE) & (F.col("is_valid") == config.EXEMPTION_VALID)
        )
        .groupBy(F.col("refund_id").alias("rid"))
        .agg(F.count(F.lit(1)).alias("exempt_rows"))
    )


def classify_refunds(refund: DataFrame, exemption: DataFrame) -> DataFrame:
    """Every refund row with ``exempt_rows``, its row ``weight`` = max(1, exempt_rows),
    ``bucket_daily`` and ``bucket_90day``.

    The waiver counts are aggregated before the join, so a refund row is never
    multiplied; the weight carries the multiplicity instead.
    """
    ex = exemption_counts(exemption)
    return (
        refund.join(ex, "rid", "left")
        .withColumn("exempt_rows", F.coalesce(F.col("exempt_rows"), F.lit(0)).cast("long"))
        .withColumn("weight", F.greatest(F.lit(1), F.col("exempt_rows")).cast("int"))
        .withColumn("bucket_daily", classify_refund("select_reason_id", "exempt_rows", fold=True))
        .withColumn("bucket_90day", classify_refund("select_reason_id", "exempt_rows", fold=False))
    )


def refund_classification(tables: Tables) -> DataFrame:
    """Per refund row: waiver count and both reason buckets."""
    return classify_refunds(tables["refund"], tables["refund_exemption"]).select(
        "rid", "dt", "select_reason_id", "exempt_rows", "bucket_daily", "bucket_90day"
    )


def settled_refund_amount(tables: Tables) -> DataFrame:
    """Per refund row: the amount actually refunded."""
    return tables["refund"].select(
        "rid", "dt", "refund_status", settled_amount().cast("decimal(18,2)").alias("settled")
    )


def item_quantity_by_line(order_item: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Summed ``amount`` per order line id (any export day): ``mid, item_qty``.

    With ``lines`` (a frame holding ``mid``) only those lines are aggregated;
    the semi join runs before the aggregation so the item table is filtered
    before it is shuffled by line.
    """
    items = order_item.select("mid", "amount")
    if lines is not None:
        items = items.join(lines.select("mid").where(F.col("mid").isNotNull()).distinct(), "mid", "left_semi")
    return items.groupBy("mid").agg(F.sum("amount").alias("item_qty"))


def refund_item_quantity(tables: Tables) -> DataFrame:
    """Per refund row: the summed amount of every order line sharing its line id."""
    refund = tables["refund"]
    qty = item_quantity_by_line(tables["order_item"], refund)
    return refund.join(qty, "mid", "left").select("rid", "dt", "mid", F.col("item_qty").alias("qty"))


def _bucket_rows(bucket_col: str):
    """Explode a row into its bucket and, for with-reason buckets, also 'ALL'."""
    b = F.col(bucket_col)
    return F.explode(F.array_compact(F.array(b, F.when(b.isin(*WITH_REASON), F.lit("ALL"))))).alias("bucket")


def daily_bases(tables: Tables, first, last, tz: str = config.DEFAULT_TZ,
                bases: tuple[str, ...] = ("applied", "finished")) -> DataFrame:
    """``applied`` and ``finished`` grid cells (or one of them) per stat day in ``first..last``.

    One scan of the refund table serves both bases; a row can belong to both.
    Returns ``stat_date, basis, bucket, qty, money`` for cells with rows.
    """
    in_applied = day_between("dt", first, last) if "applied" in bases else F.lit(False)
    in_finished = F.lit(False)
    if "finished" in bases:
        in_finished = (F.col("refund_status") == config.REFUND_SUCCESS_STATUS) & dates.epoch_on_days(
            "finish_time", first, last, tz
        )
    refund = tables["refund"].where(in_applied | in_finished)
    rows = classify_refunds(refund, tables["refund_exemption"])
    qty = item_quantity_by_line(tables["order_item"], refund)
    rows = rows.join(qty, "mid", "left")
    member = F.explode(
        F.array_compact(
            F.array(
                F.when(
                    in_applied,
                    F.struct(
                        F.lit("applied").alias("basis"),
                        F.col("dt").alias("day"),
                        F.col("refund_price_apply").alias("money"),
                    ),
                ),
                F.when(
                    in_finished,
                    F.struct(
                        F.lit("finished").alias("basis"),
                        dates.epoch_to_local_day(F.col("finish_time"), tz).alias("day"),
                        settled_amount().alias("money"),
                    ),
                ),
            )
        )
    ).alias("m")
    exploded = rows.select("weight", "item_qty", "bucket_daily", member).select(
        F.col("m.basis").alias("basis"),
        F.col("m.day").alias("stat_date"),
        (F.col("weight") * F.col("item_qty")).alias("qty_c"),
        (F.col("weight") * F.col("m.money")).alias("money_c"),
        _bucket_rows("bucket_daily"),
    )
    return exploded.groupBy("stat_date", "basis", "bucket").agg(
        F.sum("qty_c").cast("long").alias("qty"), F.sum("money_c").cast(MONEY_SUM).alias("money")
    )


def _paid_orders(tables: Tables, first, last, tz: str) -> DataFrame:
    """Order rows that can be in a 90-day paid window of some stat day in ``first..last``,
    grouped per (order_id, export day, payment day): row count and summed price."""
    orders = tables["sales_order"].where(
        day_between("dt", days_before(first, config.ORDER_WINDOW_DAYS - 1), last)
        & dates.epoch_on_days("pay_time", days_before(first, config.REFUND_WINDOW_DAYS - 1), last, tz)
    )
    return orders.groupBy(
        "order_id",
        F.col("dt").alias("o_dt"),
        dates.epoch_to_local_day(F.col("pay_time"), tz).alias("pay_day"),
    ).agg(
        F.count(F.lit(1)).alias("n_paid"),
        F.sum("total_price").alias("sales"),
    )


def _order_window(o_dt, pay_day):
    return (
        F.greatest(o_dt, pay_day),
        F.least(F.date_add(o_dt, config.ORDER_WINDOW_DAYS - 1), F.date_add(pay_day, config.REFUND_WINDOW_DAYS - 1)),
    )


def _recent_items(tables: Tables, first, last) -> DataFrame:
    """Item rows exported on ``first-99..last`` summed per (line, order, export day).

    A line id belongs to one order, so this one aggregate serves both the
    join by line (refunded quantity) and by order (items sold)."""
    items = tables["order_item"].where(day_between("dt", days_before(first, config.ORDER_WINDOW_DAYS - 1), last))
    return items.groupBy("mid", "order_id", F.col("dt").alias("i_dt")).agg(F.sum("amount").alias("i_qty"))


def ninety_day_basis(tables: Tables, first, last, tz: str = config.DEFAULT_TZ,
                     parts: tuple[str, ...] = NINETY_DAY_PARTS) -> DataFrame:
    """``90d`` grid cells and the ``PAID`` denominators for every stat day in ``first..last``.

    Every contribution (refund x paid order row for money, x item rows for
    quantity; paid order rows for sales, x item rows for items sold) carries
    the window of stat days it counts towards; all are folded in one
    aggregation of day deltas.  Returns ``stat_date, basis, bucket, qty,
    money`` with every (day, bucket) present; NULL where nothing is summed.
    With fewer ``parts`` the cells of the others stay NULL and their tables
    are not read.
    """
    spark = tables.spark
    paid = _paid_orders(tables, first, last, tz)
    items = _recent_items(tables, first, last)
    refund = tables["refund"].where(
        day_between("dt", days_before(first, config.REFUND_WINDOW_DAYS - 1), last)
        & (F.col("refund_status") == config.REFUND_SUCCESS_STATUS)
    )
    rows = classify_refunds(refund, tables["refund_exemption"]).where(F.col("bucket_90day").isNotNull())
    rows = rows.select(
        "order_id", "mid", "weight", "bucket_90day", F.col("dt").alias("r_dt"), settled_amount().alias("settled"),
    ).join(paid.select("order_id", "o_dt", "pay_day", "n_paid"), "order_id", "inner")
    o_lo, o_hi = _order_window(F.col("o_dt"), F.col("pay_day"))
    r_lo = F.greatest(o_lo, F.col("r_dt"))
    r_hi = F.least(o_hi, F.date_add(F.col("r_dt"), config.REFUND_WINDOW_DAYS - 1))
    i_lo, i_hi = F.col("i_dt"), F.date_add(F.col("i_dt"), config.ORDER_WINDOW_DAYS - 1)
    mult = F.col("weight") * F.col("n_paid")
    none_qty = F.lit(None).cast("long")
    none_money = F.lit(None).cast("decimal(38,2)")

    def contrib(df, lo, hi, bucket, qty, money):
        c_lo, c_hi = clip_window(lo, hi, first, last)
        return df.select(
            c_lo.alias("lo"), c_hi.alias("hi"), bucket,
            qty.cast("long").alias("qty"), money.cast("decimal(38,2)").alias("money"),
        )

    refund_money = contrib(rows, r_lo, r_hi, _bucket_rows("bucket_90day"), none_qty, mult * F.col("settled"))
    with_items = rows.join(items.drop("order_id"), "mid", "inner")
    refund_qty = contrib(
        with_items, F.greatest(r_lo, i_lo), F.least(r_hi, i_hi), _bucket_rows("bucket_90day"),
        mult * F.col("i_qty"), none_money,
    )
    sales = contrib(paid, o_lo, o_hi, F.lit("PAID").alias("bucket"), none_qty, F.col("sales"))
    sold_rows = paid.join(items.drop("mid"), "order_id", "inner")
    sold = contrib(
        sold_rows, F.greatest(o_lo, i_lo), F.least(o_hi, i_hi), F.lit("PAID").alias("bucket"),
        F.col("n_paid") * F.col("i_qty"), none_money,
    )
    frames = dict(zip(NINETY_DAY_PARTS, (refund_money, refund_qty, sales, sold)))
    contributions = reduce(DataFrame.unionByName, [frames[part] for part in parts])
    deltas = interval_deltas(
        contributions, F.col("lo"), F.col("hi"), ["bucket"], {"qty": F.col("qty"), "money": F.col("money")}
    )
    spine = day_spine(spark, first, last).select(
        "stat_date", F.explode(F.array(*[F.lit(b) for b in BUCKETS + ("PAID",)])).alias("bucket")
    )
    totals = running_totals(spine, deltas, ["bucket"], ["qty", "money"])
    return totals.select(
        "stat_date", F.lit("90d").alias("basis"), "bucket",
        F.col("qty").cast("long").alias("qty"), F.col("money").cast(MONEY_SUM).alias("money"),
    )


def refund_grid(tables: Tables, first, last, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """The full refund grid: 16 rows per stat day in ``first..last`` (3 bases x 5 buckets + PAID).

    Columns ``stat_date, basis, bucket, qty, money``; NULL stays NULL.
    """
    spark = tables.spark
    spine = day_spine(spark, first, last).select(
        "stat_date",
        F.explode(F.array(*[F.lit(b) for b in ("applied", "finished")])).alias("basis"),
    ).select("stat_date", "basis", F.explode(F.array(*[F.lit(b) for b in BUCKETS])).alias("bucket"))
    daily = spine.join(daily_bases(tables, first, last, tz), ["stat_date", "basis", "bucket"], "left")
    return daily.unionByName(ninety_day_basis(tables, first, last, tz))


def basis_row(grid: DataFrame, basis: str, measure: str) -> DataFrame:
    """One wide row ``<measure>_all .. <measure>_none`` of one basis from a one-day grid."""
    typ = "long" if measure == "qty" else MONEY_SUM
    sel = grid.where(F.col("basis") == basis)
    return sel.agg(
        *[
            F.max(F.when(F.col("bucket") == b, F.col(measure))).cast(typ).alias(f"{measure}_{b.lower()}")
            for b in BUCKETS
        ]
    )


def refund_qty_applied(tables: Tables, run_date, tz: str = config.DEFAULT_TZ) -> DataFrame:
    s = dates.report_dates(run_date, tz).d1
    return basis_row(daily_bases(tables, s, s, tz, ("applied",)), "applied", "qty")


def refund_money_applied(tables: Tables, run_date, tz: str = config.DEFAULT_TZ) -> DataFrame:
    s = dates.report_dates(run_date, tz).d1
    return basis_row(daily_bases(tables, s, s, tz, ("applied",)), "applied", "money")


def refund_qty_finished(tables: Tables, run_date, tz: str = config.DEFAULT_TZ) -> DataFrame:
    s = dates.report_dates(run_date, tz).d1
    return basis_row(daily_bases(tables, s, s, tz, ("finished",)), "finished", "qty")


def refund_money_finished(tables: Tables, run_date, tz: str = config.DEFAULT_TZ) -> DataFrame:
    s = dates.report_dates(run_date, tz).d1
    return basis_row(daily_bases(tables, s, s, tz, ("finished",)), "finished", "money")


def refund_qty_90day(tables: Tables, run_date, tz: str = config.DEFAULT_TZ) -> DataFrame:
    s = dates.report_dates(run_date, tz).d1
    return basis_row(ninety_day_basis(tables, s, s, tz, ("refund_qty",)), "90d", "qty")


def refund_money_90day(tables: Tables, run_date, tz: str = config.DEFAULT_TZ) -> DataFrame:
    s = dates.report_dates(run_date, tz).d1
    return basis_row(ninety_day_basis(tables, s, s, tz, ("refund_money",)), "90d", "money")


def paid_orders_90day(tables: Tables, run_date, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Items sold and sales of the orders paid in the 90 days before ``run_date``."""
    s = dates.report_dates(run_date, tz).d1
    grid = ninety_day_basis(tables, s, s, tz, ("sales", "sold")).where(F.col("bucket") == "PAID")
    return grid.agg(
        F.max("qty").cast("long").alias("qty_sold"), F.max("money").cast(MONEY_SUM).alias("sales")
    )


def refund_grid_by_day(tables: Tables, first, last, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """The refund grid for every stat day ``first..last``: 16 rows per day."""
    return refund_grid(tables, first, last, tz)


def refund_rate_90day_by_day(tables: Tables, first, last, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """90-day refund rates per stat day ``first..last`` and reason bucket.

    ``qty_rate`` is refunded items over items sold and ``money_rate`` refunded
    money over sales, both over the 90-day window of the day; a rate is NULL
    where the refund sum is NULL or the denominator is NULL or 0.  The
    denominator is taken from the day's ``PAID`` cell with a window over the
    six cells of a day, so no join is needed.
    """
    grid = ninety_day_basis(tables, first, last, tz)
    day = Window.partitionBy("stat_date")
    paid = F.col("bucket") == "PAID"
    sold = F.max(F.when(paid, F.col("qty"))).over(day)
    sales = F.max(F.when(paid, F.col("money"))).over(day)
    shaped = grid.select("stat_date", "bucket", "qty", "money", sold.alias("sold_qty"), sales.alias("sales"))
    return shaped.where(~paid).select(
        "stat_date",
        "bucket",
        F.col("qty").cast("long").alias("refund_qty"),
        F.col("sold_qty").cast("long").alias("sold_qty"),
        F.try_divide(F.col("qty").cast("double"), F.nullif(F.col("sold_qty"), F.lit(0)).cast("double")).alias(
            "qty_rate"
        ),
        F.col("money").cast(MONEY_SUM).alias("refund_money"),
        F.col("sales").cast(MONEY_SUM).alias("sales"),
        F.try_divide(F.col("money").cast("double"), F.nullif(F.col("sales"), F.lit(0)).cast("double")).alias(
            "money_rate"
        ),
    )


class NinetyDays(NamedTuple):
    """Filters of the rows that count towards the 90-day metrics of one stat day."""

    paid: Column  # on sales_order
    items: Column  # on order_item
    refunds: Column  # on refund


def ninety_day_rows(stat_day, tz: str = config.DEFAULT_TZ) -> NinetyDays:
    start = days_before(stat_day, config.REFUND_WINDOW_DAYS - 1)
    exported = day_between("dt", days_before(stat_day, config.ORDER_WINDOW_DAYS - 1), stat_day)
    return NinetyDays(
        exported & dates.epoch_on_days("pay_time", start, stat_day, tz), exported,
        day_between("dt", start, stat_day) & (F.col("refund_status") == config.REFUND_SUCCESS_STATUS),
    )


def shop_refund_rate_90day(tables: Tables, run_date, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Per seller, items refunded over items sold in the 90 days before ``run_date``.

    One row per shop with a paid order; ``reason`` are the seller-side reasons
    together.  Items and refunds are summed per order before they meet the
    orders, so a large shop's rows are spread by order until the last sum.
    """
    window = ninety_day_rows(dates.report_dates(run_date, tz).d1, tz)
    paid = tables["sales_order"].where(window.paid).groupBy("order_id", "shop_id").agg(F.count(F.lit(1)).alias("n_paid"))
    items = tables["order_item"].where(window.items)
    sold = items.groupBy("order_id").agg(F.sum("amount").alias("sold"))
    refund = tables["refund"].where(window.refunds)
    quantity = F.col("weight") * F.col("item_qty")
    refunded = (
        classify_refunds(refund, tables["refund_exemption"])
        .join(item_quantity_by_line(items), "mid")
        .groupBy("order_id")
        .agg(
            F.sum(F.when(F.col("bucket_90day").isin(*WITH_REASON), quantity)).alias("reason"),
            F.sum(F.when(F.col("bucket_90day") == "NONE", quantity)).alias("none"),
        )
    )
    total = lambda c: F.coalesce(F.sum(F.col("n_paid") * F.col(c)), F.lit(0)).cast("long")
    rate = lambda c: F.try_divide(F.col(c).cast("double"), F.col("qty_sold").cast("double"))
    return (
        paid.join(sold, "order_id", "left").join(refunded, "order_id", "left")
        .groupBy("shop_id")
        .agg(total("sold").alias("qty_sold"), total("reason").alias("qty_reason"), total("none").alias("qty_none"))
        .select("*", rate("qty_reason").alias("rate_reason"), rate("qty_none").alias("rate_none"))
    )


def category_refund_counts(tables: Tables) -> DataFrame:
    """Refund rows and requested money per export day and top-level goods category.

    A refund counts once in every category that its order line's goods have,
    and in the NULL category if it has none.  Refunds are summed per line and
    lines reduced to distinct categories before they are joined.
    """
    per_line = tables["refund"].groupBy("dt", "mid").agg(
        F.count(F.lit(1)).alias("refunds"), F.sum("refund_price_apply").alias("money")
    )
    categories = (
        tables["goods"].join(tables["category_tree"], F.col("goods_catalog") == F.col("sort_id"))
        .where(F.col("catalog1").isNotNull())
        .select("goods_id", "catalog1").distinct()
    )
    lines = tables["order_item"].select("mid", "goods_id").distinct()
    of_line = lines.join(categories, "goods_id").select("mid", "catalog1").distinct()
    return per_line.join(of_line, "mid", "left").groupBy("dt", "catalog1").agg(
        F.sum("refunds").alias("refunds"), F.sum("money").cast(MONEY_SUM).alias("money")
    )


PENDING_STATUS = 11


def refund_backlog_by_day(tables: Tables, first, last, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Refund requests opened, closed and still open at the end of each day ``first..last``, with the money at stake.

    Each refund counts once, as its latest export shows it.  It opens on the
    local day it was requested and, unless pending, closes on the local day it
    was finished (on its export day without a finish time), never before it
    opened.  Openings and closings are summed per day; those before ``first``
    count as one earlier day, and a running total over the days gives the
    open balance, so no day goes through the refunds again.
    """
    latest = tables["refund"].groupBy("rid").agg(
        F.max(F.struct("dt", "refund_status", "apply_time", "finish_time", "refund_price_apply")).alias("r")
    ).select("r.*")
    opened = dates.epoch_to_local_day(F.col("apply_time"), tz)
    finished = F.when(F.col("finish_time") > 0, dates.epoch_to_local_day(F.col("finish_time"), tz)).otherwise(F.col("dt"))
    closed = F.when(F.col("refund_status") != PENDING_STATUS, F.greatest(finished, opened))
    start = as_date(first) - _dt.timedelta(days=1)
    event = lambda day, sign: F.struct(F.greatest(day, F.lit(start)).alias("stat_date"), F.lit(sign).alias("sign"))
    events = latest.select("refund_price_apply", F.explode(F.array(event(opened, 1), event(closed, -1))).alias("e"), closed.alias("closed"))
    per_day = events.where((F.col("e.sign") == 1) | F.col("closed").isNotNull()).groupBy("e.stat_date").agg(
        F.count_if(F.col("e.sign") == 1).alias("opened"),
        F.count_if(F.col("e.sign") == -1).alias("closed"),
        F.sum(F.col("refund_price_apply") * F.col("e.sign")).alias("money"),
    )
    so_far = Window.orderBy("stat_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per day of the range
    days = day_spine(tables.spark, start, last).join(per_day, "stat_date", "left").fillna(0, ["opened", "closed"])
    return days.select(
        "stat_date", "opened", "closed",
        F.sum(F.col("opened") - F.col("closed")).over(so_far).cast("long").alias("open_end"),
        F.coalesce(F.sum("money").over(so_far), F.lit(0)).cast("decimal(28,2)").alias("open_money"),
    ).where(F.col("stat_date") > F.lit(start))
