"""72-hour shipping compliance and delivery delay.

The cohort of a stat day ``s`` (payment day; run date ``D = s + 4``, so every
72-hour deadline has passed) is the ordinary orders exported on ``s-6..s+3``
(``D-10..D-1``) and paid on local day ``s``.  Each order row is matched to the
first valid carrier scan of its tracking number whose carrier's canonical
name equals the order's rewritten carrier name.

Scale: the scan feed is the largest table and one fake tracking number holds
a large share of it.  The first scan per (tracking number, carrier code) is a
``min``, so Spark aggregates it map-side before the shuffle and the hot key
collapses to one row per task.  When a cohort is given, a small filter of its
tracking numbers drops most other scans where they are read, so the rest of
the feed is neither reduced nor shuffled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import dates
from ..functions.expressions import elapsed_seconds, normalize_carrier, within_deadline
from ..sources.tables import Tables, as_date, day_between
from .hot_keys import spread_join
from .membership import possibly_among
from .windows import day_spine


def carrier_name_normalized(tables: Tables) -> DataFrame:
    """Each distinct typed carrier name of the orders and its canonical name."""
    names = tables["sales_order"].select("express_company").distinct()
    return names.select("express_company", normalize_carrier("express_company").alias("carrier_name"))


def scan_problem(text, tz: str = config.DEFAULT_TZ) -> F.Column:
    """Why a scan time is unusable: NULL if fine, else 'missing', 'placeholder' or 'malformed'."""
    epoch = dates.local_text_to_epoch(text, tz)
    return (
        F.when(text.isNull() | (text == ""), "missing")
        .when(~(text > F.lit(config.SCAN_TIME_FLOOR)), "placeholder")
        .when(epoch.isNull(), "malformed")
    )


def scan_epoch(text, tz: str = config.DEFAULT_TZ) -> F.Column:
    """Epoch second of a scan time; NULL unless it is a valid local time after the placeholder floor."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t > F.lit(config.SCAN_TIME_FLOOR), dates.local_text_to_epoch(t, tz))


def validated_scans(scans: DataFrame, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Every scan row with ``scan_epoch`` (NULL unless a valid local time after the floor)
    and ``problem``."""
    t = F.col("express_time")
    return scans.select("express_id", "express_code", "express_time", scan_epoch(t, tz).alias("scan_epoch"),
                        scan_problem(t, tz).alias("problem"))


def parcel_scan_validated(tables: Tables, tz: str = config.DEFAULT_TZ) -> DataFrame:
    return validated_scans(tables["parcel_scan"], tz)


def store_validated_scans(tables: Tables, folder: str, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Write the usable scans to ``<folder>/clean`` and the others, with their problem, to
    ``<folder>/quarantine``; return the rows of both as stored."""
    rows = parcel_scan_validated(tables, tz)
    rows.where(F.col("problem").isNull()).write.mode("overwrite").parquet(f"{folder}/clean")
    rows.where(F.col("problem").isNotNull()).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/clean", f"{folder}/quarantine")


def first_scans(scans: DataFrame, tz: str = config.DEFAULT_TZ, parcels: DataFrame | None = None) -> DataFrame:
    """Earliest valid scan per (express_id, express_code).

    Rows whose text is not after the placeholder floor are dropped; a group
    whose remaining times are all malformed keeps a NULL ``first_scan``.
    ``parcels`` (a frame with ``express_id``) restricts the result to those
    tracking numbers.  A filter of them goes over the scans first; the exact
    join follows the aggregation, so each task sends one row per parcel
    however many scans a tracking number has.
    """
    t = F.col("express_time")
    if parcels is not None:
        scans = possibly_among(scans, parcels, "express_id")
    valid = scans.where(t > F.lit(config.SCAN_TIME_FLOOR))
    first = valid.groupBy("express_id", "express_code").agg(
        F.min(dates.local_text_to_epoch(t, tz)).alias("first_scan")
    )
    if parcels is None:
        return first
    return first.join(parcels.select("express_id").distinct(), "express_id", "left_semi")


def first_parcel_scan(tables: Tables, tz: str = config.DEFAULT_TZ) -> DataFrame:
    return first_scans(tables["parcel_scan"], tz)


def named_first_scans(tables: Tables, tz: str, parcels: DataFrame | None = None) -> DataFrame:
    """First scans labelled with their carrier's canonical name; unknown codes drop out."""
    scans = first_scans(tables["parcel_scan"], tz, parcels)
    return scans.join(tables["carrier"], "express_code", "inner").select(
        "express_id", F.col("express_company").alias("scan_carrier"), "first_scan"
    )


def cohort_orders(tables: Tables, first, last, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Ordinary orders paid on local days ``first..last``, exported within their window.

    Adds ``stat_date`` (the payment day) and ``carrier_name``.
    """
    lo, hi = as_date(first), as_date(last)
    lag = config.DELIVERY_DAY_LAG
    back = config.DELIVERY_ORDER_LOOKBACK
    orders = tables["sales_order"].where(
        day_between("dt", lo - _dt.timedelta(days=back - lag), hi + _dt.timedelta(days=lag - 1))
        & (F.col("order_type") == config.ORDINARY_ORDER_TYPE)
        & dates.epoch_on_days("pay_time", lo, hi, tz)
    )
    pay_day = dates.epoch_to_local_day(F.col("pay_time"), tz)
    orders = orders.withColumn("stat_date", pay_day).where(
        F.col("dt").between(
            F.date_sub(F.col("stat_date"), back - lag), F.date_add(F.col("stat_date"), lag - 1)
        )
    )
    return orders.withColumn("carrier_name", normalize_carrier("express_company"))


def delivery_cohort_rows(tables: Tables, first, last, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Cohort order rows left-joined to every named first scan with the same tracking number
    and carrier name; ``first_scan`` is NULL without one."""
    cohort = cohort_orders(tables, first, last, tz)
    scans = named_first_scans(tables, tz, parcels=cohort)
    key = (cohort["express_id"] == scans["express_id"]) & (cohort["carrier_name"] == scans["scan_carrier"])
    return cohort.join(scans, key, "left").select(
        cohort["stat_date"], cohort["shop_id"], cohort["order_id"], cohort["pay_time"], cohort["send_time"],
        cohort["express_id"], cohort["carrier_name"], scans["first_scan"],
    )


def delivery_cohort(tables: Tables, run_date, tz: str = config.DEFAULT_TZ) -> DataFrame:
    s = dates.report_dates(run_date, tz).d4
    return delivery_cohort_rows(tables, s, s, tz).drop("stat_date", "shop_id")


def _refund_gaps(tables: Tables, first, last) -> DataFrame:
    """Refund-only requests that can lift the duty to ship of a cohort row, reduced to one row
    per (order_id, payment day s) whose window ``s..s+3`` holds the request's export day:
    the latest request time and how many requests have no time."""
    lag = config.DELIVERY_DAY_LAG
    lo, hi = as_date(first), as_date(last) + _dt.timedelta(days=lag - 1)
    r = tables["refund"].where((F.col("refund_type") == config.REFUND_ONLY_TYPE) & day_between("dt", lo, hi))
    per_day = r.groupBy("order_id", F.col("dt").alias("r_dt")).agg(
        F.max("apply_time").alias("last_apply"),
        F.count_if(F.col("apply_time").isNull()).alias("n_null_apply"),
    )
    # A request exported on r_dt is in the window of payment days r_dt-3..r_dt.
    spread = per_day.select(
        "order_id", "last_apply", "n_null_apply",
        F.explode(F.sequence(F.date_sub(F.col("r_dt"), lag - 1), F.col("r_dt"))).alias("stat_date"),
    )
    return spread.groupBy("order_id", "stat_date").agg(
        F.max("last_apply").alias("last_apply"), F.sum("n_null_apply").alias("n_null_apply"),
        F.max(F.lit(True)).alias("has_refund"),
    )


def _delivery_aggregates(tables: Tables, first, last, tz: str, deadline: int, keys: list[str]) -> DataFrame:
    """Cohort rows of payment days ``first..last`` with their refund gaps, aggregated per ``keys``."""
    rows = delivery_cohort_rows(tables, first, last, tz)
    gaps = _refund_gaps(tables, first, last)
    rows = rows.join(gaps, ["order_id", "stat_date"], "left")
    kept = (
        F.col("has_refund").isNull()
        | (F.col("n_null_apply") > 0)
        | ((F.col("last_apply") - F.col("pay_time")) > deadline)
    )
    send_ok = kept & within_deadline(F.col("send_time") - F.col("pay_time"), deadline)
    scan_ok = kept & within_deadline(F.col("first_scan") - F.col("pay_time"), deadline)
    send = elapsed_seconds("pay_time", "send_time")
    scan = elapsed_seconds("pay_time", "first_scan")
    oid = F.col("order_id")
    return rows.groupBy(*keys).agg(
        F.count_distinct(F.when(kept, oid)).alias("all_orders"),
        F.count_distinct(F.when(send_ok, oid)).alias("send_intime_orders"),
        F.count_distinct(F.when(scan_ok, oid)).alias("express_intime_orders"),
        F.try_divide(F.sum(send).cast("double"), F.count(send) * config.SECONDS_PER_DAY).alias("send_time_avg"),
        F.try_divide(F.sum(scan).cast("double"), F.count(scan) * config.SECONDS_PER_DAY).alias("express_time_avg"),
        F.count_distinct(
            F.when((F.col("send_time") > F.col("pay_time")) & F.col("first_scan").isNull(), oid)
        ).alias("non_express_num"),
        F.count_distinct(
            F.when(F.col("first_scan").isNotNull() & (F.col("first_scan") <= F.col("send_time")), oid)
        ).alias("bad_express_num"),
    )


def delivery_day_metrics(tables: Tables, first, last, tz: str = config.DEFAULT_TZ,
                         deadline: int = config.SHIP_DEADLINE_SECONDS) -> DataFrame:
    """Shipping compliance and delivery delay per payment day ``first..last``, in one pass.

    A cohort row keeps the duty to ship unless the order has refund-only
    requests exported on ``s..s+3`` and all were requested within the deadline
    (a single later request keeps it).  Compliance counts distinct orders among
    rows that keep the duty; the delays use every cohort row as it occurs.
    Counts are 0 and means NULL on days without cohort rows.
    """
    agg = _delivery_aggregates(tables, first, last, tz, deadline, ["stat_date"])
    spine = day_spine(tables.spark, first, last)
    out = spine.join(agg, "stat_date", "left")
    counts = {"all_orders", "send_intime_orders", "express_intime_orders", "non_express_num", "bad_express_num"}
    return out.select(
        "stat_date",
        *[
            (F.coalesce(F.col(c), F.lit(0)).cast("long") if c in counts else F.col(c)).alias(c)
            for c in config.DELIVERY_REPORT_FIELDS
        ],
    )


def delivery_metrics_by_carrier(tables: Tables, first, last, tz: str = config.DEFAULT_TZ,
                                deadline: int = config.SHIP_DEADLINE_SECONDS) -> DataFrame:
    """The delivery metrics per payment day and carrier name (as rewritten from the seller's text).

    The same rules as :func:`delivery_day_metrics`, grouped by
    ``carrier_name`` as well, for telling slow carriers from slow sellers.
    Only (day, carrier) groups with cohort rows appear; orders without a
    carrier name form the NULL group.
    """
    agg = _delivery_aggregates(tables, first, last, tz, deadline, ["stat_date", "carrier_name"])
    return agg.select("stat_date", "carrier_name", *config.DELIVERY_REPORT_FIELDS)


def delivery_metrics_by_day(tables: Tables, first, last, tz: str = config.DEFAULT_TZ) -> DataFrame:
    return delivery_day_metrics(tables, first, last, tz)


def shipping_compliance(tables: Tables, run_date, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Cohort orders of ``D-4`` obliged to ship and those on time: one row."""
    s = dates.report_dates(run_date, tz).d4
    return delivery_day_metrics(tables, s, s, tz).select(*config.SHIPPING_FIELDS)


def delivery_delay(tables: Tables, run_date, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Delivery delays of the ``D-4`` cohort: one row."""
    s = dates.report_dates(run_date, tz).d4
    return delivery_day_metrics(tables, s, s, tz).select(*config.DELAY_FIELDS)


def shared_numbers(orders: DataFrame, parcels: DataFrame) -> DataFrame:
    """The tracking numbers of ``parcels`` that more than one shop typed on ``orders``: ``express_id``.

    The smallest and largest shop of a number tell whether it is shared, so
    no task holds the list of its shops.
    """
    typed = possibly_among(orders.where(F.col("express_id") != ""), parcels, "express_id")
    shops = typed.groupBy("express_id").agg(F.min("shop_id").alias("low"), F.max("shop_id").alias("high"))
    return shops.where(F.col("low") != F.col("high")).select("express_id")


def suspect_shipments(tables: Tables, first, last, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Orders paid on ``first..last`` whose shipment looks faked, one row per order and problem.

    ``no_scan``: dispatched, but no carrier of that name scanned the parcel.
    ``early_scan``: scanned no later than it was dispatched.  ``shared_number``: other shops
    use the same tracking number.  The first two are the orders counted by the
    delivery delay metrics.  A number can be on a large share of all orders,
    so its orders are spread over many tasks when they are looked up.
    """
    rows = delivery_cohort_rows(tables, first, last, tz)
    shared = shared_numbers(tables["sales_order"], cohort_orders(tables, first, last, tz)).withColumn("is_shared", F.lit(True))
    rows = spread_join(rows, shared, ["express_id"], "order_id", "left")
    problems = F.array_compact(F.array(
        F.when((F.col("send_time") > F.col("pay_time")) & F.col("first_scan").isNull(), "no_scan"),
        F.when(F.col("first_scan") <= F.col("send_time"), "early_scan"),
        F.when(F.col("is_shared"), "shared_number"),
    ))
    return rows.select("stat_date", "shop_id", "order_id", F.explode(problems).alias("problem")).distinct()


def order_ship_elapsed(tables: Tables, deadline: int = config.SHIP_DEADLINE_SECONDS) -> DataFrame:
    """Per order row: seconds and days from payment to dispatch and whether the deadline was met."""
    secs = elapsed_seconds("pay_time", "send_time")
    return tables["sales_order"].select(
        "order_id", "dt", secs.alias("ship_seconds"),
        (secs.cast("double") / config.SECONDS_PER_DAY).alias("ship_days"),
        (secs <= deadline).alias("within_72h"),
    )
