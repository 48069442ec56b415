"""How long carriers keep parcels, and which typed carrier names lead to no carrier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import dates
from ..sources.tables import Tables
from .delivery import carrier_name_normalized, scan_epoch
from .hot_keys import spread_join
from .membership import possibly_among

#: scan_status of a parcel that was signed for.
SIGNED_FOR = "已签收"


def parcel_journeys(scans: DataFrame, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Per parcel: ``picked_up``, ``delivered`` (epochs) and ``silence``, the longest time between two scans.

    Scans are put in order within single days first, and the days of a parcel
    after that.  So a fake tracking number with a large share of all scans is
    spread over its days, and its last task gets one row for each.
    """
    parcel, at = ["express_id", "express_code"], F.col("at")
    valid = scans.select(
        *parcel, scan_epoch("express_time", tz).alias("at"), (F.col("scan_status") == SIGNED_FOR).alias("signed")
    ).where(at.isNotNull())
    before = lambda last, order, *keys: F.lag(last).over(Window.partitionBy(*parcel, *keys).orderBy(order))
    days = (
        valid.withColumn("day", F.floor(at / config.SECONDS_PER_DAY))
        .withColumn("gap", at - before("at", "at", "day"))
        .groupBy(*parcel, "day")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap"), F.min(F.when(F.col("signed"), at)).alias("delivered"))
    )
    return (
        days.withColumn("overnight", F.col("first") - before("last", "day"))
        .groupBy(*parcel)
        .agg(
            F.min("first").alias("picked_up"), F.min("delivered").alias("delivered"),
            F.nullif(F.greatest(F.max("gap"), F.max("overnight")), F.lit(0)).alias("silence"),
        )
    )


def carrier_transit(tables: Tables, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Per carrier and local day of pick-up: parcels, those delivered, mean days on the way and mean longest silence.

    A parcel counts under every name of its carrier code, or under NULL if
    the code is unknown.  Parcels are summed per code before they meet the names.
    """
    on_the_way = F.col("delivered") - F.col("picked_up")
    per_code = parcel_journeys(tables["parcel_scan"], tz).groupBy(
        "express_code", dates.epoch_to_local_day(F.col("picked_up"), tz).alias("pickup_day")
    ).agg(
        F.count(F.lit(1)).alias("parcels"), F.count("delivered").alias("delivered"), F.sum(on_the_way).alias("transit"),
        F.count("silence").alias("silent"), F.sum("silence").alias("silence"),
    )
    mean_days = lambda total, n: F.try_divide(F.sum(total).cast("double"), F.sum(n) * config.SECONDS_PER_DAY)
    return (
        per_code.join(tables["carrier"].select("express_code", "express_company").distinct(), "express_code", "left")
        .groupBy("express_company", "pickup_day")
        .agg(
            F.sum("parcels").alias("parcels"), F.sum("delivered").alias("delivered"),
            mean_days("transit", "delivered").alias("transit_avg"), mean_days("silence", "silent").alias("silence_avg"),
        )
    )


def carrier_rule_gaps(tables: Tables) -> DataFrame:
    """Typed carrier names that the rewrite rules turn into no known carrier, and who scanned their parcels.

    ``scanned_by`` is the carrier that scanned parcels of the most ``orders``
    (the first by name among equals) and ``seen`` the number of these; NULL and
    0 if none did.  The rules run once per distinct name, not once per order.
    """
    carriers = tables["carrier"].where(F.col("express_company").isNotNull()).distinct()
    gaps = (
        carrier_name_normalized(tables).where(F.col("express_company").isNotNull())
        .join(carriers.select(F.col("express_company").alias("carrier_name")), "carrier_name", "left_anti")
    )
    orders = tables["sales_order"].select("express_company", "order_id", "express_id").join(gaps, "express_company").select(
        F.col("express_company").alias("typed_name"), "carrier_name", "order_id", "express_id"
    ).distinct()
    counts = orders.groupBy("typed_name", "carrier_name").agg(F.count_distinct("order_id").alias("orders"))
    scans = possibly_among(tables["parcel_scan"], orders, "express_id").select("express_id", "express_code").distinct()
    scanned = scans.join(carriers, "express_code").select("express_id", "express_company").distinct()
    by_carrier = (
        spread_join(orders, scanned, ["express_id"], "order_id")
        .select("typed_name", "express_company", "order_id").distinct()
        .groupBy("typed_name", "express_company").agg(F.count(F.lit(1)).alias("seen"))
    )
    most = by_carrier.groupBy("typed_name").agg(F.min(F.struct((-F.col("seen")).alias("minus_seen"), "express_company")).alias("most"))
    return counts.join(most, "typed_name", "left").select(
        "typed_name", "carrier_name", "orders", F.col("most.express_company").alias("scanned_by"),
        F.coalesce(-F.col("most.minus_seen"), F.lit(0)).cast("long").alias("seen"),
    )
