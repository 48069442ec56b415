"""The stored table of orders, and the orders whose shipment looks faked."""

import os

import pytest
from builders import make_tables
from pyspark.sql import functions as F

from servq.operators import delivery
from servq.operators.hot_keys import frequent_values, spread_join
from servq.operators.order_facts import order_facts
from servq.sinks.bucketed_table import replace_bucketed
from servq.sources.tables import Tables

EXPORTS = ("sales_order", "order_item", "refund", "parcel_scan", "order_review")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_repeated_exports_change_nothing(spark, data_dir):
    tables = Tables(spark, os.path.join(data_dir, "odd"))
    doubled = tables.with_frames(**{name: tables[name].union(tables[name]) for name in EXPORTS})
    assert _rows(order_facts(tables)) == _rows(order_facts(doubled))


def test_no_exports_give_no_orders(spark):
    tables = make_tables(spark)
    assert order_facts(tables).count() == 0
    assert delivery.suspect_shipments(tables, "2015-01-24", "2015-01-25").count() == 0


def test_warnings_add_up_to_the_delivery_metrics(spark, data_dir):
    tables = Tables(spark, os.path.join(data_dir, "sf0.001"))
    span = ("2025-06-10", "2025-06-25")
    found = delivery.suspect_shipments(tables, *span).groupBy("stat_date").pivot("problem", ["no_scan", "early_scan"]).agg(
        F.count_distinct("order_id")).fillna(0)
    counted = delivery.delivery_day_metrics(tables, *span).select("stat_date", "non_express_num", "bad_express_num")
    expected = counted.where("non_express_num + bad_express_num > 0")
    assert _rows(found.where("no_scan + early_scan > 0")) == _rows(expected) and expected.count()


def test_rows_of_a_hot_key_are_spread_and_all_joined(spark):
    rows = spark.range(20_000).select(F.col("id").alias("row"), F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.col("id").cast("string")).alias("key"))
    facts = rows.where("key is not null").select("key").distinct().withColumn("size", F.length("key"))
    assert "hot" in frequent_values(rows, "key")
    for how in ("inner", "left"):
        assert _rows(spread_join(rows, facts, ["key"], "row", how)) == _rows(rows.join(facts, "key", how))


def test_a_rerun_replaces_the_stored_table(spark, scratch):
    first = replace_bucketed(spark.range(100), "kept_rows", scratch, "id", 4)
    assert first.count() == 100
    second = replace_bucketed(spark.range(50, 60), "kept_rows", scratch, "id", 4)
    assert _rows(second) == [(i,) for i in range(50, 60)] == _rows(spark.table("kept_rows"))
    assert first.count() == 100  # a reader of the earlier rows is not disturbed
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("kept_rows_")]
    plan = second.groupBy("id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_a_table_stored_by_others_is_not_replaced(spark, scratch):
    spark.range(3).createOrReplaceTempView("own_rows")
    with pytest.raises(ValueError):
        replace_bucketed(spark.range(5), "own_rows", scratch, "id", 2)
