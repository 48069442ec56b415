"""Queries read only the exports that their result depends on."""

import os

import pytest

from servq import jobs


@pytest.mark.parametrize(("job", "read"), [
    (jobs.refund_money_90day_job, {"refund", "refund_exemption", "sales_order"}),
    (jobs.refund_qty_90day_job, {"refund", "refund_exemption", "sales_order", "order_item"}),
    (jobs.paid_orders_90day_job, {"sales_order", "order_item"}),
])
def test_ninety_day_queries_read_their_own_tables(spark, data_dir, job, read):
    files = job(spark, os.path.join(data_dir, "sf0.001")).inputFiles()
    assert {os.path.basename(f).removesuffix(".parquet") for f in files} == read
