"""Hand-made marketplace rows for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from servq.schemas import INPUT_SCHEMAS
from servq.sources.tables import Tables

TABLES = ("goods_review", "order_review", "goods", "category_tree", "shop", "refund", "order_item",
          "refund_exemption", "sales_order", "parcel_scan", "carrier")

RUN_DATE = _dt.date(2015, 1, 28)
T0 = 1422374400  # local midnight of the run date in Asia/Shanghai
HOUR = 3600
DAY = 86400


def day(s: str) -> _dt.date:
    return _dt.date.fromisoformat(s)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def make_tables(spark, **rows) -> Tables:
    """Tables from dicts of column values; tables not given are empty."""
    frames = {}
    for name in TABLES + tuple(k for k in rows if k not in TABLES):
        schema = INPUT_SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return Tables(spark, frames=frames)


def local_text(epoch: int) -> str:
    return (_dt.datetime(1970, 1, 1) + _dt.timedelta(seconds=epoch + 8 * HOUR)).strftime("%Y-%m-%d %H:%M:%S")
