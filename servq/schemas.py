"""Declared schemas of the input exports and of the stored report rows.

Inputs are read with these schemas instead of inferring them, so a drifted
export fails loudly at the scan and never silently changes a metric's type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from . import config

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


L, I, S, D = LongType(), IntegerType(), StringType(), DateType()

INPUT_SCHEMAS: dict[str, StructType] = {
    "sales_order": _struct(
        ("order_id", L), ("shop_id", L), ("order_type", I), ("pay_time", L), ("send_time", L),
        ("total_price", MONEY), ("express_id", S), ("express_company", S), ("dt", D),
    ),
    "order_item": _struct(("mid", L), ("order_id", L), ("goods_id", L), ("amount", L), ("dt", D)),
    "refund": _struct(
        ("rid", L), ("order_id", L), ("mid", L), ("select_reason_id", I), ("refund_status", I),
        ("refund_type", I), ("apply_time", L), ("finish_time", L), ("refund_price_apply", MONEY),
        ("refund_price_deal", MONEY), ("dt", D),
    ),
    "refund_exemption": _struct(("refund_id", L), ("type", I), ("is_valid", I)),
    "parcel_scan": _struct(("express_id", S), ("express_code", S), ("express_time", S), ("scan_status", S)),
    "carrier": _struct(("express_code", S), ("express_company", S)),
    "goods": _struct(
        ("goods_id", L), ("sort_id", L), ("goods_price", MONEY), ("goods_on_shelf", I), ("goods_img", S),
    ),
    "category_tree": _struct(("goods_catalog", L), ("catalog1", S), ("catalog2", S), ("catalog3", S)),
    "shop": _struct(("shop_id", L), ("mayjor", L)),
    "goods_review": _struct(
        ("comment_id", L), ("goods_id", L), ("order_id", L), ("level", I), ("quality", I), ("status", I),
        ("dt", D),
    ),
    "order_review": _struct(
        ("comment_id", L), ("order_id", L), ("shop_id", L), ("fast", I), ("accord", I), ("quality", I),
        ("attitude", I), ("status", I), ("dt", D),
    ),
    "job_script": _struct(("script_id", L), ("path", S), ("body", S)),
    "documents": _struct(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
}

METRIC_LOG_SCHEMA = _struct(
    ("run_date", D), ("run_seq", L), ("metric", S), ("grp", S), ("field", S), ("value", DoubleType()),
)

METRIC_LONG_SCHEMA = _struct(("metric", S), ("grp", S), ("field", S), ("value", DoubleType()))


def _report_schema(fields: tuple[str, ...], types: dict[str, object]) -> StructType:
    return _struct(("id", L), ("stat_date", D), *[(f, types[f]) for f in fields])


def _refund_type(name: str):
    return MONEY_SUM if name.startswith("money_") else L


REFUND_REPORT_SCHEMA = _report_schema(
    config.REFUND_REPORT_FIELDS, {f: _refund_type(f) for f in config.REFUND_REPORT_FIELDS}
)

REVIEW_REPORT_SCHEMA = _report_schema(
    config.review_report_fields(),
    {f: (DoubleType() if f.startswith("dsr_") else L) for f in config.review_report_fields()},
)

DELIVERY_REPORT_SCHEMA = _report_schema(
    config.DELIVERY_REPORT_FIELDS,
    {f: (DoubleType() if f.endswith("_avg") else L) for f in config.DELIVERY_REPORT_FIELDS},
)

REPORT_SCHEMAS = {
    "review": REVIEW_REPORT_SCHEMA,
    "refund": REFUND_REPORT_SCHEMA,
    "delivery": DELIVERY_REPORT_SCHEMA,
}
