"""Business constants of the marketplace service-quality metrics.

Everything that fixes a number in the reports lives here: reason-code sets,
status codes, the shipping deadline, the line-of-business labels, the carrier
name rewrite rules and the published report layouts.  Values are stated as
the warehouse defines them; changing one changes the dashboard.
"""

from __future__ import annotations

from dataclasses import dataclass

# Default zone for every local-day boundary and local date-time text.
DEFAULT_TZ = "Asia/Shanghai"

# Shipping deadline after payment, in seconds (72 hours), inclusive.
SHIP_DEADLINE_SECONDS = 259200

SECONDS_PER_DAY = 86400

# Goods reviews counted at all are those shown on the site.
SHOWN_REVIEW_STATUS = 0
# A goods review of four or five stars is favourable.
FAVOURABLE_LEVEL = 4

# Seller-side refund reason codes (base codes; +100 and +200 are variants).
SHIP_REASONS = (1, 3, 22, 24, 42, 46)  # shipping problems
DESC_REASONS = (47,)  # item does not match its description
QUAL_REASONS = (25, 43, 48, 49)  # quality problems
ALL_REASONS = SHIP_REASONS + DESC_REASONS + QUAL_REASONS
# Codes at or above this value are variants that never count as with-reason.
REASON_VARIANT_FLOOR = 200
REASON_FOLD_MODULUS = 100

# refund_status of a refund that was paid out.
REFUND_SUCCESS_STATUS = 41
# refund_type of a refund-only request (no return), which lifts the duty to ship.
REFUND_ONLY_TYPE = 1
# refund_exemption rows that waive a with-reason refund.
EXEMPTION_WAIVER_TYPE = 1
EXEMPTION_VALID = 1

# order_type of an ordinary order.
ORDINARY_ORDER_TYPE = 1000

# Scan times not after this local text are placeholders.
SCAN_TIME_FLOOR = "2000-01-01 00:00:00"

# Look-back windows in days before the run date D.
REPORT_DAY_LAG = 1  # reviews and refunds report on D-1
DELIVERY_DAY_LAG = 4  # delivery reports on orders paid on D-4
DELIVERY_ORDER_LOOKBACK = 10  # orders exported on D-10..D-1
REFUND_WINDOW_DAYS = 90  # refunds and payments on D-90..D-1
ORDER_WINDOW_DAYS = 100  # orders and items exported on D-100..D-1

# Category groups returned per day by the per-category review counts.
CATEGORY_GROUP_CAP = 20

# Shop main line of business: code -> label; any other code or NULL is UNKNOWN_MAJOR.
MAJOR_LABELS = {
    0: "未设定",  # unset
    1: "衣服",  # clothes
    2: "鞋子",  # shoes
    3: "包包",  # bags
    4: "配饰",  # accessories
    5: "家居",  # home
    6: "美妆",  # beauty
    7: "综合",  # general
}
UNKNOWN_MAJOR = "未知"
SITE_GROUP = "全站"  # site-wide seller rating group

# Carrier name rewrite rules, applied in order, each to the previous result,
# each replacing every match (Java regular expressions, literal replacements).
CARRIER_RULES = (
    (".*韵达.*", "韵达快运"),
    (".*邮政.*|.*国内小包.*", "包裹/平邮"),
    (".*[e|E][m|M][s|S].*|^[e|E][y|Y][b|B]$", "EMS"),
    (".*中通.*", "中通快递"),
    (".*圆通.*", "圆通快递"),
    (".*申通.*", "申通快递"),
    ("[^百世]*汇通.*|.*百世[^汇通]*", "汇通快运"),
    (".*顺丰.*", "顺丰速运"),
    (".*优速.*", "优速物流"),
    (".*龙邦.*", "龙邦物流"),
    (".*快捷.*", "快捷速递"),
)

# Published top-level categories of the review report: column suffix -> catalog1 text.
REPORT_CATEGORIES = (
    ("bags", "女包"),
    ("clothes", "女装"),
    ("shoes", "女鞋"),
    ("home", "家居"),
    ("beauty", "美妆"),
    ("accessories", "配饰"),
)

# Published seller-rating groups of the review report: column infix -> group label.
REPORT_DSR_GROUPS = (
    ("clothes", "衣服"),
    ("shoes", "鞋子"),
    ("bags", "包包"),
    ("accessories", "配饰"),
    ("beauty", "美妆"),
    ("home", "家居"),
    ("site", "全站"),
)

DSR_SCORES = ("fast", "accord", "quality", "attitude")

REFUND_BUCKETS = ("all", "ship", "desc", "qual", "none")

# Metric ids of the refund grid: (basis, measure, bucket) -> id.
_BUCKET_WORD = {
    "all": "youliyou",
    "ship": "youliyou_fahuo",
    "desc": "youliyou_miaoshu",
    "qual": "youliyou_zhiliang",
    "none": "wuliyou",
}
_BASIS_SUFFIX = {"applied": "", "finished": "_success", "90d": "_success_90day"}
_MEASURE_WORD = {"qty": "mount", "money": "money"}


def refund_metric_id(basis: str, measure: str, bucket: str) -> str:
    """Name of one refund grid cell, e.g. ('90d', 'qty', 'ship') -> mount_youliyou_fahuo_success_90day."""
    return f"{_MEASURE_WORD[measure]}_{_BUCKET_WORD[bucket]}{_BASIS_SUFFIX[basis]}"


# Column order of the stored refund report row, after id and stat_date.
REFUND_REPORT_FIELDS = (
    "mount_youliyou",
    "mount_wuliyou",
    "mount_youliyou_success",
    "mount_wuliyou_success",
    "money_youliyou",
    "money_wuliyou",
    "money_youliyou_success",
    "money_wuliyou_success",
    "mount_youliyou_success_90day",
    "mount_wuliyou_success_90day",
    "mount_all_order_90day",
    "money_youliyou_success_90day",
    "money_wuliyou_success_90day",
    "money_all_order_90day",
    "mount_youliyou_fahuo",
    "mount_youliyou_miaoshu",
    "mount_youliyou_zhiliang",
    "mount_youliyou_fahuo_success",
    "mount_youliyou_miaoshu_success",
    "mount_youliyou_zhiliang_success",
    "money_youliyou_fahuo",
    "money_youliyou_miaoshu",
    "money_youliyou_zhiliang",
    "money_youliyou_fahuo_success",
    "money_youliyou_miaoshu_success",
    "money_youliyou_zhiliang_success",
    "mount_youliyou_fahuo_success_90day",
    "mount_youliyou_miaoshu_success_90day",
    "mount_youliyou_zhiliang_success_90day",
    "money_youliyou_fahuo_success_90day",
    "money_youliyou_miaoshu_success_90day",
    "money_youliyou_zhiliang_success_90day",
)

REVIEW_COUNT_FIELDS = (
    "goods_initiative_comment",
    "goods_all_comment",
    "order_all_comment",
    "goods_favourable_comment",
)

SHIPPING_FIELDS = ("all_orders", "send_intime_orders", "express_intime_orders")
DELAY_FIELDS = ("send_time_avg", "express_time_avg", "non_express_num", "bad_express_num")
DELIVERY_REPORT_FIELDS = SHIPPING_FIELDS + DELAY_FIELDS


def review_report_fields() -> tuple[str, ...]:
    """Value columns of the review report row, in stored order."""
    cols = list(REVIEW_COUNT_FIELDS)
    cols += [f"leimu_comment_{c}" for c, _ in REPORT_CATEGORIES]
    cols += [f"leimu_haoping_comment_{c}" for c, _ in REPORT_CATEGORIES]
    for g, _ in REPORT_DSR_GROUPS:
        cols += [f"dsr_{g}_{s}" for s in DSR_SCORES + ("avg",)]
    return tuple(cols)


@dataclass(frozen=True)
class PublishedKey:
    """One value of a stored report row and the metric-log key it is read from."""

    report: str
    field: str
    metric: str
    grp: str
    key_field: str
    position: int


def published_keys() -> tuple[PublishedKey, ...]:
    """The 90 published report values and the long-form key behind each."""
    keys: list[PublishedKey] = []

    def add(report, fld, metric, grp, key_field):
        keys.append(PublishedKey(report, fld, metric, grp, key_field, len(keys)))

    for f in REVIEW_COUNT_FIELDS:
        add("review", f, f, "", "value")
    for c, label in REPORT_CATEGORIES:
        add("review", f"leimu_comment_{c}", "leimu_comment", label, "count")
    for c, label in REPORT_CATEGORIES:
        add("review", f"leimu_haoping_comment_{c}", "leimu_haoping_comment", label, "count")
    for g, label in REPORT_DSR_GROUPS:
        for s in DSR_SCORES:
            add("review", f"dsr_{g}_{s}", "DSR", label, s)
        add("review", f"dsr_{g}_avg", "DSR", label, "avg_dsr")
    for f in REFUND_REPORT_FIELDS:
        add("refund", f, f, "", "value")
    for f in SHIPPING_FIELDS:
        add("delivery", f, "send_before_refund", "", f)
    for f in DELAY_FIELDS:
        add("delivery", f, "send_time", "", f)
    return tuple(keys)
