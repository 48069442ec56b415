"""Line-by-line regular-expression search, checked against a plain Python search of the same texts."""

import os
import re

import pytest

from servq.operators import search
from servq.sources.files import read_text_tree, script_table

# Made-up script bodies with the awkward cases: CRLF, final line feeds, empty
# lines, tabs, upper case, NULL and empty bodies, a long line.
BODIES = [
    (1, "a.sh", "insert into t\nselect * from ods_trade_order\n"),
    (2, "b.sql", "SELECT 1\r\nFROM ODS_TRADE_ORDER o\r\n"),
    (3, "c.py", "x = 1\n\ny = 2"),
    (4, "d.sh", "only line\n"),
    (5, "e.sh", "two\n\n"),
    (6, "f.sql", ""),
    (7, "g.sql", None),
    (8, "h.sql", "from\tods_after_sale_refund r join ods_goods_base g"),
    (9, "i.sql", "-- 注释 ods_trade_order_goods\n" + "x" * 5000 + " from ods_shop_base"),
    (10, "j.sql", "\n"),
    (11, "k.sql", "from ods_trade\norder"),
]

PATTERNS = [
    "ods_trade_order",
    "(?i)ods_trade_order",
    "^$",
    "^select",
    "(?i)^select",
    "[0-9]$",
    r"(?i)(from|join)[ \t]+ods_after_sale_refund",
    "trade.order",
    "y = 2",
]


def lines_of(text):
    if not text:
        return []
    parts = text.split("\n")
    if text.endswith("\n"):
        parts = parts[:-1]
    return [p[:-1] if p.endswith("\r") else p for p in parts]


def brute_force(pattern):
    rx = re.compile(pattern)
    return sorted(i for i, _, body in BODIES if any(rx.search(line) for line in lines_of(body)))


@pytest.fixture(scope="module")
def scripts(spark):
    return spark.createDataFrame(BODIES, "script_id bigint, path string, body string")


@pytest.mark.parametrize("pattern", PATTERNS)
def test_script_search_matches_brute_force(scripts, pattern):
    got = sorted(r.script_id for r in search.script_search(scripts, pattern).collect())
    assert got == brute_force(pattern)


def test_lines_follow_the_line_rules(spark, scripts):
    got = {r.script_id: list(r.lines) for r in scripts.select("script_id", search.text_lines(scripts.body).alias("lines")).collect()}
    for i, _, body in BODIES:
        assert got[i] == lines_of(body), i


def test_table_usage_index_lists_each_mention(scripts):
    names = ["ods_trade_order", "ods_trade_order_goods", "ods_shop_base", "ods_after_sale_refund", "", "ods_trade_order"]
    got = sorted(tuple(r) for r in search.table_usage_index(scripts, names).collect())
    expected = sorted(
        (n, i, p) for n in set(names) if n for i, p, body in BODIES if body is not None and n in body
    )
    assert got == expected


def test_search_over_a_folder_tree(spark, scratch):
    for i, path, body in BODIES:
        if body is None:
            continue
        sub = os.path.join(scratch, "jobs", "nested" if i % 2 else "")
        os.makedirs(sub, exist_ok=True)
        with open(os.path.join(sub, path), "w", encoding="utf-8", newline="") as f:
            f.write(body)
    files = script_table(read_text_tree(spark, os.path.join(scratch, "jobs")))
    found = {os.path.basename(r.path) for r in search.script_search(files, "(?i)ods_trade_order").collect()}
    expected = {p for i, p, body in BODIES if body and any(re.search("(?i)ods_trade_order", x) for x in lines_of(body))}
    assert found == expected
    only_sql = read_text_tree(spark, os.path.join(scratch, "jobs"), "*.sql")
    assert {os.path.basename(r.path) for r in only_sql.collect()} == {p for _, p, b in BODIES if b and p.endswith(".sql")}
