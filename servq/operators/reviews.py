"""Goods review counts, per-category review counts and seller ratings (DSR).

Reviews are counted on their export day: a stat day ``s`` is the report day
of run date ``D = s + 1``.  Only shown reviews (``status = 0``) count and
repeated rows count each time.

Skew: one viral goods and one very large shop can hold a large share of a
day's reviews, so reviews are first aggregated per goods (or per shop) and
day, map-side, and only those small partial results are joined to the goods
and shop dimensions.  A goods with ``k`` dimension rows then counts ``k``
times, exactly as a row-level join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import dates
from ..functions.expressions import composite_score, decode_major
from ..sources.tables import Tables, day_between
from .windows import day_spine


def _shown(df: DataFrame) -> DataFrame:
    return df.where(F.col("status") == config.SHOWN_REVIEW_STATUS)


def goods_category_dim(tables: Tables) -> DataFrame:
    """Goods with their three category levels, shelf state and image; one row per distinct
    combination.  Price is dropped, so rows differing only in price collapse."""
    joined = tables["goods"].join(tables["category_tree"], F.col("sort_id") == F.col("goods_catalog"), "left")
    return joined.select("goods_id", "catalog1", "catalog2", "catalog3", "goods_on_shelf", "goods_img").distinct()


def review_counts_by_day(tables: Tables, first, last) -> DataFrame:
    """The four review counts for every stat day ``first..last`` (0 on days without rows)."""
    goods = _shown(tables["goods_review"].where(day_between("dt", first, last)))
    orders = _shown(tables["order_review"].where(day_between("dt", first, last))).where(F.col("fast") != 0)
    g = goods.groupBy(F.col("dt").alias("stat_date")).agg(
        F.count_if((F.col("level") != 0) & (F.col("quality") != 0)).alias("goods_initiative_comment"),
        F.count(F.lit(1)).alias("goods_all_comment"),
        F.count_if(F.col("level") >= config.FAVOURABLE_LEVEL).alias("goods_favourable_comment"),
    )
    o = orders.groupBy(F.col("dt").alias("stat_date")).agg(F.count(F.lit(1)).alias("order_all_comment"))
    spine = day_spine(tables.spark, first, last)
    out = spine.join(g, "stat_date", "left").join(o, "stat_date", "left")
    return out.select(
        "stat_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in config.REVIEW_COUNT_FIELDS]
    )


def review_counts(tables: Tables, run_date) -> DataFrame:
    """The four review counts of run date ``D`` (reviews exported on ``D-1``)."""
    s = dates.report_dates(run_date).d1
    return review_counts_by_day(tables, s, s).drop("stat_date")


def category_counts_by_day(tables: Tables, first, last) -> DataFrame:
    """Shown and favourable goods review counts per (stat day, catalog1), uncapped.

    Reviews are pre-aggregated per (day, goods) before the dimension join.
    """
    reviews = _shown(tables["goods_review"].where(day_between("dt", first, last)))
    per_goods = reviews.groupBy(F.col("dt").alias("stat_date"), "goods_id").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(F.col("level") >= config.FAVOURABLE_LEVEL).alias("n_fav"),
    )
    dim = goods_category_dim(tables).select("goods_id", "catalog1")
    joined = per_goods.join(dim, "goods_id", "left")
    return joined.groupBy("stat_date", "catalog1").agg(
        F.sum("n_all").cast("long").alias("cnt_all"), F.sum("n_fav").cast("long").alias("cnt_favourable")
    )


def category_review_levels(tables: Tables) -> DataFrame:
    """Shown and favourable goods reviews per day at every depth of the category tree, all days and categories.

    Depth 0 is the day's total and depth 3 the finest level.  A NULL category
    at or above a row's ``depth`` is a group of its own (goods without that
    level); the columns beyond the depth are NULL because they are summed over.
    Reviews are summed per goods and then per finest category, so the subtotals
    are taken over a small table.
    """
    levels = ["catalog1", "catalog2", "catalog3"]
    per_goods = _shown(tables["goods_review"]).groupBy("dt", "goods_id").agg(
        F.count(F.lit(1)).alias("n_all"), F.count_if(F.col("level") >= config.FAVOURABLE_LEVEL).alias("n_fav")
    )
    finest = per_goods.join(goods_category_dim(tables).select("goods_id", *levels), "goods_id", "left").groupBy("dt", *levels).agg(
        F.sum("n_all").alias("n_all"), F.sum("n_fav").alias("n_fav")
    )
    sets = [["dt", *levels[:depth]] for depth in range(len(levels) + 1)]
    return finest.groupingSets(sets, "dt", *levels).agg(
        (F.lit(len(levels)) - F.bit_count(F.grouping_id())).cast("int").alias("depth"),
        F.sum("n_all").cast("long").alias("cnt_all"),
        F.sum("n_fav").cast("long").alias("cnt_favourable"),
    ).select("dt", "depth", *levels, "cnt_all", "cnt_favourable")


def present_groups(df: DataFrame, count_col: str, cap: int | None = None) -> DataFrame:
    """Rows with a positive ``count_col``; with ``cap`` only so many per day, the first by
    catalog1 (code-point order, NULL last)."""
    if cap is None:
        return df.where(F.col(count_col) > 0)
    w = Window.partitionBy("stat_date").orderBy(F.col("catalog1").asc_nulls_last())
    present = df.where(F.col(count_col) > 0)
    return present.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= cap).drop("_rank")


def category_review_counts_by_day(tables: Tables, first, last, cap: int | None = None) -> DataFrame:
    """Shown and favourable counts per (stat day, catalog1); with ``cap`` each list is cut to so
    many groups per day before they are merged; 0 where a category is in one list only."""
    counts = category_counts_by_day(tables, first, last)
    all_ = present_groups(counts, "cnt_all", cap).select(
        F.col("stat_date").alias("a_day"), F.col("catalog1").alias("a_cat"), "cnt_all"
    )
    fav = present_groups(counts, "cnt_favourable", cap).select(
        F.col("stat_date").alias("f_day"), F.col("catalog1").alias("f_cat"), "cnt_favourable"
    )
    key = (F.col("a_day") == F.col("f_day")) & F.col("a_cat").eqNullSafe(F.col("f_cat"))
    merged = all_.join(fav, key, "full")
    in_all = F.col("a_day").isNotNull()
    return merged.select(
        F.when(in_all, F.col("a_day")).otherwise(F.col("f_day")).alias("stat_date"),
        F.when(in_all, F.col("a_cat")).otherwise(F.col("f_cat")).alias("catalog1"),
        F.coalesce(F.col("cnt_all"), F.lit(0)).cast("long").alias("cnt_all"),
        F.coalesce(F.col("cnt_favourable"), F.lit(0)).cast("long").alias("cnt_favourable"),
    )


def category_review_counts(tables: Tables, run_date, cap: int | None = None) -> DataFrame:
    """Shown goods reviews of ``D-1`` per catalog1; with ``cap`` the first so many groups."""
    s = dates.report_dates(run_date).d1
    counts = present_groups(category_counts_by_day(tables, s, s), "cnt_all", cap)
    return counts.select("catalog1", F.col("cnt_all").alias("cnt"))


def category_favourable_counts(tables: Tables, run_date, cap: int | None = None) -> DataFrame:
    """Shown favourable goods reviews of ``D-1`` per catalog1; with ``cap`` the first so many groups."""
    s = dates.report_dates(run_date).d1
    counts = present_groups(category_counts_by_day(tables, s, s), "cnt_favourable", cap)
    return counts.select("catalog1", F.col("cnt_favourable").alias("cnt"))


# ---------------------------------------------------------------- seller ratings


def _rated_reviews(tables: Tables, first, last) -> DataFrame:
    df = _shown(tables["order_review"].where(day_between("dt", first, last)))
    return df.where(F.col("fast") != 0)


def _score_sums(df: DataFrame, keys: list) -> DataFrame:
    """Per key: sum and count of the positive values of each score (the partial state of a mean)."""
    aggs = []
    for s in config.DSR_SCORES:
        pos = F.when(F.col(s) > 0, F.col(s).cast("long"))
        aggs += [F.sum(pos).alias(f"sum_{s}"), F.count(pos).alias(f"n_{s}")]
    return df.groupBy(*keys).agg(*aggs)


def _means(df: DataFrame) -> list:
    """Score means from partial sums: exact integer totals divided once, NULL without values."""
    out = []
    for s in config.DSR_SCORES:
        total = F.sum(F.col(f"sum_{s}"))
        count = F.sum(F.col(f"n_{s}"))
        out.append(F.when(count > 0, total.cast("double") / count).alias(s))
    return out


def _with_composite(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_dsr", composite_score("fast", "accord", "quality", "attitude"))


def dsr_site_by_day(tables: Tables, first, last) -> DataFrame:
    """Site-wide ratings per stat day ``first..last``; a row for every day, NULL scores without reviews."""
    sums = _score_sums(_rated_reviews(tables, first, last), [F.col("dt").alias("stat_date")])
    means = sums.groupBy("stat_date").agg(*_means(sums))
    spine = day_spine(tables.spark, first, last)
    out = _with_composite(spine.join(means, "stat_date", "left"))
    return out.select("stat_date", F.lit(config.SITE_GROUP).alias("major"), *config.DSR_SCORES, "avg_dsr")


def dsr_site(tables: Tables, run_date) -> DataFrame:
    """Site-wide seller rating of run date ``D``: one row, always."""
    s = dates.report_dates(run_date).d1
    return dsr_site_by_day(tables, s, s).drop("stat_date")


def dsr_by_major_by_day(tables: Tables, first, last) -> DataFrame:
    """Ratings per (stat day, shop main line); reviews of unknown shops drop out.

    Reviews are summed per (day, shop) first, so one very large shop is one row
    before the join; a shop with ``k`` rows then counts ``k`` times.
    """
    sums = _score_sums(_rated_reviews(tables, first, last), [F.col("dt").alias("stat_date"), "shop_id"])
    shops = tables["shop"].select("shop_id", "mayjor")
    joined = sums.join(shops, "shop_id", "inner")
    means = joined.groupBy("stat_date", "mayjor").agg(*_means(joined))
    out = _with_composite(means)
    return out.select("stat_date", "mayjor", decode_major("mayjor").alias("major"), *config.DSR_SCORES, "avg_dsr")


def _ratings_of(reviews: DataFrame, *keys) -> DataFrame:
    """Rated reviews, mean scores and composite per ``keys``."""
    aggs = [F.count(F.lit(1)).alias("rated_reviews")]
    for s in config.DSR_SCORES:
        pos = F.when(F.col(s) > 0, F.col(s).cast("long"))
        aggs.append(F.when(F.count(pos) > 0, F.sum(pos).cast("double") / F.count(pos)).alias(s))
    return _with_composite(reviews.groupBy(*keys).agg(*aggs))


def dsr_by_shop_by_day(tables: Tables, first, last) -> DataFrame:
    """Seller ratings per (stat day, shop): rated reviews, mean scores and composite.

    The seller's own view of the site-wide rating.  The means are combined
    map-side per (day, shop), so the one very large shop costs no more than
    any other group; reviews without a shop form the NULL group.
    """
    per_shop = _ratings_of(_rated_reviews(tables, first, last), F.col("dt").alias("stat_date"), "shop_id")
    return per_shop.select("stat_date", "shop_id", "rated_reviews", *config.DSR_SCORES, "avg_dsr")


def shop_ratings(tables: Tables, first, last) -> DataFrame:
    """Seller ratings per shop over all reviews exported on ``first..last``."""
    return _ratings_of(_rated_reviews(tables, first, last), "shop_id")


def dsr_by_major(tables: Tables, run_date) -> DataFrame:
    s = dates.report_dates(run_date).d1
    return dsr_by_major_by_day(tables, s, s).drop("stat_date")


def dsr_trend_by_day(tables: Tables, first, last) -> DataFrame:
    """Per stat day: the site-wide row (``is_site`` true, mayjor NULL) and one row per main line."""
    site = dsr_site_by_day(tables, first, last).select(
        "stat_date", F.lit(True).alias("is_site"), F.lit(None).cast("long").alias("mayjor"), "major",
        *config.DSR_SCORES, "avg_dsr",
    )
    majors = dsr_by_major_by_day(tables, first, last).select(
        "stat_date", F.lit(False).alias("is_site"), "mayjor", "major", *config.DSR_SCORES, "avg_dsr"
    )
    return site.unionByName(majors)


def shop_major_label(tables: Tables) -> DataFrame:
    return tables["shop"].select("shop_id", "mayjor", decode_major("mayjor").alias("major"))


def order_review_composite(tables: Tables) -> DataFrame:
    """Per order review row: the composite seller score of its four ratings."""
    return tables["order_review"].select("comment_id", "dt", composite_score().alias("composite"))
