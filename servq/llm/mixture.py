"""Mixing sources to target weights with a training curriculum.

Every source gets a word target from its weight.  Over the training run its
share follows a weight schedule; the integral of that schedule, inverted at
the words a source has delivered so far, is the training position of each of
its documents.  Sorting by position interleaves the sources as scheduled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source are summed in 2 ** _BUCKET_BITS hash ranges, so that no task holds a whole source.
_BUCKET_BITS = 12


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    ramps: Sequence[float] = (-0.5, 0.0, 0.5),
    share: float = 1.5,
    max_repeat: float = 2.0,
) -> DataFrame:
    """Word target per source: adds ``target`` and ``_ramp`` to rows of (source, source_size).

    Sources in code-point order, null last, take ``weights`` and ``ramps`` in
    turn.  Together they get ``share`` times all words.  No target passes
    ``max_repeat`` times its source's size; what a full source leaves over
    goes to the others by weight.  That fixed point is one common level:
    target = min(cap, level * weight), found by going through the sources in
    the order in which they fill up.  The table has one row per source.
    """
    ranked = sources.withColumn("_turn", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    pick = lambda values: F.element_at(
        F.array(*[F.lit(float(v)) for v in values]), (F.col("_turn") % len(values) + 1).cast("int")
    )
    everything = Window.partitionBy()
    filling = Window.orderBy("_full_at", "_turn")
    return (
        ranked.withColumn("_weight", pick(weights))
        .withColumn("_ramp", pick(ramps))
        .withColumn("_cap", F.col("source_size") * max_repeat)
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_budget", F.sum("source_size").over(everything) * share)
        .withColumn(
            "_left",
            F.col("_budget")
            - F.coalesce(F.sum("_cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        )
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(everything))
        .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap"))))
        .drop("_turn", "_weight", "_cap", "_full_at", "_budget", "_left", "_level")
    )


def _position(delivered: Column, ramp: Column) -> Column:
    """Where in training (0 to 1) a source has delivered this share of its target.

    Its weight at time t is 1 + ramp * (2t - 1), so by t it has delivered
    ramp * t^2 + (1 - ramp) * t; this is the inverse.
    """
    slow = 1 - ramp
    return F.when(delivered <= 0, F.lit(0.0)).otherwise(
        2 * delivered / (slow + F.sqrt(slow * slow + 4 * ramp * delivered))
    )


def plan_mixture(docs: DataFrame, size: Column, max_repeat: float = 2.0, **targets) -> DataFrame:
    """What the mix takes of every document of ``docs`` (doc_id, source, any other columns).

    Adds ``size``, ``source_size``, ``target``, ``taken`` (words, repeats
    counted) and ``passes``, an array of (position, words), one for each time
    the document is read.  A source is read in a fixed pseudo-random order,
    again from the start after its end, until its target is reached; the
    document in which that happens counts with the words still needed.

    Null ids and sources are values like any other, equal rows are separate
    documents, and a document without words is never taken, nor is a source
    that has none.  Input columns
    with the names of added ones are replaced.
    """
    added = ["size", "source_size", "target", "taken", "passes"]
    rows = (
        docs.withColumn("_size", size)
        .drop(*added)
        .withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("_order", F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
        .withColumn("_bucket", F.shiftrightunsigned("_order", 64 - _BUCKET_BITS))
    )
    tie = F.xxhash64("text") if "text" in docs.columns else F.col("_size")
    buckets = rows.groupBy("_source", "_bucket").agg(F.first("source").alias("source"), F.sum("_size").alias("_words"))
    sources = buckets.groupBy("_source").agg(F.first("source").alias("source"), F.sum("_words").alias("source_size"))
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        buckets.drop("source")
        .withColumn("_offset", F.coalesce(F.sum("_words").over(before), F.lit(0)))
        .join(source_targets(sources, max_repeat=max_repeat, **targets).drop("source"), "_source")
        .drop("_words")
    )
    inside = Window.partitionBy("_source", "_bucket").orderBy("_order", "_tie", "_size")
    n_passes = max(1, -int(-max_repeat // 1))
    placed = (
        rows.withColumn("_tie", tie)
        .join(offsets, ["_source", "_bucket"])
        .withColumn("_start", F.col("_offset") + F.sum("_size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size"))
    )
    start = lambda k: F.col("_start") + F.lit(k) * F.col("source_size")
    words = lambda k: F.greatest(F.lit(0), F.least(F.col("_size"), F.round("target").cast("long") - start(k)))
    passes = F.array(*[
        F.struct(_position(F.try_divide(start(k), "target"), F.col("_ramp")).alias("position"), words(k).alias("words"))
        for k in range(n_passes)
    ])
    return (
        placed.withColumn("passes", F.filter(passes, lambda p: p["words"] > 0))
        .withColumn("taken", F.aggregate("passes", F.lit(0).cast(T.LongType()), lambda total, p: total + p["words"]))
        .withColumnRenamed("_size", "size")
        .select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added], *added)
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row per document, by its first training position; documents that are not taken come last."""
    return mixed.withColumn("position", F.get("passes", F.lit(0))["position"]).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def training_stream(mixed: DataFrame) -> DataFrame:
    """The documents as training reads them: one row for each pass over a document, by position.

    A document that its source's target ends in is read whole.
    """
    return mixed.withColumn("position", F.explode("passes.position")).orderBy("position", "doc_id")
