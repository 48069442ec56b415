"""Removing text that repeats over three lines or more.

Every three consecutive lines of a document form a window.  Where a window
occurs more than once in the corpus, its first occurrence stays and the lines
of all later ones go; windows overlap, so longer repeats go as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servq.llm.expressions import let

WINDOW_LINES = 3


def _windows(lines: Column) -> Column:
    """Position and hashes of every window that is not blank throughout."""
    at = lambda i, k: F.get(lines, i + k)
    window = lambda i: F.struct(
        i.alias("line"),
        F.xxhash64(*[at(i, k) for k in range(WINDOW_LINES)]).alias("hash"),
        F.hash(*[at(i, k) for k in range(WINDOW_LINES)]).alias("check"),
        F.concat(*[at(i, k) for k in range(WINDOW_LINES)]).rlike(r"\S").alias("shows"),
    )
    every = F.transform(F.sequence(F.lit(0), F.size(lines) - WINDOW_LINES), window)
    return F.when(F.size(lines) >= WINDOW_LINES, F.filter(every, lambda w: w["shows"]))


def _kept_lines(lines: Column, starts: Column) -> Column:
    """The lines between removed windows; ``starts`` are the windows' first lines in order."""
    def gap(i: Column) -> Column:
        begin = F.when(i == 0, 0).otherwise(F.get(starts, i - 1) + WINDOW_LINES)
        end = F.coalesce(F.get(starts, i), F.size(lines))
        return F.slice(lines, begin + 1, F.greatest(F.lit(0), end - begin))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(starts)), gap))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, any other columns) with repeated lines taken out of ``text``.

    Adds ``n_lines`` and ``n_removed``.  First means the smallest doc_id (null
    before all), then the earliest line.  Lines are compared exactly; windows
    of blank lines never count.  Texts of fewer than three lines and null
    texts stay as they are; rows that are equal in doc_id and text keep the
    same lines.  Input columns with the names of added ones are replaced.
    """
    rows = docs.drop("n_lines", "n_removed").withColumn("_text_hash", F.xxhash64("text"))
    windows = rows.select(
        "doc_id", "_text_hash", F.explode(let(F.split("text", "\n", -1), _windows)).alias("w")
    ).select("w.hash", "w.check", F.struct("doc_id", "_text_hash", "w.line").alias("at"))
    repeated = windows.groupBy("hash", "check").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    later = (
        windows.join(repeated.where(F.col("first") < F.col("last")), ["hash", "check"])
        .where(F.col("at") > F.col("first"))
        .groupBy(F.col("at.doc_id").alias("_id"), F.col("at._text_hash").alias("_hash"))
        .agg(F.sort_array(F.collect_set("at.line")).alias("_starts"))
    )
    lines = F.split("text", "\n", -1)
    kept = let(F.struct(lines.alias("lines"), "_starts"), lambda both: _kept_lines(both["lines"], both["_starts"]))
    return (
        rows.join(later, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left")
        .withColumn("_kept", F.when(F.col("_starts").isNotNull(), kept))
        .withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)))
        .withColumn("n_removed", F.when(F.col("_kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("_kept")))
        .withColumn("text", F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")))
        .drop("_id", "_hash", "_starts", "_kept", "_text_hash")
    )
