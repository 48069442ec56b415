"""Regular-expression search over a table of texts, line by line.

A text's lines are the pieces between line feeds; a carriage return before a
line feed belongs to the line end, a final line feed starts no further line,
and an empty or NULL text has no lines.  The pattern (Java syntax,
unanchored, case-sensitive unless it says otherwise) is tested on each line
with ``exists`` over the split text, so it never sees a line end and cannot
match across lines; the search stops at a text's first matching line.
Everything runs in the JVM: no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_lines(text: Column) -> Column:
    """Array of the lines of ``text`` (see module docstring); empty for NULL or ''."""
    body = F.regexp_replace(text, r"\r?\n\z", "")
    return F.when(text.isNull() | (text == ""), F.array().cast("array<string>")).otherwise(
        F.split(body, r"\r?\n", -1)
    )


def has_matching_line(text: Column, pattern: str) -> Column:
    """Some line of ``text`` contains a match of ``pattern``."""
    pat = F.lit(pattern)
    return F.exists(text_lines(text), lambda line: F.regexp(line, pat))


def search_texts(df: DataFrame, text_col: str, pattern: str, keep: list[str]) -> DataFrame:
    """Rows of ``df`` with a line matching ``pattern``, once each, with columns ``keep``."""
    return df.where(has_matching_line(F.col(text_col), pattern)).select(*keep)


def document_search(documents: DataFrame, pattern: str) -> DataFrame:
    """Ids of the documents with a line matching ``pattern``."""
    return search_texts(documents, "text", pattern, ["doc_id"])


def script_search(scripts: DataFrame, pattern: str) -> DataFrame:
    """ETL scripts (id, path) with a line matching ``pattern``, e.g. to find who uses a table."""
    return search_texts(scripts, "body", pattern, ["script_id", "path"])


def table_usage_index(scripts: DataFrame, table_names) -> DataFrame:
    """(table_name, script_id, path) for every listed table name a script body contains.

    Names are plain text, matched as case-sensitive substrings; the list is a
    job parameter, deduplicated, and tested per script inside one array
    filter, so no join against the name list is needed.
    """
    names = sorted({n for n in table_names if n})
    if not names:
        return scripts.select(F.lit(None).cast("string").alias("table_name"), "script_id", "path").limit(0)
    body = F.col("body")
    hits = F.filter(F.array(*[F.lit(n) for n in names]), lambda n: F.instr(body, n) > 0)
    return scripts.where(body.isNotNull()).select(F.explode(hits).alias("table_name"), "script_id", "path")
