"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame that is written
as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servq.llm import language_id, line_windows, mixture, near_duplicates, packing
from servq.llm.tables import saved, table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without a language (null, or no letter in the text) and sets ``lang`` of the others."""
    model = language_id.learn(docs.where(~language_id.held_out(F.col("doc_id"))))
    named = language_id.predict(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return named.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes out lines that repeat earlier ones, three or more together; a document left without text goes."""
    cleaned = line_windows.remove_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each class of near copies."""
    return near_duplicates.without_near_duplicates(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as training reads them: by source weights and curriculum, some twice, some not at all."""
    mixed = mixture.plan_mixture(docs, mixture.count_words(F.col("text")))
    return mixture.training_stream(mixed).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences of 1024 tokens; TOKENIZER_DIR names the tokenizer's folder."""
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` of ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
