"""Each text-preparation step over a whole corpus folder, with a compact row per document, page or vector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servq.llm import (
    language_id,
    line_windows,
    mixture,
    near_duplicates,
    packing,
    repeated_passages,
    repeated_strings,
    secret_scan,
    vector_search,
    warc,
)
from servq.llm.tables import table
from servq.sinks.workspace import run_folder


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it repeats earlier text of 100 bytes or more, and the hash of what is left."""
    cleaned = repeated_strings.without_repeated_strings(table(spark, root, "documents"))
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it repeats passages of thirteen words of earlier ones, and the hash of what is left."""
    cleaned = repeated_passages.without_repeated_passages(table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words that a training mix of all sources takes of it, in training order."""
    docs = table(spark, root, "documents").select("doc_id", "source", mixture.count_words(F.col("text")).alias("words"))
    mixed = mixture.in_training_order(mixture.plan_mixture(docs, F.col("words")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "position")


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the spans of passwords, keys and random tokens in its text."""
    found = secret_scan.find_secrets(table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["rank"] < secret_scan.KINDS.index("random"))
    return found.select(
        "doc_id",
        *[secret_scan.count_of(F.col("spans"), k).alias(f"n_{k}") for k in secret_scan.KINDS],
        F.sha2(secret_scan.as_text(base), 256).alias("base_sha256"),
        secret_scan.as_text(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the class of near copies it belongs to."""
    return near_duplicates.near_duplicate_classes(table(spark, root, "documents")).select(
        "doc_id", "class_id", "first_of_class"
    )


def language_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its predicted language, learned from three quarters of the labelled documents."""
    docs = table(spark, root, "documents").withColumn("held_out", language_id.held_out(F.col("doc_id")))
    model = language_id.learn(docs.where(~F.col("held_out")))
    return language_id.predict(docs.select("doc_id", "held_out", "text"), model).drop("text")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to compressed web archives and returns what reading these back gives per page."""
    pages = warc.with_revisits(table(spark, root, "pages"))
    archives = warc.write_archives(pages, run_folder(spark, "archives"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return vector_search.nearest_vectors(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """The documents without lines that repeat, three or more together, what an earlier place says."""
    return line_windows.remove_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences; TOKENIZER_DIR names the default folder."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    packed = packing.pack_documents(table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json")
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
