"""Reading a folder tree of text files (for example ETL scripts on disk) as rows.

Every file under the folder, at any depth, becomes one row ``(path, text)``;
files are read whole and in parallel by the executors, so a tree of many
scripts never passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_tree(spark: SparkSession, folder: str, name_glob: str | None = None) -> DataFrame:
    """``path, text`` for every file under ``folder`` (recursively), optionally only names matching ``name_glob``.

    Files are read as bytes and decoded as UTF-8; bytes that are not UTF-8 (a
    script in another encoding) become replacement characters, and the ASCII
    text around them stays searchable.  Spark's file scan skips
    zero-length files, so an empty file has no row; it has no lines either, so
    no search can miss it.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    files = reader.load(folder)
    return files.select("path", F.make_valid_utf8(F.col("content").cast("string")).alias("text"))


def script_table(files: DataFrame) -> DataFrame:
    """Files shaped like the script table: ``script_id`` (a stable hash of the path), ``path``, ``body``."""
    return files.select(F.xxhash64("path").alias("script_id"), "path", F.col("text").alias("body"))
