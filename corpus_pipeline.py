"""The corpus pipeline: from raw documents to packed training windows.

Languages are checked, repeated lines and near-duplicate documents removed,
documents with benchmark passages dropped, and the rest packed.  Each stage takes
the documents that the one before kept, and is written as a table before the
next one reads it, so a failed stage can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import contamination, language, line_dedup, packing, simhash
from basketry.llm.frames import stored
from basketry.session import read_table

#: Least posterior probability of a document's language.
CONFIDENCE = 0.5


def check_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    found = language.identify_languages(docs, "lang", "source")
    return found.where(F.col("confidence") >= CONFIDENCE).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave every repeated line in one document only, and count characters anew."""
    kept = line_dedup.drop_repeated_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    found = contamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("hit_words") == 0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training windows, one row per piece."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", check_language),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
