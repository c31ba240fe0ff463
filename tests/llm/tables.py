"""Small tables for the jobs, written as they would be found in a folder; all texts are made up."""

from __future__ import annotations

from zlib import crc32

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def write_documents(spark, folder, rows):
    """Write ``documents.parquet`` from (doc_id, text, lang, source) rows."""
    full = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    spark.createDataFrame(full, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    return full


def fold(doc_id, folds):
    return crc32(str(doc_id).encode()) % folds
