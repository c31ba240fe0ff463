"""Pair files as text: reading lines with their numbers, and writing headed pair files.

A pair file is plain text: the header ``user_id,business_id`` and then one
unquoted ``basket,item`` line per pair.  Reading goes through Spark's text
source, so lines are split across tasks by byte range like any large file;
line numbers are recovered without gathering a file into one task.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.pair_lines import PAIR_HEADER


def _decoded_path(path_col):
    # Spark reports file paths URI-encoded; '+' is literal in a path, so keep it.
    return F.try_url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))


def read_text_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """``(source, line_no, value)`` for every line of the text files under ``path``.

    ``source`` is the file's path, relative to ``root`` when one is given, and
    ``line_no`` counts from 1 within each file.  Each file split is numbered
    from the line counts of the splits before it (a small table of one row per
    split), so no file is ever funnelled through a single task.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(
            _decoded_path(F.col("_metadata.file_path")).alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_rid"),
            "value",
        )
    )
    splits = raw.groupBy("_file", "_block").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = raw.join(offsets, ["_file", "_block"]).select(
        "_file", (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).alias("line_no"), "value"
    )
    if root is not None:
        prefix = urlparse(root).path.rstrip("/") + "/"
        source = F.substring(F.col("_file"), F.instr(F.col("_file"), F.lit(prefix)) + F.lit(len(prefix)), 1 << 30)
    else:
        source = F.col("_file")
    return numbered.select(source.alias("source"), "line_no", "value")


def read_pair_files(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Read pair files as text lines ``(source, line_no, value)``; parse them with
    :mod:`basketry.operators.pair_lines`."""
    return read_text_lines(spark, path, root)


def check_ids(df: DataFrame, cols=("user_id", "business_id")) -> DataFrame:
    """Make the job fail on an id that would break an unquoted line.

    A comma, double quote or line break cannot be written unquoted, so such an
    id raises an error inside the write job instead of producing a broken file.
    """
    out = df
    for c in cols:
        bad = F.col(c).rlike('[,"\\r\\n]')
        out = out.withColumn(
            c,
            F.when(bad, F.raise_error(F.concat(F.lit(f"{c} holds a comma, quote or line break: "), F.col(c)))).otherwise(
                F.col(c)
            ),
        )
    return out


def write_pair_file(pairs: DataFrame, path: str, cols=("user_id", "business_id")) -> None:
    """Write ``pairs`` as headed, unquoted pair files at ``path``, replacing earlier output.

    Each part file starts with the header line; rows keep their repeats.
    """
    checked = check_ids(pairs.select(*cols), cols)
    (
        checked.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escapeQuotes", False)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_written_pairs(spark: SparkSession, path: str, cols=("user_id", "business_id")) -> DataFrame:
    """Read back files written by :func:`write_pair_file`: every line but the header, split once."""
    lines = read_text_lines(spark, path)
    parts = F.split(F.col("value"), ",", 2)
    return lines.where((F.col("line_no") > 1) | (F.col("value") != F.lit(PAIR_HEADER))).select(
        F.get(parts, 0).alias(cols[0]), F.get(parts, 1).alias(cols[1])
    )


def write_text(lines: DataFrame, path: str, order_col: str = "line_no", text_col: str = "line") -> None:
    """Write a small ordered text (a report) as one file, one line per row."""
    lines.repartition(1).sortWithinPartitions(order_col).select(text_col).write.mode("overwrite").text(path)
