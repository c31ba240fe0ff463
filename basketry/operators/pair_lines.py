"""Turning pair-file text lines into (basket id, item) pairs.

Input is a lines table ``(source, line_no, value)``, one row per text line of
a pair file, as :func:`basketry.sources.pair_text.read_pair_files` returns it.

The rules, applied in this order:

* a line whose value ends in ``_id`` (case-sensitive) is dropped; this removes
  every ``user_id,business_id`` header, and also data lines whose item happens
  to end so;
* the value is split at every comma, empty fields kept;
* one field (blank and all-blank lines too) is dropped as too short;
* three or more fields are quarantined as too long;
* two fields give basket id = field 1 and item = field 2, verbatim: no
  trimming, unquoting or case folding.

Everything is a column expression, so parsing is one narrow, code-generated
pass over the lines with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_SUFFIX = "_id"
# The header line the pair writer puts at the top of every file.
PAIR_HEADER = "user_id,business_id"

REASON_ID_SUFFIX = "id_suffix"
REASON_TOO_FEW = "too_few_fields"
REASON_TOO_MANY = "too_many_fields"

_STAGED_SCHEMA = (
    "source string, line_no bigint, value string, basket_id string, item string, reason string"
)


def fields(value: Column) -> Column:
    """The comma-separated fields of a line, empty fields kept."""
    return F.split(value, ",", -1)


def reject_reason(value: Column, suffix: str = HEADER_SUFFIX) -> Column:
    """Why a line yields no pair, or null when it yields one."""
    n = F.size(fields(value))
    return (
        F.when(value.endswith(suffix), F.lit(REASON_ID_SUFFIX))
        .when(n < 2, F.lit(REASON_TOO_FEW))
        .when(n > 2, F.lit(REASON_TOO_MANY))
    )


def classify_lines(lines: DataFrame, suffix: str = HEADER_SUFFIX) -> DataFrame:
    """Add ``reason`` (null for a good line), ``basket_id`` and ``item`` to every line."""
    parts = fields(F.col("value"))
    return lines.select(
        "*",
        reject_reason(F.col("value"), suffix).alias("reason"),
        F.get(parts, 0).alias("_f1"),
        F.get(parts, 1).alias("_f2"),
    ).select(
        *lines.columns,
        "reason",
        F.when(F.col("reason").isNull(), F.col("_f1")).alias("basket_id"),
        F.when(F.col("reason").isNull(), F.col("_f2")).alias("item"),
    )


def parse_pair_lines(lines: DataFrame, suffix: str = HEADER_SUFFIX) -> DataFrame:
    """One row ``(source, line_no, basket_id, item)`` per good line; repeated lines stay repeated."""
    v = F.col("value")
    parts = fields(v)
    good = (~v.endswith(suffix)) & (F.size(parts) == 2)
    return lines.where(good).select(
        "source",
        "line_no",
        F.get(parts, 0).alias("basket_id"),
        F.get(parts, 1).alias("item"),
    )


def pairs_from_lines(lines: DataFrame, invert: bool = False, suffix: str = HEADER_SUFFIX) -> DataFrame:
    """``(basket_id, item)`` pairs of the good lines.

    With ``invert`` the second field (the business) becomes the basket and the
    first (the user) the item.
    """
    v = F.col("value")
    parts = fields(v)
    good = (~v.endswith(suffix)) & (F.size(parts) == 2)
    first, second = F.get(parts, 0), F.get(parts, 1)
    if invert:
        first, second = second, first
    return lines.where(good).select(first.alias("basket_id"), second.alias("item"))


def quarantine_lines(lines: DataFrame, suffix: str = HEADER_SUFFIX) -> DataFrame:
    """``(source, line_no, value, reason)`` for every line that yields no pair."""
    return (
        lines.select("source", "line_no", "value", reject_reason(F.col("value"), suffix).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def header_like_data_lines(lines: DataFrame, header: str = PAIR_HEADER, suffix: str = HEADER_SUFFIX) -> DataFrame:
    """Lines dropped by the suffix rule that are not the header yet split into two fields.

    These look like data: an id that happens to end in ``_id`` costs its pair.
    """
    v = F.col("value")
    parts = fields(v)
    return lines.where(v.endswith(suffix) & (v != F.lit(header)) & (F.size(parts) == 2)).select(
        "source", "line_no", "value", F.get(parts, 0).alias("basket_id"), F.get(parts, 1).alias("item")
    )


def pair_file_summary(lines: DataFrame, suffix: str = HEADER_SUFFIX) -> DataFrame:
    """Per source: lines, pairs and the count of each rejection reason (one aggregation pass)."""
    reason = reject_reason(F.col("value"), suffix)
    return lines.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("pairs"),
        F.count_if(reason == REASON_ID_SUFFIX).alias("id_suffix"),
        F.count_if(reason == REASON_TOO_FEW).alias("too_few"),
        F.count_if(reason == REASON_TOO_MANY).alias("too_many"),
    )


def stage_pair_lines(lines: DataFrame, path: str, suffix: str = HEADER_SUFFIX):
    """Parse lines once and store them, good and rejected, as one table split by ``reason``.

    Returns ``(pairs, quarantine)`` read back from the stored table: pairs are
    ``(source, line_no, basket_id, item)`` and the quarantine holds
    ``(source, line_no, value, reason)``.  Parsing a large text input once and
    keeping the result makes every later pass a pruned columnar scan, and the
    quarantine lets an auditor see exactly which lines were lost and why.
    """
    staged = classify_lines(lines, suffix).select(
        "source",
        "line_no",
        "value",
        "basket_id",
        "item",
        F.coalesce(F.col("reason"), F.lit("pair")).alias("reason"),
    )
    staged.write.mode("overwrite").partitionBy("reason").parquet(path)
    table = lines.sparkSession.read.schema(_STAGED_SCHEMA).parquet(path)
    pairs = table.where(F.col("reason") == "pair").select("source", "line_no", "basket_id", "item")
    quarantine = table.where(F.col("reason") != "pair").select("source", "line_no", "value", "reason")
    return pairs, quarantine
