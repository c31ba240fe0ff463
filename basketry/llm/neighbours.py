"""Each row with its successor in a global order, without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def ranges(rows: DataFrame, order: str, parts: int) -> DataFrame:
    """Deal rows into ``_range`` 0, 1, ... by descending ``order``, null last, in parts of about equal size."""
    bounds = sorted(set(rows.approxQuantile(order, [i / parts for i in range(1, parts)], 0.25 / parts)))
    above = [F.lit(int(bound)) for bound in bounds]
    place = F.size(F.filter(F.array(*above), lambda b: F.coalesce(F.col(order) < b, F.lit(True)))) if above else F.lit(0)
    return rows.withColumn("_range", place)


def within_range(order: str, tie: Column) -> Window:
    return Window.partitionBy("_range").orderBy(F.struct(order, tie).desc())


def range_heads(dealt: DataFrame, order: str, tie: Column, value: str, name: str) -> DataFrame:
    """``(_range, name)``: for each range, ``value`` of the row that follows its last one.

    That row is the first of the next range that has rows, and after the last
    range the very first row.
    """
    heads = dealt.groupBy("_range").agg(F.max_by(F.struct(value), F.struct(order, tie)).alias("head"))
    filled = sorted(row[0] for row in dealt.select("_range").distinct().collect())
    before = {place: filled[i - 1] for i, place in enumerate(filled)}
    pairs = [item for pair in before.items() for item in pair]
    if not pairs:
        return heads.select("_range", F.col(f"head.{value}").alias(name))
    moved = F.element_at(F.create_map(*[F.lit(x) for x in pairs]), F.col("_range"))
    return heads.select(moved.alias("_range"), F.col(f"head.{value}").alias(name))
