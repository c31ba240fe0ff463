"""Pairs of rows that share a basket, without a task that holds a large basket whole.

A basket with many rows is dealt into parts of bounded size, and every two
parts meet in a group of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a basket that one part holds, about.
PART_ROWS = 1000


def basket_meetings(rows: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """``(basket_id, a, b)``: every two rows of a basket in both orders, a row with itself included.

    ``rows`` has ``basket_id``, ``item`` and ``held``, the number of the basket's
    rows; ``a`` and ``b`` are whole rows as structs.  Callers filter the pairs, and
    Spark applies what compares ``a`` with ``b`` inside the join.
    """
    parts = F.ceil(F.col("held") / part_rows).cast("int")
    own = F.pmod(F.xxhash64("item"), parts).cast("int")
    every = F.explode(F.sequence(F.lit(0), parts - 1))
    row = F.struct(*[c for c in rows.columns if c != "basket_id"])
    left = rows.select("basket_id", row.alias("a"), own.alias("_part_a"), every.alias("_part_b"))
    right = rows.select("basket_id", row.alias("b"), own.alias("_part_b"), every.alias("_part_a"))
    return left.join(right, ["basket_id", "_part_a", "_part_b"]).select("basket_id", "a", "b")
