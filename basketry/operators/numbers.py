"""Numbers in place of long names, for steps that shuffle every pair of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import stored


def numbered(rows: DataFrame, column: str, path: str) -> DataFrame:
    """``rows`` written to ``path`` with ``number`` (long), which orders them as ``column`` does.

    Values of ``column`` must differ.  Numbers have gaps.
    """
    return stored(rows.orderBy(column).withColumn("number", F.monotonically_increasing_id()), path)
