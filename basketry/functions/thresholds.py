"""Support thresholds.

Supports are absolute basket counts and thresholds are inclusive.  The chunk
threshold ``t`` is the minimum support divided by the number of chunks,
rounded up; itemsets reaching ``t`` are candidates, those reaching ``s`` are
frequent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ceil_div(a: int, b: int) -> int:
    """Integer ceiling of ``a / b`` for non-negative ``a`` and positive ``b``."""
    if b <= 0:
        raise ValueError("divisor must be positive")
    return -(-a // b)


def relative_support(n_baskets: int, divisor: int, floor: int = 0) -> int:
    """``max(floor, ceil(n_baskets / divisor))``: a support that grows with the input."""
    return max(floor, ceil_div(n_baskets, divisor))


def chunk_threshold(support: int, chunks: int) -> int:
    """Candidate threshold ``ceil(support / chunks)``."""
    if support < 1:
        raise ValueError("support must be at least 1")
    if chunks < 1:
        raise ValueError("chunks must be at least 1")
    return ceil_div(support, chunks)


def relative_support_col(n_baskets: Column, divisor: int, floor: int = 0) -> Column:
    """Column form of :func:`relative_support`, for per-group thresholds."""
    return F.greatest(F.lit(floor).cast("long"), F.ceil(n_baskets / F.lit(divisor)).cast("long"))


def chunk_threshold_col(support: Column, chunks: int) -> Column:
    """Column form of :func:`chunk_threshold`."""
    return F.ceil(support / F.lit(chunks)).cast("long")
