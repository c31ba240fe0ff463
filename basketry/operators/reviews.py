"""Checks of review records before they become pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unusable_reviews(review: DataFrame, business: DataFrame) -> DataFrame:
    """``(review_id, reason)`` for reviews that cannot become pairs; first failing check only.

    One anti-join finds them all: a row without a user meets no business here, one
    without a business id never does.  ``review`` may be a stream.
    """
    known = business.select(F.col("business_id").alias("_known"))
    usable = (F.col("business_id") == F.col("_known")) & F.col("user_id").isNotNull()
    return review.select("review_id", "user_id", "business_id").join(known, usable, "left_anti").select(
        "review_id",
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("business_id").isNull(), "null_business")
        .otherwise("unknown_business").alias("reason"),
    )
