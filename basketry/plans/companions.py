"""Members who keep turning up at the same items at about the same time.

Two members who meet at ``places`` items or more have all these items in common.
Leave out the ``places - 1`` most visited items of each member: the least visited
item at which the two meet is still there for both.  So candidates
are sought among the remaining visits only, which spares the crowds at popular
items, and then all visits of the candidates decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.session import run_dir, stored


def _near_in_time(left: DataFrame, right: DataFrame, keys: list[str], within: int) -> DataFrame:
    """Rows of both sides with equal ``keys`` whose ``at`` and ``other_at`` are at most ``within`` apart.

    Time is cut into spans of that length; a visit can only meet those of its own span and of the two beside it.
    """
    span = F.floor(F.col("at") / within)
    spans = F.explode(F.array(*[F.floor(F.col("other_at") / within) + i for i in (-1, 0, 1)])).alias("_span")
    met = left.withColumn("_span", span).join(right.select("*", spans), [*keys, "_span"])
    return met.where(F.abs(F.col("at") - F.col("other_at")) <= within).drop("_span")


def companions(visits: DataFrame, within: int, places: int) -> DataFrame:
    """``(a, b)``, ``a < b``: members who meet at ``places`` or more different items.

    ``visits`` holds ``(member, item, at)`` without nulls, ``at`` as a whole number; two
    members meet at an item if they have visits at most ``within`` apart.
    """
    folder = run_dir(visits.sparkSession, "companions")
    visits = stored(visits.distinct(), f"{folder}/visits")
    members = visits.select("member", "item").distinct()
    crowds = stored(members.groupBy("item").agg(F.count("*").alias("crowd")), f"{folder}/crowds")
    by_crowd = Window.partitionBy("member").orderBy(F.desc("crowd"), F.desc("item"))
    quiet = members.join(crowds, "item").withColumn("_rank", F.row_number().over(by_crowd)).where(F.col("_rank") >= places)
    sought = stored(visits.join(stored(quiet.select("member", "item"), f"{folder}/quiet"), ["member", "item"], "left_semi"), f"{folder}/sought")

    one = sought.withColumnRenamed("member", "a")
    two = sought.select(F.col("member").alias("b"), "item", F.col("at").alias("other_at"))
    pairs = stored(_near_in_time(one, two, ["item"], within).where("a < b").select("a", "b").distinct(), f"{folder}/candidates")
    first = pairs.join(visits.withColumnRenamed("member", "a"), "a")
    second = visits.select(F.col("member").alias("b"), "item", F.col("at").alias("other_at"))
    met = _near_in_time(first, second, ["b", "item"], within).select("a", "b", "item").distinct()
    return met.groupBy("a", "b").agg(F.count("*").alias("_places")).where(F.col("_places") >= places).select("a", "b")
