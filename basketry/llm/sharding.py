"""Longest-processing-time sharding: groups that stay together, shards of near-equal size.

Groups are sorted by size, and each goes to the shard with the least load so
far, kept in a heap.  A group with less than ``1 / UNITS`` of all bytes can't
unbalance a shard, so such groups are first put together by the hash of
their key.  That leaves at most ``2 * UNITS`` units to schedule for any number of
rows, and the plan that maps them to shards is small enough to broadcast.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups with at least this share of all bytes are scheduled one by one; there are at most UNITS of them.
UNITS = 20_000

#: Rows numbered by one window of the slot count.
SLOT_ROWS = 100_000


def schedule(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of every ``(unit, size)``: largest first, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes, key=lambda each: (-each[1], each[0])):
        load, shard = heapq.heappop(loads)
        placed[unit] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(rows: DataFrame, group: Column, size: Column, shards: int) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard) to every row.

    Rows with equal ``group`` values share a shard; null is one group.  A null
    ``size`` counts as 0.  The order of slots carries no meaning.  Columns of
    these names are replaced; an empty table gives an empty result.
    """
    spark = rows.sparkSession
    rows = rows.withColumns({"_group": F.xxhash64(group), "_size": F.coalesce(size.cast("long"), F.lit(0))}).drop("shard", "slot")
    groups = rows.groupBy("_group").agg(F.sum("_size").alias("size"), F.count("*").alias("rows"))
    total, count = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    share = total / UNITS
    bundle = F.pmod("_group", F.lit(UNITS)).alias("unit")
    large = [(r[0], r[1]) for r in groups.where((F.col("size") >= share) & (F.col("size") > 0)).select("_group", "size").collect()]
    small = [
        (r[0], r[1])
        for r in groups.where((F.col("size") < share) | (F.col("size") == 0)).groupBy(bundle).agg(F.sum("size")).collect()
    ]
    # Units of either kind have keys of their own: (is large, group or bundle).
    keys = [(True, k) for k, _ in large] + [(False, k) for k, _ in small]
    placed = schedule([(i, s) for i, (_, s) in enumerate(large + small)], shards)
    plan = spark.createDataFrame(
        [(*key, placed[i]) for i, key in enumerate(keys)], "large boolean, unit long, shard int"
    )
    alone = F.broadcast(plan.where("large").select(F.col("unit").alias("_group"), F.col("shard").alias("_alone")))
    bundled = F.broadcast(plan.where("not large").select(F.col("unit").alias("_unit"), F.col("shard").alias("_bundled")))
    sharded = (
        rows.join(alone, "_group", "left")
        .withColumn("_unit", F.pmod("_group", F.lit(UNITS)))
        .join(bundled, "_unit", "left")
        .withColumn("shard", F.coalesce("_alone", "_bundled"))
        .drop("_alone", "_bundled", "_unit")
    )
    return _numbered(sharded, max(8, count // shards // SLOT_ROWS + 1)).drop("_group", "_size", "_part")


def _numbered(rows: DataFrame, parts: int) -> DataFrame:
    """Number the rows of a shard in ``parts`` windows, each starting where those before it end."""
    others = [c for c in rows.columns if not c.startswith("_")]
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*others), F.lit(parts)).cast("int"))
    before = (
        rows.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
        .groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("_part", "_n"))).alias("_parts"))
        .select("shard", F.explode(
            F.transform("_parts", lambda p: F.struct(
                p["_part"].alias("_part"),
                F.aggregate(F.filter("_parts", lambda q: q["_part"] < p["_part"]), F.lit(0).cast("long"), lambda s, q: s + q["_n"]).alias("_before"),
            ))
        ).alias("_p"))
        .select("shard", "_p.*")
    )
    return (
        rows.selectExpr("*", f"row_number() over (partition by shard, _part order by `{others[0]}`) - 1 as _at")
        .join(before, ["shard", "_part"])
        .select(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "_part")], "shard", (F.col("_before") + F.col("_at")).alias("slot"), "_part")
    )
