"""Connected components of a graph by alternating star contraction.

Every round replaces the links of each node by links to its smallest
neighbour, first for the larger neighbours, then for the smaller ones.  The
number of links never grows, minima are combined before each shuffle, and
each round is written to the shared folder, so lost executors cost no more
than one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.frames import stored


def _to_minimum(links: DataFrame) -> DataFrame:
    """``(node, near, least)``: each link with the smallest neighbour of its node."""
    least = links.groupBy("node").agg(F.min("near").alias("least"))
    return links.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a link; the component is its smallest node.

    ``links`` has two columns of one orderable type.  Repeated links, loops and
    null ends are ignored; without links the result is empty.
    """
    a, b = links.columns
    edges = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"), F.col(a).alias("a"), F.col(b).alias("b"))
        .where("a <> b")
        .select("node", "near")
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select("node", F.col("near").alias("component")).union(
                edges.select(F.col("near"), F.col("near")).distinct()
            )
        before = state
        both = edges.union(edges.select("near", "node"))
        large = (
            _to_minimum(both)
            .where("near > node")
            .select(F.col("near").alias("node"), F.least("node", "least").alias("near"))
            .distinct()
        )
        small = _to_minimum(large)
        edges = stored(
            small.select("node", F.col("least").alias("near"))
            .union(small.where("near <> least").select("near", "least"))
            .distinct(),
            "links",
        )
