"""Merkle manifest of a table: one root for all rows, and a proof for each.

The rows of a group form a binary hash tree, and the roots of all groups form
another one above.  Trees are cut into aligned blocks of ``2 ** levels`` nodes; each block is hashed in one task, and the tops of all blocks are the nodes
of the next, much smaller table.

The trees are persistent: a changed leaf never alters one.  It makes a version
that copies only the leaf's ancestors, first within its block, then through the
blocks above, and shares every other node with the original.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.llm.frames import numbered, stored

#: Levels of a block above its nodes, unless told otherwise.
BLOCK_LEVELS = 10


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as text behind its number of bytes and a colon, or ``-`` for null."""
    values = [c.cast("string") for c in columns]
    framed = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*framed).cast("binary"), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def block_levels(nodes: list[str], tree_size: int, most: int) -> list[list[str]]:
    """All levels of a block, from its nodes to its top.

    A tree that fits into one block ends where one node is left.  In a larger tree
    every block has all levels, so a last node without a neighbour is hashed alone.
    """
    levels = [nodes]
    for _ in range(min((tree_size - 1).bit_length(), most)):
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def block_proof(levels: list[list[str]], place: int) -> list[str]:
    """The neighbour at each level of a block's node, ``''`` where it has none."""
    return ["".join(level[(place >> up) ^ 1 : ((place >> up) ^ 1) + 1]) for up, level in enumerate(levels[:-1])]


def copied_ancestors(node: str, place: int, proof: list[str]) -> list[str]:
    """New digests of all ancestors of a node, its neighbours kept; the last one is the root."""
    path = []
    for up, neighbour in enumerate(proof):
        node = _digest(neighbour + node if place >> up & 1 else node + neighbour)
        path.append(node)
    return path


def _sorted(table: pa.Table) -> dict[str, list]:
    return table.sort_by("place").to_pydict()


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("_block", F.shiftright("place", levels))


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The top of every block, as nodes of the trees above."""

    def top(key: tuple, table: pa.Table) -> pa.Table:
        tree, size, block = (k.as_py() for k in key)
        found = block_levels(_sorted(table)["node"], size, levels)[-1]
        blocks = 1 + (size - 1 >> levels)
        return pa.table({"tree": pa.array([tree], pa.string()), "place": [block], "group_size": [blocks], "node": found})

    blocks = _blocks(nodes.select("tree", "place", "group_size", "node"), levels).groupBy("tree", "group_size", "_block")
    return stored(blocks.applyInArrow(top, "tree string, place long, group_size long, node string"), "block-tops")


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """``(tree, place, proof, root)`` of every node."""
    if nodes.where("group_size > 1").isEmpty():
        return nodes.select("tree", "place", F.array().cast("array<string>").alias("proof"), F.col("node").alias("root"))
    above = _climb(_tops(nodes, levels), levels).select("tree", F.col("place").alias("_block"), "proof", "root")

    def prove(below: pa.Table, upper: pa.Table) -> pa.Table:
        rows, top = _sorted(below), upper.to_pylist()[0]
        nodes_by_level = block_levels(rows["node"], rows["group_size"][0], levels)
        size = len(rows["node"])
        return pa.table({
            "tree": pa.array(rows["tree"], pa.string()), "place": rows["place"],
            "proof": pa.array([block_proof(nodes_by_level, i) + top["proof"] for i in range(size)], pa.list_(pa.string())), "root": [top["root"]] * size,
        })

    keys = ["tree", "_block"]
    grouped = _blocks(nodes, levels).groupBy(*keys).cogroup(above.groupBy(*keys))
    return stored(grouped.applyInArrow(prove, "tree string, place long, proof array<string>, root string"), "proofs")


def build_manifest(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Prove every leaf, and derive the version that its change makes.

    ``leaves`` has a ``tree`` (text), a ``key`` that orders its leaves, a ``leaf``
    digest and ``changed``, its new digest or null.  The result adds ``subroot`` and
    ``root``; ``proof``, the neighbours from the leaf up to the root (``''`` where
    there is none); ``copied``, the ancestors that a changed leaf's version owns, null
    for other leaves; and ``version_root``, recomputed from the leaf as it is now.

    A null tree is a tree of its own and comes first, as does a null key in its
    tree.  Repeated keys follow in the order of their digests; equal rows each have a
    place.  An empty table has no roots and gives no rows.
    """
    rows = leaves.select(F.col("tree").cast("string").alias("tree"), "key", F.col("leaf").alias("node"), "changed")
    placed = numbered(stored(rows, "leaves"), ["tree"], ["key", "node"], "ordered-leaves")
    above = _climb(_tops(placed, levels), levels).select("tree", F.col("place").alias("_block"), "proof", F.col("root").alias("subroot"))
    above = stored(above, "upper-proofs")

    subroots = above.where("_block = 0").select(F.col("tree").alias("name"), F.col("subroot").alias("node"))
    joined = numbered(subroots, [], ["name"], "subroots").withColumn("tree", F.lit(None).cast("string"))
    trees = _climb(joined, levels).select("place", F.col("proof").alias("tree_proof"), "root")
    trees = joined.select("name", "place").join(trees, "place").withColumnRenamed("place", "tree_place")
    above = above.join(trees, above["tree"].eqNullSafe(trees["name"])).drop("name")

    key_type = leaves.select("key").schema[0].dataType
    schema = "tree string, leaf string, subroot string, root string, proof array<string>, copied array<string>, version_root string"

    def prove(below: pa.Table, upper: pa.Table) -> pa.Table:
        below, top = below.sort_by("place"), upper.to_pylist()[0]
        rows = below.to_pydict()
        nodes_by_level = block_levels(rows["node"], rows["group_size"][0], levels)
        proofs, copies, roots = [], [], []
        for i, (leaf, changed, place) in enumerate(zip(rows["node"], rows["changed"], rows["place"], strict=True)):
            within = block_proof(nodes_by_level, i) + top["proof"]
            proof = within + top["tree_proof"]
            path = copied_ancestors(changed or leaf, place | top["tree_place"] << len(within), proof)
            proofs.append(proof)
            copies.append(path if changed else None)
            roots.append((path or [changed or leaf])[-1])
        texts = pa.list_(pa.string())
        return pa.table({
            "tree": below["tree"], "leaf": below["node"], "subroot": [top["subroot"]] * len(roots), "root": [top["root"]] * len(roots),
            "proof": pa.array(proofs, texts), "copied": pa.array(copies, texts), "version_root": pa.array(roots, pa.string()), "key": below["key"],
        })

    keys = ["tree", "_block"]
    grouped = _blocks(placed, levels).groupBy(*keys).cogroup(above.groupBy(*keys))
    return grouped.applyInArrow(prove, StructType.fromDDL(schema).add("key", key_type))
