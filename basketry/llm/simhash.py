"""SimHash near-duplicates by tiled exact comparison.

A document's 64-bit fingerprint takes the majority of every bit over the
hashes of its word shingles.  Two fingerprints that differ in at most
``radius`` bits agree in at least one of ``radius + 1`` equal parts, so only
fingerprints that share a part are compared: in tiles, exclusive-or and bit
counts over whole arrays, and never where the population counts alone differ by more
than the radius.  No pair within the radius is missed.

A part's value shared by very many fingerprints is cut into tiles, and every
pair of tiles is compared in a group of its own, so no task holds all of them.
Copies are compared once, because equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.llm.frames import LOWER, map_text, stored

#: Most fingerprints of one tile; a group compares one or two tiles.
TILE = 4096
_SEED = 42
_STEP = 1 << 15


def _majority(hashes: np.ndarray) -> int:
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _STEP):
        part = hashes[start : start + _STEP]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: bytes, shingle: int = 3) -> int:
    """Fingerprint of UTF-8 ``text`` as a signed 64-bit number; 0 without words.

    Words are cut at ASCII white space, A-Z lower-cased; a text of fewer than
    ``shingle`` words is one shingle, and repeated shingles count each time.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return _majority(np.array([xxhash.xxh64_intdigest(line, _SEED)], "<u8"))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle])).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], _SEED) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist(), strict=True)]
    return _majority(np.array(hashes, "<u8"))


def with_simhash(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Add ``simhash`` (long) to every row; null text counts as empty."""
    return map_text(docs, text, "simhash long", [pa.int64()], lambda texts: [[simhash(t, shingle) for t in texts]])


def links_within(prints: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links that connect whatever chains of pairs within ``radius`` connect, one per fingerprint at most.

    Grows one component after the other: what a fingerprint reaches leaves the
    rest, which is sorted by population count, so each step looks only at the
    slice of counts within the radius.
    """
    counts = np.bitwise_count(prints)
    order = np.argsort(counts, kind="stable")
    rest, counts = prints[order], counts[order].astype(np.int64)
    ends, roots = [], []
    while len(rest) > 1:
        root, edge, edge_counts = int(rest[0]), rest[:1], counts[:1]
        rest, counts = rest[1:], counts[1:]
        while len(edge) and len(rest):
            hit = np.zeros(len(rest), bool)
            for start in range(0, len(edge), 64):
                some, own = edge[start : start + 64], edge_counts[start : start + 64]
                low, high = np.searchsorted(counts, [own[0] - radius, own[-1] + radius + 1])
                near = np.bitwise_count(some[:, None] ^ rest[None, low:high]) <= radius
                hit[low:high] |= near.any(axis=0)
            edge, edge_counts = rest[hit], counts[hit]
            ends += edge.tolist()
            roots += [root] * len(edge)
            rest, counts = rest[~hit], counts[~hit]
    return ends, roots


def link_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """``(node, component)`` for every fingerprint with another one in reach.

    ``prints`` has one long column of distinct values.
    """
    (name,) = prints.columns
    parts = radius + 1
    width = -(-64 // parts)
    keyed = prints.select(
        F.col(name).alias("print"),
        F.posexplode(
            F.array(*[F.shiftrightunsigned(name, i * width).bitwiseAND((1 << width) - 1 if width < 63 else -1) for i in range(parts)])
        ).alias("part", "value"),
    )
    large = (
        keyed.groupBy("part", "value").agg(F.count("*").alias("n")).where(F.col("n") > TILE)
        .select("part", "value", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
    )
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    tiled = (
        keyed.join(large, ["part", "value"], "left")
        .withColumn("tile", F.coalesce(own, F.lit(0)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("tiles") - 1, F.lit(0)))))
        .select(
            F.xxhash64("part", "value", F.least("tile", "other"), F.greatest("tile", "other")).alias("cell"), "print"
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        last = None

        def linked(cells: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            bounds = np.flatnonzero(np.diff(cells)) + 1
            starts, stops = np.concatenate(([0], bounds)), np.concatenate((bounds, [len(cells)]))
            several = stops - starts > 1
            ends: list[int] = []
            roots: list[int] = []
            for a, b in zip(starts[several].tolist(), stops[several].tolist(), strict=True):
                if b - a == 2:
                    if (int(prints[a]) ^ int(prints[b - 1])).bit_count() <= radius:
                        ends.append(int(prints[a]))
                        roots.append(int(prints[b - 1]))
                else:
                    found = links_within(prints[a:b], radius)
                    ends += found[0]
                    roots += found[1]
            both = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (ends, roots)]
            return pa.RecordBatch.from_arrays(both, names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])
            if held:
                rows = np.concatenate([*held, rows], axis=1) if rows[0, 0] == last or held else rows
            last = rows[0, -1]
            cut = int(np.searchsorted(rows[0], last))
            held = [rows[:, cut:]]
            if cut:
                yield linked(rows[0, :cut], rows[1, :cut].view(np.uint64))
        if held:
            yield linked(held[0][0], np.ascontiguousarray(held[0][1]).view(np.uint64))

    links = tiled.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")
    return connected_components(links)


def near_duplicates(printed: DataFrame, id_column: str = "doc_id", radius: int = 3) -> DataFrame:
    """Add to rows with a ``simhash`` the group of near-duplicates that each belongs to.

    ``component`` (long) names the group by one of its fingerprints, and
    ``component_id`` is the smallest id in it, null if all its ids are null.
    Fingerprints that differ in at most ``radius`` bits are linked, and links
    chain.  Rows without words share fingerprint 0.  Columns of these names are
    replaced; an empty table gives an empty result.
    """
    kept = printed.select(*[printed[f"`{c}`"] for c in printed.columns if c.lower() not in ("component", "component_id")])
    kept = stored(kept, "simhash")
    prints = stored(kept.groupBy("simhash").agg(F.min(id_column).alias("_least")), "distinct-simhash")
    groups = link_fingerprints(prints.select("simhash"), radius)
    named = prints.join(groups, prints.simhash == groups.node, "left").select(
        "simhash", F.coalesce("component", "simhash").alias("component"), "_least"
    )
    least = named.groupBy("component").agg(F.min("_least").alias("component_id"))
    found = stored(named.drop("_least").join(least, "component").select("simhash", "component", "component_id"), "simhash-groups")
    return kept.join(found, "simhash").select(*[kept[f"`{c}`"] for c in kept.columns], "component", "component_id")


def keep_one(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` with one left of each group of near-duplicates: that of the smallest id."""
    found = near_duplicates(with_simhash(docs, text, shingle), id_column, radius)
    first = found.where(F.col(id_column).eqNullSafe(F.col("component_id"))).dropDuplicates(["component"])
    return first.select(*docs.columns)
