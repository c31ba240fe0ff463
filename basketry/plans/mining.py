"""Level-wise mining of candidate and frequent itemsets.

Definitions (supports are absolute basket counts, thresholds inclusive):

* ``s`` is the minimum support and ``t = ceil(s / chunks)`` the candidate threshold;
* ``C_k`` holds the k-itemsets with support >= ``t`` that pass the pruning rule;
* ``F_k`` holds the members of ``C_k`` with support >= ``s``;
* levels run ``k = 1, 2, ...`` until ``C_k`` is empty (or ``max_size`` is reached).

Pruning rules ("gates") apply from ``k = 2`` against ``F_(k-1)``:

* ``none``: every itemset passes;
* ``items``: every item of the itemset occurs in some member of ``F_(k-1)``;
* ``two_subsets``: at least 2 of its ``k`` subsets of size ``k - 1`` are in ``F_(k-1)``;
* ``all_but_one``: at least ``k - 1`` of those subsets are in ``F_(k-1)``.

``F`` does not depend on the gate or on ``chunks``; ``C`` depends on both.
Under every gate ``C`` is downward closed, so level ``k`` only needs to
extend the occurrences of ``C_(k-1)``.

How a run executes on Spark:

1. Distinct pairs are counted per item (partial aggregation, one shuffle).
2. Pairs are trimmed to the items that can still matter, grouped into sorted
   baskets, and identical baskets are merged into one row with a weight, so a
   popular basket is expanded once.
3. Each level extends the previous level's occurrences ``(itemset, rest, w)``
   by one item of ``rest`` (a narrow explode), sums weights per itemset
   (map-side combined), applies the thresholds and the gate on the
   *aggregated* rows, and writes the level's candidates as a table.  The
   occurrences of candidates are then kept for the next level through a
   semi-join with that table, whose exact size Spark reads from the files, so
   a small level is broadcast and a large one is shuffled with AQE's skew
   split.
4. Every level and its occurrences live in a folder under the shared
   checkpoint folder.  That cuts the lineage, survives lost executors, and
   lets a stopped run resume from the last finished level.

Only a few scalars per level (row counts) reach the driver.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from basketry.functions.thresholds import chunk_threshold
from basketry.operators.baskets import distinct_pairs
from basketry.operators.itemsets import extend_by_one, leave_one_out
from basketry.session import path_missing, run_dir, stored

GATES = ("none", "items", "two_subsets", "all_but_one")
GATE_FLAGS = {"items": "in_items", "two_subsets": "in_two_subsets", "all_but_one": "in_all_but_one"}

#: Larger itemsets that one task makes and counts in its memory, about.
TASK_SETS = 1_000_000


class MiningInterrupted(RuntimeError):
    """Raised when a run is told to stop after a level; the stored levels stay for a resume."""


def _level_schema(group_cols) -> str:
    cols = [f"`{c}` string" for c in group_cols]
    cols += [
        "itemset array<string>",
        "support bigint",
        "is_frequent boolean",
        "in_items boolean",
        "in_two_subsets boolean",
        "in_all_but_one boolean",
    ]
    return ", ".join(cols)


class LevelMiner:
    """One mining run.  Use :func:`mine` unless you need the per-level statistics.

    The candidates of a level are written to ``candidates/k=<k>``, then the
    occurrences that the next level extends to ``occurrences/k=<k>`` (for
    ``k = 1`` these are the trimmed, weighted baskets).  A table counts as
    finished when its folder holds Spark's ``_SUCCESS`` marker, so a rerun with
    the same ``state_dir`` and parameters continues after the last finished one.
    """

    def __init__(
        self,
        pairs: DataFrame,
        *,
        support: int | None = None,
        chunks: int = 1,
        gate: str = "none",
        max_size: int | None = None,
        group_cols=(),
        thresholds: DataFrame | None = None,
        annotate: bool = False,
        restrict_to: DataFrame | None = None,
        state_dir: str | None = None,
        stop_after_level: int | None = None,
    ):
        if gate not in GATES:
            raise ValueError(f"unknown gate {gate!r}; choose one of {GATES}")
        if max_size is not None and max_size < 1:
            raise ValueError("max_size must be at least 1")
        self.g = list(group_cols)
        if self.g:
            if thresholds is None:
                raise ValueError("grouped mining needs a thresholds table with columns s and t")
            self.thresholds = thresholds.select(*self.g, F.col("s").cast("long"), F.col("t").cast("long"))
            self.s = self.t = None
        else:
            if support is None:
                raise ValueError("support is required")
            if support < 1:
                raise ValueError("support must be at least 1")
            self.s = int(support)
            self.t = chunk_threshold(self.s, chunks)
            self.thresholds = None
        self.pairs = pairs
        self.spark = pairs.sparkSession
        self.gate = gate
        self.max_size = max_size
        self.annotate = annotate
        self.restrict_to = restrict_to
        self.stop_after_level = stop_after_level
        params = f"s={self.s};t={self.t};gate={gate};max={max_size};annotate={annotate};groups={self.g}"
        # Runs with other parameters never share level tables.
        tag = hashlib.sha1(params.encode()).hexdigest()[:12]
        base = (state_dir or run_dir(self.spark, "mine")).rstrip("/")
        self.root = f"{base}/run-{tag}"
        self.stats: list[dict] = []
        self.tables: dict[str, DataFrame] = {}
        # For each level, the number of tasks that its itemsets need.
        self.parts: dict[int, int] = {}
        # Whether an earlier run left tables here; a new folder is not searched for them.
        self.resumed = state_dir is not None and self._finished("pairs")

    # ------------------------------------------------------------------ helpers
    def _thresholded(self, counts: DataFrame) -> DataFrame:
        """Attach ``s``/``t`` and keep rows with support >= t."""
        if self.g:
            df = counts.join(self._kept("thresholds", lambda: self.thresholds), self.g)
        else:
            df = counts.withColumn("s", F.lit(self.s)).withColumn("t", F.lit(self.t))
        return df.where(F.col("support") >= F.col("t")).withColumn(
            "is_frequent", F.col("support") >= F.col("s")
        )

    def _restricted(self, itemsets: DataFrame, k: int) -> DataFrame:
        if self.restrict_to is None:
            return itemsets
        allowed = self.restrict_to.where(F.col("k") == k).select(*self.g, "itemset")
        return itemsets.join(allowed, [*self.g, "itemset"], "left_semi")

    def _finished(self, table: str) -> bool:
        try:
            self.spark.read.text(f"{self.root}/{table}/_SUCCESS").schema
            return True
        except AnalysisException as error:
            if not path_missing(error):
                raise
            return False

    def _kept(self, table: str, make: Callable[[], DataFrame]) -> DataFrame:
        """A table of the run, computed once; later steps and a resumed run read it."""
        if table not in self.tables:
            path = f"{self.root}/{table}"
            found = self.resumed and self._finished(table)
            self.tables[table] = self.spark.read.parquet(path) if found else stored(make(), path)
        return self.tables[table]

    def _candidates(self, k: int) -> DataFrame:
        return self.spark.read.schema(_level_schema(self.g)).parquet(f"{self.root}/candidates/k={k}")

    def _write_candidates(self, k: int, cand: DataFrame) -> dict:
        """Write the candidates of level ``k``; return its counts."""
        flags = GATE_FLAGS.values() if self.annotate else []
        obs = Observation(f"level_{k}_{uuid.uuid4().hex[:8]}")
        cand.select(*self.g, "itemset", "support", "is_frequent", *flags).observe(
            obs,
            F.count(F.lit(1)).alias("candidates"),
            F.count_if(F.col("is_frequent")).alias("frequent"),
            F.max("support").alias("max_support"),
        ).write.mode("overwrite").parquet(f"{self.root}/candidates/k={k}")
        got = obs.get
        return {
            "k": k,
            "candidates": int(got.get("candidates") or 0),
            "frequent": int(got.get("frequent") or 0),
            "max_support": got.get("max_support"),
        }

    def _done(self, stat: dict) -> bool:
        """True at the last level: a candidate of size ``k + 1`` needs all its ``k + 1`` subsets of size ``k``."""
        return stat["candidates"] <= stat["k"] or (self.max_size is not None and stat["k"] >= self.max_size)

    def _gate_columns(self, cand: DataFrame, k: int) -> DataFrame:
        """Attach the gate statistics of level ``k`` (>= 2), computed on aggregated rows only."""
        prev_f = self._candidates(k - 1).where("is_frequent").select(*self.g, F.col("itemset").alias("_sub"))
        need_subsets = self.annotate or self.gate in ("two_subsets", "all_but_one")
        need_items = self.annotate or self.gate == "items"
        out = cand
        keys = [*self.g, "itemset"]
        if need_subsets:
            nfs = (
                cand.select(*keys, F.explode(leave_one_out(F.col("itemset"))).alias("_sub"))
                .join(prev_f, [*self.g, "_sub"], "left_semi")
                .groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("_nfs"))
            )
            out = out.join(nfs, keys, "left").withColumn("_nfs", F.coalesce("_nfs", F.lit(0)))
        if need_items:
            live = prev_f.select(*self.g, F.explode("_sub").alias("_item")).distinct()
            nlive = (
                cand.select(*keys, F.explode("itemset").alias("_item"))
                .join(live, [*self.g, "_item"], "left_semi")
                .groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("_nlive"))
            )
            out = out.join(nlive, keys, "left").withColumn("_nlive", F.coalesce("_nlive", F.lit(0)))
        return out

    def _gated(self, cand: DataFrame, k: int) -> DataFrame:
        if self.annotate:
            return (
                self._gate_columns(cand, k)
                .withColumn("in_items", F.col("_nlive") == k)
                .withColumn("in_two_subsets", F.col("_nfs") >= 2)
                .withColumn("in_all_but_one", F.col("_nfs") >= k - 1)
            )
        if self.gate == "none":
            return cand
        with_stats = self._gate_columns(cand, k)
        if self.gate == "items":
            return with_stats.where(F.col("_nlive") == k)
        if self.gate == "two_subsets":
            return with_stats.where(F.col("_nfs") >= 2)
        return with_stats.where(F.col("_nfs") >= k - 1)

    # ------------------------------------------------------------------ levels
    def _stored_pairs(self) -> DataFrame:
        """The distinct pairs, kept because level 1 reads them twice: for counts and for baskets."""
        return self._kept("pairs", lambda: distinct_pairs(self.pairs, self.g))

    def _level_one(self) -> DataFrame:
        counts = self._stored_pairs().groupBy(*self.g, "item").agg(F.count(F.lit(1)).alias("support"))
        itemsets = self._thresholded(counts).select(*self.g, F.array("item").alias("itemset"), "support", "is_frequent")
        cand = self._restricted(itemsets, 1)
        return cand.select("*", *[F.lit(True).alias(c) for c in GATE_FLAGS.values()]) if self.annotate else cand

    def _trimmed_baskets(self) -> DataFrame:
        """Weighted baskets of the items that can still appear in a candidate of size 2 or more."""
        keep = self._candidates(1)
        if self.gate in ("items", "two_subsets") and not self.annotate:
            keep = keep.where("is_frequent")
        keep = keep.select(*self.g, F.element_at("itemset", 1).alias("item"))
        return (
            self._stored_pairs().join(keep, [*self.g, "item"], "left_semi")
            .groupBy(*self.g, "basket_id")
            .agg(F.array_sort(F.collect_list("item")).alias("rest"))
            .where(F.size("rest") >= 2)
            .groupBy(*self.g, "rest")
            .agg(F.count(F.lit(1)).alias("w"))
            .select(*self.g, F.array().cast("array<string>").alias("itemset"), "rest", "w")
        )

    def _occurrences(self, k: int) -> DataFrame:
        """The stored occurrences of the candidates of level ``k``, with the items that can extend them."""

        def make() -> DataFrame:
            if k == 1:
                return self._trimmed_baskets()
            return self._extensions(k).where(F.size("rest") > 0).join(
                self._candidates(k).select(*self.g, "itemset"), [*self.g, "itemset"], "left_semi"
            ).select(*self.g, "itemset", "rest", "w")

        return self._kept(f"occurrences/k={k}", make)

    def _extensions(self, k: int) -> DataFrame:
        """All one-item extensions of the occurrences of level ``k - 1``.

        A few rows can make very many, so these are dealt to tasks by what they make.
        """
        occ = self._occurrences(k - 1)
        if k not in self.parts:
            left = F.size("rest").cast("long")
            made = occ.agg(F.sum(left * (left - 1) / 2 if k == 2 else left)).first()[0] or 0
            self.parts[k] = math.ceil(made / TASK_SETS)
        if self.parts[k] > 1:
            occ = occ.repartition(max(self.parts[k], self.spark.sparkContext.defaultParallelism))
        if k == 2:
            # Level 1 stores whole trimmed baskets; step to single items first.
            occ = extend_by_one(occ, keep=[*self.g, "w"], left=1)
        return extend_by_one(occ, keep=[*self.g, "w"])

    def _level(self, k: int) -> DataFrame:
        if k == 1:
            return self._level_one()
        counts = self._restricted(self._extensions(k), k).groupBy(*self.g, "itemset").agg(F.sum("w").alias("support"))
        return self._gated(self._thresholded(counts), k)

    # ------------------------------------------------------------------ run
    def _stat_from_table(self, k: int) -> dict:
        row = self._candidates(k).agg(
            F.count(F.lit(1)).alias("candidates"),
            F.count_if(F.col("is_frequent")).alias("frequent"),
            F.max("support").alias("max_support"),
        ).first()
        return {"k": k, "candidates": row["candidates"], "frequent": row["frequent"], "max_support": row["max_support"]}

    def _check_input(self) -> None:
        """Raise an error if the finished levels come from other pairs than this run's."""
        sums = [
            pairs.agg(F.count("*"), F.sum(F.xxhash64(*sorted(pairs.columns)).cast("decimal(38,0)"))).first()
            for pairs in (self._stored_pairs(), distinct_pairs(self.pairs, self.g))
        ]
        if sums[0] != sums[1]:
            raise ValueError(f"{self.root} holds levels of another input; use a new state_dir")

    def run(self) -> DataFrame:
        k = 0
        finished = False
        if self.resumed:
            self._check_input()
        # Resume: skip the levels a previous run finished.
        while self.resumed and self._finished(f"candidates/k={k + 1}"):
            k += 1
            stat = self._stat_from_table(k)
            self.stats.append(stat)
            if self._done(stat):
                finished = True
                break
        while not finished:
            k += 1
            stat = self._write_candidates(k, self._level(k))
            self.stats.append(stat)
            finished = self._done(stat)
            if not finished and self.stop_after_level is not None and k >= self.stop_after_level:
                raise MiningInterrupted(f"stopped after level {k}; finished levels are kept in {self.root}")
        return self.result(k)

    def result(self, upto: int | None = None) -> DataFrame:
        cols = [*self.g, "k", "itemset", "support", "is_frequent"]
        if self.annotate:
            cols += list(GATE_FLAGS.values())
        df = self.spark.read.schema(_level_schema(self.g) + ", k int").parquet(f"{self.root}/candidates")
        if upto is not None:
            df = df.where(F.col("k") <= upto)
        return df.select(*cols)


def mine(pairs: DataFrame, support: int | None = None, chunks: int = 1, gate: str = "none", **kw) -> DataFrame:
    """Candidate itemsets with supports: ``(k, itemset, support, is_frequent)``.

    ``pairs`` holds ``(basket_id, item)`` rows (repeats allowed).  With
    ``chunks = 1`` the candidates are exactly the frequent itemsets.
    Keyword options: ``max_size``, ``group_cols`` with a ``thresholds`` table,
    ``annotate`` (flags for every gate), ``restrict_to`` (count only the given
    ``(k, itemset)`` rows), ``state_dir`` (resumable run folder) and
    ``stop_after_level``.
    """
    return LevelMiner(pairs, support=support, chunks=chunks, gate=gate, **kw).run()


def frequent_itemsets(pairs: DataFrame, support: int, max_size: int | None = None, **kw) -> DataFrame:
    """Every itemset held by at least ``support`` baskets: ``(k, itemset, support)``."""
    return mine(pairs, support, chunks=1, max_size=max_size, **kw).drop("is_frequent")


def candidate_itemsets(pairs: DataFrame, support: int, chunks: int = 2, gate: str = "none", **kw) -> DataFrame:
    """``C`` of every level with supports and ``is_frequent``."""
    return mine(pairs, support, chunks=chunks, gate=gate, **kw)


def candidates_by_gate(pairs: DataFrame, support: int, chunks: int = 2, **kw) -> DataFrame:
    """Every ungated candidate, flagged with the gates under which it stays a candidate.

    One ungated run computes all flags: a gate's ``C_k`` is exactly the ungated
    ``C_k`` filtered by that gate, because ``F`` is the same for every gate.
    """
    found = mine(pairs, support, chunks=chunks, gate="none", annotate=True, **kw)
    return found.select(*[c for c in found.columns if c != "is_frequent"], "is_frequent")


def level_counts(flagged: DataFrame) -> DataFrame:
    """``(gate, k, candidates, frequent, max_support)`` from a :func:`candidates_by_gate` result."""
    gate_flags = F.array(
        F.struct(F.lit("none").alias("gate"), F.lit(True).alias("keep")),
        *[F.struct(F.lit(g).alias("gate"), F.col(c).alias("keep")) for g, c in GATE_FLAGS.items()],
    )
    return (
        flagged.select("k", "support", "is_frequent", F.explode(gate_flags).alias("_g"))
        .where("_g.keep")
        .groupBy(F.col("_g.gate").alias("gate"), "k")
        .agg(
            F.count(F.lit(1)).alias("candidates"),
            F.count_if("is_frequent").alias("frequent"),
            F.max("support").alias("max_support"),
        )
    )
