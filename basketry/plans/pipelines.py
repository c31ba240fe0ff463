"""End-to-end pipelines: pair lines to a mined report, and records to pair files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.thresholds import relative_support
from basketry.operators.baskets import count_baskets, invert_pairs, pairs_of_large_baskets
from basketry.operators.pair_lines import stage_pair_lines
from basketry.plans.mining import mine
from basketry.plans.reports import mined_report, write_report
from basketry.sources.pair_text import read_written_pairs, write_pair_file


def mine_lines_to_report(
    lines: DataFrame,
    out_dir: str,
    *,
    style: str,
    gate: str = "none",
    chunks: int = 2,
    invert: bool = False,
    min_size: int | None = None,
    support: int | None = None,
    divisor: int = 200,
    floor: int = 20,
) -> DataFrame:
    """Pair lines to a candidate and frequent itemset report.

    Steps, each a Spark job over the whole input:

    1. parse the lines once and store them split by outcome; the rejected lines
       (``_id`` suffix, too few or too many fields) stay in ``out_dir/staged``
       as a quarantine table;
    2. build baskets (inverted when asked), count them for the relative
       support ``max(floor, ceil(N / divisor))`` unless ``support`` is given,
       then drop baskets with ``min_size`` items or fewer;
    3. mine candidates and frequent itemsets level by level under ``gate``
       with ``t = ceil(s / chunks)``;
    4. write the two-section report as one text file in ``out_dir/report`` and
       return its ``(line_no, line)`` rows as read back from the file.
    """
    pairs, _quarantine = stage_pair_lines(lines, f"{out_dir}/staged")
    p = pairs.select("basket_id", "item")
    if invert:
        p = invert_pairs(p)
    s = support if support is not None else relative_support(count_baskets(p), divisor, floor)
    if min_size is not None:
        p = pairs_of_large_baskets(p, min_size)
    mined = mine(p, s, chunks=chunks, gate=gate, state_dir=f"{out_dir}/levels")
    return write_report(mined_report(mined, style), f"{out_dir}/report")


def select_keys(dim: DataFrame, predicate, key: str) -> DataFrame:
    """Distinct keys of the dimension rows matching ``predicate``."""
    return dim.where(predicate).select(key).distinct()


def restrict(facts: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Facts whose ``on`` value is among ``keys``; repeated keys never multiply facts.

    A left semi-join: Spark broadcasts the key side when it is small and
    shuffles both sides otherwise, splitting a hot key with AQE.  That needs keys
    straight from a table, repeated ones included, not an aggregate.
    """
    return facts.join(keys.select(on), on, "left_semi")


def extract_pairs(facts: DataFrame, dim: DataFrame, predicate, key: str = "business_id") -> DataFrame:
    """``(user_id, business_id)`` of facts whose business matches ``predicate``.

    Facts with a null user are dropped (they cannot be written as a pair);
    repeated facts stay repeated.
    """
    return (
        restrict(facts.where(F.col("user_id").isNotNull()), dim.where(predicate), key)
        .select(F.col("user_id").cast("string"), F.col(key).cast("string").alias("business_id"))
    )


def extract_pairs_to_file(facts: DataFrame, dim: DataFrame, predicate, path: str) -> DataFrame:
    """Write the extracted pairs as a headed, unquoted pair file and return them as read back."""
    write_pair_file(extract_pairs(facts, dim, predicate), path)
    return read_written_pairs(facts.sparkSession, path)
