"""Report jobs over pair files read as text.

Each job takes the text lines of the pair files, as
:func:`basketry.sources.pair_text.read_pair_files` returns them, and an output
folder.  It quarantines rejected lines, mines candidates and frequent
itemsets level by level, writes the two-section report as a text file, and
returns the report's ``(line_no, line)`` rows read back from that file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketry.plans.pipelines import mine_lines_to_report

# Size filter and absolute support of the large-basket reports.
LARGE_BASKET_ITEMS = 70
LARGE_BASKET_SUPPORT = 50
# Size filter of the size-filtered reports.
SIZE_FILTER_ITEMS = 10


def mine_user_baskets_list_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """User baskets, no pruning rule, list-style report."""
    return mine_lines_to_report(lines, out_dir, style="list", gate="none")


def mine_business_baskets_list_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """Business baskets of users, no pruning rule, list-style report."""
    return mine_lines_to_report(lines, out_dir, style="list", gate="none", invert=True)


def mine_size_filtered_tuple_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """User baskets with more than 10 items, no pruning rule, tuple-style report."""
    return mine_lines_to_report(lines, out_dir, style="tuple", gate="none", min_size=SIZE_FILTER_ITEMS)


def mine_items_gate_tuple_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """User baskets with more than 10 items, items rule, tuple-style report."""
    return mine_lines_to_report(lines, out_dir, style="tuple", gate="items", min_size=SIZE_FILTER_ITEMS)


def mine_two_subsets_tuple_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """User baskets with more than 70 items at support 50, two-subsets rule, tuple-style report."""
    return mine_lines_to_report(
        lines, out_dir, style="tuple", gate="two_subsets", min_size=LARGE_BASKET_ITEMS, support=LARGE_BASKET_SUPPORT
    )


def mine_all_but_one_tuple_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """User baskets with more than 70 items at support 50, all-but-one rule, tuple-style report."""
    return mine_lines_to_report(
        lines, out_dir, style="tuple", gate="all_but_one", min_size=LARGE_BASKET_ITEMS, support=LARGE_BASKET_SUPPORT
    )
