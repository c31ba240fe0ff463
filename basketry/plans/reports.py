"""Candidate and frequent itemset reports.

A report has two sections, ``Candidates:`` and ``Frequent Itemsets:``.  Each
non-empty level of a section is one line listing its itemsets in ascending
array order, followed by an empty line; a section header stays even when the
section is empty.  Two line styles exist:

* ``tuple``: entries joined by ``,``; size 1 prints ``('a')`` (item verbatim),
  larger sizes print Python tuple literals ``('a', 'b')``;
* ``list``: a Python list literal, ``['a', 'b']`` at size 1 and
  ``[('a', 'b'), ('a', 'c')]`` above.

A whole level is one text line, so each level is gathered into one row; the
itemset tables stay the scalable result and the report is their presentation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.literals import list_style_entry, tuple_style_entry
from basketry.sources.pair_text import read_text_lines, write_text

STYLES = ("tuple", "list")
CANDIDATES_HEADER = "Candidates:"
FREQUENT_HEADER = "Frequent Itemsets:"


def render_levels(itemsets: DataFrame, style: str = "tuple") -> DataFrame:
    """``(k, line)``: one text line per size that has itemsets."""
    if style not in STYLES:
        raise ValueError(f"style must be one of {STYLES}")
    entry = tuple_style_entry(F.col("itemset")) if style == "tuple" else list_style_entry(F.col("itemset"))
    per_level = itemsets.select("k", "itemset", entry.alias("text")).groupBy("k").agg(
        F.array_sort(F.collect_list(F.struct("itemset", "text"))).alias("entries")
    )
    texts = F.transform("entries", lambda e: e["text"])
    if style == "tuple":
        line = F.array_join(texts, ",")
    else:
        line = F.concat(F.lit("["), F.array_join(texts, ", "), F.lit("]"))
    return per_level.select(F.col("k").cast("int").alias("k"), line.alias("line"))


def report_lines(candidates: DataFrame, frequent: DataFrame, style: str = "tuple") -> DataFrame:
    """``(line_no, line)`` of the two-section report.

    The rows are few (two per level plus two headers), so numbering them
    through one small window is cheap.
    """
    def section(df: DataFrame, order: int, header: str) -> DataFrame:
        levels = render_levels(df, style)
        spark = df.sparkSession
        head = spark.range(1).select(
            F.lit(order).alias("sec"), F.lit(0).alias("k"), F.lit(0).alias("pos"), F.lit(header).alias("line")
        )
        body = levels.select(F.lit(order).alias("sec"), "k", F.lit(0).alias("pos"), "line")
        blank = levels.select(F.lit(order).alias("sec"), "k", F.lit(1).alias("pos"), F.lit("").alias("line"))
        return head.unionByName(body).unionByName(blank)

    rows = section(candidates, 0, CANDIDATES_HEADER).unionByName(section(frequent, 1, FREQUENT_HEADER))
    order = Window.orderBy("sec", "k", "pos")
    return rows.select(F.row_number().over(order).cast("long").alias("line_no"), "line")


def write_report(lines: DataFrame, path: str) -> DataFrame:
    """Write the report as one text file and return its lines as read back from the file."""
    write_text(lines, path)
    back = read_text_lines(lines.sparkSession, path)
    return back.select("line_no", F.col("value").alias("line"))


def mined_report(mined: DataFrame, style: str) -> DataFrame:
    """Report lines from a mining result ``(k, itemset, support, is_frequent)``."""
    return report_lines(mined.select("k", "itemset"), mined.where("is_frequent").select("k", "itemset"), style)
