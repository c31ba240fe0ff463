"""Pair lines to a text report, end to end, against text built from the model: both orientations, styles and all pruning rules."""

import pytest

from basketry.plans.pipelines import mine_lines_to_report
from tests.model import baskets_from_pairs, candidates
from tests.test_rules import random_pairs


def plain_report(baskets, support, gate, style):
    found, frequent = candidates(baskets, support, chunks=2, gate=gate)
    lines = []
    for header, sets in (("Candidates:", found), ("Frequent Itemsets:", frequent)):
        lines.append(header)
        for k in sorted({len(x) for x in sets}):
            level = sorted(x for x in sets if len(x) == k)
            if style == "list":
                lines.append(str([x[0] for x in level] if k == 1 else level))
            else:
                lines.append(",".join(f"('{x[0]}')" if k == 1 else str(x) for x in level))
            lines.append("")
    return lines


@pytest.mark.parametrize("gate,style,invert,min_size", [
    ("none", "list", False, None), ("none", "list", True, None), ("none", "tuple", False, 3),
    ("items", "tuple", False, 3), ("two_subsets", "tuple", False, 3), ("all_but_one", "tuple", False, 3),
])
def test_report(spark, scratch, gate, style, invert, min_size):
    pairs = random_pairs(20, 24)
    values = ["user_id,business_id", *[f"{user},{business}" for user, business in pairs * 2], "", "alone", "a,b,c"]
    lines = spark.createDataFrame([("file", i, v) for i, v in enumerate(values, 1)], "source string, line_no long, value string")
    rows = mine_lines_to_report(lines, scratch, style=style, gate=gate, invert=invert, min_size=min_size, support=7).collect()
    baskets = baskets_from_pairs([pair[::-1] for pair in pairs] if invert else pairs).values()
    kept = [b for b in baskets if len(b) > (min_size or 0)]
    assert [r.line for r in sorted(rows, key=lambda r: r.line_no)] == plain_report(kept, 7, gate, style)
