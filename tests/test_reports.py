"""Reports: exact text of both styles, literal quoting and empty sections."""

from pyspark.sql import functions as F

from basketry.functions.literals import py_str_literal
from basketry.plans import mining as M
from basketry.plans.reports import mined_report, render_levels, report_lines, write_report

F2_ROWS = [(b, i) for b, items in {"b1": "abc", "b2": "abc", "b3": "acd", "b4": "bcd"}.items() for i in items]

TUPLE_REPORT = """Candidates:
('a'),('b'),('c'),('d')

('a', 'b'),('a', 'c'),('b', 'c')

('a', 'b', 'c')

Frequent Itemsets:
('a'),('b'),('c')

('a', 'c'),('b', 'c')

"""

LIST_REPORT = """Candidates:
['a', 'b', 'c', 'd']

[('a', 'b'), ('a', 'c'), ('b', 'c'), ('c', 'd')]

[('a', 'b', 'c')]

Frequent Itemsets:
['a', 'b', 'c']

[('a', 'c'), ('b', 'c')]

"""


def report_text(spark, gate, style, scratch):
    pairs = spark.createDataFrame(F2_ROWS, "basket_id string, item string")
    mined = M.candidate_itemsets(pairs, 3, chunks=2, gate=gate)
    back = write_report(mined_report(mined, style), f"{scratch}/report").orderBy("line_no").collect()
    assert [r["line_no"] for r in back] == list(range(1, len(back) + 1))
    with open(next(p for p in __import__("glob").glob(f"{scratch}/report/part-*"))) as f:
        on_disk = f.read()
    assert on_disk == "".join(r["line"] + "\n" for r in back)
    return on_disk


def test_tuple_report(spark, scratch):
    assert report_text(spark, "two_subsets", "tuple", scratch) == TUPLE_REPORT


def test_list_report(spark, scratch):
    assert report_text(spark, "none", "list", scratch) == LIST_REPORT


def test_empty_report_keeps_both_headers(spark):
    empty = spark.createDataFrame([], "k int, itemset array<string>")
    lines = [r["line"] for r in report_lines(empty, empty, "tuple").orderBy("line_no").collect()]
    assert lines == ["Candidates:", "Frequent Itemsets:"]


def test_python_literals(spark):
    df = spark.createDataFrame([("it's",), ("a\\b",), ('say "hi"',), ("both ' \"",), ("tab\t",)], "x string")
    got = [r[0] for r in df.select(py_str_literal(F.col("x"))).collect()]
    assert got == [repr(v) for v in ["it's", "a\\b", 'say "hi"', "both ' \"", "tab\t"]]
    sets = spark.createDataFrame([(1, ["it's"]), (2, ["it's", "z"]), (2, ["a", "z"]), (2, ["a b", "c"])],
                                 "k int, itemset array<string>")
    lines = {r["k"]: r["line"] for r in render_levels(sets, "tuple").collect()}
    assert lines == {1: "('it's')", 2: "('a', 'z'),('a b', 'c'),(\"it's\", 'z')"}
