"""Pair-file lines: parsing rules, quarantine, text reading with line numbers."""

import os

from basketry.operators import pair_lines as P
from basketry.sources.pair_text import read_pair_files, read_written_pairs, write_pair_file

# Made-up pair-file lines covering every rule.
LINES = [
    "user_id,business_id",
    "u1,",
    'u2,"x"',
    "u3,a,b",
    "u4, a",
    "u5,a_id",
    "u6,valid",
    "",
    "   ",
    "lonely",
    "user_id,business_id",
    "u6,valid",
]


def lines_df(spark):
    rows = [("f.csv", i + 1, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "source string, line_no long, value string")


def test_parse_rules(spark):
    got = sorted((r["line_no"], r["basket_id"], r["item"]) for r in P.parse_pair_lines(lines_df(spark)).collect())
    assert got == [(2, "u1", ""), (3, "u2", '"x"'), (5, "u4", " a"), (7, "u6", "valid"), (12, "u6", "valid")]


def test_quarantine_and_summary(spark):
    q = {r["line_no"]: r["reason"] for r in P.quarantine_lines(lines_df(spark)).collect()}
    assert q == {1: "id_suffix", 4: "too_many_fields", 6: "id_suffix", 8: "too_few_fields",
                 9: "too_few_fields", 10: "too_few_fields", 11: "id_suffix"}
    s = P.pair_file_summary(lines_df(spark)).first().asDict()
    assert s == {"source": "f.csv", "lines": 12, "pairs": 5, "id_suffix": 3, "too_few": 3, "too_many": 1}
    h = [(r["line_no"], r["basket_id"], r["item"]) for r in P.header_like_data_lines(lines_df(spark)).collect()]
    assert h == [(6, "u5", "a_id")]


def test_stage_splits_pairs_and_quarantine(spark, scratch):
    pairs, quarantine = P.stage_pair_lines(lines_df(spark), f"{scratch}/staged")
    assert pairs.count() == 5
    assert quarantine.count() == 7


def test_inverted_pairs(spark):
    got = sorted((r["basket_id"], r["item"]) for r in P.pairs_from_lines(lines_df(spark), invert=True).collect())
    assert got[0] == ("", "u1")


def test_read_text_files_with_line_numbers(spark, scratch):
    root = f"{scratch}/files"
    os.makedirs(f"{root}/exports")
    with open(f"{root}/exports/a b+c.csv", "w", newline="") as f:
        f.write("user_id,business_id\r\nu1,b1\n\nu2, b2\nu3,b3,4.0\n")
    with open(f"{root}/second.csv", "w") as f:
        f.write("user_id,business_id\n" + "".join(f"u{i},b{i}\n" for i in range(500)))
    lines = read_pair_files(spark, root, root=root)
    got = {(r["source"], r["line_no"]): r["value"] for r in lines.collect()}
    assert got[("exports/a b+c.csv", 1)] == "user_id,business_id"
    assert got[("exports/a b+c.csv", 3)] == ""
    assert got[("exports/a b+c.csv", 4)] == "u2, b2"
    assert got[("second.csv", 501)] == "u499,b499"
    assert len(got) == 5 + 501


def test_pair_file_round_trip_and_bad_ids(spark, scratch):
    rows = [("u1", "b1"), ("u1", "b1"), ("u2", "b_id"), ("u3", " b3")]
    df = spark.createDataFrame(rows, "user_id string, business_id string").repartition(2)
    write_pair_file(df, f"{scratch}/pairs")
    back = sorted(tuple(r) for r in read_written_pairs(spark, f"{scratch}/pairs").collect())
    assert back == sorted(rows)
    text = read_pair_files(spark, f"{scratch}/pairs")
    assert text.where("value = 'user_id,business_id'").count() >= 1
    bad = spark.createDataFrame([("u1", "b,1")], "user_id string, business_id string")
    try:
        write_pair_file(bad, f"{scratch}/bad")
        raise AssertionError("an id with a comma must fail the write")
    except Exception as e:
        assert "comma" in str(e)
