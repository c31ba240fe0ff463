"""License scan: ordered signature rules over the words of a text.

A text is tried against a rule only if it holds the rule's keyword.  Every
match is a detection, an interval of words.  A detection inside the interval
of a stronger one is dropped, so that "released under the MIT license" counts
once and not again for "MIT license".  All of it is built of SQL functions
and works row by row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.frames import bound
from basketry.llm.license_rules import Rule, rules

#: Stands before each match while the words of a text are counted; texts reduced to words never hold it.
MARK = "\x01"

DETECTION = "struct<rank:int,label:string,first_word:int,last_word:int,weight:double>"


def words_of(text: Column) -> Column:
    """The words of a text, joined by single spaces: letters, digits and all non-ASCII characters, in lower case."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    return F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def _matches(words: Column, rule: Column) -> Column:
    """All detections of one rule, from the first word of each match to its last."""
    starts = F.filter(
        F.transform(
            F.split(F.regexp_replace(words, rule["pattern"], F.lit(f"{MARK}$0")), " "),
            lambda word, place: F.when(F.startswith(word, F.lit(MARK)), place),
        ),
        lambda place: place.isNotNull(),
    )
    lengths = F.transform(
        F.regexp_extract_all(words, rule["pattern"], F.lit(0)), lambda match: F.size(F.split(match, " "))
    )
    return F.zip_with(
        starts,
        lengths,
        lambda start, length: F.struct(
            rule["rank"].alias("rank"), rule["label"].alias("label"), start.alias("first_word"),
            (start + length - 1).alias("last_word"), rule["weight"].alias("weight"),
        ),
    )


def _outermost(detections: Column, ranks: int) -> Column:
    """Drop each detection that lies within one of lower rank, or of its own rank and not shorter.

    In order of first words, longest first, everything that holds a detection comes
    before it, so the furthest end seen at each rank decides.
    """
    ordered = F.array_sort(
        F.transform(
            detections,
            lambda d: F.struct(d["first_word"].alias("start"), (-d["last_word"]).alias("end"), d["rank"].alias("rank"), d.alias("found")),
        )
    )
    start = F.struct(
        F.array_repeat(F.lit(-1), ranks).alias("ends"), F.array().cast(f"array<{DETECTION}>").alias("kept")
    )

    def step(state: Column, item: Column) -> Column:
        inside = F.exists(F.slice(state["ends"], F.lit(1), item["rank"] + 1), lambda end: end >= -item["end"])
        ends = F.transform(
            state["ends"], lambda end, rank: F.when(rank == item["rank"], F.greatest(end, -item["end"])).otherwise(end)
        )
        return F.struct(
            ends.alias("ends"),
            F.when(inside, state["kept"]).otherwise(F.concat(state["kept"], F.array(item["found"]))).alias("kept"),
        )

    return F.aggregate(ordered, start, step, lambda state: state["kept"])


def find_licenses(docs: DataFrame, text: str = "text", signatures: list[Rule] | None = None) -> DataFrame:
    """Add ``n_words`` and ``detections``, an array of (rank, label, first_word, last_word, weight) in order of place.

    Words count from 0.  A null or empty text has no words and no detections.  Rows
    are never dropped or merged, repeated ones included; other columns pass
    through, and one that has the name of a result is replaced by it.
    """
    signatures = rules() if signatures is None else signatures
    table = F.array(
        *[
            F.struct(
                F.lit(r.rank).alias("rank"), F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
                F.lit(f"(?<![^ ])(?:{r.pattern})(?![^ ])").alias("pattern"), F.lit(r.weight).alias("weight"),
            )
            for r in signatures
        ]
    )
    keywords = F.array(*[F.lit(k) for k in sorted({r.keyword for r in signatures})])
    ranks = 1 + max(r.rank for r in signatures)

    def applies(words: Column, present: Column, rule: Column) -> Column:
        return F.array_contains(present, rule["keyword"]) & F.rlike(words, rule["pattern"])

    def detections(words: Column, present: Column) -> Column:
        tried = F.filter(table, lambda rule: applies(words, present, rule))
        return _outermost(F.flatten(F.transform(tried, lambda rule: _matches(words, rule))), ranks)

    def scan(words: Column) -> Column:
        none = F.array().cast(f"array<{DETECTION}>")
        return bound(
            F.split(words, " "),
            lambda parts: F.struct(
                F.when(words == "", 0).otherwise(F.size(parts)).alias("n_words"),
                bound(
                    F.array_intersect(parts, keywords),
                    lambda present: F.when(F.size(present) == 0, none).otherwise(detections(words, present)),
                ).alias("detections"),
            ),
        )

    kept = docs.select(*[docs[f"`{c}`"] for c in docs.columns if c.lower() not in ("n_words", "detections") or c == text])
    scanned = kept.select("*", bound(words_of(kept[f"`{text}`"]), scan).alias("_licenses"))
    return scanned.select(*kept.columns, "_licenses.n_words", "_licenses.detections")


def confidence(detections: Column) -> Column:
    """Probability that a text declares a license, with its detections taken as independent."""
    return 1 - F.aggregate(detections, F.lit(1.0), lambda left, d: left * (1 - d["weight"]))
