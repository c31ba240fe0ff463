"""Fuzzy line deduplication by MinHash, in DataFrame functions only.

1. Equal lines are counted as one.
2. The signature of a line is made of the smallest hashes of its character
   shingles.  Where words have spaces between them, only shingles that begin at a
   word are hashed, which keeps the choice a matter of content and costs a
   sixth of hashing all of them.
3. Lines that share half of their hashes are candidates.  Such lines share one of
   their rarest hashes, so only these name buckets in which lines meet: common
   phrases bring nobody together, and no candidate is lost.  Crowded buckets are
   parted by a second hash.
4. For a candidate pair the exact Jaccard similarity of all character
   shingles decides, unless both lines are connected already.  Where many lines
   resemble each other, short marks of their shingles first rule out most pairs that
   cannot be similar, without a look at the texts.
5. Linked lines form components, and each component keeps one line: the first
   in the document with the smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.llm.frames import bound, stored

#: Characters of a shingle that is compared, and the most of one that is hashed inside a long word.
SHINGLE, SAMPLE = 5, 12
#: Hashes of a signature.
HASHES = 8
#: Words of 64 bits that stand for a signature.
WORDS = 4
#: Words of 64 bits in the mark of a line's shingles.
MARK_WORDS = 8
SIMILARITY = 0.8
#: Characters of a word from which shingles begin at each of its characters.
RUN = 17
#: Lines in a bucket from which it is parted.
CROWDED = 64
#: Words of 64 bits in the map that finds the lines to compare: 2 MB.
MAP_WORDS = 1 << 18

_NO_ID = 2**63 - 1


def _lines(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """``(row, owner, at, line)`` of every line that is not blank; ``row`` identifies id and text."""
    return docs.select(
        F.xxhash64(id_column, text).alias("row"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("owner"),
        F.posexplode(F.split(text, "\n")).alias("at", "line"),
    ).where(F.col("line").rlike(r"(?U)\S"))


def _hashes(line: Column) -> Column:
    """Hashes of the shingles that begin at a word and reach ``SHINGLE`` characters into the next one.

    Long runs without a space, as in scripts without any, have shingles at all positions.
    """

    def at_word(words: Column, word: Column, i: Column) -> Column:
        return F.xxhash64(word, F.substring(F.get(words, i + 1), 1, SHINGLE))

    def inside(word: Column) -> Column:
        pieces = F.regexp_extract_all(word, F.lit(f"(?s)(?=(.{{{SHINGLE},{SAMPLE}}}))"), F.lit(1))
        return F.transform(pieces, lambda piece: F.xxhash64(piece))

    def every(words: Column) -> Column:
        plain = F.transform(words, lambda word, i: at_word(words, word, i))
        mixed = F.flatten(F.transform(
            words, lambda word, i: F.when(F.length(word) < RUN, F.array(at_word(words, word, i))).otherwise(inside(word))
        ))
        return F.when(F.exists(words, lambda word: F.length(word) >= RUN), mixed).otherwise(plain)

    return bound(F.split(line, " "), every)


def signature(line: Column) -> Column:
    """The smallest hashes of a line, in order."""
    return F.slice(F.sort_array(F.array_distinct(_hashes(line))), 1, HASHES)


def shingles(line: Column) -> Column:
    """Distinct hashes of all character shingles; with four bytes for each character, they are cut by place."""
    width = 4 * SHINGLE
    return bound(F.encode(line, "UTF-32"), lambda cells: F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.octet_length(cells) - width + 1, F.lit(1)), F.lit(4)),
        lambda start: F.xxhash64(F.substring(cells, start, F.lit(width))),
    )))


def jaccard(x: Column, y: Column) -> Column:
    """Exact similarity of the shingles of two lines."""
    both = F.struct(shingles(x).alias("x"), shingles(y).alias("y"))
    return bound(both, lambda s: bound(
        F.size(F.array_intersect(s["x"], s["y"])), lambda n: n / (F.size(s["x"]) + F.size(s["y"]) - n)
    ))


def _may_hold(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose ``id`` may be among ``ids``: a bit map of fixed size drops most others without a shuffle."""
    word, bit = F.pmod(F.shiftright("id", 6), F.lit(MAP_WORDS)), F.col("id").bitwiseAND(63).cast("int")
    words = ids.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    return rows.join(F.broadcast(words), word == F.col("_word")).where(F.getbit("_bits", bit) == 1).drop("_word", "_bits")


def _needed() -> Column:
    """How many hashes a line shares with a candidate at least: half of its ``size`` hashes."""
    return F.greatest(F.floor(F.col("size") / 2), F.lit(1)).cast("int")


def _bits(hashes: Column, needed: Column) -> Column:
    """A bit for each hash in ``WORDS`` long numbers, and how many of the bits a candidate shares at least."""

    def word(i: int) -> Column:
        own = F.filter(hashes, lambda h: F.shiftright(h, 6).bitwiseAND(WORDS - 1) == i)
        bits = F.transform(own, lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int")))
        return F.aggregate(bits, F.lit(0).cast("long"), lambda x, y: x.bitwiseOR(y))

    def counted(words: Column) -> Column:
        # Hashes with one bit in common may both be shared.
        doubled = F.size(hashes) - sum((F.bit_count(words[f"w{i}"]) for i in range(WORDS)), F.lit(0))
        return F.struct((needed - doubled).alias("needed"), *[words[f"w{i}"].alias(f"w{i}") for i in range(WORDS)])

    return bound(F.struct(*[word(i).alias(f"w{i}") for i in range(WORDS)]), counted)


def _share_enough(x: str, y: str) -> Column:
    """Whether two lines may share half of the hashes of the one that has more."""
    shared = sum((F.bit_count(F.col(f"{x}.w{i}").bitwiseAND(F.col(f"{y}.w{i}"))) for i in range(WORDS)), F.lit(0))
    return shared >= F.greatest(f"{x}.needed", f"{y}.needed")


def _marks(texts: DataFrame) -> DataFrame:
    """``(id, mark)``: how many shingles a line has, and for each bit whether an odd number of them fall on it.

    Shingles that two lines share cancel out, so their marks never differ in more bits than
    there are shingles in only one of them.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("hash").bitwiseAND(63).cast("int"))
    own = F.shiftright("hash", 6).bitwiseAND(MARK_WORDS - 1)
    words = [F.coalesce(F.bit_xor(F.when(own == i, bit)), F.lit(0).cast("long")).alias(f"m{i}") for i in range(MARK_WORDS)]
    found = texts.select("id", F.explode(shingles(F.col("line"))).alias("hash")).groupBy("id").agg(F.count("*").alias("size"), *words)
    return found.select("id", F.struct("size", *[f"m{i}" for i in range(MARK_WORDS)]).alias("mark"))


def _may_be_similar(x: str, y: str, similarity: float) -> Column:
    """Whether the marks of two lines allow the similarity; true for all pairs that reach it."""
    apart = sum((F.bit_count(F.col(f"{x}.m{i}").bitwiseXOR(F.col(f"{y}.m{i}"))) for i in range(MARK_WORDS)), F.lit(0))
    most = (F.col(f"{x}.size") + F.col(f"{y}.size")) * ((1 - similarity) / (1 + similarity))
    return apart <= most + 1e-6


def _rarest_first(known: DataFrame) -> DataFrame:
    """``(id, needed, hashes, bits)`` of the lines that may have candidates.

    ``hashes`` are those that other lines have too, the rarest first.  Two lines that
    share ``needed`` of them share one even without the last ``needed - 1`` of each.
    """
    each = known.select("id", F.size("signature").alias("size"), F.explode("signature").alias("hash"))
    shared = stored(each.groupBy("hash").agg(F.count("*").alias("lines")).where("lines > 1"), "line-hashes")
    ordered = each.join(shared, "hash").groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("lines", "hash"))).alias("hashes"))
    found = ordered.select("id", _needed().alias("needed"), F.col("hashes.hash").alias("hashes")).where(F.size("hashes") >= F.col("needed"))
    return found.withColumn("bits", _bits(F.col("hashes"), F.col("needed")))


def _cells(rows: DataFrame) -> DataFrame:
    """Where lines of a bucket meet: in one cell, or in one for each other hash that they share if it is crowded.

    Lines that need to share only one hash also meet in a cell of their own.
    """
    own = F.array(F.lit(0).cast("long"))
    others = F.array_except(F.slice("hashes", 1, F.size("hashes") - F.col("needed") + 2), F.array("band"))
    others = F.when(F.col("needed") < 2, F.concat(own, others)).otherwise(others)
    part = F.explode(F.when(F.col("n") < CROWDED, own).otherwise(others)).alias("part")
    line = [c for c in rows.columns if c not in ("band", "n", "needed", "hashes")]
    return rows.select("band", part, *line).select(F.xxhash64("band", "part").alias("cell"), *line)


def similar_lines(known: DataFrame, lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links ``(a, b)`` that connect all similar lines among the candidates.

    ``known`` has one row per distinct line, with its ``id`` (long) and
    ``signature``; ``lines`` has ``id`` and ``line`` of every occurrence.  Each line is
    first compared with the smallest and the largest one of its buckets, which connects
    large groups by few links.  Then all other candidates are compared that are not
    connected yet, in buckets that hold lines of several groups.
    """
    ranked = stored(_rarest_first(known), "line-hashes")
    banded = ranked.select("id", "bits", F.explode(F.slice("hashes", 1, F.size("hashes") - F.col("needed") + 1)).alias("band"))
    line = F.struct("id", "bits")
    buckets = banded.groupBy("band").agg(F.min(line).alias("first"), F.max(line).alias("last"), F.count("*").alias("n")).where("n > 1")
    buckets = stored(buckets, "line-buckets")

    def texts_of(wanted: DataFrame) -> DataFrame:
        # Not a semi-join: Spark would move it before the bit map, and shuffle all lines.
        found = _may_hold(lines, wanted).join(wanted, "id").groupBy("id", "line").agg(F.count("*"))
        return stored(found.select("id", "line"), "line-texts")

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "line-pairs")
        texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        x, y = texts.select(F.col("id").alias("a"), F.col("line").alias("x")), texts.select(F.col("id").alias("b"), F.col("line").alias("y"))
        return stored(pairs.join(x, "a").join(y, "b").where(jaccard(F.col("x"), F.col("y")) >= similarity).select("a", "b"), "line-links")

    ends = banded.join(buckets, "band").select("id", "bits", F.explode(F.array("first", "last")).alias("end"))
    ends = ends.where((F.col("id") != F.col("end.id")) & _share_enough("bits", "end.bits"))
    links = compared(ends.select(F.least("id", "end.id").alias("a"), F.greatest("id", "end.id").alias("b")).distinct())

    # The ends of a bucket of three have met everyone.
    groups = connected_components(links).withColumnRenamed("node", "id")
    inner = banded.select("band", "id").join(buckets.where("n > 3").select("band", "n"), "band")
    inner = stored(inner.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")), "line-buckets")
    several = inner.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    inner = inner.join(several.select("band"), "band")
    candidates = (F.col("x.cell") == F.col("y.cell")) & (F.col("x.component") != F.col("y.component")) & _share_enough("x.bits", "y.bits")
    # Both sides are one table by name only, so that Spark shuffles it once.
    cells = _cells(inner.join(ranked, "id"))
    met = stored(cells.alias("x").join(cells.alias("y"), candidates, "left_semi").select("id").distinct(), "line-ids")
    marked = stored(_may_hold(ranked, met).join(_marks(texts_of(met)), "id"), "line-marks")
    cells = _cells(_may_hold(inner, met).join(marked, "id"))
    apart = cells.alias("x").join(cells.alias("y"), candidates).where(
        (F.col("x.id") < F.col("y.id")) & _may_be_similar("x.mark", "y.mark", similarity)
    )
    return links.union(compared(apart.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every repeated or nearly repeated line left in one place only.

    Adds ``n_lines`` and ``n_dropped`` (those of the same name are replaced).
    The line stays in the document with the smallest id, at its first place;
    rows with one id count as one document each, null ids as the last one.
    Blank lines always stay, and lines shorter than a shingle are only compared for
    equality.  A null text stays null,
    and a text may become empty.
    """
    lines = _lines(docs, id_column, text).withColumn("id", F.xxhash64("line"))
    signed = lines.select("id", "owner", signature(F.col("line")).alias("signature"))
    known = signed.groupBy("id", "signature").agg(F.min("owner").alias("owner"), F.count("*").alias("n"))
    known = stored(known, "lines")
    groups = connected_components(similar_lines(known, lines.select("id", "line")))
    grouped = known.join(groups, known.id == groups.node, "left").select(
        "id", F.coalesce("component", "id").alias("component"), "owner", "n"
    )
    repeated = (
        grouped.groupBy("component").agg(F.min("owner").alias("keeper"), F.sum("n").alias("n")).where("n > 1")
    )
    marked = stored(grouped.join(repeated.drop("n"), "component").select("id", "component", "keeper"), "repeated-lines")
    dropped = (
        lines.select("row", "owner", "at", "id").join(marked, "id")
        .groupBy("row", "component").agg(F.min("at").alias("first"), F.collect_set("at").alias("places"), F.max(F.col("owner") == F.col("keeper")).alias("keeps"))
        .select("row", F.when(F.col("keeps"), F.array_remove("places", F.col("first"))).otherwise(F.col("places")).alias("places"))
        .groupBy("row").agg(F.flatten(F.collect_list("places")).alias("_places"))
    )
    kept = docs.select(*[docs[f"`{c}`"] for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")])
    split = F.split(text, "\n")
    rest = F.array_join(F.filter(split, lambda line, i: ~F.array_contains("_places", i)), "\n")
    found = kept.withColumn("_row", F.xxhash64(id_column, text)).join(dropped.withColumnRenamed("row", "_row"), "_row", "left")
    return found.select(
        *[(F.when(F.size("_places") > 0, rest).otherwise(F.col(text)).alias(c) if c == text else F.col(f"`{c}`")) for c in kept.columns],
        F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("_places"), F.lit(0)).alias("n_dropped"),
    )
