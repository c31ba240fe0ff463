"""Each operator on small rows with nulls, empty and long texts, repeats and clashing columns, and against plain versions."""

import os
import sys
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from basketry.llm import class_lm, contamination, fingerprints, language, line_dedup, packing, quality, sharding, simhash, token_files
from basketry.llm.components import connected_components
from basketry.llm.token_ids import REMEMBERED, TokenIds

# Texts made up for these tests.
FOX = "the quick brown fox jumps over the lazy dog near the old river bank today"
RAIN = "heavy rain fell on the northern hills while farmers waited inside their barns"
ROWS = [
    (1, FOX, "en", "a"), (2, FOX, "en", "a"), (3, RAIN, "en", "b"), (4, None, None, None), (5, "", "en", "b"),
    (6, "word " * 5000, "en", "a"), (7, f"{RAIN}\n{FOX} again", "en", "a"), (None, "no id here", "en", "c"), (3, RAIN, "en", "b"),
    (8, "é ü  ß\t\n\n 日本", "de", "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    frame = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    return frame.withColumns({"score": F.lit("own"), "simhash": F.lit("own"), "shard": F.lit("own"), "n_words": F.lit("own")})


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (9, 8), (7, 7), (2, 5)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(2, 2), (3, 2), (4, 2), (5, 2), (8, 8), (9, 8)}
    assert connected_components(links.where("a < 0")).count() == 0


def test_token_ids_equal_whole_texts():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], name))
        texts = [t or "" for _, t, *_ in ROWS] + ["a   b \n c", "it's 'll", "x\n\ny", " a", "<|endoftext|>", "1²3 _á"]
        plain = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        assert encoder.encode(texts) == plain


def test_packing_fills_every_window(docs):
    rows = packing.pack_documents(docs).collect()
    windows = {}
    for row in rows:
        assert len(row.ids) == 4 * row.length
        windows.setdefault(row.sequence_id, []).append((row.offset, row.length, row.tier))
    for pieces in windows.values():
        ends = [0, *np.cumsum([p[1] for p in sorted(pieces)]).tolist()]
        assert [p[0] for p in sorted(pieces)] == ends[:-1]
        assert ends[-1] == pieces[0][2] <= 1024 and ends[-1].bit_count() == 1
    long = sorted((r.start, r.length, r.doc_tokens) for r in rows if r.doc_id == 6)
    assert sum(length for _, length, _ in long) == long[0][2]
    assert packing.pack_documents(docs.where("doc_id < 0")).count() == 0


def test_shards(docs):
    rows = sharding.assign_shards(docs, F.col("text"), F.length("text"), 3).collect()
    by_text = {}
    for row in rows:
        by_text.setdefault(row.text, set()).add(row.shard)
    assert len(rows) == len(ROWS) and all(len(s) == 1 for s in by_text.values())
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(docs.where("doc_id < 0"), F.col("text"), F.length("text"), 3).count() == 0


def test_sketches(docs):
    a, b = F.lit(" ".join(map(str, range(2000)))), F.lit(" ".join(map(str, range(1000, 3000))))
    row = docs.limit(1).select(
        fingerprints.resemblance(fingerprints.sketch(a), fingerprints.sketch(b)), fingerprints.containment(fingerprints.sketch(a), fingerprints.sketch(b)),
        fingerprints.distinct_shingles(fingerprints.sketch(a)),
    ).first()
    assert abs(row[0] - 1 / 3) < 0.15 and abs(row[1] - 1 / 2) < 0.2 and abs(row[2] / 1996 - 1) < 0.3
    assert docs.select(F.size(fingerprints.sketch(F.col("text"))).alias("n")).where("n < 1").count() == 0


def test_token_files_round_trip(spark, docs, scratch):
    folder = f"file://{scratch}/tokens"
    token_files.write_token_files(docs, folder)
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((r[0] for r in ROWS), key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == [0, *np.cumsum([len(r.ids) // 4 for r in rows]).tolist()][:-1]


def test_language(docs):
    found = {r.doc_id: r for r in language.identify_languages(docs, "lang", "source").collect()}
    assert found[1].language == "en" and found[8].language == "de" and found[5].language is None and found[4].confidence == 0
    assert language.identify_languages(docs.where("doc_id < 0"), "lang", "source").count() == 0


def test_class_model_beats_single_words(docs):
    model = class_lm.train(docs)
    rows = class_lm.score(docs, model).collect()
    assert len(rows) == len(ROWS) and all(r.n_known == r.n_tokens for r in rows)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_contamination_against_every_window(spark, docs):
    items = [(1, FOX.upper()), (2, "lazy, dog"), (3, None), (4, "..."), (5, "word " * 12), (5, RAIN[:30])]
    rows = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    windows = {}
    for key, text in items:
        words = contamination.words_of((text or "").encode())
        size = min(10, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[start : start + size]), set()).add(str(key))
    for row in rows:
        words = contamination.words_of((row.text or "").encode())
        hit, ids = set(), set()
        for start in range(len(words)):
            for size in {len(w) for w in windows}:
                if found := windows.get(tuple(words[start : start + size])):
                    hit.update(range(start, start + size))
                    ids |= found
        assert (row.n_words, row.hit_words, row.item_ids) == (len(words), sorted(hit), sorted(ids))


def test_repeated_lines(docs):
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert rows[1].text == FOX and rows[2].text == "" and rows[7].text == "" and rows[3].text == RAIN and rows[4].text is None
    assert line_dedup.drop_repeated_lines(docs.where("doc_id < 0")).count() == 0


def test_similar_lines_meet_inside_a_bucket_of_unlike_lines(spark):
    # Made-up lines of four stock phrases each, any two with at most two phrases in common, and a near copy of each.
    phrases = [" ".join(xxhash.xxh32_hexdigest(f"{i} {k}") for k in range(6)) for i in range(10)]
    chosen = []
    for four in combinations(range(10), 4):
        if all(len({*four} & {*other}) <= 2 for other in chosen):
            chosen.append(four)
    texts = [" ".join(phrases[i] for i in four) + end for four in chosen for end in ("", " now")]
    kept = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in kept if r.text) == list(range(0, len(texts), 2))


def test_lines_that_repeat_themselves_are_similar_at_any_length(spark):
    # Made-up junk lines with the same shingles.
    rows = [(1, "buy this now!! " * 10), (2, "buy this now!! " * 20)]
    kept = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_dropped for r in kept} == {1: 0, 2: 1}


def test_short_lines_and_lines_without_spaces_are_compared(spark):
    # Made-up lines; the second text has near copies of the long ones.
    chinese, tabs, run = "今天的天气非常好我们决定一起去公园散步然后在湖边吃午饭", "first\tsecond\tthird\tfourth\tfifth\tsixth", "0123456789abcdefghijklmnopqrstuvwxyz" * 2
    rows = [
        (1, f"All rights reserved.\n\nok\n{chinese}\n{tabs}\n{run}"), (2, f"All rights reserved.\n\nok\n{chinese}。\n{tabs}!\n-{run}"), (3, " \n\t\nOK"),
    ]
    kept = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in kept} == {1: rows[0][1], 2: "", 3: rows[2][1]}


def test_common_phrases_bring_no_lines_together(spark):
    # Made-up lines of three common phrases and rare words of their own, and a near copy of every tenth.
    phrases = " ".join(xxhash.xxh32_hexdigest(f"common {k}") for k in range(9))
    texts = [f"{phrases} " + " ".join(xxhash.xxh32_hexdigest(f"{i} {k}") for k in range(24)) for i in range(200)]
    rows = [*enumerate(texts), *((1000 + i, f"{texts[i]} now") for i in range(0, 200, 10))]
    lines = spark.createDataFrame(rows, "id long, line string")
    ranked = line_dedup._rarest_first(lines.select("id", line_dedup.signature(F.col("line")).alias("signature"))).collect()
    met = Counter(h for r in ranked for h in r.hashes[: len(r.hashes) - r.needed + 1])
    assert max(met.values()) <= 2
    kept = line_dedup.drop_repeated_lines(lines, "id", "line").collect()
    assert sorted(r.id for r in kept if not r.line) == [1000 + i for i in range(0, 200, 10)]


def test_few_unlike_variants_of_a_line_are_compared(spark, monkeypatch):
    # Made-up variants of one line, of which any two have about two thirds of their shingles in common, and a near copy of each.
    random = np.random.default_rng(3)
    texts = []
    for i in range(60):
        words = [xxhash.xxh32_hexdigest(f"word {k}") for k in range(40)]
        for k in random.choice(40, 3, replace=False):
            words[k] = xxhash.xxh32_hexdigest(f"{i} {k}")
        texts += [" ".join(words), " ".join([*words, "now"])]
    pairs = []
    stored = line_dedup.stored
    monkeypatch.setattr(line_dedup, "stored", lambda frame, name: pairs.append((name, out := stored(frame, name))) or out)
    kept = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    shingles = [{t[i : i + 5] for i in range(len(t) - 4)} for t in texts]
    alike = [(a, b) for a, b in combinations(range(len(texts)), 2) if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])]
    group = {node: component for node, component in connected_components(spark.createDataFrame(alike, "a long, b long")).collect()}
    assert sorted(r.doc_id for r in kept if r.text) == [i for i in range(len(texts)) if group.get(i, i) == i]
    assert [frame.count() for name, frame in pairs if name == "line-pairs"][1] < 2 * len(texts)


def test_remembered_words_take_bounded_memory():
    encoder = TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up words.
    encoder.encode([" ".join(xxhash.xxh32_hexdigest(f"{i}").translate({48 + d: 103 + d for d in range(10)}) for i in range(20_000))])
    entries = [*encoder.words.items(), *encoder.pieces.items()]
    size = sum(sys.getsizeof(x) for entry in entries for x in entry) + sys.getsizeof(encoder.words) + sys.getsizeof(encoder.pieces)
    assert size / len(entries) * REMEMBERED < 250e6


def test_simhash_groups_against_all_pairs(spark, docs):
    assert simhash.simhash(b"A b") == np.array([xxhash.xxh64_intdigest(b"a b", 42)], "<u8").view("<i8")[0]
    random = np.random.default_rng(1)
    base = random.integers(0, 2**63, 60, dtype=np.int64)
    prints = sorted({int(p) ^ (1 << int(a)) ^ (1 << int(b)) for p in base for a, b in random.integers(0, 62, (5, 2))})
    found = dict(simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "simhash long")).collect())
    group = {p: p for p in prints}
    for _ in prints:
        changed = False
        for p in prints:
            least = min(group[q] for q in prints if (p ^ q).bit_count() <= 3)
            changed |= least < group[p]
            group[p] = least
        if not changed:
            break
    assert {p: found.get(p, p) for p in prints} == group
    rows = {r.doc_id: r.component_id for r in simhash.near_duplicates(simhash.with_simhash(docs)).collect()}
    assert rows[2] == 1 and rows[5] == 4 and rows[None] is None
    assert simhash.keep_one(docs).where("doc_id = 3").count() == 1


def test_quality_on_held_out_rows(spark):
    random = np.random.default_rng(2)
    good = [" ".join(random.choice(FOX.split() + RAIN.split(), 30)) for _ in range(200)]
    texts = [text if i % 2 else text.upper().replace(" ", "!! ") for i, text in enumerate(good)] + ["", None]
    rows = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "doc_id long, text string, good int")
    model = quality.train(rows.drop("good"), rows.where("doc_id < 100").select("doc_id", "good"), "good")
    scores = {r.doc_id: (r.score, r.good) for r in quality.score_quality(rows, model).collect()}
    right = [(score >= 0.5) == good for i, (score, good) in scores.items() if 100 <= i < 200]
    assert np.mean(right) > 0.95 and all(0 <= s <= 1 for s, _ in scores.values())
