"""The class model: contexts, classes of all words, and scores against a plain version."""

import math
import random

import numpy as np
import pytest

from basketry.llm import class_lm


@pytest.fixture(scope="module")
def texts(spark):
    # Made-up sentences: each animal and each place occurs a few times only, all with one ending.
    rng = random.Random(3)
    animals, places = [f"a{i:03}xyz" for i in range(150)], [f"p{i:03}xyz" for i in range(150)]
    rows = [(i, " ".join(f"The {rng.choice(animals)} sleeps in {rng.choice(places)} ." for _ in range(8))) for i in range(150)]
    return spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string"), animals, places


def test_rare_words_are_classed_by_their_contexts(texts):
    docs, animals, places = texts
    model = class_lm.train(docs)
    found = {bytes(r.word).decode(): r["class"] for r in model.words.collect()}
    assert len(found) == model.distinct and sum(r.n for r in model.words.collect()) == model.tokens
    assert not {found[a] for a in animals if a in found} & {found[p] for p in places if p in found}


@pytest.mark.parametrize("held_share", [1e-6, 0.01])
def test_scores_against_a_plain_version(spark, texts, monkeypatch, held_share):
    monkeypatch.setattr(class_lm, "HELD_SHARE", held_share)
    docs, *_ = texts
    model = class_lm.train(docs)
    words = {bytes(r.word): (r.n, r["class"]) for r in model.words.collect()}
    before = class_lm.Contexts({w: b for w, (_, _, b) in model.held.items()}, model.endings)
    ending = class_lm.Contexts({}, model.endings)
    gains = model.transitions - model.emissions
    new = spark.createDataFrame([(1, "The a001xyz sleeps somewhere new"), (2, None), (3, "p002xyz p003xyz unseen")], "doc_id long, text string")
    for row in class_lm.score(new, model).collect():
        expected, last = 0.0, class_lm.END
        for word in class_lm.words_of((row.text or "").encode()):
            n, kind = words.get(word, (0, ending[word]))
            expected += math.log10(n + class_lm.SMOOTHING) + gains[before[last], kind]
            last = word
        assert row.score == pytest.approx(expected, rel=1e-5)


def test_best_class_has_the_largest_likelihood():
    rng = np.random.default_rng(4)
    left, right = rng.integers(1, 50, (2, 5, 5)).astype(float)
    before, after = rng.integers(0, 4, (2, 9, 5))
    size = left.sum(0) + 5 * class_lm.SMOOTHING
    for i, best in enumerate(class_lm.best_classes(before, after, left, right)):
        likely = [sum(before[i, k] * math.log((left[k, c] + 0.1) / size[c]) + after[i, k] * math.log((right[c, k] + 0.1) / size[c]) for k in range(5)) for c in range(5)]
        assert best == int(np.argmax(likely))


def test_empty_table(texts):
    docs, *_ = texts
    none = docs.where("doc_id < 0")
    assert class_lm.score(none, class_lm.train(none)).count() == 0
    assert class_lm.score(docs, class_lm.train(none)).count() == docs.count()
