"""A class-based bigram language model with classes from exchange clustering.

``P(word | word before) = P(class | class before) * P(word | class)``.

1. Exchange clustering gives frequent words, and the endings of all others, the
   classes that raise the likelihood of the training text most, one move at a time.
2. Sweeps over the whole vocabulary follow.  Each counts the classes around every word by
   a grouped aggregation, and moves all words at once to the class that raises the
   likelihood most, judged by the class matrix of the sweep before.

So every word of the training texts has a class from its own contexts, kept in a table
with its count.  Only unseen words are judged by their ending, and so are very
rare ones where they are the word before.  Words with a minimum share of the
tokens, of which there can't be many, are sent to the tasks; the others are
joined, so nothing that grows with the vocabulary is ever held in one place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.frames import LOWER, map_text, slices, stored, text_values

#: Ends every text; no word can equal it.
END = b"\n"
#: Words with at least this share of the tokens take part in the first clustering by themselves: at most 2,000.
OWN_SHARE = 1 / 2_000
#: Words with at least this share are looked up in the tasks: at most 1,000,000.
HELD_SHARE = 1e-6
#: Groups of endings for all other words in the first clustering.
ENDINGS = 512
CLASSES = 48
SWEEPS = 8
#: Sweeps over the whole vocabulary.
WORD_SWEEPS = 2
#: Added to every count.
SMOOTHING = 0.1
#: Weight of the class's overall share in a class transition.
BACKOFF = 5.0


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, then the end of the text."""
    words = text.translate(LOWER).split()
    words.append(END)
    return words


class Units(dict):
    """Unit of each frequent word; any other word has that of its last three bytes."""

    def __missing__(self, word: bytes) -> int:
        return -1 - (crc32(word[-3:]) & (ENDINGS - 1))


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``(word, n)`` over all texts, with one ``END`` each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], names=["word", "n"]
            )

        for part in slices(batches):
            for value in text_values(part.column(0)):
                total.update(words_of(value))
            if len(total) > 400_000:
                yield counted()
                total.clear()
        yield counted()

    return docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pair_counts(docs: DataFrame, text: str, units: dict[bytes, int], size: int) -> np.ndarray:
    """How often each unit follows each other one, as a matrix."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, held, length = Units(units), [], 0

        def counted() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], names=["pair", "n"])

        for part in slices(batches):
            for value in text_values(part.column(0)):
                words = words_of(value)
                found = np.fromiter(map(find.__getitem__, words), np.int64, len(words)) % size
                held.append(np.concatenate(([find[END]], found[:-1])) * size + found)
                length += len(words)
            if length > 4_000_000:
                yield counted()
                held, length = [], 0
        if held:
            yield counted()

    table = docs.select(text).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(size * size, np.float64)
    matrix[table["pair"].to_numpy()] = table["n"].to_numpy()
    return matrix.reshape(size, size)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each unit, from the counts of adjacent units.

    Starts with the most frequent units in classes of their own.  Each sweep
    takes every unit out of its class and puts it where the likelihood of
    the class bigrams is largest.
    """
    size = len(pairs)
    total = pairs.sum(0) + pairs.sum(1)
    order = np.argsort(-total, kind="stable")
    member = np.empty(size, np.int64)
    member[order] = np.arange(size) % classes
    columns = np.ascontiguousarray(pairs.T)
    among = np.zeros((classes, classes))
    np.add.at(among, (member[:, None], member[None, :]), pairs)
    for _ in range(sweeps):
        moved = 0
        for unit in order[total[order] > 0]:
            own, self_pairs = member[unit], pairs[unit, unit]
            after = np.bincount(member, pairs[unit], classes)
            before = np.bincount(member, columns[unit], classes)
            after[own] -= self_pairs
            before[own] -= self_pairs
            among[own] -= after
            among[:, own] -= before
            among[own, own] -= self_pairs
            kept, corner = _xlogx(among), np.diag(among)
            rows = _xlogx(among + after) - kept
            cols = _xlogx(among + before[:, None]) - kept
            gain = rows.sum(1) - np.diag(rows) + cols.sum(0) - np.diag(cols)
            gain += _xlogx(corner + after + before + self_pairs) - np.diag(kept)
            for sums, more in ((among.sum(1) + before, after), (among.sum(0) + after, before)):
                gain -= _xlogx(sums + more.sum() + self_pairs) - _xlogx(sums)
            best = int(np.argmax(gain))
            if gain[best] <= gain[own] + 1e-9:
                best = int(own)
            moved += best != own
            member[unit] = best
            among[best] += after
            among[:, best] += before
            among[best, best] += self_pairs
        if moved * 200 < size:
            break
    return member


class Contexts(dict):
    """Class of each word as the one before or after another; words that are not held have that of their ending."""

    def __init__(self, held: dict[bytes, int], endings: np.ndarray):
        super().__init__(held)
        self.endings = endings.tolist()

    def __missing__(self, word: bytes) -> int:
        return self.endings[-1 - (crc32(word[-3:]) & (ENDINGS - 1))]


def word_contexts(docs: DataFrame, text: str, held: dict[bytes, int], endings: np.ndarray) -> DataFrame:
    """``(word, around, n)``: how often each word stands between two classes.

    ``around[i]`` is the class before times ``CLASSES`` plus the class after, ``n[i]`` its count.
    Texts follow on each other's ends.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = Contexts(held, endings)
        places: dict[bytes, int] = {}
        found: list[np.ndarray] = []
        length = 0

        def counted() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            word, around = np.divmod(keys, CLASSES * CLASSES)
            words = pa.array(list(places), pa.binary()).take(pa.array(word))
            return pa.RecordBatch.from_arrays([words, pa.array(around.astype(np.int32)), pa.array(n.astype(np.int64))], names=["word", "around", "n"])

        for part in slices(batches):
            for value in text_values(part.column(0)):
                words = words_of(value)
                kinds = np.fromiter(map(find.__getitem__, words), np.int64, len(words))
                own = np.fromiter([places.setdefault(word, len(places)) for word in words], np.int64, len(words))
                found.append((own * CLASSES + np.roll(kinds, 1)) * CLASSES + np.roll(kinds, -1))
                length += len(words)
            if length > 4_000_000 or len(places) > 400_000:
                yield counted()
                places, found, length = {}, [], 0
        if found:
            yield counted()

    # Both aggregations use the one shuffle by word.
    rows = docs.select(text).mapInArrow(count, "word binary, around int, n long").repartition("word")
    summed = rows.groupBy("word", "around").agg(F.sum("n").alias("n"))
    pairs = summed.groupBy("word").agg(F.collect_list(F.struct("around", "n")).alias("pairs"))
    return pairs.select("word", F.col("pairs.around").alias("around"), F.col("pairs.n").alias("n"))


def best_classes(before: np.ndarray, after: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Class of each word that raises the likelihood most, while all others stay where they are.

    ``before`` and ``after`` count the classes around each word, a row each; ``left[b, c]`` and
    ``right[c, a]`` count class ``c`` after ``b`` and before ``a``.
    """
    size = np.log(left.sum(0) + SMOOTHING * len(left))
    return np.argmax(before @ (np.log(left + SMOOTHING) - size) + after @ (np.log(right + SMOOTHING).T - size), axis=1)


def with_classes(contexts: DataFrame, left: np.ndarray, right: np.ndarray) -> DataFrame:
    """Add ``class``, the best one for each word of ``contexts``."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 4096):
            around, n = part.column(1), part.column(2)
            rows = np.repeat(np.arange(part.num_rows), np.diff(around.offsets.to_numpy()))
            first, last = np.divmod(around.flatten().to_numpy(), CLASSES)
            counts = n.flatten().to_numpy()
            sides = [np.bincount(rows * CLASSES + side, counts, part.num_rows * CLASSES).reshape(-1, CLASSES) for side in (first, last)]
            chosen = pa.array(best_classes(*sides, left, right).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*part.columns, chosen], names=["word", "around", "n", "class"])

    return contexts.mapInArrow(choose, "word binary, around array<int>, n array<long>, class int")


def class_matrices(classed: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counts of each class after, and before, each other one."""
    rows = classed.select("class", F.explode(F.arrays_zip("around", "n")).alias("pair")).groupBy("class", "pair.around").agg(F.sum("pair.n").alias("n"))
    table = rows.toArrow()
    kind, n = table["class"].to_numpy(), table["n"].to_numpy()
    first, last = np.divmod(table["around"].to_numpy(), CLASSES)
    left, right = np.zeros((CLASSES, CLASSES)), np.zeros((CLASSES, CLASSES))
    np.add.at(left, (first, kind), n)
    np.add.at(right, (kind, last), n)
    return left, right


@dataclass
class ClassModel:
    """``words`` holds the count and class of every word; the rest is of bounded size.

    ``held`` has count, class and class as the word before for words with a minimum share of the tokens.
    """

    words: DataFrame
    tokens: int
    distinct: int
    held: dict[bytes, tuple[int, int, int]]
    endings: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


def train(docs: DataFrame, text: str = "text") -> ClassModel:
    """Fit the model on all texts of ``docs``; null counts as empty."""
    counts = stored(word_counts(docs, text), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    own = [bytes(r.word) for r in counts.where(F.col("n") >= max(1, tokens * OWN_SHARE)).orderBy(F.desc("n"), "word").collect()]
    units = {word: i for i, word in enumerate(dict.fromkeys([END, *own]))}
    pairs = pair_counts(docs, text, units, len(units) + ENDINGS)
    member = exchange(pairs)
    left = np.zeros((CLASSES, CLASSES))
    np.add.at(left, (member[:, None], member[None, :]), pairs)
    right, endings = left, member[-ENDINGS:]

    kinds = {word: int(member[unit]) for word, unit in units.items()}
    for _ in range(WORD_SWEEPS):
        before = kinds
        classed = stored(with_classes(word_contexts(docs, text, before, endings), left, right), "word-classes")
        left, right = class_matrices(classed)
        words = classed.select("word", F.aggregate("n", F.lit(0).cast("long"), lambda x, y: x + y).alias("n"), "class")
        held = words.where(F.col("n") >= tokens * HELD_SHARE).toArrow()
        kinds = dict(zip(held["word"].to_pylist(), held["class"].to_pylist(), strict=True))

    share = (left.sum(0) + 1) / (left.sum() + CLASSES)
    transitions = np.log10((left + BACKOFF * share) / (left.sum(1, keepdims=True) + BACKOFF))
    sizes = np.zeros(CLASSES)
    for row in words.groupBy("class").count().collect():
        sizes[row[0]] = row[1]
    emissions = np.log10(left.sum(0) + SMOOTHING * (sizes + 1))
    as_before = Contexts(before, endings)
    known = {word: (n, kinds[word], as_before[word]) for word, n in zip(held["word"].to_pylist(), held["n"].to_pylist(), strict=True)}
    return ClassModel(words, tokens, distinct, known, endings, transitions, emissions)


def score(docs: DataFrame, model: ClassModel, text: str = "text") -> DataFrame:
    """Add the log10 probability of every text, and the unigram one to compare it with.

    New columns (those of the same name are replaced): ``n_tokens`` with the
    end, ``n_known``, ``base_score`` of single words, ``score`` of the class
    model and ``perplexity``.  Null counts as empty.
    """
    places = {word: i for i, word in enumerate(model.held)}
    values = np.array(list(model.held.values()), np.int64).reshape(-1, 3)
    log_count = np.log10(values[:, 0] + SMOOTHING)
    member, as_before = (np.concatenate((values[:, i], model.endings)) for i in (1, 2))
    # What a class adds to a word's log probability after each other class.
    gains = model.transitions - model.emissions
    start = int(as_before[places[END]]) if END in places else 0

    def parts(texts: list[bytes]) -> list[list]:
        find = Units(places)
        sizes, known, logs, classes, rare = [], [], [], [], []
        for value in texts:
            words = words_of(value)
            found = np.fromiter(map(find.__getitem__, words), np.int64, len(words))
            before = np.concatenate(([start], as_before[found[:-1]]))
            gain = gains[before, member[found]]
            here = found >= 0
            sizes.append(len(words))
            known.append(int(here.sum()))
            logs.append(float(log_count[found[here]].sum()))
            classes.append(float(gain[here].sum()))
            rare.append([{"word": words[i], "before": int(before[i]), "unseen": float(gain[i])} for i in np.flatnonzero(~here)])
        return [sizes, known, logs, classes, rare]

    results = ("n_tokens", "n_known", "base_score", "score", "perplexity")
    fields = "n_tokens long, _known long, _logs double, _classes double, _rare array<struct<word: binary, before: int, unseen: float>>"
    one = pa.struct([("word", pa.binary()), ("before", pa.int32()), ("unseen", pa.float32())])
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(one)]
    kept = docs.select(*[docs[f"`{c}`"] for c in docs.columns if c.lower() not in results])
    scored = stored(map_text(kept, text, fields, kinds, parts).withColumn("_row", F.monotonically_increasing_id()), "text-scores")
    table = [(b, c, float(gains[b, c])) for b in range(CLASSES) for c in range(CLASSES)]
    after = F.broadcast(docs.sparkSession.createDataFrame(table, "before int, class int, gain double"))  # 2,304 rows.
    log = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
    looked_up = (
        scored.select("_row", F.inline("_rare"))
        .join(model.words.where(F.col("n") < model.tokens * HELD_SHARE), "word", "left").join(after, ["before", "class"], "left")
        .groupBy("_row").agg(F.sum(log).alias("_more_logs"), F.sum(F.coalesce("gain", "unseen")).alias("_more_classes"), F.count("n").alias("_more_known"))
    )

    def both(name: str, more: str) -> Column:
        return F.col(name) + F.coalesce(more, F.lit(0))

    logs = both("_logs", "_more_logs")
    base = logs - F.col("n_tokens") * F.log10(F.lit(model.tokens + SMOOTHING * (model.distinct + 1)))
    full = logs + both("_classes", "_more_classes")
    return scored.join(looked_up, "_row", "left").select(
        *kept.columns, "n_tokens", both("_known", "_more_known").alias("n_known"), base.alias("base_score"),
        full.alias("score"), F.pow(F.lit(10.0), -full / F.col("n_tokens")).alias("perplexity"),
    )
