"""Quality scores from a factorisation machine.

Features of a text are its hashed distinct words, statistics of its structure
and any numeric metadata columns, each statistic as the bin of its value
among the training rows.  A score adds a weight per feature and, for every pair, the
product of two short vectors; by the sum-of-squares identity all pairs
together cost no more than one pass over the features.

The model is fitted on a bounded sample of labelled rows.  It has a fixed
size, so it is sent to the tasks, and scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.llm.frames import ALNUM, map_text, slices, text_values

#: Slots of hashed words.
SLOTS = 1 << 16
#: Length of a feature's vector.
FACTORS = 8
#: Bins of each statistic.
BINS = 16
#: Statistics of a text's structure, see ``structure``.
STATISTICS = 12
#: Most labelled rows that a model is fitted on.
MAX_TRAINING_ROWS = 12_000

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGITS = np.zeros(256, bool)
_DIGITS[48:58] = True
_MARKS = np.zeros(256, bool)
_MARKS[[b for b in b"#$%&*|<>{}[]=_~^\\/@+"]] = True
_STOPS = np.zeros(256, bool)
_STOPS[[b for b in b".,;:!?"]] = True


def structure(text: bytes, words: list[bytes], distinct: int) -> list[float]:
    """Shares of letters, capitals, digits, marks, stops and exclamations; lengths and repetition."""
    size = max(1, len(text))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = text.split(b"\n")
    shares = [int(counts[kind].sum()) / size for kind in (_LETTERS, _UPPER, _DIGITS, _MARKS, _STOPS)]
    return [
        *shares, int(counts[33]) / size, np.log1p(len(text)), len(text) / max(1, len(words)),
        distinct / max(1, len(words)), len(set(lines)) / len(lines), len(text) / len(lines), np.log1p(len(lines)),
    ]


def features(text: bytes) -> tuple[np.ndarray, list[float]]:
    """Slots of the distinct words, and the statistics."""
    words = text.translate(ALNUM).split()
    distinct = set(words)
    slots = np.fromiter((crc32(word) & (SLOTS - 1) for word in distinct), np.int32, len(distinct))
    slots.sort()
    return slots, structure(text, words, len(distinct))


@dataclass
class FactorisationMachine:
    """Weights of words and binned statistics; ``edges`` are the inner bounds of the bins."""

    edges: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def inputs(self, slots: np.ndarray, numbers: list[float]) -> tuple[np.ndarray, np.ndarray]:
        bins = [
            SLOTS + place * (BINS + 1) + (BINS if np.isnan(x) else int(np.searchsorted(edges, x)))
            for place, (x, edges) in enumerate(zip(numbers, self.edges, strict=True))
        ]
        values = np.full(len(slots) + len(bins), 1 / np.sqrt(max(1, len(slots))), np.float32)
        values[len(slots) :] = 1 / np.sqrt(len(bins))
        return np.concatenate((slots, bins)).astype(np.int64), values

    def score(self, slots: np.ndarray, numbers: list[float]) -> float:
        places, values = self.inputs(slots, numbers)
        scaled = self.vectors[places] * values[:, None]
        sums = scaled.sum(axis=0)
        raw = self.bias + self.weights[places] @ values + 0.5 * (sums @ sums - np.vdot(scaled, scaled))
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def fit(rows: list[tuple[np.ndarray, list[float], int]], epochs: int = 12, rate: float = 0.05, seed: int = 0) -> FactorisationMachine:
    """Fit by adaptive gradient steps on batches of the log loss; no rows give a model that scores 0.5.

    Both labels weigh the same in total, however rare one is.
    """
    random = np.random.default_rng(seed)
    numbers = np.array([row[1] for row in rows], float) if rows else np.zeros((1, STATISTICS))
    edges = np.nanquantile(np.where(np.isfinite(numbers), numbers, np.nan), np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    size = SLOTS + numbers.shape[1] * (BINS + 1)
    model = FactorisationMachine(edges, 0.0, np.zeros(size, np.float32), random.normal(0, 0.01, (size, FACTORS)).astype(np.float32))
    labels = np.array([row[2] for row in rows], np.float32)
    if len(set(labels.tolist())) < 2:
        model.bias = 0.0 if not rows else float(8 * labels[0] - 4)
        return model
    share = float(labels.mean())
    weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    inputs = [model.inputs(row[0], row[1]) for row in rows]
    seen = np.full((size, FACTORS + 1), 1e-4, np.float32)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for start in range(0, len(order), 128):
            some = order[start : start + 128]
            places = np.concatenate([inputs[i][0] for i in some])
            values = np.concatenate([inputs[i][1] for i in some])[:, None]
            firsts = np.cumsum([0, *[len(inputs[i][0]) for i in some[:-1]]])
            repeat = np.repeat(np.arange(len(some)), np.diff([*firsts, len(places)]))
            scaled = model.vectors[places] * values
            sums = np.add.reduceat(scaled, firsts)
            linear = np.add.reduceat(model.weights[places] * values[:, 0], firsts)
            raw = model.bias + linear + 0.5 * ((sums**2).sum(1) - np.add.reduceat((scaled**2).sum(1), firsts))
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[some]).astype(np.float32) * weights[some]
            each = error[repeat][:, None] * values
            steps = np.concatenate((each * (sums[repeat] - scaled), each), axis=1)
            used, group = np.unique(places, return_inverse=True)
            total = np.stack([np.bincount(group, steps[:, k], len(used)) for k in range(FACTORS + 1)], axis=1).astype(np.float32)
            total[:, :-1] += 0.002 * len(some) * model.vectors[used] / SLOTS
            seen[used] += total**2
            change = rate * total / np.sqrt(seen[used])
            model.vectors[used] -= change[:, :-1]
            model.weights[used] -= change[:, -1]
            model.bias -= rate * float(error.mean())
    return model


def _known(values: Iterable[float | None]) -> list[float]:
    return [np.nan if value is None else float(value) for value in values]


def train(
    docs: DataFrame, labels: DataFrame, label: str, id_column: str = "doc_id", text: str = "text",
    metadata: list[str] | None = None, max_rows: int = MAX_TRAINING_ROWS,
) -> FactorisationMachine:
    """Fit a model on at most ``max_rows`` labelled documents, chosen by the hash of their id.

    ``labels`` has the id column and a 0/1 column ``label``; null labels are left
    out, and an id with several labels takes their majority, 1 on a tie.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
        .groupBy(id_column).agg((F.avg(label) >= 0.5).cast("int").alias("_label"))
        .orderBy(F.xxhash64(id_column), id_column).limit(max_rows)
    )
    extra = F.array(*[F.col(c).cast("double") for c in metadata or []]).cast("array<double>")
    rows = docs.select(id_column, text, extra.alias("_metadata")).join(F.broadcast(chosen), id_column)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [features(t) for t in text_values(part.column(0))]
            extra = [_known(row) for row in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([slots.tobytes() for slots, _ in found], pa.binary()),
                    pa.array([numbers + more for (_, numbers), more in zip(found, extra, strict=True)], pa.list_(pa.float64())),
                    part.column(2),
                ],
                names=["slots", "numbers", "label"],
            )

    schema = StructType.fromDDL("slots binary, numbers array<double>, label int")
    sample = rows.select(text, "_metadata", "_label").mapInArrow(extract, schema).collect()
    return fit(sorted(((np.frombuffer(r.slots, np.int32), r.numbers, r.label) for r in sample), key=lambda r: (r[2], r[1], r[0].tobytes())))


def score_quality(docs: DataFrame, model: FactorisationMachine, text: str = "text", metadata: list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 to 1: how likely the label is 1.

    Null texts count as empty, and missing metadata has a bin of its own.  A
    column named ``score`` is replaced.
    """

    def scores(texts: list[bytes], *extra: list) -> list[list[float]]:
        found = []
        for place, value in enumerate(texts):
            slots, numbers = features(value)
            found.append(model.score(slots, numbers + _known(column[place] for column in extra)))
        return [found]

    return map_text(docs, text, "score double", [pa.float64()], scores, metadata)
