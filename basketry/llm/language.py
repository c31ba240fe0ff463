"""Language identification by Bayesian fusion of evidence.

The posterior of a language multiplies three things:

* the likelihood of the text, from hashed byte trigrams counted per language;
* the likelihood of the declared language (from markup or a metadata field), which is
  right with probability ``DECLARED_RIGHT``;
* the prior of the host, which is the host's own share of languages smoothed towards
  that of its address suffix, which is smoothed towards that of the whole table.

All counts come from grouped aggregation over all rows with a declared language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.frames import LOWER, map_text, slices, stored, text_values

#: Slots of hashed trigrams.
SLOTS = 1 << 16
#: Languages need this share of the declared rows, so there are at most 1,000.
MIN_SHARE = 0.001
DECLARED_RIGHT = 0.9
#: Rows' worth of the level above in a smoothed share.
HOST_WEIGHT, SUFFIX_WEIGHT = 20.0, 100.0
#: Most trigrams whose evidence is counted as independent; longer texts are averaged down to it.
EVIDENCE = 60.0
#: A letter, or a byte of a character beyond ASCII.
_LETTER = re.compile(rb"[A-Za-z\x80-\xff]")


def trigrams(text: bytes) -> np.ndarray:
    """Slot of every three successive bytes, with A-Z lower-cased."""
    codes = np.frombuffer(b" " + text.translate(LOWER) + b" ", np.uint8).astype(np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA6B)) ^ (codes[2:] * np.uint32(0xC2B2AE35))
    return ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)).astype(np.int64)


@dataclass
class LanguageModel:
    """Languages and, for each, the log probability of every trigram slot relative to the average language."""

    languages: list[str]
    logs: np.ndarray


def train(docs: DataFrame, declared: str, text: str = "text") -> LanguageModel:
    """Count the trigrams of all texts under their declared languages; rows that declare none are left out."""
    known = docs.select(F.col(declared).alias("lang"), F.col(text).alias("text")).where("lang is not null")
    shares = known.groupBy("lang").count()
    total = shares.agg(F.sum("count")).first()[0] or 0
    languages = sorted(r.lang for r in shares.where(F.col("count") >= total * MIN_SHARE).collect())
    places = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(languages), SLOTS), np.int64)
        for part in slices(batches):
            by_place: dict[int, list[bytes]] = {}
            for lang, value in zip(part.column(0).to_pylist(), text_values(part.column(1)), strict=True):
                if lang in places:
                    by_place.setdefault(places[lang], []).append(value)
            for place, values in by_place.items():
                found[place] += np.bincount(trigrams(b" ".join(values)), minlength=SLOTS)
        place, slot = np.nonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place.astype(np.int32)), pa.array(slot.astype(np.int32)), pa.array(found[place, slot])],
            names=["place", "slot", "n"],
        )

    counts = np.zeros((len(languages), SLOTS))
    table = known.mapInArrow(count, "place int, slot int, n long").groupBy("place", "slot").agg(F.sum("n").alias("n")).toArrow()
    if languages:
        counts[table["place"].to_numpy(), table["slot"].to_numpy()] = table["n"].to_numpy()
    shares = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * SLOTS)
    return LanguageModel(languages, (np.log(shares) - np.log(shares).mean(0)).astype(np.float32) if languages else counts)


def host_priors(rows: DataFrame, languages: list[str], declared: str, host: str, suffix: str | None = None) -> DataFrame:
    """``(host, prior)``: smoothed shares of the languages for each host, in the order of ``languages``."""
    wanted = rows.select(
        F.coalesce(F.col(host), F.lit("")).alias("host"),
        (F.coalesce(F.col(suffix), F.lit("")) if suffix else F.lit("")).alias("suffix"),
        F.col(declared).alias("lang"),
    )
    if not languages:
        return wanted.select("host", "suffix", F.array().cast("array<double>").alias("prior")).distinct()
    sums = [F.coalesce(F.sum((F.col("lang") == lang).cast("double")), F.lit(0.0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    hosts = wanted.groupBy("host", "suffix").agg(*sums)
    again = [F.sum(f"n{i}").alias(f"s{i}") for i in range(len(languages))]
    suffixes = hosts.groupBy("suffix").agg(*again)
    overall = list(suffixes.agg(*[F.coalesce(F.sum(f"s{i}"), F.lit(0.0)) for i in range(len(languages))]).first() or [])
    total = sum(overall)

    def smoothed(counts: list[Column], above: list[Column], weight: float) -> list[Column]:
        whole = sum(counts, F.lit(weight))
        return [(n + weight * p) / whole for n, p in zip(counts, above, strict=True)]

    every = [F.lit((n + 1) / (total + len(languages))) for n in overall]
    by_suffix = smoothed([F.col(f"s{i}") for i in range(len(languages))], every, SUFFIX_WEIGHT)
    by_host = smoothed([F.col(f"n{i}") for i in range(len(languages))], by_suffix, HOST_WEIGHT)
    joined = hosts.join(suffixes, "suffix")
    return joined.select("host", "suffix", F.array(*by_host).cast("array<double>").alias("prior"))


def identify(
    docs: DataFrame, model: LanguageModel, priors: DataFrame, declared: str, host: str, suffix: str | None = None, text: str = "text"
) -> DataFrame:
    """Add ``language``, the likeliest one, and ``confidence``, its posterior probability.

    A row without declared language, host or suffix is judged by the rest.  A text
    without letters has no language (null, confidence 0), and so has every row if
    no row of the training table declares one.  Columns of these names are replaced.
    """
    languages, logs = model.languages, model.logs
    places = {lang: i for i, lang in enumerate(languages)}
    wrong = (1 - DECLARED_RIGHT) / max(1, len(languages) - 1)

    def fuse(texts: list[bytes], tongues: list[str | None], shares: list[list[float] | None]) -> list[list]:
        best, sure = [], []
        for value, tongue, share in zip(texts, tongues, shares, strict=True):
            if not languages or not _LETTER.search(value):
                best.append(None)
                sure.append(0.0)
                continue
            slots = trigrams(value)
            belief = logs[:, slots].sum(1, dtype=np.float64) * min(1.0, EVIDENCE / len(slots))
            if share:
                belief += np.log(share)
            if tongue in places:
                belief += np.log([DECLARED_RIGHT if lang == tongue else max(wrong, 1e-9) for lang in languages])
            odds = np.exp(belief - belief.max())
            place = int(odds.argmax())
            best.append(languages[place])
            sure.append(float(odds[place] / odds.sum()))
        return [best, sure]

    names = {"language", "confidence"} - {declared, host, suffix, text}
    kept = docs.select(*[docs[f"`{c}`"] for c in docs.columns if c.lower() not in names])
    by = [F.coalesce(kept[host], F.lit("")) == priors["host"]]
    by.append((F.coalesce(kept[suffix], F.lit("")) if suffix else F.lit("")) == priors["suffix"])
    prepared = kept.join(priors, by, "left").select(*[kept[f"`{c}`"] for c in kept.columns], priors["prior"].alias("_prior"))
    return map_text(
        prepared, text, "language string, confidence double", [pa.string(), pa.float64()], fuse, [declared, "_prior"]
    ).drop("_prior")


def identify_languages(docs: DataFrame, declared: str, host: str, suffix: str | None = None, text: str = "text") -> DataFrame:
    """Fit the text model and the priors on ``docs`` itself, then add ``language`` and ``confidence``."""
    model = train(docs, declared, text)
    priors = stored(host_priors(docs, model.languages, declared, host, suffix), "host-priors")
    return identify(docs, model, priors, declared, host, suffix, text)
