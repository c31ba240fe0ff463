"""Benchmark decontamination by a prefix-filtered containment join.

An item leaks where a window of its words occurs word for word in a document.
All words of a window must then be in the document, so looking for its rarest word
is enough: the necessary prefix of a set join at full containment.  Words are ordered by
their frequency over all documents.  Where a rare word is met, length and
position bound which windows can lie there, and the words around it decide.

Items are held in blocks of a bounded number of words, each sent to the tasks
as a whole; documents are never shuffled, and a benchmark of any size takes
as many blocks as it needs.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.frames import ALNUM, map_text, slices, text_values

#: Characters of item texts in one block, which bounds what a task holds of the benchmark.
BLOCK_CHARS = 8_000_000

Leads = dict[bytes, list[tuple[int, int, int, int]]]


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(ALNUM).split()


def word_counts(docs: DataFrame, text: str, wanted: set[bytes]) -> dict[bytes, int]:
    """Occurrences of the ``wanted`` words over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for part in slices(batches):
            for value in text_values(part.column(0)):
                total.update(filter(wanted.__contains__, words_of(value)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], names=["word", "n"]
        )

    counted = docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(word): n for word, n in counted.collect()}


def leading_words(items: list[list[bytes]], counts: dict[bytes, int], window: int) -> Leads:
    """For each word that is the rarest of a window: ``(item, place, first start, last start)``.

    ``place`` is the word's place in the item; the windows that it leads begin
    at consecutive places.
    """
    leads: Leads = defaultdict(list)
    for number, words in enumerate(items):
        size = min(window, len(words))
        rank = [(counts.get(word, 0), word, place) for place, word in enumerate(words)]
        found: dict[int, list[int]] = {}
        for start in range(len(words) - size + 1 if words else 0):
            place = min(rank[start : start + size])[2]
            found.setdefault(place, [start, start])[1] = start
        for place, (first, last) in found.items():
            leads[words[place]].append((number, place, first, last))
    return dict(leads)


def occurrences(words: list[bytes], items: list[list[bytes]], leads: Leads, window: int) -> tuple[list[int], list[int]]:
    """Places of the document's words inside an occurring window, sorted, and the numbers of the items hit."""
    hit: set[int] = set()
    numbers: set[int] = set()
    for at in [i for i, word in enumerate(words) if word in leads]:
        for number, place, first, last in leads[words[at]]:
            item = items[number]
            size = min(window, len(item))
            low, high = max(first, place - at), min(last + size, place + len(words) - at)
            if high - low < size:
                continue
            shift = at - place
            left = place
            while left > low and words[left - 1 + shift] == item[left - 1]:
                left -= 1
            right = place + 1
            while right < high and words[right + shift] == item[right]:
                right += 1
            if right - left >= size:
                hit.update(range(left + shift, right + shift))
                numbers.add(number)
    return sorted(hit), sorted(numbers)


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Add where the texts of ``docs`` repeat ``window`` consecutive words of an item.

    New columns (those of the same name are replaced): ``n_words`` int,
    ``hit_words`` array<int>, the sorted places of the words inside an
    occurring window, and ``item_ids`` array<string>, the sorted distinct ids of
    the items with one.  An item with fewer words is a window of its own; items and
    documents without words, null texts included, match nothing.  Items with a
    null id count under the id ``''``.
    """
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    result = map_text(docs, text, "n_words int", [pa.int32()], lambda texts: [[len(words_of(t)) for t in texts]]) if not chars else docs
    found = []
    for block in range(blocks if chars else 0):
        some = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        ids: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for row in some:
            ids[tuple(words_of(row.text.encode()))].add(row.id)
        ids.pop((), None)
        texts = [list(words) for words in ids]
        names = [sorted(each) for each in ids.values()]
        leads = leading_words(texts, word_counts(docs, text, {w for words in texts for w in words}), window)

        def search(values: list[bytes], texts=texts, names=names, leads=leads) -> list[list]:
            sizes, places, hits = [], [], []
            for value in values:
                words = words_of(value)
                hit, numbers = occurrences(words, texts, leads, window)
                sizes.append(len(words))
                places.append(hit)
                hits.append(sorted({name for number in numbers for name in names[number]}))
            return [sizes, places, hits]

        own = (f"_hit_words_{block}", f"_item_ids_{block}")
        found.append(own)
        result = map_text(
            result, text, f"n_words int, {own[0]} array<int>, {own[1]} array<string>",
            [pa.int32(), pa.list_(pa.int32()), pa.list_(pa.string())], search,
        )
    merged = [
        F.array_sort(F.array_distinct(F.flatten(F.array(*[own[i] for own in found])))) if found else F.array().cast(kind)
        for i, kind in enumerate(("array<int>", "array<string>"))
    ]
    return result.withColumns({"hit_words": merged[0], "item_ids": merged[1]}).drop(*[c for own in found for c in own])
