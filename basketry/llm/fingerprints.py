"""Document fingerprints: bottom-k sketches of hashed word shingles, in DataFrame functions only.

A sketch is the sorted array of the ``SIZE`` smallest distinct hashes of a
text's shingles.  Sketches merge (the sketch of a union comes from the
sketches of its parts) and estimate resemblance, containment and the number of
distinct shingles.  All functions take and return columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.llm.frames import bound

#: Hashes kept; the standard error of a resemblance is at most 0.5 / sqrt(SIZE).
SIZE = 128
#: Words of a shingle.
SHINGLE = 5


def sketch(text: Column, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """The sketch of a text column, an array<long>.

    Words are cut at blanks, tabs and line breaks.  A text of fewer than
    ``shingle`` words is one shingle; null counts as empty, whose only shingle is ``''``.
    """
    words = F.split(F.translate(F.coalesce(text, F.lit("")), "\n\t", "  "), " ")

    def hashes(at: Column) -> Column:
        each = F.transform(
            F.sequence(F.lit(0), F.size(at) - shingle), lambda i: F.xxhash64(*[F.get(at, i + k) for k in range(shingle)])
        )
        return F.when(F.size(at) < shingle, F.array(F.xxhash64(F.concat_ws(" ", at)))).otherwise(each)

    return F.slice(F.sort_array(F.array_distinct(bound(words, hashes))), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of the union of both shingle sets."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity of the shingle sets."""
    return bound(merge(a, b, size), lambda union: F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union))


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    span = F.element_at(sketch, -1).cast("double") + F.lit(2.0**63)
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) * F.lit(2.0**64) / span)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.least(F.lit(1.0), shared / distinct_shingles(a, size))


def as_text(sketch: Column) -> Column:
    """A sketch as text: its hashes as 16 hexadecimal digits each, packed in base 64."""
    return F.base64(F.unhex(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")))
