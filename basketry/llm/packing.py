"""Hierarchical packing of documents into context windows of several lengths.

Windows have a power of two of tokens, from the longest context down to a
shortest tier.  A document is routed to the smallest tier that holds it; one
longer than the longest window first fills whole windows.  Each tier opens
windows with its own documents and fills their gaps with the longest shorter
ones that fit, cutting a document only where none fits.  What is left at the end
of a batch is cut at its binary digits.  Every window is therefore full, and
no token is padding.

Windows of a tier are dealt into step groups of equal count whose attention
cost (the sum of squared piece lengths) is about the same.

Each task packs the rows it reads in batches of bounded size, so documents
are never shuffled and a lost task is simply run again.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from basketry.llm.frames import slices, text_values
from basketry.llm.token_ids import token_ids

#: Tokens packed together; a task holds about this many at once.
BATCH_TOKENS = 2_000_000

#: (document, start in it, length)
Piece = tuple[int, int, int]


class _ByLength:
    """Pieces by length; finds the longest one within a limit."""

    def __init__(self) -> None:
        self.pieces: dict[int, list[Piece]] = {}
        self.lengths = 0

    def add(self, piece: Piece) -> None:
        self.pieces.setdefault(piece[2], []).append(piece)
        self.lengths |= 1 << piece[2]

    def longest(self, limit: int) -> Piece | None:
        length = (self.lengths & ((1 << (limit + 1)) - 1)).bit_length() - 1
        return self._take(length) if length > 0 else None

    def shortest(self) -> Piece | None:
        return self._take((self.lengths & -self.lengths).bit_length() - 1) if self.lengths else None

    def _take(self, length: int) -> Piece:
        some = self.pieces[length]
        piece = some.pop()
        if not some:
            self.lengths ^= 1 << length
        return piece


def pack(lengths: Iterable[int], longest: int, shortest: int = 128) -> list[list[Piece]]:
    """Windows for documents of these lengths; both bounds are powers of two, and every window is full."""
    windows: list[list[Piece]] = []
    waiting = _ByLength()
    for document, length in enumerate(lengths):
        start = 0
        while length - start >= longest:
            windows.append([(document, start, longest)])
            start += longest
        if length > start:
            waiting.add((document, start, length - start))
    size = longest
    while waiting.lengths:
        piece = waiting.longest(size)
        if size > shortest and piece[2] <= size // 2:
            waiting.add(piece)
            size //= 2
            continue
        window, gap = [piece], size - piece[2]
        while gap and waiting.lengths:
            piece = waiting.longest(gap)
            if piece is None:
                document, start, length = waiting.shortest()
                piece = (document, start, gap)
                waiting.add((document, start + gap, length - gap))
            window.append(piece)
            gap -= piece[2]
        windows += [window] if not gap else _binary(window, size - gap)
    return windows


def _binary(pieces: list[Piece], total: int) -> list[list[Piece]]:
    """Cut the pieces into full windows of the powers of two that sum to ``total``."""
    windows = []
    rest = pieces[::-1]
    for bit in reversed(range(total.bit_length())):
        room = total & (1 << bit)
        window = []
        while room:
            document, start, length = rest.pop()
            taken = min(room, length)
            window.append((document, start, taken))
            if length > taken:
                rest.append((document, start + taken, length - taken))
            room -= taken
        if window:
            windows.append(window)
    return windows


def step_groups(windows: list[list[Piece]], per_step: int) -> list[int]:
    """A step number per window: one tier and up to ``per_step`` windows each, of about equal attention cost."""
    tiers: dict[int, list[tuple[int, int]]] = {}
    for number, window in enumerate(windows):
        cost = sum(length * length for _, _, length in window)
        tiers.setdefault(sum(length for _, _, length in window), []).append((cost, number))
    steps, first = [0] * len(windows), 0
    for tier in sorted(tiers, reverse=True):
        members = sorted(tiers[tier], reverse=True)
        count = -(-len(members) // per_step)
        for place, (_, number) in enumerate(members):
            turn, step = divmod(place, count)
            steps[number] = first + (count - 1 - step if turn % 2 else step)
        first += count
    return steps


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    id_column: str = "doc_id",
    text: str = "text",
    longest: int = 1024,
    end_id: int = 0,
    per_step: int = 8,
) -> DataFrame:
    """Tokenize and pack all documents; one row per piece of a document.

    Columns: the id column, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (packed little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the window), ``tier`` (the window's length) and
    ``step_group``.  ``end_id`` follows every document, so an empty or null text is
    one token.  ``tokenizer`` defaults to the byte-level file in TOKENIZER_DIR.
    Rows with repeated or null ids are packed each for itself.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = docs.select(id_column, text)
    numbers = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, tier int, step_group long"
    schema = StructType([rows.schema[0], *StructType.fromDDL(numbers)])
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(path)
        next_window = next_step = TaskContext.get().partitionId() << 36
        held_ids: list[pa.Array] = []
        tokens: list[bytes] = []
        size = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_window, next_step
            windows = pack([len(t) // 4 for t in tokens], longest)
            steps = step_groups(windows, per_step)
            keys = pa.concat_arrays(held_ids)
            for begin in range(0, len(windows), 512):
                out: list[tuple] = []
                for number in range(begin, min(begin + 512, len(windows))):
                    offset, tier = 0, sum(piece[2] for piece in windows[number])
                    for document, start, length in windows[number]:
                        whole = tokens[document]
                        out.append((
                            document, start, length, whole[4 * start : 4 * (start + length)], len(whole) // 4,
                            next_window + number, offset, tier, next_step + steps[number],
                        ))
                        offset += length
                columns = list(zip(*out, strict=True))
                arrays = [keys.take(pa.array(columns[0], pa.int64()))]
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                arrays += [pa.array(c, k) for c, k in zip(columns[1:], kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)
            next_window += len(windows)
            next_step += max(steps) + 1

        for part in slices(batches):
            encoded = encoder.encode([t.decode("utf-8", "replace") for t in text_values(part.column(1))])
            tokens += [ids + end for ids in encoded]
            held_ids.append(part.column(0))
            size += sum(map(len, encoded)) // 4
            if size >= BATCH_TOKENS:
                yield from packed()
                held_ids, tokens, size = [], [], 0
        if tokens:
            yield from packed()

    return rows.mapInArrow(run, schema)
