"""Token ids of whole texts, with ids of repeated words looked up instead of encoded again.

A byte-pair tokenizer first cuts a text into words and encodes each by
itself.  A text can therefore be cut at any place where the tokenizer cuts
anyway, and each distinct part encoded once per worker.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np

#: Words and pieces remembered by one worker, about 250 MB; beyond that it starts anew.
REMEMBERED = 1_200_000

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A space before white space: such texts are cut only before a space and a visible character.
_BLANKS = re.compile(r" \s")
_BEFORE_WORD = re.compile(r"(?= \S)")
#: Parts that may be cut between letters and other characters: no apostrophe, no other script, no two blanks.
_PLAIN = re.compile(rf"(?!.*\s\s)[\x20-\x26\x28-\x7e\n{_LETTERS}]+", re.S)
#: A word that is encoded alike alone and in a row of such words, a space before each.
_WORD = re.compile(rf"[{_LETTERS}]+")
#: Words encoded in one row; the calls cost more than the words.
ROW_WORDS = 200
_PIECES = re.compile(rf" ?[{_LETTERS}]+|[^{_LETTERS}]+?(?= ?[{_LETTERS}]|\Z)", re.S)


class TokenIds:
    """Encodes texts as packed little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        #: Whether words end with a token of their own kind; otherwise they begin with one that holds the space.
        self.marks_ends = any(token.endswith("</w>") for token in vocabulary)
        self.marks = np.zeros(1 + max(vocabulary.values()), bool)
        for token, place in vocabulary.items():
            self.marks[place] = token.endswith("</w>") if self.marks_ends else token.startswith("Ġ")
        self.line_break = vocabulary.get("Ċ", -1)
        self.pieces: dict[str, bytes] = {}
        #: Ids of a space and the word.
        self.words: dict[str, bytes] = {}

    def _ids(self, parts: Iterable[str]) -> list[bytes]:
        """Ids of texts that hold no place to cut but those between letters and other characters."""
        cut = [_PIECES.findall(part) if _PLAIN.fullmatch(part) else (part,) for part in parts]
        new = set(chain.from_iterable(cut)).difference(self.pieces)
        self.pieces.update(self._encode_rows(list(filter(_WORD.fullmatch, new)), "\n"))
        spaced = [piece[1:] for piece in new if piece[:1] == " " and _WORD.fullmatch(piece, 1)]
        self.words.update(self._encode_rows([word for word in spaced if word not in self.words], " "))
        self.pieces.update([(" " + word, self.words[word]) for word in spaced if word in self.words])
        new = list(new.difference(self.pieces))
        for start in range(0, len(new), 2000):
            some = new[start : start + 2000]
            for piece, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self.pieces[piece] = array("I", found.ids).tobytes()
        find = self.pieces.__getitem__
        return [find(own[0]) if len(own) == 1 else b"".join(map(find, own)) for own in cut]

    def _encode_rows(self, plain: list[str], blank: str) -> list[tuple[str, bytes]]:
        """Ids of plain words behind a space, or behind a line break whose own token is left out.

        Many words are encoded in a row, and the ids cut where words begin or end.  A
        row with another number of cuts than words is left to be encoded word by word.
        """
        known = []
        rows = [plain[start : start + ROW_WORDS] for start in range(0, len(plain), ROW_WORDS)]
        joined = [blank + blank.join(row) for row in rows]
        for row, found in zip(rows, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            breaks = blank == "\n" and not self.marks_ends
            marked = np.flatnonzero(ids == self.line_break if breaks else self.marks[ids])
            cuts = [0, *(4 * marked + 4).tolist()] if self.marks_ends else [*(4 * marked).tolist(), 4 * len(ids)]
            if len(cuts) == len(row) + 1 and cuts[0] == 0 and cuts[-1] == 4 * len(ids):
                packed, skip = ids.tobytes(), 4 * breaks
                known += [(word, packed[a + skip : b]) for word, a, b in zip(row, cuts, cuts[1:])]
        return known

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text; an empty text has none."""
        if len(self.words) + len(self.pieces) > REMEMBERED:
            self.words.clear()
            self.pieces.clear()
        firsts, rests = [], []
        for text in texts:
            if _BLANKS.search(text):
                first, *rest = _BEFORE_WORD.split(text)
                rest = [part[1:] for part in rest]
            else:
                first, *rest = text.split(" ")
            firsts.append(first)
            rests.append(rest)
        new = set().union(*rests).difference(self.words)
        self.words.update(self._encode_rows(list(filter(_WORD.fullmatch, new)), " "))
        new = list(new.difference(self.words))
        self.words.update(zip(new, self._ids([" " + word for word in new]), strict=True))
        find = self.words.__getitem__
        return [first + b"".join(map(find, rest)) for first, rest in zip(self._ids(firsts), rests, strict=True)]


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The tokenizer of this worker process for the file ``path``."""
    return TokenIds(path)
