"""Token ids of whole batches of text, looked up piece by piece.

Tokenizers cut a text into pieces, such as words, and encode each piece on its own. Texts repeat
most of their pieces, so the tokenizer's library is asked only for pieces that a worker has not met
before; all others are found and copied with array operations. A found piece is compared with the
text sign by sign, so equal hashes of different pieces can't mix up their tokens.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from tokenizers import Tokenizer

from hourglass.llm.bpe import NEWER_CLASS
from hourglass.llm.words import mixed, spread

KNOWN_PIECES = 1_000_000

OTHER, LETTER, NUMBER, SPACE = range(4)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_QUOTE, _BLANK = ord("'"), ord(" ")
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def sign_kinds() -> np.ndarray:
    """OTHER, LETTER, NUMBER or SPACE for every code point, as the vocabularies' library has them."""
    kinds = np.zeros(0x110000, np.uint8)
    signs = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for kind, name in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\p{White_Space}"), (OTHER, f"[{NEWER_CLASS}]")):
        for found in regex.finditer(f"{name}+", signs):
            kinds[found.start() : found.end()] = kind
    return kinds


def byte_level_cuts(signs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where pieces of byte-level vocabularies begin: runs of letters, numbers, or other signs, each
    with one blank before it; the short English endings; and what is left of white space."""
    n = len(signs)
    kinds = sign_kinds()[signs]
    first = np.zeros(n, bool)
    first[starts] = True
    begins = first.copy()
    begins[1:] |= kinds[1:] != kinds[:-1]
    after_space = np.flatnonzero(begins[1:] & ~first[1:] & (kinds[1:] != SPACE) & (kinds[:-1] == SPACE)) + 1
    begins[after_space - 1] = True
    begins[after_space[signs[after_space - 1] == _BLANK]] = False
    quotes = np.flatnonzero(begins & (signs == _QUOTE))
    if len(quotes):
        padded = np.concatenate([np.where(first, np.uint32(0), signs), np.zeros(3, np.uint32)])  # a text's first sign ends no earlier piece
        open_quotes = np.ones(len(quotes), bool)
        for ending in _ENDINGS:
            fits = open_quotes.copy()
            for at, sign in enumerate(ending, 1):
                fits &= padded[quotes + at] == ord(sign)
            open_quotes &= ~fits
            begins[quotes[fits] + 1] = False
            past = quotes[fits] + 1 + len(ending)
            begins[past[past < n]] = True
    return np.flatnonzero(begins)


def blank_cuts(signs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where runs of blanks begin, and the texts."""
    begins = signs == _BLANK
    begins[1:] &= signs[:-1] != _BLANK
    begins[starts] = True
    return np.flatnonzero(begins)


class _Ragged:
    """Rows of different lengths in one array."""

    def __init__(self) -> None:
        self.values, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def append(self, values: np.ndarray, lengths: np.ndarray) -> None:
        starts = len(self.values) + np.cumsum(lengths) - lengths
        self.values = np.concatenate([self.values, values])
        self.starts, self.lengths = np.concatenate([self.starts, starts]), np.concatenate([self.lengths, lengths])

    def rows(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.lengths[numbers]
        return self.values[spread(self.starts[numbers], lengths)], lengths


class PieceEncoder:
    """Encodes texts whose pieces `cuts` finds. `encode` gives the ids of pieces met for the first
    time, one after another, and how many each has."""

    def __init__(self, cuts: Callable[[np.ndarray, np.ndarray], np.ndarray], encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._cuts, self._encode = cuts, encode
        self._powers = np.ones((2, 1), np.uint64)
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[int, int] = {}
        self._signs, self._tokens = _Ragged(), _Ragged()

    def _hashes(self, signs: np.ndarray, edges: np.ndarray) -> np.ndarray:
        if self._powers.shape[1] <= len(signs):
            steps = np.array([[_BASE], [_INVERSE]], np.uint64).repeat(len(signs) + 1, axis=1)
            steps[:, 0] = 1
            self._powers = np.cumprod(steps, axis=1, dtype=np.uint64)
        sums = np.zeros(len(signs) + 1, np.uint64)
        np.cumsum((signs + np.uint64(1)) * self._powers[0, : len(signs)], out=sums[1:])
        return mixed((sums[edges[1:]] - sums[edges[:-1]]) * self._powers[1, edges[:-1]])

    def _pieces(self, text: str, signs: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Number of each piece; pieces that are new are encoded and kept."""
        found, hashes = pd.factorize(self._hashes(signs, edges))
        example = np.empty(len(hashes), np.int64)
        example[found[::-1]] = np.arange(len(found))[::-1]
        if len(self._numbers) + len(hashes) > KNOWN_PIECES:
            self._forget()
        names = hashes.tolist()
        numbers = np.array([self._numbers.get(name, -1) for name in names], np.int64)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            first, past = edges[example[new]], edges[example[new] + 1]
            self._tokens.append(*self._encode([text[a:b] for a, b in zip(first.tolist(), past.tolist())]))
            numbers[new] = len(self._numbers) + np.arange(len(new))
            self._numbers.update(zip([names[i] for i in new.tolist()], numbers[new].tolist()))
            self._signs.append(signs[spread(first, past - first)], past - first)
        return numbers[found]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the place where each text's ids begin, with one
        more place for the end."""
        text = "".join(texts)
        offsets = np.zeros(len(texts) + 1, np.int64)
        if not text:
            return np.zeros(0, np.uint32), offsets
        signs = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        at = np.cumsum([0, *map(len, texts)])
        filled = np.diff(at) > 0
        edges = np.append(self._cuts(signs, at[:-1][filled]), len(signs))
        numbers = self._pieces(text, signs, edges)
        known, lengths = self._signs.rows(numbers)
        if not np.array_equal(lengths, np.diff(edges)) or not np.array_equal(known, signs):
            ids, counts = self._encode([text[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())])
        else:
            ids, counts = self._tokens.rows(numbers)
        ends = np.append(0, np.cumsum(counts))
        offsets[:] = ends[np.searchsorted(edges, at)]
        return ids, offsets


def piece_ids(tokenizer: Tokenizer, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The library's ids of all pieces, one after another, and how many each has."""
    found = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
    return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))
