"""Hashing the words of whole Arrow batches of text at once.

A word's hash is a polynomial in its bytes modulo 2**64. Prefix sums of the byte terms give the
hash of every word of a batch from two lookups, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = b"\t\n\x0b\x0c\r "


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all of their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass(frozen=True)
class Splitter:
    """How bytes form words: a word is a longest run of bytes of one kind; kind 0 separates."""

    kinds: bytes
    folded: bytes

    @staticmethod
    def by_space(lower: bool = True) -> Splitter:
        """Words between ASCII white space, with A-Z lower-cased if `lower`."""
        return Splitter(bytes(0 if b in _SPACES else 1 for b in range(256)), _folded(lower))

    @staticmethod
    def by_kind(lower: bool, punctuation: bool = True) -> Splitter:
        """Runs of letters and digits; runs of other signs are words too if `punctuation`."""
        sign = 2 if punctuation else 0
        kind = lambda b: 1 if b >= 0x80 or chr(b).isalnum() else 0 if b in _SPACES else sign
        return Splitter(bytes(map(kind, range(256))), _folded(lower))

    def apply(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Kind and folded value of every byte."""
        text = raw.tobytes()
        return np.frombuffer(text.translate(self.kinds), np.uint8), np.frombuffer(text.translate(self.folded), np.uint8)


def _folded(lower: bool) -> bytes:
    # NUL would not count in a sum; 0xFF never occurs in UTF-8.
    table = bytes([0xFF, *range(1, 256)])
    return table.lower() if lower else table


@dataclass
class _Powers:
    up: np.ndarray = field(default_factory=lambda: np.ones(1, np.uint64))
    down: np.ndarray = field(default_factory=lambda: np.ones(1, np.uint64))

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))


_POWERS = _Powers()


@dataclass(frozen=True)
class Words:
    """Words of a batch. Text `i` has the words `offsets[i]` to `offsets[i + 1]`; `starts` and
    `ends` are byte positions in `data`, in which text `i` begins at `text_starts[i]`. `stems` has
    the hashes of the words cut to each asked-for number of bytes."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    data: np.ndarray
    stems: tuple[np.ndarray, ...] = ()

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and where each begins; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1] if len(filled) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, at


def slices(texts: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """Parts of a batch with at most `limit` bytes of text, or one text, and where each begins.

    Arrays made from a part take a multiple of its text's size; a whole batch may be too much.
    """
    _, at = text_bytes(texts)
    first = 0
    while first < len(texts):
        past = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, texts[first:past]
        first = past


def _pieces(data: np.ndarray, at: np.ndarray, splitter: Splitter):
    """Ranges of about PIECE_BYTES that never cut a word: they end where a text or a word ends."""
    begin, last = int(at[0]), int(at[-1])
    while begin < last:
        end = min(begin + PIECE_BYTES, last)
        if end < last:
            text_end = int(at[np.searchsorted(at, end, "right") - 1])
            if text_end > begin:
                end = text_end
            else:
                gaps = np.flatnonzero(splitter.apply(data[begin:end])[0] == 0)
                while not len(gaps) and end < last:
                    end = min(end + PIECE_BYTES, int(at[np.searchsorted(at, begin, "right")]))
                    gaps = np.flatnonzero(splitter.apply(data[begin:end])[0] == 0)
                    if end in at:
                        break
                end = begin + int(gaps[-1]) + 1 if len(gaps) and end not in at else end
        yield begin, end
        begin = end


def hashed_words(texts: pa.Array, splitter: Splitter, stem_bytes: tuple[int, ...] = ()) -> Words:
    """Hash every word of every text; equal words have equal hashes in any batch."""
    data, at = text_bytes(texts)
    hashes, starts, ends = [], [], []
    stems: list[list[np.ndarray]] = [[] for _ in stem_bytes]
    for begin, end in _pieces(data, at, splitter):
        raw = data[begin:end]
        n = len(raw)
        _POWERS.reach(n + 1)
        kind, folded = splitter.apply(raw)
        change = np.ones(n + 1, bool)
        np.not_equal(kind[1:], kind[:-1], out=change[1:n])
        inner = at[np.searchsorted(at, begin, "right") : np.searchsorted(at, end, "left")]
        change[inner - begin] = True
        edges = np.flatnonzero(change)
        words = kind[edges[:-1]] > 0
        first, past = edges[:-1][words], edges[1:][words]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(folded * _POWERS.up[:n], out=sums[1:])
        hashes.append(mixed((sums[past] - sums[first]) * _POWERS.down[first]))
        for size, found in zip(stem_bytes, stems):
            found.append(mixed((sums[np.minimum(past, first + size)] - sums[first]) * _POWERS.down[first]))
        starts.append(first + begin)
        ends.append(past + begin)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    first = join(starts, np.int64)
    return Words(join(hashes, np.uint64), np.searchsorted(first, at), first, join(ends, np.int64), at[:-1], data, tuple(join(x, np.uint64) for x in stems))


_PLACES = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def runs_hashed(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words, at most SHINGLE_WORDS."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += words[k : k + n] * _PLACES[k]
    return mixed(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; several times faster than np.unique."""
    ordered = np.sort(values)
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return ordered[new]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges (start, start + length), one range after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def shingle_sets(words: Words) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its SHINGLE_WORDS-word shingles. A text with fewer
    words has its whole sequence as its one shingle; a text without words has none."""
    runs = runs_hashed(words.hashes, SHINGLE_WORDS)
    sets = []
    for first, past in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if past - first >= SHINGLE_WORDS:
            sets.append(distinct(runs[first : past - SHINGLE_WORDS + 1]))
        else:
            sets.append(runs_hashed(words.hashes[first:past], past - first) if past > first else runs[:0])
    return sets
