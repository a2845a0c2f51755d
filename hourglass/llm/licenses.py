"""Finding licence notices in documents, also reworded or cut ones.

The word runs of each notice are hashed and winnowed: of every few neighbours the smallest hash is
kept, so any long enough common passage holds a kept one. An inverted index of these fingerprints
picks the places of a document where a notice may stand. There the words of notice and document
are aligned within a band around the diagonal, which gives the matched share and the span.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.license_texts import TEMPLATES
from hourglass.llm.words import Splitter, hashed_words, runs_hashed, slices

RUN_WORDS = 3
WINDOW = 2
BAND = 8
COVERAGE = 0.8
# In a shorter notice a single word may name another licence, so all of its words must be there.
SHORT_WORDS = 20
# A notice that is matched well enough shares at least this part of its fingerprints.
PRINTS_SHARED = 1 / 8

_SPLITTER = Splitter.by_kind(lower=True, punctuation=False)


def winnowed(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Positions of the smallest hash, the last of equals, of every `window` neighbours."""
    if len(hashes) <= window:
        return np.array([len(hashes) - 1 - int(np.argmin(hashes[::-1]))] if len(hashes) else [], np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(np.arange(len(views)) + window - 1 - np.argmin(views[:, ::-1], axis=1))


def aligned(template: np.ndarray, words: np.ndarray, band: int = BAND) -> tuple[int, int, int]:
    """Most words that both have in the same order, and the first and past position they span in
    `words`, whose middle `band` may shift. Position i of the template meets i to i + 2 * band."""
    # best[k]: (matches, -start, end) of an alignment that ends before diagonal k.
    best = [(0, 0, 0)] * (2 * band + 1)
    for i, word in enumerate(template.tolist()):
        row = []
        for k in range(2 * band + 1):
            at = i + k
            value = best[k]
            if at < len(words) and words[at] == word:
                n, start, _ = value
                value = (n + 1, start if n else -at, at + 1)
            # Skipping a word of the template moves one diagonal down, one of the text one up.
            if k < 2 * band and best[k + 1][0] > value[0]:
                value = best[k + 1]
            if k and row[-1][0] > value[0]:
                value = row[-1]
            row.append(value)
        best = row
    n, start, end = max(best, key=lambda v: (v[0], v[1] - v[2]))
    return n, -start, end


class LicenseIndex:
    def __init__(self, templates: Sequence[tuple[str, str]]):
        words = hashed_words(pa.array([text for _, text in templates], pa.string()), _SPLITTER)
        self.names = [name for name, _ in templates]
        self.words = [words.hashes[a:b] for a, b in zip(words.offsets, words.offsets[1:])]
        self.longest = max(map(len, self.words), default=0) + BAND
        rows = []
        for number, own in enumerate(self.words):
            runs = runs_hashed(own, RUN_WORDS)
            rows += [(int(runs[at]), number, int(at)) for at in winnowed(runs)]
        self.least = np.bincount([number for _, number, _ in rows], minlength=len(self.words)) * PRINTS_SHARED
        self.short = {number: frozenset(own.tolist()) for number, own in enumerate(self.words) if len(own) < SHORT_WORDS}
        rows.sort()
        self.prints = np.array([r[0] for r in rows], np.uint64)
        self.numbers = np.array([r[1] for r in rows], np.int64)
        self.starts = np.array([r[2] for r in rows], np.int64)
        self.marks = np.zeros(1 << 16, bool)
        self.marks[(self.prints & np.uint64(0xFFFF)).astype(np.int64)] = True

    def notices(self, texts: pa.Array) -> Iterator[tuple[int, str, float, int, int, int]]:
        """(text number, name, matched share, matched words, first and past byte) of each notice."""
        words = hashed_words(texts, _SPLITTER)
        runs = runs_hashed(words.hashes, RUN_WORDS)
        maybe = np.flatnonzero(self.marks[(runs & np.uint64(0xFFFF)).astype(np.int64)])
        first, past = np.searchsorted(self.prints, runs[maybe]), np.searchsorted(self.prints, runs[maybe], "right")
        # Each place with each fingerprint there, as the notice's number and its start in the text.
        times = past - first
        places = np.repeat(maybe, times)
        prints = np.arange(len(places)) + np.repeat(first - (np.cumsum(times) - times), times)
        numbers, starts = self.numbers[prints], places - self.starts[prints]
        line = numbers * (len(words.hashes) + 4 * self.longest) + starts + 2 * self.longest
        ordered = np.sort(line)
        near = np.searchsorted(ordered, line + BAND, "right") - np.searchsorted(ordered, line - BAND)
        likely = np.flatnonzero(near >= self.least[numbers])
        tried: dict[tuple[int, int], int] = {}
        found = []
        for place, number, start in zip(places[likely].tolist(), numbers[likely].tolist(), starts[likely].tolist()):
            text = int(np.searchsorted(words.offsets, place, "right")) - 1
            begin, end = int(words.offsets[text]), int(words.offsets[text + 1])
            # The alignment around an earlier fingerprint of the same notice covers this one.
            if place + RUN_WORDS > end or abs(start - tried.get((text, number), -(1 << 60))) <= BAND // 2:
                continue
            tried[text, number] = start
            template = self.words[number]
            low = start - BAND
            around = np.zeros(len(template) + 2 * BAND, np.uint64)
            lo, hi = max(low, begin), min(low + len(around), end)
            around[lo - low : hi - low] = words.hashes[lo:hi]
            short = self.short.get(number)
            if short and not short.issubset(around.tolist()):
                continue
            n, left, right = aligned(template, around)
            extra = right - left - n
            if n == len(template) and 2 * extra <= n if short else n >= COVERAGE * len(template):
                found.append((text, len(template) - n + extra - n, low + left, low + right, number, n))
        # Of overlapping notices the one counts whose matched words most exceed those that only one side has.
        taken: dict[int, list[tuple[int, int]]] = {}
        for text, _, left, right, number, n in sorted(found):
            spans = taken.setdefault(text, [])
            if all(right <= a or left >= b for a, b in spans):
                spans.append((left, right))
                origin = int(words.text_starts[text])
                yield text, self.names[number], n / len(self.words[number]), n, int(words.starts[left]) - origin, int(words.ends[right - 1]) - origin


def license_notices(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """doc_id, license, coverage (matched share of the notice), n_matched words, and the span
    start_byte to end_byte in the UTF-8 text, for each licence notice in each row of `docs`.

    Case, white space and signs don't count. NULL and empty texts have no notices; repeated rows
    give repeated notices.
    """
    index = LicenseIndex(templates)
    names = ["doc_id", "license", "coverage", "n_matched", "start_byte", "end_byte"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64()])))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for first, texts in slices(batch["text"]):
                rows = [dict(zip(names, (ids[first + text], *rest))) for text, *rest in index.notices(texts)]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, "doc_id long, license string, coverage double, n_matched long, start_byte long, end_byte long")
