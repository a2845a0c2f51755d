"""Finding passages of benchmark items in documents.

A document is read through windows as long as an item. Each window that holds a shingle of an item
of that length gets a SimHash of its words; other windows share nothing with any item. An index of
the items by four blocks of their SimHash returns every item within RADIUS bits: if two hashes
differ in at most 15 bits, some block differs in at most 3. The candidates are then compared
exactly: the shingles of window and item, weighted by how often they occur, must agree to 3/4.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.words import SHINGLE_WORDS, Splitter, Words, distinct, hashed_words, runs_hashed, slices, spread

SIMILARITY = 0.75
RADIUS = 15
BLOCKS = 4
# Items are taken this many at a time, so the index that goes to the executors stays below 100 MB.
ITEMS_PER_PASS = 4_000
# SimHashes are made for windows that begin in a stretch of so many words.
WINDOWS_AT_ONCE = 1 << 15

_SPLITTER = Splitter.by_space()
_FLIPS = np.array([sum(1 << b for b in bits) for r in range(RADIUS // BLOCKS + 1) for bits in combinations(range(16), r)], np.int64)
_BITS = np.arange(64, dtype=np.uint64)


def simhashes(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SimHash of the runs of words that begin at `starts`: each bit as most words have it."""
    sums = np.zeros((len(words) + 1, 64), np.int32)
    np.cumsum((words[:, None] >> _BITS) & np.uint64(1), axis=0, out=sums[1:], dtype=np.int32)
    most = 2 * (sums[starts + sizes] - sums[starts]) > sizes[:, None]
    return (most.astype(np.uint64) << _BITS).sum(1, dtype=np.uint64)


def similarities(runs: list[int], starts: list[int], n: int, item: Counter) -> Iterator[float]:
    """Shared weight over the weight of both, for an item and the windows of `n` shingles that begin
    at `starts`, in ascending order. Each window is counted from what it adds to the one before."""
    found, both, at = Counter(), 0, -n
    for start in starts:
        if start - at >= n:
            found = Counter(runs[start : start + n])
            both = sum((found & item).values())
        else:
            for shingle in runs[at:start]:
                both -= found[shingle] <= item[shingle]
                found[shingle] -= 1
            for shingle in runs[at + n : start + n]:
                both += found[shingle] < item[shingle]
                found[shingle] += 1
        at = start
        yield both / (n + item.total() - both)


def windows(place: np.ndarray, length: np.ndarray, size: int, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of all windows that hold a shingle of `size` words at one of the places, as
    long as given there, each once and in ascending order of length and start."""
    order = np.lexsort((place, length))
    place, length = place[order], length[order]
    last = np.minimum(place, np.maximum(0, n_words - length))
    first = np.maximum(0, np.minimum(place - length + size, last))
    # Ranges of starts overlap where hits are close; each takes what the one before has left.
    follows = length[1:] == length[:-1]
    first[1:] = np.where(follows, np.maximum(first[1:], last[:-1] + 1), first[1:])
    count = np.maximum(0, last - first + 1)
    return spread(first, count), np.repeat(length, count)


@dataclass(frozen=True)
class _Lookup:
    """Values of many sorted keys, as ranges of one array."""

    keys: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(keys: np.ndarray, values: np.ndarray) -> _Lookup:
        order = np.lexsort((values, keys))
        return _Lookup(keys[order], values[order])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in `keys`, value) of every match."""
        first, past = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        count = past - first
        at = np.repeat(np.arange(len(keys)), count)
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return at, self.values[np.repeat(first, count) + within]


class ItemIndex:
    """Index of items with the same shingle size: SHINGLE_WORDS, or the length of shorter items."""

    def __init__(self, size: int, ids: list[int], items: list[np.ndarray]):
        self.size, self.ids = size, ids
        self.lengths = np.array([len(i) for i in items])
        self.weights = [Counter(runs_hashed(i, size).tolist()) for i in items]
        shingles = np.array([(s, n) for w, n in zip(self.weights, self.lengths.tolist()) for s in w], np.uint64).reshape(-1, 2)
        self.shingles = _Lookup.of(shingles[:, 0], shingles[:, 1].astype(np.int64))
        self.marks = np.zeros(1 << 20, bool)
        self.marks[(self.shingles.keys & np.uint64(len(self.marks) - 1)).astype(np.int64)] = True
        flat = np.concatenate(items)
        self.hashes = simhashes(flat, np.cumsum(self.lengths) - self.lengths, self.lengths)
        number = np.repeat(np.arange(len(items)), len(_FLIPS))
        self.blocks = [_Lookup.of((self._block(self.hashes, b)[:, None] ^ _FLIPS).ravel(), number) for b in range(BLOCKS)]

    @staticmethod
    def _block(hashes: np.ndarray, block: int) -> np.ndarray:
        return ((hashes >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)

    def near(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in `hashes`, item) of all pairs within RADIUS bits."""
        found = [lookup.find(self._block(hashes, b)) for b, lookup in enumerate(self.blocks)]
        at, item = (np.concatenate(x) for x in zip(*found))
        pairs = distinct(at * len(self.ids) + item)
        at, item = pairs // len(self.ids), pairs % len(self.ids)
        close = np.bitwise_count(hashes[at] ^ self.hashes[item]) <= RADIUS
        return at[close], item[close]

    def passages(self, words: Words) -> Iterator[tuple[int, int, float, int, int]]:
        """(text number, item id, similarity, first word, number of words) of the best window for
        each text and item."""
        runs = runs_hashed(words.hashes, self.size)
        maybe = np.flatnonzero(self.marks[(runs & np.uint64(len(self.marks) - 1)).astype(np.int64)])
        hit, length = self.shingles.find(runs[maybe])
        place = maybe[hit]
        text = np.searchsorted(words.offsets, place, "right") - 1
        inside = place + self.size <= words.offsets[text + 1]
        place, length, text = place[inside], length[inside], text[inside]
        for number in distinct(text):
            begin, end = (int(x) for x in words.offsets[number : number + 2])
            own = text == number
            yield from self._in_text(int(number), words.hashes[begin:end], runs[begin:end], place[own] - begin, length[own])

    def _in_text(self, number: int, words: np.ndarray, runs: np.ndarray, place: np.ndarray, length: np.ndarray):
        start, length = windows(place, length, self.size, len(words))
        size = np.minimum(length, len(words))
        near = []
        part = np.cumsum(np.append(True, (length[1:] != length[:-1]) | (start[1:] // WINDOWS_AT_ONCE != start[:-1] // WINDOWS_AT_ONCE)))
        for own in np.split(np.arange(len(start)), np.flatnonzero(np.diff(part)) + 1):
            low, high = int(start[own[0]]), int(start[own[-1]] + size[own[-1]])
            at, item = self.near(simhashes(words[low:high], start[own] - low, size[own]))
            fits = self.lengths[item] == length[own[0]]
            near.append(np.stack([item[fits], start[own[at[fits]]]]))
        items, starts = np.concatenate(near, axis=1)
        listed = runs.tolist() if len(items) else []
        for i in distinct(items).tolist():
            n = min(int(self.lengths[i]), len(words))
            found = np.sort(starts[items == i]).tolist()
            value, first = max(zip(similarities(listed, found, n - self.size + 1, self.weights[i]), (-f for f in found)))
            if value >= SIMILARITY:
                yield number, self.ids[i], value, -first, n


def _indexes(rows: list) -> list[ItemIndex]:
    texts = pa.array([r["text"] for r in rows], pa.string())
    words = hashed_words(texts, _SPLITTER)
    by_size: dict[int, tuple[list[int], list[np.ndarray]]] = {}
    for row, first, past in zip(rows, words.offsets, words.offsets[1:]):
        if past > first:
            ids, items = by_size.setdefault(min(SHINGLE_WORDS, int(past - first)), ([], []))
            ids.append(row["item_id"])
            items.append(words.hashes[first:past])
    return [ItemIndex(size, *found) for size, found in by_size.items()]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, similarity, first_word, n_words and passage: the best match of each
    benchmark item in each row of `docs` that holds a near copy of it.

    Words are parted by ASCII white space and compared with A-Z lower-cased. NULL and empty texts
    and items match nothing; repeated rows and items give repeated matches.
    """
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long, passage string"
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    passes = -(-items.count() // ITEMS_PER_PASS) or 1
    found = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        shared = docs.sparkSession.sparkContext.broadcast(_indexes(rows))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["doc_id"].to_pylist()
                for first, texts in slices(batch["text"]):
                    words = hashed_words(texts, _SPLITTER)
                    out = []
                    for index in shared.value:
                        for number, item, value, at, n in index.passages(words):
                            word = int(words.offsets[number]) + at
                            passage = words.data[words.starts[word] : words.ends[word + n - 1]].tobytes().decode()
                            out.append((ids[first + number], item, value, at, n, passage))
                    if out:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], schema=types)

        names = [part.split()[0] for part in schema.split(", ")]
        types = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.string()])))
        part = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, schema)
        found = part if found is None else found.unionByName(part)
    return found
