"""Which tokens of two tokenizers cover the same bytes of a text.

Tokens end at byte offsets. Both tokenizers' ends are merged along one path: its step d has taken i
ends of the first and d - i of the second. Binary searches along diagonals find where the path
crosses every STEPS-th step, which cuts it into pieces of equal work whatever the texts' lengths.
All pieces of a batch then walk side by side. At each step the next tokens of both sides overlap,
unless both sides have just ended at one byte; there a group ends, whichever pieces it spans.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourglass.llm.bpe import byte_signs
from hourglass.llm.pieces import PieceEncoder, blank_cuts, byte_level_cuts, piece_ids
from hourglass.llm.words import slices, spread
from hourglass.sources.sinks import materialize

STEPS = 1024
# Up to so many linked id pairs, of about 20 bytes each, are broadcast.
BROADCAST_PAIRS = 2_000_000

_SLICE_BYTES = 1 << 20


def path_crossings(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first `d` of all merged numbers are from `a`, for each `d` in `diagonals`.
    Both arrays ascend; of equal numbers, those from `a` come first."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while np.any(open_ := low < high):
        middle = (low + high) >> 1
        taken = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)])
        low, high = np.where(taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low


@dataclass(frozen=True)
class Overlaps:
    """Overlapping tokens by their places on both sides, in text order, with their group's number,
    and the groups of all tokens."""

    a: np.ndarray
    b: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray
    n_groups: int


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, steps: int = STEPS) -> Overlaps:
    """Overlaps of two rows of tokens that cover the same bytes; every token has at least one byte."""
    total = len(a_ends) + len(b_ends)
    if not total:
        none = np.zeros(0, np.int64)
        return Overlaps(none, none, none, none, 0)
    never = np.iinfo(np.int64).max
    a, b = np.concatenate([[0], a_ends, [never]]), np.append(b_ends, never)
    i = path_crossings(a_ends, b_ends, np.arange(0, total, steps))
    j = np.arange(0, total, steps) - i
    taken, linked = np.empty((steps, len(i)), np.int64), np.empty((steps, len(i)), bool)
    for step in range(steps):
        # Pieces that have reached the end stay there; their further steps are cut off below.
        b_end = b[j]
        taken[step] = i
        linked[step] = a[i] < b_end
        from_a = (a[i + 1] <= b_end) & (i < len(a_ends))
        i = i + from_a
        j = np.minimum(j + ~from_a, len(b_ends))
    taken, linked = taken.T.ravel()[:total], linked.T.ravel()[:total]
    at = np.flatnonzero(linked)
    in_a = taken[at]
    in_b = at - in_a
    groups = np.cumsum(~linked)[at]
    a_groups, b_groups = np.empty(len(a_ends), np.int64), np.empty(len(b_ends), np.int64)
    a_groups[in_a], b_groups[in_b] = groups, groups
    return Overlaps(in_a, in_b, a_groups, b_groups, total - len(at))


@dataclass(frozen=True)
class Side:
    """A tokenizer: `encode` gives the ids of texts and where each text's begin; token `i` stands
    for `lengths[i]` bytes of `data` from `starts[i]`."""

    encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], tokens: list[bytes]) -> Side:
        lengths = np.array([len(t) for t in tokens], np.int64)
        return Side(encode, np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths)

    @staticmethod
    def byte_level(data: str) -> Side:
        """The byte-level vocabulary in a tokenizer file's content. Special tokens in texts are plain text."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(data)
        tokenizer.encode_special_tokens = True
        byte_of = {sign: byte for byte, sign in byte_signs().items()}
        tokens = [bytes(byte_of[sign] for sign in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
        return Side.of(PieceEncoder(byte_level_cuts, partial(piece_ids, tokenizer)).encode, tokens)

    @staticmethod
    def blank_prefixed(model: bytes) -> Side:
        """A vocabulary whose model puts a blank before each text and keeps blanks as U+2581. Texts
        must begin with that blank."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        blank = processor.piece_to_id("\u2581")

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            rows = [ids or [blank] for ids in processor.encode([piece[1:] for piece in pieces], num_threads=1)]
            lengths = np.fromiter(map(len, rows), np.int64, len(rows))
            return np.fromiter((i for row in rows for i in row), np.uint32, int(lengths.sum())), lengths

        def covered(token: str) -> bytes:
            byte = re.fullmatch("<0x([0-9A-F]{2})>", token)
            return bytes([int(byte[1], 16)]) if byte else token.replace("\u2581", " ").encode()

        tokens = [covered(processor.id_to_piece(i)) for i in range(processor.vocab_size())]
        return Side.of(PieceEncoder(blank_cuts, encode).encode, tokens)

    def covers(self, ids: np.ndarray, at: np.ndarray, texts: list[bytes]) -> np.ndarray:
        """Of which texts the tokens' bytes are the text's, as is needed to compare ends."""
        ends = np.append(0, np.cumsum(self.lengths[ids]))[at]
        same = np.diff(ends) == np.array([len(t) for t in texts], np.int64)
        data = self.data[spread(self.starts[ids], self.lengths[ids])]
        if same.all():
            unlike = np.flatnonzero(data != np.frombuffer(b"".join(texts), np.uint8))
            same[np.searchsorted(ends, unlike, "right") - 1] = False
            return same
        return np.array([data[a:b].tobytes() == t for a, b, t in zip(ends, ends[1:], texts)], bool)


@dataclass(frozen=True)
class Aligned:
    """Per text of a batch the number of tokens of both sides, of groups and of links, the groups'
    digest. `pairs` has the distinct linked id pairs of all texts, each `first << 32 | second`, with
    their number of links and the place of their text."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    digests: list[str]
    pairs: np.ndarray
    pair_links: np.ndarray
    pair_texts: np.ndarray


def _numbers_followed_by(signs: str, n: int) -> np.ndarray:
    """The decimal numbers below `n` with each sign behind them, eight bytes each."""
    return np.array([f"{i}{sign}" for sign in signs for i in range(n)], "S8").view(np.uint64)


class Aligner:
    """Aligns the tokens that two tokenizers give the same texts."""

    def __init__(self, a: Side, b: Side):
        if max(len(a.lengths), len(b.lengths)) > 10**7:
            raise ValueError("ids of more than seven digits")
        self.a, self.b = a, b
        self._a_names = _numbers_followed_by(",|", len(a.lengths)).reshape(2, -1)
        self._b_names = _numbers_followed_by(",;\n", len(b.lengths)).reshape(3, -1)

    def align(self, texts: list[str]) -> Aligned:
        """Align texts with one blank put before each. Empty texts, and those whose bytes the tokens
        don't keep, have no tokens."""
        texts = [f" {t}" if t else "" for t in texts]
        (a, a_at), (b, b_at) = self.a.encode(texts), self.b.encode(texts)
        data = [t.encode() for t in texts]
        kept = self.a.covers(a, a_at, data) & self.b.covers(b, b_at, data)
        if not kept.all():
            a, a_at = _only(a, a_at, kept)
            b, b_at = _only(b, b_at, kept)
        n = len(texts)
        found = overlaps(np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b]))
        text_of_a = np.repeat(np.arange(n), np.diff(a_at))
        text_of_link = text_of_a[found.a]
        last_a = np.append(found.a_groups[1:] != found.a_groups[:-1], True)[: len(a)]
        last_b = np.append(found.b_groups[1:] != found.b_groups[:-1], True)[: len(b)]
        return Aligned(
            np.diff(a_at),
            np.diff(b_at),
            np.bincount(text_of_a[last_a], minlength=n),
            np.bincount(text_of_link, minlength=n),
            self._digests(a, b, b_at, found, last_a, last_b, text_of_a, n),
            *_distinct_pairs(a[found.a], b[found.b], text_of_link, (len(self.a.lengths), len(self.b.lengths))),
        )

    def _digests(self, a, b, b_at, found: Overlaps, last_a, last_b, text_of_a, n: int) -> list[str]:
        """sha256 of `a1,a2|b1;a3|b2,b3`: each group's ids of both sides, in order."""
        ends = last_b.astype(np.int64)
        ends[b_at[1:][np.diff(b_at) > 0] - 1] = 2
        a_before = np.cumsum(np.bincount(found.a_groups, minlength=found.n_groups))
        b_before = np.append(0, np.cumsum(np.bincount(found.b_groups, minlength=found.n_groups)))
        names = np.empty(len(a) + len(b), np.uint64)
        names[np.arange(len(a)) + b_before[found.a_groups]] = self._a_names[last_a.astype(np.int64), a]
        names[np.arange(len(b)) + a_before[found.b_groups]] = self._b_names[ends, b]
        written = names.view(np.uint8)
        lines = iter(written[written != 0].tobytes().split(b"\n"))
        filled = np.bincount(text_of_a, minlength=n) > 0
        return [hashlib.sha256(next(lines)).hexdigest() if has else "" for has in filled.tolist()]


def _only(ids: np.ndarray, at: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(at)
    return ids[np.repeat(kept, counts)], np.append(0, np.cumsum(counts * kept))


def _distinct_pairs(a: np.ndarray, b: np.ndarray, texts: np.ndarray, sizes: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of each text in ascending order, how often each occurs, and their texts."""
    n_pairs = sizes[0] * sizes[1]
    keys = np.sort(texts * n_pairs + a.astype(np.int64) * sizes[1] + b)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    found_a, found_b = np.divmod(keys[first] % n_pairs, sizes[1])
    return found_a << 32 | found_b, np.diff(np.append(first, len(keys))), keys[first] // n_pairs


_ALIGNED = (
    "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, pair_links array<int>"
)


@lru_cache(maxsize=1)
def _aligner(byte_level: str, blank_prefixed: bytes) -> Aligner:
    return Aligner(Side.byte_level(byte_level), Side.blank_prefixed(blank_prefixed))


def aligned_texts(docs: DataFrame, byte_level: str, blank_prefixed: bytes) -> DataFrame:
    """Align the tokens of each row's `text`: columns doc_id, n_a, n_b, n_groups, n_links,
    groups_sha256, and the distinct linked id pairs (`pairs`, each `a << 32 | b`) with their number
    of links in the text (`pair_links`).

    `byte_level` and `blank_prefixed` are the contents of the two vocabularies' files. NULL and empty
    texts, and those whose bytes the tokens don't keep, have no tokens. Repeated rows give repeated
    results; other columns are left out.
    """
    files = docs.sparkSession.sparkContext.broadcast((byte_level, blank_prefixed))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for first, texts in slices(batch["text"], _SLICE_BYTES):
                found = aligner.align([t or "" for t in texts.to_pylist()])
                offsets = np.searchsorted(found.pair_texts, np.arange(len(texts) + 1)).astype(np.int32)
                columns = [
                    batch["doc_id"][first : first + len(texts)],
                    *(pa.array(x.astype(np.int64)) for x in (found.n_a, found.n_b, found.n_groups, found.n_links)),
                    pa.array(found.digests, pa.string()),
                    pa.ListArray.from_arrays(offsets, found.pairs),
                    pa.ListArray.from_arrays(offsets, found.pair_links.astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(part.split()[0] for part in _ALIGNED.split(", "))])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(align, f"doc_id long, {_ALIGNED}")


def pair_documents(aligned: DataFrame) -> DataFrame:
    """How many texts link each pair of ids (`pair`, `n_docs`), and whether no other pair with the
    same first id is linked in more (`best`)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n_docs"))
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n_docs").alias("most"))
    same_a = F.shiftright(counts["pair"], 32) == highest["a"]
    return counts.join(highest, same_a).select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def with_corpus_links(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Add to aligned texts how many of their links are the corpus-wide most common ones of their
    first id (`n_best`), and the sum of all links' numbers of documents (`count_sum`).

    The table of id pairs is broadcast if it has at most `broadcast_pairs` rows; else both sides are
    shuffled by pair.
    """
    stored = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    pairs = materialize(pair_documents(stored), "linked-ids")
    if pairs.count() <= broadcast_pairs:
        pairs = F.broadcast(pairs)
    links = stored.select("row", F.explode(F.arrays_zip("pairs", "pair_links")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.pair_links").alias("times"))
    sums = (
        links.join(pairs, "pair")
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    )
    none = F.lit(0).cast("long")
    return stored.join(sums, "row", "left").drop("row").withColumns({name: F.coalesce(name, none) for name in ("n_best", "count_sum")})
