"""Fill-in-the-middle training texts, cut out of seekable compressed frames.

A text is stored as zstandard frames of FRAME_CHARS code points that decompress on their own, with
the running number of code points at each frame's end. To move its middle to the end, only the two
frames that a cut goes through are decompressed; all others change places as they are. The result is
a row of frames again: joined, their data are one valid zstandard stream of the whole output.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRAME_CHARS = 1 << 14
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

_FRAMES = T.StructType([T.StructField("data", T.ArrayType(T.BinaryType())), T.StructField("ends", T.ArrayType(T.LongType()))])


@dataclass
class Frames:
    """Compressed parts of a text and the number of code points up to the end of each."""

    data: list[bytes] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)

    @staticmethod
    def of(text: str) -> Frames:
        frames = Frames()
        for start in range(0, len(text), FRAME_CHARS):
            frames.add(text[start : start + FRAME_CHARS])
        return frames

    @property
    def n(self) -> int:
        return self.ends[-1] if self.ends else 0

    def add(self, text: str) -> None:
        if text:
            self.data.append(_zstd()[0].compress(text.encode()))
            self.ends.append(self.n + len(text))

    def extend(self, other: Frames) -> None:
        n = self.n
        self.data += other.data
        self.ends += [n + end for end in other.ends]

    def text(self, frame: int) -> str:
        return _zstd()[1].decompress(self.data[frame]).decode()

    def texts(self) -> Iterator[str]:
        return map(self.text, range(len(self.data)))

    def part(self, start: int, stop: int) -> Frames:
        """Code points `start` to `stop`. Frames that lie in the range as a whole are not decompressed."""
        found = Frames()
        frame = bisect_right(self.ends, start)
        while start < stop:
            begin, end = self.ends[frame - 1] if frame else 0, self.ends[frame]
            if start == begin and end <= stop:
                found.data.append(self.data[frame])
                found.ends.append(found.n + end - begin)
            else:
                found.add(self.text(frame)[start - begin : min(stop, end) - begin])
            start, frame = end, frame + 1
        return found


@lru_cache(maxsize=1)
def _zstd() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()


def middle_last(text: Frames, form: str, first: int, second: int) -> Frames:
    """The text with the part between the two cuts moved to its end, and a mark before each part."""
    if form == "plain":
        return text
    parts = {PREFIX: (0, first), SUFFIX: (second, text.n), MIDDLE: (first, second)}
    output = Frames()
    for mark in (SUFFIX, PREFIX, MIDDLE) if form == "spm" else (PREFIX, SUFFIX, MIDDLE):
        output.add(mark)
        output.extend(text.part(*parts[mark]))
    return output


def original(output: Frames, form: str) -> Frames:
    """The text that `middle_last` was given. Its parts hold no marks, so each mark is a frame of its own."""
    if form == "plain":
        return output
    starts = [0, *output.ends]
    marks = [(output.text(i), i) for i, end in enumerate(output.ends) if end - starts[i] == len(PREFIX)]
    marks = [(mark, i) for mark, i in marks if mark in (PREFIX, SUFFIX, MIDDLE)]
    stops = [i for _, i in marks[1:]] + [len(output.ends)]
    parts = {mark: output.part(output.ends[i], starts[stop]) for (mark, i), stop in zip(marks, stops)}
    text = Frames()
    for mark in (PREFIX, MIDDLE, SUFFIX):
        text.extend(parts[mark])
    return text


def _rows(frames: pd.DataFrame) -> Iterator[Frames]:
    return (Frames(list(data), np.asarray(ends).tolist()) for data, ends in zip(frames["data"], frames["ends"]))


def _columns(rows: Iterable[Frames]) -> pd.DataFrame:
    return pd.DataFrame([(row.data, row.ends) for row in rows], columns=["data", "ends"])


@F.pandas_udf(_FRAMES)
def text_frames(texts: pd.Series) -> pd.DataFrame:
    """Frames of a text column; NULL is empty."""
    return _columns(Frames.of(text or "") for text in texts)


@F.pandas_udf(_FRAMES)
def _middle_last(frames: pd.DataFrame, forms: pd.Series, firsts: pd.Series, seconds: pd.Series) -> pd.DataFrame:
    return _columns(map(middle_last, _rows(frames), forms, firsts, seconds))


@F.pandas_udf(_FRAMES)
def original_frames(output: pd.DataFrame, forms: pd.Series) -> pd.DataFrame:
    """Frames of the text before its middle was moved."""
    return _columns(map(original, _rows(output), forms))


@F.pandas_udf(T.StringType())
def frames_sha256(frames: pd.DataFrame) -> pd.Series:
    """Digest of the text in UTF-8, decompressed frame by frame."""
    return pd.Series([_digest(row) for row in _rows(frames)], dtype=object)


def _digest(frames: Frames) -> str:
    digest = hashlib.sha256()
    for text in frames.texts():
        digest.update(text.encode())
    return digest.hexdigest()


@F.pandas_udf(T.StringType())
def frames_text(frames: pd.DataFrame) -> pd.Series:
    """The whole text of a frames column."""
    return pd.Series(["".join(row.texts()) for row in _rows(frames)], dtype=object)


def framed_texts(docs: DataFrame) -> DataFrame:
    """doc_id, the text's `frames`, and whether it contains one of the marks (`marked`).

    Store this table once; each run over it can then cut the texts elsewhere. NULL texts are empty and
    have no frames. Repeated rows stay; other columns are left out.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    return docs.select("doc_id", text_frames(text).alias("frames"), marked.alias("marked"))


def _drawn(seed: int, doc_id: Column) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the doc_id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(framed: DataFrame, seed: int = 1) -> DataFrame:
    """Move the middle of each framed text to its end: doc_id, n, form, prefix_chars, middle_chars
    and the `output` frames.

    Two cuts drawn from `seed` and doc_id fall anywhere in the n code points. The form is psm (prefix,
    suffix, middle), for SUFFIX_FIRST_PERCENT of the texts spm (suffix, prefix, middle), and plain for
    PLAIN_PERCENT of them, for empty texts and for those that contain a mark. Plain texts stay as they
    are, without counts.
    """
    one, two, plain, order = _drawn(seed, F.col("doc_id"))
    n = F.coalesce(F.try_element_at("frames.ends", F.lit(-1)), F.lit(0))
    form = (
        F.when((F.col("n") == 0) | F.col("marked") | (plain % 100 >= 100 - PLAIN_PERCENT), "plain")
        .when(order % 100 < SUFFIX_FIRST_PERCENT, "spm")
        .otherwise("psm")
    )
    cuts = [one % (F.col("n") + 1), two % (F.col("n") + 1)]
    cut = framed.withColumn("n", n).select("doc_id", "frames", "n", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"))
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        "n",
        "form",
        F.when(moved, F.col("first")).alias("prefix_chars"),
        F.when(moved, F.col("second") - F.col("first")).alias("middle_chars"),
        _middle_last("frames", "form", "first", "second").alias("output"),
    )
