"""Token ids of a corpus as flat binary files that a training job can map into memory.

The corpus is cut into shards by ranges of doc_id. A shard is three files: `<shard>.ids` with the
ids of its documents one after another as little-endian unsigned integers (16 bits if the
vocabulary fits, else 32), `<shard>.offsets` with one more 64-bit number than documents, and
`<shard>.docs` with the 64-bit doc_ids. Offsets count from the shard's first id; the table in
`shards` has each shard's base, the number of ids in all shards before it.

The folder must be one that every node mounts. A task writes under a name of its own and then
renames its files, so a task that runs again leaves the same shard.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from hourglass.llm.pieces import PieceEncoder, byte_level_cuts, piece_ids
from hourglass.llm.words import slices

# Stands in the files for a NULL doc_id.
NO_DOC = np.iinfo(np.int64).min

_SHARD = "shard int, n_docs long, n_tokens long"
_SLICE_BYTES = 1 << 22
_BATCH_IDS = 1 << 21


class _Encoder:
    """Encodes texts with the tokenizers library: piece by piece if the tokenizer is a byte-level
    one, since texts repeat most of their pieces, else text by text."""

    def __init__(self, data: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(data)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parsed = json.loads(data)
        cut = parsed["pre_tokenizer"] or {}
        self.by_piece = parsed["normalizer"] is None and cut.get("type") == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]
        self.added = [t["content"] for t in parsed["added_tokens"]]
        self.pieces = PieceEncoder(byte_level_cuts, partial(piece_ids, self.tokenizer))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and where each text's ids begin and end. Texts with special tokens are
        left to the library as a whole."""
        whole = [not self.by_piece or any(a in t for a in self.added) for t in texts]
        ids, at = self.pieces.encode(["" if w else t for t, w in zip(texts, whole)])
        if not any(whole):
            return ids, at
        found = iter(self.tokenizer.encode_batch_fast([t for t, w in zip(texts, whole) if w], add_special_tokens=False))
        rows = [np.array(next(found).ids, np.uint32) if w else row for row, w in zip(np.split(ids, at[1:-1]), whole)]
        return np.concatenate(rows), np.cumsum([0, *map(len, rows)])


@lru_cache(maxsize=2)
def _encoder(data: str) -> _Encoder:
    return _Encoder(data)


def mounted_path(folder: str) -> str:
    """File-system path of a folder given as a path or file: URL."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"token files need a folder that every node mounts, not {folder!r}")
    return unquote(url.path)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> str:
    """Encode `text` of every row with the tokenizer (the content of its JSON file), append
    `end_id`, and write the shards in ascending order of doc_id to a new folder.

    NULL and empty texts are `end_id` alone. Rows without doc_id come first; rows that repeat a
    doc_id stand together, ordered by their text's hash. Returns the folder.
    """
    path = mounted_path(folder)
    os.makedirs(path)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    width = np.dtype("<u2") if max(end_id + 1, Tokenizer.from_str(tokenizer).get_vocab_size()) <= 1 << 16 else np.dtype("<u4")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = _encoder(shared.value).encode, TaskContext.get()
        shard = task.partitionId()
        names = {kind: f"{path}/{shard:06d}.{kind}" for kind in ("ids", "offsets", "docs")}
        own = {kind: f"{name}.{task.taskAttemptId()}" for kind, name in names.items()}
        n_docs = n_tokens = 0
        with open(own["ids"], "wb") as ids, open(own["offsets"], "wb") as offsets, open(own["docs"], "wb") as doc_ids:
            offsets.write(np.int64(0).tobytes())
            for batch in batches:
                doc_ids.write(batch["doc_id"].fill_null(int(NO_DOC)).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                for _, part in slices(batch["text"], _SLICE_BYTES):
                    found, at = encode([t or "" for t in part.to_pylist()])
                    ids.write(np.insert(found, at[1:], end_id).astype(width).tobytes())
                    ends = n_tokens + at[1:] + np.arange(1, len(at))
                    offsets.write(ends.astype("<i8").tobytes())
                    n_tokens = int(ends[-1])
                n_docs += len(batch)
        for kind, name in names.items():
            os.replace(own[kind], name)
        yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([n_docs], pa.int64()), pa.array([n_tokens], pa.int64())], ["shard", "n_docs", "n_tokens"])

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    # One small row for each shard; their running sum gives the bases.
    counts = sorted(map(tuple, ordered.mapInArrow(write, _SHARD).collect()))
    bases = [0, *accumulate(n for *_, n in counts)]
    table = [(shard, n_docs, n_tokens, base, width.itemsize) for (shard, n_docs, n_tokens), base in zip(counts, bases)]
    spark.createDataFrame(table, f"{_SHARD}, base long, bytes_per_id int").coalesce(1).write.parquet(f"{folder}/shards")
    return folder


def map_shard(folder: str, shard: int, bytes_per_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, offsets and doc_ids of one shard, mapped into memory."""
    name = f"{mounted_path(folder)}/{shard:06d}"
    read = lambda kind, dtype: np.memmap(f"{name}.{kind}", dtype, "r") if os.path.getsize(f"{name}.{kind}") else np.zeros(0, dtype)
    return read("ids", f"<u{bytes_per_id}"), read("offsets", "<i8"), read("docs", "<i8")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, and token_ids as little-endian
    unsigned 32-bit integers, read from the files of each document."""
    shards = spark.read.parquet(f"{folder}/shards").where("n_docs > 0")
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, offsets, docs = map_shard(folder, row["shard"], row["bytes_per_id"])
            first = 0
            while first < len(docs):
                past = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BATCH_IDS)) - 1)
                bounds = offsets[first : past + 1].tolist()
                tokens = [ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:])]
                starts = np.array(offsets[first:past]) + row["base"]
                columns = [
                    pa.array(np.array(docs[first:past]), mask=np.array(docs[first:past] == NO_DOC)),
                    pa.array(starts),
                    pa.array(np.diff(offsets[first : past + 1])),
                    pa.array(tokens, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                first = past

    return shards.repartition(max(1, shards.count())).mapInArrow(read, schema)
