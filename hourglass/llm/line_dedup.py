"""Removing lines that several documents share, with an index that can be undone.

The index holds one row per line key and document, the exact counts of the keys that at least two
documents hold, and per shard of keys a cuckoo filter of all keys. A key that meets itself in its
filter may be repeated; only such keys are looked up and counted in the exact tables. That holds for
a first set of documents as well as for those that come later. When documents go, their rows, counts
and filter entries go too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.llm.cuckoo import CuckooFilter
from hourglass.sources.sinks import materialize

MIN_KEY_CHARS = 10
# Keys of one shard on average; the number of shards follows from that of the keys.
SHARD_KEYS = 1 << 20


def _digest(line: bytes) -> bytes | None:
    """Digest of a line's key: the line without white space at its ends, A-Z lower-cased. None if
    the key has fewer than MIN_KEY_CHARS code points. Bytes methods touch ASCII only."""
    key = line.strip().lower()
    if len(key) < MIN_KEY_CHARS or (not key.isascii() and len(key.decode()) < MIN_KEY_CHARS):
        return None
    return blake2b(key, digest_size=16).digest()


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, keys = [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = {_digest(line) for line in (text.as_py() or "").encode().split(b"\n")} - {None}
            docs += [doc] * len(found)
            keys += found
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(docs, pa.int64())], ["key", "doc_id"])


def line_keys(docs: DataFrame) -> DataFrame:
    """key, doc_id: the distinct line keys of each document. Rows without doc_id have none."""
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_line_keys, "key binary, doc_id long")


def _hashes(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, keys)), np.uint64)[1::2]


def _filter_of(filters: pd.DataFrame) -> CuckooFilter:
    return CuckooFilter.from_bytes(filters["filter"].iloc[0]) if len(filters) else CuckooFilter()


def _probe(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    return keys[_filter_of(filters).contains(_hashes(keys["key"]))] if len(keys) else keys


def _changed(gone: bool):
    def change(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        shard = (keys if len(keys) else filters)["shard"].iloc[0]
        current = _filter_of(filters)
        fits = True
        if len(keys) and gone:
            current.delete(_hashes(keys["key"]))
        elif len(keys):
            fits = current.insert(_hashes(keys["key"]))
        return pd.DataFrame({"shard": [shard], "filter": [current.to_bytes() if fits else None]})

    return change


def _at_most_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of a batch, once or, if they occur more often, twice: enough to tell repeated ones, and
    a line of very many documents doesn't fill its shard."""
    for batch in batches:
        found = batch["key"].value_counts()
        keys, often = found.field("values"), pc.greater(found.field("counts"), 1)
        yield pa.RecordBatch.from_arrays([pa.concat_arrays([keys, keys.filter(often)])], ["key"])


def _built(keys: pd.DataFrame) -> pd.DataFrame:
    """The filter of a shard, and as further rows the keys that were in it when they came again."""
    filled, met = CuckooFilter.of_stream(_hashes(keys["key"]))
    again = keys["key"][met].drop_duplicates()
    return pd.DataFrame({"shard": keys["shard"].iloc[0], "filter": [filled.to_bytes(), *[None] * len(again)], "key": [None, *again]})


_FILTER = "shard int, filter binary"


def _in_shards(keys: DataFrame, shards: int) -> DataFrame:
    return keys.withColumn("shard", (F.crc32("key") % shards).cast("int"))


def _filled(holders: DataFrame, shards: int) -> DataFrame:
    keys = _in_shards(holders.select("key").mapInArrow(_at_most_twice, "key binary"), shards)
    return materialize(keys.groupBy("shard").applyInPandas(_built, f"{_FILTER}, key binary"), "line-filters")


@dataclass(frozen=True)
class LineIndex:
    """holders: key, doc_id. shared: key, n_docs, first_doc of the keys with at least two holders.
    filters: shard, filter, for `shards` shards. Each is a table in the session's shared work folder."""

    holders: DataFrame
    shared: DataFrame
    filters: DataFrame
    shards: int

    @staticmethod
    def of(docs: DataFrame) -> LineIndex:
        """Index of a first set of documents."""
        holders = materialize(line_keys(docs).distinct(), "line-holders")
        shards = _shards_for(holders)
        filled = _filled(holders, shards)
        maybe = filled.where("key IS NOT NULL").select("key")
        shared = materialize(_shared(_counted(holders.join(maybe, "key", "left_semi"))), "line-shared")
        return LineIndex(holders, shared, filled.where("key IS NULL").select("shard", "filter"), shards)

    def add(self, docs: DataFrame) -> LineIndex:
        """Index with more documents; a document that is already in it gains its new lines."""
        rows = materialize(line_keys(docs).distinct(), "line-new")
        keys = rows.select("key").distinct()
        maybe = materialize(self._with_filter(keys, _probe, "key binary, shard int"), "line-known")
        old = self.holders.join(maybe, "key", "left_semi")
        counts = materialize(_counted(rows.unionByName(old).distinct()), "line-counts")
        holders = materialize(self.holders.unionByName(rows).distinct(), "line-holders")
        shared, shards = self._replaced(keys, counts), _shards_for(holders)
        if shards > 2 * self.shards:
            return LineIndex(holders, shared, _filled(holders, shards).where("key IS NULL").select("shard", "filter"), shards)
        fresh = keys.join(old.select("key").distinct(), "key", "left_anti")
        # A key that only seems known has the filter entry of another key; it gets its own.
        grown = materialize(self._with_filter(fresh, _changed(False), _FILTER), "line-grown")
        # Filters without room for the new keys are built anew from all keys of their shards.
        full = F.broadcast(grown.where("filter IS NULL").select("shard"))
        again = _in_shards(holders, self.shards).join(full, "shard", "left_semi")
        rebuilt = _filled(again, self.shards).where("key IS NULL").select("shard", "filter")
        return LineIndex(holders, shared, materialize(grown.where("filter IS NOT NULL").unionByName(rebuilt), "line-filters"), self.shards)

    def remove(self, doc_ids: DataFrame) -> LineIndex:
        """Index without the documents of column doc_id; ids that it doesn't hold change nothing."""
        ids = doc_ids.select(F.col("doc_id").cast("long")).distinct()
        rows = materialize(self.holders.join(ids, "doc_id", "left_semi").select("key", "doc_id"), "line-gone")
        holders = materialize(self.holders.join(ids, "doc_id", "left_anti").select("key", "doc_id"), "line-holders")
        keys = rows.select("key").distinct()
        counts = materialize(_counted(holders.join(keys, "key", "left_semi")), "line-counts")
        dead = keys.join(counts, "key", "left_anti")
        filters = materialize(self._with_filter(dead, _changed(True), _FILTER), "line-filters")
        return LineIndex(holders, self._replaced(keys, counts), filters, self.shards)

    def _with_filter(self, keys: DataFrame, function, schema: str) -> DataFrame:
        return _in_shards(keys, self.shards).groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInPandas(function, schema)

    def _replaced(self, keys: DataFrame, counts: DataFrame) -> DataFrame:
        kept = self.shared.join(keys, "key", "left_anti")
        return materialize(kept.unionByName(_shared(counts)), "line-shared")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Replace `text` by the lines that stay, and add n_lines and n_dropped.

        A line key that several indexed documents hold stays only in the one with the smallest
        doc_id, with all its lines there. NULL and empty texts have one empty line. Rows that
        repeat a doc_id are one document in parts; rows without doc_id stay as they are.
        """
        repeated = (
            self.holders.join(self.shared, "key")
            .where("doc_id <> first_doc")
            .groupBy("doc_id")
            .agg(F.collect_list("key").alias("__drop"))
        )
        kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
        rows = docs.select(*kept).join(repeated.withColumnRenamed("doc_id", "__doc"), F.col("doc_id") == F.col("__doc"), "left").drop("__doc")
        fields = [T.StructField(f.name, T.StringType() if f.name == "text" else f.dataType) for f in docs.select(*kept).schema]
        counts = [T.StructField(name, T.LongType()) for name in ("n_lines", "n_dropped")]
        return rows.mapInArrow(_without_lines, T.StructType(fields + counts))


def _shards_for(holders: DataFrame) -> int:
    return holders.count() // SHARD_KEYS + 1


def _counted(holders: DataFrame) -> DataFrame:
    return holders.groupBy("key").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"))


def _shared(counts: DataFrame) -> DataFrame:
    return counts.where("n_docs > 1")


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_lines, n_dropped = [], [], []
        for text, drop in zip(batch["text"], batch["__drop"]):
            lines = (text.as_py() or "").encode().split(b"\n")
            gone = set(drop.as_py() or ())
            kept = [line for line in lines if _digest(line) not in gone] if gone else lines
            texts.append(b"\n".join(kept).decode())
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept))
        names = [n for n in batch.schema.names if n != "__drop"]
        columns = [pa.array(texts, pa.string()) if n == "text" else batch[n] for n in names]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], [*names, "n_lines", "n_dropped"])
