"""Groups of near-duplicate documents by the exact Jaccard similarity of their word shingles.

All shingles have one global order, rare ones first. Two sets of similarity 3/4 or more share one
of the first quarter of their shingles in this order, so only documents that meet there are
candidates. The order is cut into fragments, which are the keys of the shuffles: each fragment
counts on its own how many documents hold its shingles and how often two documents meet there.
Summed up per pair, these partial overlaps bound the whole overlap, which leaves few pairs.

A shingle that only one document holds cannot meet anything, so most documents drop out as soon as
the counts are known. Documents with equal sets are one node from the start. Whole sets of documents
that may be linked directly or through others are compared in blocks of bounded size, and what
leaves a block are the groups that its links form, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.components import components, stars
from hourglass.llm.words import Splitter, hashed_words, shingle_sets, slices
from hourglass.sources.sinks import materialize

# Similarity of at least 75 / 100.
PERCENT = 75
# Shingles of all documents that one fragment of the order has on average.
FRAGMENT_SHINGLES = 1 << 21
# Up to so many documents that meet at a shingle are paired; more are linked to one of them.
PAIRED_DOCS = 32
BLOCK_SHINGLES = 1 << 20
BLOCK_DOCS = 1024
COMPARED_SHINGLES = 4096
MARKS = 1 << 23

_SPLITTER = Splitter.by_space()


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and shingle set of each text."""
    for first, texts in slices(batch["text"]):
        yield from enumerate(shingle_sets(hashed_words(texts, _SPLITTER)), first)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of each set."""
    for batch in batches:
        found = [(len(s), blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None) for _, s in _sets(batch)]
        sizes, digests = zip(*found) if found else ((), ())
        columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest"])


# Six bytes of each hash travel. Two shingles that agree in them count as one when candidates are
# sought, which can only add candidates.
_HASH_BYTES = 6


def _packed(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // _HASH_BYTES, 8), np.uint8)
    whole[:, :_HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _HASH_BYTES)
    return whole.view("<u8").ravel()


_PART = "fragment long, slice long, hashes binary, counts binary, docs binary, ids binary, sizes binary"
_COUNTED = "fragment long, slice long, hashes binary, counts binary, docs binary, ids binary, sizes binary, classes binary"


def _cut(fragments: int):
    """Cut the shingles of each slice of documents at the borders of the fragments.

    A fragment gets each shingle of a slice once, with the number of the slice's documents that hold
    it, so a shingle that very many documents hold doesn't fill its fragment. Which documents these
    are goes past the fragments in a row of its own, with a negative number in place of a fragment.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, texts in slices(batch["text"]):
                sets = shingle_sets(hashed_words(texts, _SPLITTER))
                sizes = np.array([len(s) for s in sets], np.int64)
                if not sizes.any():
                    continue
                name += 1
                flat = np.concatenate(sets) >> np.uint64(64 - 8 * _HASH_BYTES)
                order = np.argsort(flat, kind="stable")
                flat, docs = flat[order], np.repeat(np.arange(len(sets), dtype=_index_type(len(sets))), sizes)[order]
                begins = np.flatnonzero(np.diff(flat, prepend=flat[0] + np.uint64(1)))
                hashes, counts = flat[begins], np.diff(begins, append=len(flat)).astype(np.uint32)
                number = ((hashes >> np.uint64(16)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
                edges = np.flatnonzero(np.diff(number, prepend=-1, append=fragments))
                rows = [(int(number[i]), name, _packed(hashes[i:j]), counts[i:j].tobytes(), None, None, None) for i, j in zip(edges[:-1], edges[1:])]
                rows.append((-name, name, None, counts.tobytes(), docs.tobytes(), ids[first : first + len(sets)].astype(np.int64).tobytes(), sizes.tobytes()))
                kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 5]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [f.split()[0] for f in _PART.split(", ")])

    return cut


def _index_type(n: int) -> type:
    return np.uint16 if n <= 1 << 16 else np.uint32


def frequency_classes(n_docs: np.ndarray) -> np.ndarray:
    """0 for a shingle of one document, and more the more documents hold it, in steps of an eighth."""
    return np.minimum(255, np.ceil(6 * np.log2(n_docs))).astype(np.uint8)


def _with_classes(parts: pd.DataFrame) -> pd.DataFrame:
    """How frequent each shingle of a fragment is. Those of one document only are left out."""
    if parts["fragment"].iloc[0] < 0:
        return parts.assign(classes=None)
    found = [_unpacked(h) for h in parts["hashes"]]
    flat, counts = np.concatenate(found), np.concatenate([np.frombuffer(c, np.uint32) for c in parts["counts"]])
    order = np.argsort(flat, kind="stable")
    begins = np.flatnonzero(np.diff(flat[order], prepend=flat[order[0]] + np.uint64(1)))
    totals = np.add.reduceat(counts[order].astype(np.int64), begins)
    classes = np.empty(len(flat), np.uint8)
    classes[order] = np.repeat(frequency_classes(totals), np.diff(begins, append=len(flat)))
    by_part = np.split(classes, np.cumsum([len(f) for f in found])[:-1])
    return parts.assign(hashes=[_packed(f[c > 0]) for f, c in zip(found, by_part)], counts=None, classes=[c.tobytes() for c in by_part])


def _least(n: np.ndarray) -> np.ndarray:
    """Smallest overlap that can link a set of n shingles."""
    return -(-PERCENT * n // 100)


def _prefixes(parts: pd.DataFrame) -> pd.DataFrame:
    """Per document of a slice a row for each shingle that must show any link to a document."""
    parts = parts.sort_values("fragment")
    own, parts = parts.iloc[0], parts.iloc[1:]
    ids, n = np.frombuffer(own["ids"], np.int64), np.frombuffer(own["sizes"], np.int64)
    classes = np.frombuffer(b"".join(parts["classes"]), np.uint8)
    ordered = np.zeros(len(classes), np.uint64)
    ordered[classes > 0] = _unpacked(b"".join(parts["hashes"]))
    ordered |= classes.astype(np.uint64) << np.uint64(8 * _HASH_BYTES)
    times = np.frombuffer(own["counts"], np.uint32)
    met = np.repeat(classes > 0, times)
    shingle, doc = np.repeat(ordered, times)[met], np.frombuffer(own["docs"], _index_type(len(ids)))[met]
    order = np.lexsort((shingle, doc))
    shingle, doc = shingle[order], doc[order].astype(np.int64)
    held = np.bincount(doc, minlength=len(ids))
    # A document's shingles that no other one holds come before all of these.
    place = np.arange(len(doc)) - (np.cumsum(held) - held)[doc] + (n - held)[doc]
    shown = place <= (n - _least(n))[doc]
    return pd.DataFrame({"shingle": shingle[shown].astype(np.int64), "n": n[doc[shown]], "doc": ids[doc[shown]]})


_MEETING = "a long, b long, n_a long, n_b long, times long"
_ALWAYS = 1 << 40


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often two documents meet at a shingle, from rows in order of shingle and size.

    If more than PAIRED_DOCS meet, each run of documents in which neighbours are of like size is
    linked for certain to its smallest doc_id. A run that goes on in the next batch keeps some of
    its documents for it, so that both parts hang together.
    """

    def rows(a: np.ndarray, b: np.ndarray, times: int | None) -> pa.RecordBatch:
        found = pd.DataFrame({"a": doc[a], "b": doc[b], "n_a": n[a], "n_b": n[b]})
        found = found.groupby(list(found.columns), as_index=False).size()
        found["size"] = times or found["size"]
        return pa.RecordBatch.from_arrays([pa.array(found[c].to_numpy(np.int64)) for c in found], [f.split()[0] for f in _MEETING.split(", ")])

    rest = [np.zeros(0, np.int64)] * 3
    for batch in _with_end(batches):
        more = [c.to_numpy() for c in batch.columns] if batch is not None else [np.zeros(0, np.int64)] * 3
        shingle, n, doc = (np.concatenate(pair) for pair in zip(rest, more))
        if not len(shingle):
            continue
        # The last group may go on in the next batch.
        open_ = int(np.searchsorted(shingle, shingle[-1])) if batch is not None else len(shingle)
        rest = [x[open_:][-PAIRED_DOCS - 1 :] for x in (shingle, n, doc)]
        first = np.flatnonzero(np.diff(shingle, prepend=shingle[0] - 1))
        sizes = np.diff(first, append=len(shingle))
        many = np.repeat(sizes > PAIRED_DOCS, sizes)
        like = lambda step: (shingle[step:] == shingle[:-step]) & (100 * n[:-step] >= PERCENT * n[step:]) & (doc[step:] != doc[:-step])
        if many.any():
            starts = np.ones(len(shingle), bool)
            starts[1:] = (shingle[1:] != shingle[:-1]) | (100 * n[:-1] < PERCENT * n[1:])
            run = np.cumsum(starts) - 1
            order = np.lexsort((doc, run))
            smallest = order[np.flatnonzero(starts)][run]
            linked = np.flatnonzero(many & (doc != doc[smallest]))
            if len(linked):
                yield rows(linked, smallest[linked], _ALWAYS)
        few = ~many & (np.arange(len(many)) < open_)
        pairs = [(at + step, at) for step in range(1, PAIRED_DOCS) if step < len(shingle) for at in [np.flatnonzero(like(step) & few[step:])] if len(at)]
        if pairs:
            yield rows(*(np.concatenate(x) for x in zip(*pairs)), None)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of every two sets, a part of the shingles at a time."""
    doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, doc = flat[order], doc[order]
    new = np.ones(len(flat), bool)
    new[1:] = flat[1:] != flat[:-1]
    number = np.cumsum(new) - 1
    shared = np.bincount(number) > 1
    keep = shared[number]
    number, doc = (np.cumsum(shared) - 1)[number[keep]], doc[keep]
    total = np.zeros((len(sets), len(sets)), np.int64)
    for begin in range(0, int(shared.sum()), COMPARED_SHINGLES):
        first, past = np.searchsorted(number, [begin, begin + COMPARED_SHINGLES])
        has = np.zeros((len(sets), COMPARED_SHINGLES), np.float32)
        has[doc[first:past], number[first:past] - begin] = 1
        present = np.flatnonzero(has.any(1))
        part = has[present]
        total[np.ix_(present, present)] += np.rint(part @ part.T).astype(np.int64)
    return total


def _compared(rows: pd.DataFrame) -> pd.DataFrame:
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    docs, n = rows["doc"].to_numpy(), np.array([len(s) for s in sets])
    common = overlaps(sets)
    linked = 100 * common >= PERCENT * (n[:, None] + n[None, :] - common)
    a, b = np.nonzero(np.triu(linked, 1))
    nodes, tops = stars(docs[a], docs[b])
    return pd.DataFrame({"a": nodes, "b": tops})


def _candidate_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch["text"]):
            sets = shingle_sets(hashed_words(texts, _SPLITTER))
            rest = [batch[c][first : first + len(texts)] for c in ("doc", "family", "blocks")]
            yield pa.RecordBatch.from_arrays([*rest, pa.array([s.tobytes() for s in sets], pa.binary())], ["doc", "family", "blocks", "shingles"])


def _marked(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """`texts` with `marked`: true for every doc_id in `ids` (one column) and for few others.

    Only what is marked has to be joined with `ids`, so the join doesn't shuffle the whole corpus.
    The marks are one bit for each of MARKS hash values: 1 MB at most.
    """
    placed = lambda df, doc: df.withColumn("__at", F.pmod(F.xxhash64(doc), F.lit(MARKS))).withColumns(
        {"__word": F.expr("__at div 64"), "__bit": F.expr("shiftleft(1L, cast(__at % 64 AS int))")}
    )
    marks = placed(ids, ids.columns[0]).groupBy("__word").agg(F.bit_or("__bit").alias("__bits"))
    found = placed(texts, "doc_id").join(F.broadcast(marks), "__word", "left")
    return found.select(*texts.columns, F.expr("coalesce(__bits & __bit, 0L) <> 0").alias("marked"))


def one_of_each_set(texts: DataFrame, rows: DataFrame, distinct: DataFrame) -> DataFrame:
    """The `texts` whose doc_id stands for a set in `distinct` (doc), of all the documents in `rows`.

    Most documents do, so the few that don't are marked, and all others stay where they are read.
    """
    kept = distinct.select(F.col("doc").alias("doc_id"))
    others = materialize(rows.select("doc_id").join(kept, "doc_id", "left_anti"), "other-documents")
    texts = _marked(texts.where("doc_id IS NOT NULL"), others)
    return texts.where("NOT marked").unionByName(texts.where("marked").join(kept, "doc_id", "left_semi")).drop("marked")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id for each row of `docs` (doc_id, text).

    component_id is the smallest doc_id that links reach, the row's own included. Texts without
    words have no shingles and no links; texts of fewer than five words are one shingle. Rows that
    repeat a doc_id are one document for links; rows without doc_id have none and no component.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = materialize(texts.mapInArrow(_described, "doc_id long, n_shingles long, digest binary"), "shingle-sets")
    # The smallest doc_id of each distinct set stands for all of its documents.
    distinct = materialize(rows.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc"), F.max("n_shingles").alias("n")), "distinct-sets")

    fragments = max(1, -(-(distinct.agg(F.sum("n")).first()[0] or 0) // FRAGMENT_SHINGLES))
    single = one_of_each_set(texts, rows, distinct)
    counted = single.mapInArrow(_cut(fragments), _PART).groupBy("fragment").applyInPandas(_with_classes, _COUNTED)
    shown = counted.groupBy("slice").applyInPandas(_prefixes, "shingle long, n long, doc long")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    meetings = shown.repartition(n, "shingle").sortWithinPartitions("shingle", "n", "doc").mapInArrow(_meetings, _MEETING)
    # Besides the shingles at which two documents meet they can share only those that follow in the
    # order: no more than all of the larger document's.
    most = F.col("times") + F.ceil(F.greatest("n_a", "n_b") * PERCENT / 100) - 1
    pairs = meetings.groupBy("a", "b").agg(F.sum("times").alias("times"), F.max("n_a").alias("n_a"), F.max("n_b").alias("n_b"))
    met = components(pairs.where(most >= F.ceil((F.col("n_a") + F.col("n_b")) * PERCENT / (100 + PERCENT))))

    whole = met.unionByName(met.select(F.col("component").alias("node"), "component").distinct())
    members = materialize(distinct.where("doc IS NOT NULL").join(whole.withColumnRenamed("node", "doc"), "doc").select("doc", "n", F.col("component").alias("family")), "families")
    blocks = F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCS)).cast("int")
    families = materialize(members.groupBy("family").agg(blocks.alias("blocks"), F.count("*").alias("size")).where("size > 1").drop("size"), "family-sizes")
    candidates = materialize(members.join(families, "family").select("doc", "family", "blocks"), "candidates")
    sets = _marked(texts, candidates.select("doc")).where("marked").join(candidates, F.col("doc_id") == F.col("doc")).select("doc", "family", "blocks", "text")
    sets = sets.mapInArrow(_candidate_sets, "doc long, family long, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    # Two blocks that are compared are compared within themselves as well.
    others = F.expr("filter(sequence(0, blocks - 1), other -> other <> own OR blocks = 1)")
    spread = sets.withColumn("own", own).withColumn("other", F.explode(others))
    pairs = spread.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
    links = pairs.select("family", "i", "j", "doc", "shingles").groupBy("family", "i", "j").applyInPandas(_compared, "a long, b long")
    linked = components(links)

    of_set = distinct.join(linked, F.col("doc") == F.col("node"), "left").select("digest", F.coalesce("component", "doc").alias("component"))
    found = rows.join(materialize(of_set, "set-components"), "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"))
