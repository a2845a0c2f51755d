from __future__ import annotations

import re
from collections import defaultdict

import numpy as np

from hourglass.llm import line_dedup
from hourglass.llm.cuckoo import CuckooFilter
from hourglass.llm.line_dedup import LineIndex

LONG = "a line of some length"
DOCS = [
    (1, f"{LONG}\nonly here, once\n{LONG}", "x"),
    (2, f"  {LONG.upper()}\t\nshort\nÀ la carte, s'il vous plaît", "y"),
    (3, f"short\n{LONG}", None),
    (4, "à la carte, s'il vous plaît\nÀ LA CARTE, s'il vous plaît", "z"),
    (5, None, "z"),
    (6, "", "z"),
    (7, "ééééééééé\nnine signs above", "z"),
    (8, "ééééééééé\n" + "long line " * 50_000, "z"),
    (9, "long line " * 50_000, "z"),
    (9, "long line " * 50_000 + "\nsecond row of a repeated id", "z"),
    (None, LONG, "no id"),
]
SCHEMA = "doc_id long, text string, n_lines string"


def brute_force(docs):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))
    holders = defaultdict(set)
    for doc, text, _ in docs:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 10:
                holders[key(line)].add(doc)
    out = []
    for doc, text, _ in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def found(index, rows):
    return sorted(map(tuple, index.deduplicate(rows).collect()), key=str)


def test_lines_match_brute_force(spark):
    rows = spark.createDataFrame(DOCS, SCHEMA)
    assert found(LineIndex.of(rows), rows) == brute_force(DOCS)
    none = rows.limit(0)
    assert LineIndex.of(none).deduplicate(none).count() == 0


def test_adding_and_removing_equals_building_anew(spark):
    make = lambda docs: spark.createDataFrame(docs, SCHEMA)
    index = LineIndex.of(make(DOCS[2:5])).add(make(DOCS[:2])).add(make(DOCS[5:]))
    assert found(index, make(DOCS)) == brute_force(DOCS)
    left = [d for d in DOCS if d[0] not in (1, 8)]
    index = index.remove(make([(1, "", ""), (8, "", ""), (77, "", "")]))
    assert found(index, make(left)) == brute_force(left)
    assert index.holders.where("doc_id in (1, 8)").count() == 0


def test_cuckoo_filter_keeps_all_keys_and_forgets_deleted_ones():
    keys = np.random.default_rng(5).integers(0, 2**64, 60_000, dtype=np.uint64)
    stored, other = keys[:40_000], keys[40_000:]
    filled, n = CuckooFilter(), 0
    for part in np.array_split(stored, 7):
        n += len(part)
        if not filled.insert(part):
            filled = CuckooFilter.of(stored[:n])
    filled = CuckooFilter.from_bytes(filled.to_bytes())
    assert filled.contains(stored).all()
    assert filled.contains(other).mean() < 0.002
    filled.delete(stored[:5_000])
    assert filled.contains(stored[5_000:]).all()
    assert filled.contains(stored[:5_000]).mean() < 0.01
    filled.delete(stored[20_000:])
    assert filled.contains(stored[5_000:20_000]).all()


def test_known_lines_are_found_after_a_filter_grew_and_shrank(spark):
    make = lambda *docs: spark.createDataFrame([(doc, "\n".join(lines), "") for doc, lines in docs], SCHEMA)
    first = [f"one of the first lines, number {i}" for i in range(1_000)]
    index = LineIndex.of(make((1, first))).add(make((2, [f"one of many more lines, number {i}" for i in range(60_000)])))
    again = make((3, first))
    index = index.remove(make((2, []))).add(again)
    assert index.deduplicate(again).first().n_dropped == 1_000


def test_filter_of_a_stream_tells_repeated_keys_and_holds_each_once():
    keys = np.random.default_rng(6).integers(0, 2**64, 30_000, dtype=np.uint64)
    stream = np.concatenate([keys, keys[:2_000], keys[:1_000]])
    filled, met = CuckooFilter.of_stream(stream, step=1_000)
    assert met[30_000:].all() and met[:30_000].mean() < 0.002
    assert filled.contains(keys).all()
    assert np.count_nonzero(filled.table.cells) == len(keys)


def test_number_of_shards_follows_from_the_keys(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 2)
    rows = spark.createDataFrame(DOCS, SCHEMA)
    index = LineIndex.of(rows.where("doc_id = 1"))
    grown = index.add(rows.where("doc_id > 1 OR doc_id IS NULL"))
    assert 1 < index.shards < grown.shards
    assert found(grown, rows) == brute_force(DOCS)


def test_only_lines_that_met_themselves_in_a_filter_are_counted(spark, monkeypatch):
    counted = []
    monkeypatch.setattr(line_dedup, "_counted", lambda holders, count=line_dedup._counted: counted.append(holders) or count(holders))
    LineIndex.of(spark.createDataFrame(DOCS, SCHEMA))
    assert counted[0].select("key").distinct().count() == 3
