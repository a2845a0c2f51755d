from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hourglass.llm import shingle_join
from hourglass.llm.components import components
from hourglass.llm.shingle_join import near_duplicate_groups


def brute_force(docs):
    """Expected rows by comparing every two sets."""
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and docs[a][0] is not None and docs[b][0] is not None:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = lambda i: min(d[0] for d, g in zip(docs, group) if g == group[i])
    return sorted(((d, len(s), None if d is None else smallest(i)) for i, ((d, _), s) in enumerate(zip(docs, sets))), key=str)


def made_up(seed: int) -> list[tuple]:
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdefgh", k=4))
    passage = [word() for _ in range(60)]
    docs: list[tuple] = []
    for _ in range(12):
        base = [word() for _ in range(r.choice([3, 6, 12, 80, 300]))]
        if r.random() < 0.4:
            base[2:2] = passage
        for _ in range(r.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(r.choice([0, 0, 1, 2, 5])):
                copy[r.randrange(len(copy))] = word()
            docs.append((len(docs) * 7 % 1009, r.choice([" ", "\n", "  "]).join(copy)))
    return [*docs, (5000, None), (5001, ""), (5002, "One two"), (5003, "one  TWO"), (None, "one two"), (5004, "same " * 50_000), (5005, "same " * 9)]


@pytest.mark.parametrize("block", [4, 1024])
def test_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK_DOCS", block)
    docs = made_up(block)
    r = near_duplicate_groups(spark.createDataFrame([(t, d, 1) for d, t in docs], "text string, doc_id long, n long"))
    assert sorted(map(tuple, r.collect()), key=str) == brute_force(docs)


def test_large_group_of_near_copies_matches_brute_force(spark):
    r = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    docs = []
    for i in range(90):
        copy = list(words)
        copy[r.randrange(200)] = f"changed{i}"
        docs.append((1000 - i, " ".join(copy[: r.choice([200, 200, 180, 120])])))
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(docs)


@pytest.mark.parametrize("rows", [7, 50, 1000])
def test_many_documents_at_a_shingle_hang_together_over_batches(spark, rows):
    doc = np.random.default_rng(1).permutation(300)
    # Two runs of like size: 100 to 249 shingles, and 1000 to 1149.
    n = np.r_[100:250, 1000:1150]
    whole = pa.RecordBatch.from_arrays([pa.array(np.full(300, 5)), pa.array(n), pa.array(doc)], ["shingle", "n", "doc"])
    parts = (whole[i : i + rows] for i in range(0, 300, rows))
    links = [(r["a"], r["b"]) for batch in shingle_join._meetings(parts) for r in batch.to_pylist()]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    tops = [doc[:150].min(), doc[150:].min()]
    assert found == {d: tops[i >= 150] for i, d in enumerate(doc.tolist()) if d not in tops}


def test_texts_that_stand_for_their_set_are_not_shuffled(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Every tenth document is a copy of the one before it, and some rows have no doc_id.
        texts = spark.range(0, 2000, 1, 5).select(F.expr("if(id % 100 = 50, null, id)").alias("doc_id"), F.spark_partition_id().alias("read_in"))
        distinct = spark.range(2000).where("id % 10 <> 9 AND id % 100 <> 50").select(F.col("id").alias("doc"))
        found = shingle_join.one_of_each_set(texts, texts, distinct).withColumn("now_in", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert sorted(r.doc_id for r in found) == [i for i in range(2000) if i % 10 != 9 and i % 100 != 50]
    assert sum(r.read_in != r.now_in for r in found) < 20


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 103), (103, 101), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100, 103: 100}
