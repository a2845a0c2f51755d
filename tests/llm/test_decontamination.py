from __future__ import annotations

import random

from collections import Counter

import numpy as np
import pytest

from hourglass.llm import decontamination as d


def test_index_returns_every_hash_within_the_radius():
    r = np.random.default_rng(2)
    items = [r.integers(0, 2**64, 20, dtype=np.uint64) for _ in range(50)]
    index = d.ItemIndex(5, list(range(50)), items)
    hashes = np.concatenate([index.hashes, index.hashes])
    for row in range(50, 100):
        for bit in r.choice(64, row % 20, replace=False):
            hashes[row] ^= np.uint64(1 << int(bit))
    found = set(zip(*(x.tolist() for x in index.near(hashes))))
    expected = {(a, b) for a in range(100) for b in range(50) if int(hashes[a] ^ index.hashes[b]).bit_count() <= d.RADIUS}
    assert found == expected


def test_copies_are_found_and_other_documents_left_alone(spark):
    r = random.Random(1)
    word = lambda: "".join(r.choices("abcdefgh", k=5))
    items = [" ".join(word() for _ in range(n)) for n in (3, 15, 40, 59)]
    fill = lambda n: " ".join(word() for _ in range(n))
    edited = items[2].split()
    edited[20] = "changed"
    half = " ".join(items[3].split()[:25])
    docs = [
        (1, f"{fill(200)}\n{items[1].upper()} {fill(9)}"),
        (2, f"{' '.join(edited)}"),
        (3, f"{fill(50)} {half} {fill(50)}"),
        (4, fill(3000)),
        (5, f"{items[3]} {fill(2)}  {items[0]}"),
        (6, None),
        (7, ""),
        (8, "word " * 60_000 + items[2]),
        (9, " ".join(items[3].split()[:56])),
    ]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, " ")], "item_id long, text string")
    rows = d.benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((x.doc_id, x.item_id) for x in rows) == [(1, 1), (2, 2), (5, 0), (5, 3), (8, 2), (9, 3)]
    by_doc = {(x.doc_id, x.item_id): x for x in rows}
    assert by_doc[1, 1].passage == items[1].upper() and by_doc[1, 1].first_word == 200 and by_doc[1, 1].similarity == 1
    assert 0.75 <= by_doc[2, 2].similarity < 1
    none = benchmark.limit(0)
    assert d.benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), none).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_search_over_all_windows(spark, monkeypatch, seed):
    monkeypatch.setattr(d, "WINDOWS_AT_ONCE", 16)
    r = random.Random(seed)
    passage = lambda n: [r.choice("abcdefghijklmnopqrst") for _ in range(n)]
    items = [passage(r.choice([2, 5, 12, 30, 31])) for _ in range(8)]
    docs = [passage(20)]
    for _ in range(30):
        copy = list(r.choice(items))
        if r.random() < 0.5:
            copy[r.randrange(len(copy))] = "new"
        docs.append(passage(r.randrange(12)) + copy * r.choice([1, 1, 2]) + passage(r.randrange(12)))
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], f"{name} long, text string")
    found = {(m.doc_id, m.item_id): (round(m.similarity, 9), m.first_word) for m in d.benchmark_passages(table(docs, "doc_id"), table(items, "item_id")).collect()}
    expected = {}
    for number, doc in enumerate(docs):
        for i, item in enumerate(items):
            size, n = min(5, len(item)), min(len(item), len(doc))
            if n < size:
                continue
            shingles = lambda words: Counter(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
            wanted = shingles(item)
            values = [((both := (shingles(doc[s : s + n]) & wanted).total()) / (n - size + 1 + wanted.total() - both), -s) for s in range(len(doc) - n + 1)]
            if max(values)[0] >= 0.75:
                expected[number, i] = round(max(values)[0], 9), -max(values)[1]
    # Windows as similar as that have SimHashes within the radius but for rare cases in short items.
    assert found.items() <= expected.items() and len(found) >= 0.9 * len(expected)


def test_long_item_and_repeated_rows(spark):
    r = random.Random(3)
    item = " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(20_000))
    docs = spark.createDataFrame([(1, f"some words before {item} and after", 2)] * 2, "doc_id long, text string, item_id int")
    rows = d.benchmark_passages(docs, spark.createDataFrame([(7, item, "x")], "item_id long, text string, doc_id string")).collect()
    assert [(m.doc_id, m.item_id, m.similarity, m.first_word, m.n_words) for m in rows] == [(1, 7, 1.0, 3, 20_000)] * 2
