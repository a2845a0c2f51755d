from __future__ import annotations

import numpy as np
import pytest

from hourglass.llm import vector_search
from hourglass.llm.vector_search import top_products


@pytest.mark.parametrize("block", [50, 8192])
def test_results_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_search, "LEAF", 8)
    r = np.random.default_rng(block)
    x = r.normal(0, 0.2, (700, 6)) + np.repeat(r.normal(0, 1, (7, 6)), 100, axis=0)
    x[100:350] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(700, None), (720, [0.1, None]), (740, [float("nan")] * 6), (None, [1.0] * 6), (3, rows[3][1])]
    found = {}
    for q in top_products(spark.createDataFrame(rows + odd, "vec_id long, vector array<float>")).collect():
        found.setdefault(q.query_id, {})[q.rank] = (q.vec_id, q.score)
    whole = np.floor(64 * x.astype(np.float32).astype(float)).astype(int)
    products = whole @ whole.T
    assert sorted(found) == list(range(0, 700, 20))
    for q, ranks in found.items():
        best = sorted((-products[q, i], i) for i in range(700) if i != q)[:20]
        assert [ranks[k + 1] for k in range(20)] == [(i, -s) for s, i in best]


def test_fewer_rows_than_asked_for(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [0.5, 2.0]), (2, [-1.0])], "vec_id long, vector array<double>")
    assert sorted(map(tuple, top_products(few).collect())) == [(0, 1, 1, 2048), (0, 2, 2, -4096)]
    assert top_products(few.limit(0)).count() == 0
