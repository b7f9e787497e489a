import math

import numpy as np
import pytest

from fleetlens.llm import top_k_search


def test_equals_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "QUERY_BATCH", 64)
    monkeypatch.setattr(top_k_search, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=4).round(1).tolist(), "x") for i in range(2600)]
    rows[40] = (40, rows[41][1], "x")
    rows += [(3000, None, "x"), (3020, [1.0, None, 0.0, 0.0], "x"), (3040, [math.nan] * 4, "x"), (3060, [math.inf] * 4, "x"),
             (3080, [], "x"), (None, [1.0] * 4, "x")]
    stored = top_k_search.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string"))
    out = top_k_search.top_k(stored.where("vec_id % 20 = 0"), stored).collect()
    vectors = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v, _ in rows[:2600]}
    expected = []
    for q in range(0, 2600, 20):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected += [(q, r, i, -s) for r, (s, i) in enumerate(scored[:20], 1)]
    assert sorted(map(tuple, out)) == expected


@pytest.mark.parametrize("count", [0, 1, 5])
def test_few_vectors(spark, count):
    stored = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(count)], "vec_id long, vector array<double>")
    out = top_k_search.top_k(stored, stored, k=3).collect()
    assert len(out) == count * min(3, count - 1)


def test_plan_does_not_grow_with_queries(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "QUERY_BATCH", 64)
    stored = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(150)], "vec_id long, vector array<double>")
    out = top_k_search.top_k(stored, stored, k=2)
    assert out.count() == 300
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("spread", [5e6, 1e10])
def test_large_components(spark, spread):
    """Scores beyond the range of a long count as its limits; ties go to the smaller id."""
    rng = np.random.default_rng(2)
    vectors = {i: (rng.normal(size=64) * spread).tolist() for i in range(60)}
    stored = top_k_search.quantized(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"))
    out = top_k_search.top_k(stored.where("vec_id % 20 = 0"), stored, k=5).collect()
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    expected = []
    for q in (0, 20, 40):
        scored = sorted((-min(max(sum(a * b for a, b in zip(whole[q], v)), -2**63), 2**63 - 1), i) for i, v in whole.items() if i != q)
        expected += [(q, r, i, -s) for r, (s, i) in enumerate(scored[:5], 1)]
    assert sorted(map(tuple, out)) == expected
