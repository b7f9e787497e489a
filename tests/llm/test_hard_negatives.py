"""Hard negatives against a plain search through all rows. All vectors are made up for the test."""

import math
import random

import pytest

from fleetlens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank string, segment int"


def plain(rows, anchors, scale):
    def usable(row):
        return None not in row[:3] and all(x is not None and math.isfinite(x) for x in row[2])

    whole = {r[0]: (r[1], [math.floor(x * scale) for x in r[2]]) for r in rows if usable(r)}
    clipped = lambda s: min(max(s, -2**63), 2**63 - 1)
    score = lambda a, b: clipped(sum(x * y for x, y in zip(whole[a][1], whole[b][1])))
    out = set()
    for a in anchors & set(whole):
        ranked = sorted((-score(a, b), b) for b in whole if b != a)
        for s, p in [(-s, b) for s, b in ranked if whole[b][0] == whole[a][0]][:5]:
            inside = [(-n, b) for n, b in ranked if whole[b][0] != whole[a][0] and 50 * s <= -100 * n <= 95 * s]
            out |= {(a, p, i + 1, b, s, n) for i, (n, b) in enumerate(inside[:3])}
    return out


def found(spark, rows, anchors, scale):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    asked = table.where(table.vec_id.isin(*anchors)) if anchors else table.limit(0)
    result = [tuple(r) for r in hard_negatives(table, asked, scale=scale).collect()]
    assert len(result) == len(set(result))
    return set(result)


@pytest.mark.parametrize("size, spread", [(16, 1.0), (3, 1.0), (16, 2e6), (16, 2e7), (20, 1e12)])
def test_same_rows_as_a_plain_search(spark, size, spread):
    draw = random.Random(5)
    rows = [(i, i % 3, [draw.gauss(0.3, 1) * spread for _ in range(size)]) for i in range(300)]
    expected = plain(rows, set(range(0, 300, 20)), 256)
    assert bool(expected) == (spread < 1e12)  # beyond, all scores are the limits of a long
    assert found(spark, rows, set(range(0, 300, 20)), 256) == expected


def test_ties_nulls_and_odd_vectors(spark):
    rows = [(i, i % 2, [1.0, 2.0]) for i in range(12)] + [(20 + i, 1, [0.5, 1.9]) for i in range(4)] + [
        (30, None, [1.0, 1.0]), (31, 1, None), (32, 0, [1.0, None]), (33, 0, [float("nan"), 1.0]), (34, 1, [float("inf"), 1.0]),
        (None, 1, [1.0, 1.0]), (35, 0, [0.0, 0.0]), (36, 1, []), (37, 1, [1.0]), (38, 0, [-1.0, -2.0]), (39, 1, [1.0, 1.7, 9.0])]
    anchors = {0, 1, 20, 30, 31, 32, 35, 36, 37, 38}
    assert found(spark, rows, anchors, 10) == plain(rows, anchors, 10)


def test_empty_tables(spark):
    assert found(spark, [], set(), 1) == set()
    assert found(spark, [(1, 1, [1.0])], {1}, 1) == set()
    assert found(spark, [(1, 1, [1.0])], set(), 1) == set()
