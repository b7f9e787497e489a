import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm import substring_dedup


def by_counting(rows, size):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    count = Counter(tuple(w[i:i + size]) for w in texts for i in range(len(w) - size + 1))
    out = []
    for (doc_id, _), words in zip(rows, texts):
        gone = {i + k for i in range(len(words) - size + 1) if count[tuple(words[i:i + size])] > 1
                for k in range(size)}
        kept = [w for i, w in enumerate(words) if i not in gone]
        out.append((doc_id, " ".join(kept), len(words), len(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("size, bits", [(35, 28), (35, 13), (6, 28), (1, 20)])
def test_equals_counting_all_windows(spark, size, bits):
    rng = random.Random(size)
    vocabulary = ["".join(rng.choices("abcdé", k=4)) for _ in range(300)]
    make = lambda n: rng.choices(vocabulary, k=n)
    passage, base = make(70), make(300)
    texts = [None, "", " \n ", "one", make(34), make(35)]
    texts += [make(rng.randint(0, 90)) + passage[rng.randint(0, 20):rng.randint(40, 70)] + make(rng.randint(0, 90))
              for _ in range(25)]
    texts += [base, base, base[:150] + ["new"] + base[150:], base[7:], ["same"] * 90, make(20) + base[:60] * 2]
    rows = [(i, "  ".join(t) if isinstance(t, list) else t) for i, t in enumerate(texts)]
    rows += [(None, rows[-1][1]), (5, rows[5][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_words string")
    out = substring_dedup.remove_repeats(docs, size, bits)
    assert out.columns == ["doc_id", "text", "n_words", "n_removed"]
    assert sorted(map(tuple, out.collect()), key=str) == by_counting(rows, size)
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("batch", [7, 10000])
def test_common_passage_is_spread_over_tasks(spark, monkeypatch, batch):
    monkeypatch.setattr(substring_dedup, "FREQUENT_PLACES", 20)
    rng = random.Random(3)
    make = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    passage, rare = make(12), make(15)
    rows = [(i, " ".join(make(20) + (passage if i % 3 else rare if i < 9 else []) + make(20))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        out = substring_dedup.remove_repeats(docs, 10).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, out), key=str) == [(i, t, n, gone) for i, t, n, gone in by_counting(rows, 10)]


def test_equal_frequent_windows_meet_once_a_batch():
    windows = np.tile(np.arange(5, dtype=np.uint64), 200)
    keys, starts = np.repeat(np.arange(1000, 1200), 5), np.tile(np.arange(5), 200)
    rows = substring_dedup._dealt(keys, starts, windows, np.full(1000, 9, np.uint64), np.ones(1000, bool))
    assert rows["meet"].value_counts().max() == 1 and (rows["places"] == 2).all()
    assert sum(map(len, rows["windows"])) == 1000
