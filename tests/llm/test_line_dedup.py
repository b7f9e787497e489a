import re
from collections import defaultdict

import numpy as np
import pytest

from fleetlens.llm import hashing, line_dedup


def by_dictionary(rows, min_docs=3):
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).translate(
        {c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < min_docs
                or max(holders[key(x)]) == (-1 if doc_id is None else doc_id)]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


COMMON, ACCENTS = "All rights reserved by us", "é" * 19


@pytest.fixture
def rows():
    return [
        (1, f"{COMMON}\nfirst\n  {COMMON.upper()}\t"), (2, f"second\n{COMMON}"), (3, f"\n{COMMON}\v\n{COMMON}\n"),
        (4, None), (5, ""), (6, "\n\n"), (7, ACCENTS), (8, ACCENTS), (9, ACCENTS),
        (10, "é" * 20), (11, "é" * 20), (12, "É" * 20), (13, "é" * 20 + "\nx"),
        (14, "only two documents hold this"), (15, "only two documents hold this"),
        (16, "one document says this thrice\n" * 3), (2, f"second\n{COMMON}"),
        (None, f"{COMMON}\nno id"), (17, "long " * 50_000),
    ]


@pytest.mark.parametrize("bits", [14, 27])
def test_equals_counting_in_a_dictionary(spark, rows, bits):
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_lines int")
    out = line_dedup.dedup_lines(docs, filter_bits=bits)
    assert out.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, out.collect()), key=str) == by_dictionary(rows)
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most_common", [1, 5, 10_000])
def test_common_and_rare_lines_follow_the_same_rule(spark, rows, monkeypatch, most_common):
    monkeypatch.setattr(line_dedup, "MOST_COMMON", most_common)
    docs = spark.createDataFrame(rows + [(None, "many rows but only one document")] * 40, "doc_id long, text string")
    out = line_dedup.dedup_lines(docs)
    assert sorted(map(tuple, out.collect()), key=str) == by_dictionary(
        rows + [(None, "many rows but only one document")] * 40)


def test_packed_hashes_return():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 5000, np.uint64)
    hashes[:50] = hashes[50:100]
    back = np.concatenate([(np.uint64(s) << np.uint64(32)) | hashing.unpacked(d).astype(np.uint64)
                           for s, d in hashing.packed_by_segment(hashes)])
    assert (back == np.sort(hashes) >> np.uint64(22)).all()


@pytest.mark.parametrize("size", [1, 2, 3, 10, 18, 35])
def test_window_hashes_tell_windows_apart(size):
    words = np.random.default_rng(2).choice(hashing.word_hashes([b"a", b"b"]), 300)
    windows = [tuple(words[i:i + size]) for i in range(300 - size + 1)]
    hashes = hashing.window_hashes(words, size)
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes.tolist()))) == len(set(windows)) == len(set(hashes.tolist()))
    assert len(hashing.window_hashes(words[:size - 1], size)) == 0
