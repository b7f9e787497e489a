import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import simhash


def components_by_pairs(prints, distance):
    """Component ids by comparing every pair."""
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(prints))]


def test_fingerprint_counts_bits_of_sparks_xxhash64(spark):
    text = "The  cat\tsat On theé mat the cat sat"
    words = "the cat sat on theé mat the cat sat".split()
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
    rows = spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()
    hashes = [r[0] % 2**64 for r in rows]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_what_pairs_connect(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for _ in range(260):
        base = rng.choice(sorted(prints))
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            base ^= 1 << bit
        prints.add(base)
    prints = sorted(prints)
    frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    links = simhash.fingerprint_links(frame, distance).collect()
    place = {int(np.uint64(p).view(np.int64)): i for i, p in enumerate(prints)}
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        assert ((a ^ b) % 2**64).bit_count() <= distance
        x, y = root(place[a]), root(place[b])
        parent[max(x, y)] = min(x, y)
    assert [root(i) for i in range(len(prints))] == components_by_pairs(prints, distance)


def test_near_duplicates_on_odd_rows(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=200)) for _ in range(6)]
    texts = [None, "", " \n\t", "one", "one", "one two"] + base
    for text in base:
        for _ in range(8):
            copy = text.split()
            copy[rng.randrange(200)] = "changed"
            texts.append(" ".join(copy))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "one", "x"), (None, "one", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    out = simhash.near_duplicates(docs)
    got = out.select("doc_id", "fingerprint", "component_id").collect()
    assert len(got) == len(rows)
    prints = [simhash.fingerprint(t and t.encode()) for t in texts]
    expected = components_by_pairs(prints, 3)
    for doc_id, value, component in got:
        doc_id = 3 if doc_id is None else doc_id
        assert (int(value, 16), component) == (prints[doc_id], expected[doc_id])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))
