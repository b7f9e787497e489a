import random

import numpy as np

from fleetlens.llm import quality


def made_up(rng, good):
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(rng.randint(10, 300))]
    return " ".join(words if good else [w + rng.choice(["%%%", "$$$", "###"]) for w in words])


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(12)
    rows = [(i, made_up(rng, i % 3 > 0), "x") for i in range(600)]
    labels = [(i, int(i % 3 > 0)) for i in range(300)] + [(0, 0), (5, None), (None, 1), (9999, 1)]
    schema = "doc_id long, text string, score string"
    docs = spark.createDataFrame(rows + [(700, None, "x"), (701, "", None), (None, "abc def " * 40_000, "x"), (0, *rows[0][1:])], schema)
    model = quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    out = quality.score(docs, model).collect()
    assert len(out) == 604 and all(0 <= r.score <= 1 for r in out)
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in out[300:600]]) > 0.97
    assert out[602].score > 0.5
    untrained = quality.train(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score(docs, untrained).collect()} == {0.5}


def test_every_byte_lies_in_a_chunk_with_its_neighbours():
    for size in (0, 1, 5, 6, 511, 512, 513, 1019, 1020, 5000):
        text = bytes(np.random.default_rng(size).integers(1, 256, size, np.uint8))
        joined = b"".join(bytes(c[:quality.STEP]) for c in quality._chunks(text)) + bytes(quality._chunks(text)[-1][quality.STEP:])
        assert joined.rstrip(b"\0") == text


def test_score_equals_a_plain_convolution():
    rng = np.random.default_rng(7)
    model = quality.QualityModel(rng.normal(size=(quality.WIDTH, 256, quality.FILTERS)), rng.normal(size=quality.FILTERS),
                                 rng.normal(size=quality.FILTERS), 0.3)
    for size in (0, 3, 40, 1500):
        text = bytes(rng.integers(1, 256, size, np.uint8))
        starts = range(0, max(1, size - quality.WIDTH + 1), quality.STEP)
        pooled = []
        for start in starts:
            chunk = text[start:start + quality.CHUNK].ljust(quality.CHUNK, b"\0")
            pooled.append([max(0, bias + max(sum(model.tables[i, chunk[at + i], f] for i in range(quality.WIDTH))
                                             for at in range(quality.STEP))) for f, bias in enumerate(model.bias)])
        expected = 1 / (1 + np.exp(-(np.mean(pooled, axis=0) @ model.output + 0.3)))
        assert np.isclose(model.score(text), expected)
