import random

import numpy as np
import pytest

from fleetlens.llm import language_id

# Made-up languages: words are strings of syllables.
SYLLABLES = {"aa": "ka to mi ru ne so".split(), "bb": "sch ung ert ein vor aus".split(), "cc": "да не по ко ру ты".split()}


def sentence(rng, lang, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    rows += [(900, None, "aa"), (901, "text without a label", None), (902, "", "bb")]
    return language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), penalty=6.0)


def test_held_out_texts(spark, model):
    rng = random.Random(9)
    rows = [(i, sentence(rng, lang, rng.randint(3, 60)), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    out = language_id.identify(spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()
    assert np.mean([r.lang_pred == lang for r, (_, _, lang) in zip(out, rows)]) > 0.98


def test_mixed_text_has_a_span_for_each_language(model):
    rng = random.Random(10)
    parts = [sentence(rng, lang) for lang in ("aa", "bb", "aa", "cc")]
    text = " – ".join(parts)
    spans = model.spans(text)
    assert [s[0] for s in spans] == ["aa", "bb", "aa", "cc"]
    assert sum(text[a:b] == part for (_, a, b, _), part in zip(spans, parts)) >= 2


def test_labels_equal_trying_all_sequences(model):
    from itertools import product
    rng = np.random.default_rng(11)
    for _ in range(40):
        scores = rng.normal(0, 5, (6, 3))
        value = lambda path: sum(scores[i, p] for i, p in enumerate(path)) - model.penalty * sum(
            a != b for a, b in zip(path, path[1:]))
        assert value(model.labels(scores)) == pytest.approx(max(map(value, product(range(3), repeat=6))))


def test_odd_rows(spark, model, monkeypatch):
    monkeypatch.setattr(language_id, "BLOCK_CHARS", 1000)
    rows = [(1, None), (2, ""), (3, "12 !? \n"), (4, "カタ"), (5, "İ kato"), (6, "kato mi " * 5000), (None, "kato miru")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert [out[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and out[6].lang_pred == out[None].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in out.values())
    empty = language_id.train(docs.limit(0).selectExpr("*", "'aa' AS lang"))
    assert {r.lang_pred for r in language_id.identify(docs, empty).collect()} == {"und"}


def test_copies_count_once(spark):
    rng = random.Random(12)
    texts = [(sentence(rng, lang), lang) for lang in ("aa", "bb") for _ in range(6)]
    train = lambda rows: language_id.train(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=10)
    once, copied = train(texts), train(texts + texts[:1] * 3000)
    assert once.languages == copied.languages == ["aa", "bb"]
    assert np.array_equal(once.weights, copied.weights)


def test_labels_without_words(spark):
    assert language_id.train(spark.createDataFrame([("12 34", "aa")], "text string, lang string")).languages == []
