"""Fingerprints against a plain loop over the same texts. All texts are made up for the test."""

import re

import pytest
import xxhash
from pyspark.sql import functions as F

from fleetlens.llm import syncmers

TEXTS = ["", " \n\t", "one", "two words", "a b c d e", " ".join(f"w{i * i % 97}" for i in range(900)), "ha " * 300, "x" * 5000,
         "Ein Text\nmit Zeilen, Zeichen: äöü ß € 😀 und Zahlen 12345.", "从前有一座山 山上有一座庙", "Жили-были старик со старухой"]


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def chained(*values):
    seed = 42
    for value in values:
        data = value.encode() if isinstance(value, str) else (value % (1 << 64)).to_bytes(8, "little")
        seed = xxhash.xxh64_intdigest(data, seed)
    return signed(seed)


def plain_fingerprint(text):
    units = [""] * 4 + re.findall(syncmers.UNIT, text) + [""] * 4
    pairs = [chained(a, b) for a, b in zip(units, units[1:])]
    places = {}
    for i in range(len(units) - 4):
        inner = pairs[i:i + 4]
        if min(inner) in (inner[0], inner[3]):
            places.setdefault(chained(pairs[i], pairs[i + 2], units[i + 4]) % (1 << 64) >> 32, i)
    return sorted(places.items())[:syncmers.KEPT]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id int, text string")


def test_same_anchors_as_a_plain_loop(spark):
    for row in table(spark, TEXTS + [None]).select("text", syncmers.fingerprint(F.col("text")).alias("f")).collect():
        assert [(a >> 31, a & (1 << 31) - 1) for a in row.f] == plain_fingerprint(row.text or ""), row.text


def test_anchors_of_a_passage_do_not_depend_on_their_surroundings(spark):
    passage = " ".join(f"p{i * 7 % 101}" for i in range(60))
    alone, within = [{a >> 31 for a in r.a} for r in table(spark, [passage, f"before it {passage} and after"]).orderBy("id").select(
        syncmers.anchors(F.col("text")).alias("a")).collect()]
    assert len(alone - within) <= 8  # only runs that reach over an end of the passage


@pytest.mark.parametrize("left, right, low, high", [
    (TEXTS[5], TEXTS[5], 1, 1), (TEXTS[5], TEXTS[5][:len(TEXTS[5]) * 3 // 4], 0.6, 1), (TEXTS[5], TEXTS[8], 0, 0.05),
    ("", "", 1, 1), (None, "", 1, 1), ("", "word", 0, 0), ("one two three four", "one two three five", 0.1, 0.9)])
def test_likeness(spark, left, right, low, high):
    pair = spark.createDataFrame([(left, right)], "a string, b string")
    both = [syncmers.fingerprint(F.col(c)) for c in "ab"]
    assert low <= pair.select(syncmers.likeness(*both)).first()[0] <= high


def test_matches_tell_the_place_in_both_texts(spark):
    words = [f"m{i}" for i in range(30)]
    pair = spark.createDataFrame([(" ".join(words), " ".join(["new"] * 10 + words))], "a string, b string")
    found = pair.select(syncmers.matches(*[syncmers.fingerprint(F.col(c)) for c in "ab"]).alias("m")).first().m
    inside = [m for m in found if m.left >= 4]
    assert inside and all(m.right == m.left + 10 for m in inside)


def test_written_form_is_equal_for_equal_texts_only(spark):
    rows = table(spark, TEXTS[2:] * 2).select("text", syncmers.written(syncmers.fingerprint(F.col("text"))).alias("f")).collect()
    assert len({r.f for r in rows}) == len(TEXTS) - 2
    assert all(re.fullmatch("([0-9a-f]{16})+", r.f.lower()) for r in rows)
