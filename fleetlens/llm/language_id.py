"""Language identification: scripts narrow the candidates, Viterbi labels the words.

A word's score for a language is the log-probability of its letter trigrams, learned from
labelled texts. A language is a candidate only for words in a script that it is written in.
Viterbi then labels all words of a text at once, paying a penalty for each change of language,
so a quotation gets a label of its own while a single odd word doesn't.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
FEATURE_BITS = 16
BLOCK_CHARS = 1 << 20  # characters scored at a time, so very long texts need little memory

# First and last code points of the scripts told apart; letters of others share number 0.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether it is a letter, and the number of its script."""
    letters = np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)), bool, 0x110000)
    scripts = np.zeros(0x110000, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            scripts[first:last + 1] = number
    return letters, scripts


@dataclass
class Words:
    """Words of a text: trigram features of all letters and where each word begins among them."""
    features: np.ndarray
    begins: np.ndarray
    scripts: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def words_in(text: str) -> Words:
    """Runs of letters, with their features, script and place (code points) in the text."""
    letters, scripts = _characters()
    lowered = text.lower()
    if len(lowered) != len(text):  # a few capitals have longer small forms
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    points = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters[points]
    inside = np.concatenate([[False], is_letter, [False]])
    padded = np.concatenate([[0], np.where(is_letter, points, 0), [0]]).astype(np.uint32)
    mixed = (padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1]) * np.uint32(0x85EBCA77) + padded[2:]
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE3D) >> np.uint32(32 - FEATURE_BITS)
    start = np.flatnonzero(inside[1:] & ~inside[:-1])
    stop = np.flatnonzero(inside[:-1] & ~inside[1:])
    begins = np.cumsum(stop - start) - (stop - start)
    return Words(mixed[is_letter], begins, scripts[points[start]] if len(start) else start, start, stop)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log-probability of each feature by language
    written: np.ndarray  # whether a language is written in a script
    penalty: float = 12.0

    def scores(self, words: Words) -> np.ndarray:
        """A row of log-probabilities for each word; languages of other scripts are out of reach."""
        scores = np.add.reduceat(self.weights[words.features], words.begins, axis=0)
        known = self.written[words.scripts]
        return scores - 1000.0 * (known.any(axis=1, keepdims=True) & ~known)

    def labels(self, scores: np.ndarray) -> np.ndarray:
        """The best sequence of languages (numbers), each change costing the penalty."""
        main = int(scores.sum(axis=0).argmax())
        # If no stretch of words gains more than half the penalty by changing to one other
        # language, no sequence of changes pays, and the best sequence never leaves the main one.
        gain = np.cumsum(scores - scores[:, main:main + 1], axis=0)
        lowest = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
        if np.maximum(gain[0], (gain[1:] - lowest[:-1]).max(axis=0, initial=0)).max() <= self.penalty / 2:
            return np.full(len(scores), main)
        # Plain lists: for a handful of languages they are faster than arrays.
        best, back = [0.0] * len(self.languages), []
        for row in scores.tolist():
            top = max(best)
            lead, floor = best.index(top), top - self.penalty
            back.append([lead if value < floor else i for i, value in enumerate(best)])
            best = [(floor if value < floor else value) + score for value, score in zip(best, row)]
        label = best.index(max(best))
        out = np.empty(len(scores), np.int64)
        for i in range(len(scores) - 1, -1, -1):
            out[i] = label
            label = back[i][label]
        return out

    def spans(self, text: str) -> list[tuple[str, int, int, int]]:
        """``(language, start, stop, letters)`` of each stretch of words in one language."""
        if not self.languages:
            return []
        found, at = [], 0
        scored = []
        while at < len(text):
            end = min(len(text), at + BLOCK_CHARS)
            while end < len(text) and text[end].isalpha() and end < at + 2 * BLOCK_CHARS:
                end += 1
            words = words_in(text[at:end])
            if len(words.start):
                scored.append((self.scores(words), words.start + at, words.stop + at))
            at = end
        if not scored:
            return []
        scores, start, stop = map(np.concatenate, zip(*scored))
        labels = self.labels(scores)
        first = np.flatnonzero(np.diff(labels, prepend=-1))
        letters = np.add.reduceat(stop - start, first)
        last = np.append(first[1:], len(labels)) - 1
        for i, j, n in zip(first, last, letters):
            found.append((self.languages[labels[i]], int(start[i]), int(stop[j]), int(n)))
        return found


def train(docs: DataFrame, texts_per_language: int = 2000, penalty: float = 12.0) -> LanguageModel:
    """Learns from ``docs(text, lang)``, rows without either being left out.

    About ``texts_per_language`` different texts of each language are used, chosen by their hash,
    or all if there are fewer; copies count once. Feature counts are summed by Spark, so the
    driver receives one number for each language and feature.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    sizes = dict(map(tuple, labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect()))
    if not sizes:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0), bool), penalty)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                totals = np.zeros((1 << FEATURE_BITS) + len(SCRIPTS) + 1, np.int64)
                for text in texts:
                    words = words_in(text)
                    np.add.at(totals, words.features, 1)
                    np.add.at(totals, words.scripts.astype(np.int64) + (1 << FEATURE_BITS), 1)
                found = np.flatnonzero(totals)
                yield pd.DataFrame({"lang": lang, "feature": found, "n": totals[found]})

    counts = (sample.mapInPandas(count, "lang string, feature int, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    if not languages:  # no labelled text holds a word
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0), bool), penalty)
    table = np.zeros(((1 << FEATURE_BITS) + len(SCRIPTS) + 1, len(languages)))
    table[counts["feature"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    features, scripts = table[:1 << FEATURE_BITS] + 0.1, table[1 << FEATURE_BITS:]
    weights = np.log(features / features.sum(axis=0))
    written = scripts > 0.01 * scripts.sum(axis=0)
    return LanguageModel(languages, weights - weights.max(axis=1, keepdims=True), written, penalty)


def language_spans(text: Column, model: LanguageModel) -> Column:
    """Array of ``lang, start, stop, letters`` (code points, stop exclusive) for a text column.

    Null texts and texts without letters have no spans.
    """
    @F.pandas_udf("array<struct<lang string, start int, stop int, letters int>>")
    def label(texts: pd.Series) -> pd.Series:
        names = ("lang", "start", "stop", "letters")
        return pd.Series([[dict(zip(names, s)) for s in model.spans((t or b"").decode("utf-8", "replace"))]
                          for t in texts], dtype=object)

    return label(text.cast("binary"))


def prediction(text: Column, model: LanguageModel) -> Column:
    """``lang_pred``, the language of most letters of a text, and ``score``, its share of them.

    A null text or one without letters gets ``und`` and 0. Ties go to the language first in
    alphabetical order.
    """
    @F.pandas_udf("lang_pred string, score double")
    def decide(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            letters: dict[str, int] = {}
            for lang, _, _, n in model.spans((text or b"").decode("utf-8", "replace")):
                letters[lang] = letters.get(lang, 0) + n
            best = min(letters, key=lambda x: (-letters[x], x), default=None)
            out.append((UNDETERMINED, 0.0) if best is None else (best, letters[best] / sum(letters.values())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return decide(text.cast("binary"))


def has_words(text: Column) -> Column:
    """Whether a text holds a letter, so that a language can be told; false for null."""
    @F.pandas_udf("boolean")
    def check(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, (t or b"").decode("utf-8", "replace"))) for t in texts], dtype=bool)

    return check(text.cast("binary"))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the ``prediction`` for ``text``; columns of the same names are replaced."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    found = docs.select(*kept, prediction(F.col("text"), model).alias("_found"))
    return found.select(*kept, "_found.lang_pred", "_found.score")
