"""Removes word passages that occur more than once, by fixed-block anchors.

Every document is cut into non-overlapping reference blocks of half a window. A window that
occurs twice covers a whole block of one occurrence, which the other meets as one of its
rolling runs of words. So blocks are indexed, all rolling runs probe them, and the blocks met
more than once are the anchors. Around anchors, all windows are compared exactly; the
neighbouring windows that recur add up to the maximal repeats.

The anchors reach the second pass as a filter of fixed size. If it fills up, more windows are
compared than need be, with the same result.

Windows meet in one task by their anchor. Those of anchors in many places meet by the window
itself instead, after each batch of documents has counted its own, so no task gets a row for
every document that holds a common passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm import hashing

FILTER_BITS = 28
FREQUENT_PLACES = 100  # an anchor in more places is frequent
FREQUENT = np.uint64(0xFFFFFFFF << (32 - hashing.SEGMENT_BITS))  # turns an anchor into its mark as frequent


def _block(window_words: int) -> int:
    """The longest block of which every window covers a whole one, wherever it starts."""
    return max(1, (window_words + 1) // 2)


def _after(values: np.ndarray, count: int) -> np.ndarray:
    """Which of the sorted values follow at least ``count`` others equal to them."""
    out = np.zeros(len(values), bool)
    out[count:] = values[count:] == values[:-count]
    return out


def anchor_filter(docs: DataFrame, window_words: int, filter_bits: int = FILTER_BITS) -> bytes:
    """Hashes of reference blocks whose words start in two or more places; marks of frequent ones."""
    size = _block(window_words)
    bits = filter_bits - hashing.SEGMENT_BITS

    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for frame in frames:
            for text in frame["text"]:
                words = (text or b"").split()
                if len(words) >= window_words:
                    rolling = hashing.window_hashes(hashing.word_hashes(words), size)
                    yield rolling, np.arange(len(rolling)) % size == 0

    def pack(rolling: np.ndarray, is_block: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
        blocks = dict(hashing.packed_by_segment(np.unique(rolling[is_block])))
        # Further copies would not change what is frequent.
        rolling = np.sort(rolling)
        further = _after(rolling, FREQUENT_PLACES + 1)
        for segment, data in hashing.packed_by_segment(rolling[~further]):
            yield segment, data, blocks.get(segment, b"")

    def emit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for segment, probes, blocks in hashing.batched(runs(frames), pack):
            yield pd.DataFrame({"segment": [segment], "probes": [probes], "blocks": [blocks]})

    def match(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for segment, rows in hashing.by_segment(frames):
            probes, blocks = [], []
            for row in rows:
                probes += map(hashing.unpacked, row["probes"])
                blocks += map(hashing.unpacked, row["blocks"])
            places, blocks = np.sort(np.concatenate(probes)), np.concatenate(blocks)
            met = np.intersect1d(places[_after(places, 1)], blocks)
            if len(met):
                frequent = np.intersect1d(places[_after(places, FREQUENT_PLACES)], blocks)
                held = np.zeros(1 << bits, bool)
                for slot in hashing.slots(np.append(met, ~frequent), bits):
                    held[slot] = True
                yield pd.DataFrame({"segment": [segment],
                                    "part": [np.packbits(held, bitorder="little").tobytes()]})

    parts = (docs.select(F.col("text").cast("binary").alias("text"))
             .mapInPandas(emit, "segment int, probes binary, blocks binary")
             .repartition("segment").sortWithinPartitions("segment")
             .mapInPandas(match, "segment int, part binary"))
    return hashing.collect_filter(parts, filter_bits)


def _near_anchors(words: np.ndarray, anchors: hashing.HashFilter, window_words: int):
    """Start, window hash and anchor of each window that covers an anchor.

    A window's anchor is the smallest it covers, so equal windows name the same one.
    """
    size = _block(window_words)
    rolling = hashing.window_hashes(words, size)
    none = np.uint64(2**64 - 1)
    rolling = np.where(anchors.holds(rolling), rolling, none)
    if (rolling == none).all():
        return None
    anchor = np.lib.stride_tricks.sliding_window_view(rolling, window_words - size + 1).min(axis=1)
    starts = np.flatnonzero(anchor != none)
    return starts, hashing.window_hashes(words, window_words)[starts], anchor[starts]


def _dealt(keys: np.ndarray, starts: np.ndarray, windows: np.ndarray, anchors: np.ndarray,
           frequent: np.ndarray) -> pd.DataFrame:
    """Rows of neighbouring windows, with the value ``meet`` by which equal windows find each other.

    ``places`` is how often a window is known to occur, 2 standing for more. Of frequent windows
    that recur among those given, one tells the other tasks; the rest need not meet any.
    """
    meet, places = anchors.view(np.int64).copy(), np.ones(len(keys), np.int32)
    windows = windows.view(np.int64)
    at = np.flatnonzero(frequent)
    _, first, group, count = np.unique(windows[at], return_index=True, return_inverse=True, return_counts=True)
    places[at] = np.minimum(count, 2)[group]
    meet[at] = keys[at]
    meet[at[first]] = windows[at[first]]
    cut = np.flatnonzero((np.diff(meet) != 0) | (np.diff(keys) != 0) | (np.diff(starts) != 1) | (np.diff(places) != 0)) + 1
    begin = np.append(0, cut)
    return pd.DataFrame({"meet": meet[begin], "row_key": keys[begin], "start": starts[begin], "places": places[begin],
                         "windows": np.split(windows, cut)})


def repeated_windows(docs: DataFrame, window_words: int, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``row_key, starts``: where windows start whose words also start in another place.

    ``docs`` has ``row_key`` (long) and ``text`` (binary).
    """
    anchors = docs.sparkSession.sparkContext.broadcast(anchor_filter(docs, window_words, filter_bits))

    def near(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = hashing.HashFilter(anchors.value)
        for frame in frames:
            out = []
            for key, text in zip(frame["row_key"], frame["text"]):
                words = (text or b"").split()
                found = _near_anchors(hashing.word_hashes(words), known, window_words) \
                    if len(words) >= window_words else None
                if found is not None:
                    out.append((np.full(len(found[0]), key, np.int64), *found))
            if out:
                keys, starts, windows, anchor = map(np.concatenate, zip(*out))
                yield _dealt(keys, starts, windows, anchor, known.holds(anchor ^ FREQUENT))

    runs = docs.mapInPandas(near, "meet long, row_key long, start int, places int, windows array<long>")
    # Sorting and counting may spill to disk.
    windows = runs.repartition("meet").select(
        "meet", "row_key", "start", "places", F.posexplode("windows").alias("at", "window"))
    places = F.sum("places").over(Window.partitionBy("meet", "window"))
    return (windows.withColumn("places", places).where("places > 1")
            .groupBy("row_key").agg(F.collect_list(F.col("start") + F.col("at")).alias("starts")))


def remove_repeats(docs: DataFrame, window_words: int = 35, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` without the words of windows that recur anywhere; adds ``n_words, n_removed``.

    Words are runs of anything but ASCII white space. Every occurrence of a recurring window of
    ``window_words`` words loses its words, in the same document too; the words kept are joined
    by one space. Null and empty texts have no words and become empty. Repeated rows are
    documents of their own, so their long texts remove each other. Columns of the added names
    are replaced, all others stay.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    key = F.xxhash64("doc_id", "text")
    starts = repeated_windows(docs.select(key.alias("row_key"), F.col("text").cast("binary").alias("text")),
                              window_words, filter_bits)

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cleaned(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for text, begin in zip(texts, starts):
            words = (text or b"").split()
            kept = words
            if begin is not None:
                change = np.zeros(len(words) + 1, np.int64)
                begin = np.unique(begin)
                change[begin] += 1
                np.subtract.at(change, begin + window_words, 1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            out.append((b" ".join(kept).decode("utf-8", "replace"), len(words), len(words) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    joined = (docs.select(*kept, key.alias("_row_key"))
              .join(starts.withColumnRenamed("row_key", "_row_key").withColumnRenamed("starts", "_starts"),
                    "_row_key", "left")
              .withColumn("_clean", cleaned(F.col("text").cast("binary"), "_starts")))
    return joined.select(*[F.col("_clean.text").alias("text") if c == "text" else F.col(c) for c in kept],
                         "_clean.n_words", "_clean.n_removed")
