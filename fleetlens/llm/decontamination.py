"""Finds benchmark passages in documents by a prefix-filtered set join.

A window of benchmark words is contained in a document only if each of its shingles is, so it
is enough to join on one: the rarest. One pass over the documents keeps runs of shingles that a
fixed-size bitmap knows from the benchmark, if they are long enough for a window. Over these
runs of all documents shingles are counted and windows joined by their rarest. Joined pairs
pass bounds on position and length and are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import hashing
from fleetlens.sources.tables import workspace

SHINGLE_WORDS = 3
SLOT_BITS = 24
# Words are runs of ASCII letters and digits and of all non-ASCII characters; A-Z count as a-z.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def _slot(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - SLOT_BITS)


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """``item_id, size, window, shingles``: the distinct runs of ``window_words`` words of each item.

    An item of fewer words is one window. ``shingles`` are hashes in order of position.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for item, text in zip(frame["item_id"], frame["text"]):
                words = words_of(text)
                size = min(window_words, len(words))
                if not size:
                    continue
                width = min(SHINGLE_WORDS, size)
                shingles = hashing.window_hashes(hashing.word_hashes(words), width).view(np.int64)
                out += [(item, size, b" ".join(words[i:i + size]), shingles[i:i + size - width + 1])
                        for i in range(len(words) - size + 1)]
            yield pd.DataFrame(out, columns=["item_id", "size", "window", "shingles"])

    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             F.col("text").cast("binary").alias("text"))
            .mapInPandas(cut, "item_id string, size int, window binary, shingles array<long>")
            .dropDuplicates(["item_id", "window"]))


def _bitmap(shingles: DataFrame) -> bytes:
    """Marks the leading bits of all ``shingle`` values; at most ``2**SLOT_BITS`` reach the driver."""
    marked = np.zeros(1 << SLOT_BITS, bool)
    slots = shingles.select(F.shiftrightunsigned("shingle", 64 - SLOT_BITS).cast("int").alias("slot")).distinct()
    for (slot,) in slots.toLocalIterator():
        marked[slot] = True
    return np.packbits(marked, bitorder="little").tobytes()


def _marked(bitmap: bytes, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that the bitmap lets through."""
    slot = _slot(hashes)
    bits = np.frombuffer(bitmap, np.uint8)[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)
    return np.flatnonzero(bits & 1)


def _covered(spans: Column) -> Column:
    """Number of positions in the union of ``(start, stop)`` spans, sorted by start."""
    zero = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("total"))
    return F.aggregate(spans, zero, lambda a, s: F.struct(
        F.greatest(a["reach"], s["stop"]).alias("reach"),
        (a["total"] + F.greatest(F.lit(0), s["stop"] - F.greatest(a["reach"], s["start"]))).alias("total")),
        lambda a: a["total"].cast("long"))


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, items, row_key`` for every row of ``docs(doc_id, text)``.

    ``n_hit`` counts the document words inside an occurrence of a benchmark window, ``items``
    holds the item_ids (as sorted strings) with such windows. Null and wordless texts have zero
    words and no hits; wordless items match nothing; an item without an item_id hits words but
    is not listed. Repeated rows come out repeated, with equal results; ``row_key`` is the XXH64 of
    doc_id and text. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = workspace(spark, "decontamination")
    benchmark_windows(benchmark, window_words).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows").withColumn("width", F.least("size", F.lit(SHINGLE_WORDS)))
    # A window's shingles follow each other, so shorter runs of known shingles hold none.
    shortest = {r["width"]: r["n"] for r in windows.groupBy("width").agg(
        F.min(F.size("shingles")).alias("n")).collect()}  # SHINGLE_WORDS rows at most
    ordered = windows.select("item_id", "size", "window", F.posexplode("shingles").alias("offset", "shingle"))
    known = spark.sparkContext.broadcast(_bitmap(ordered.select("shingle")))

    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes, runs = [], []
            for text in frame["text"]:
                words = words_of(text)
                hashed = hashing.word_hashes(words)
                found = []
                for width, least in shortest.items():
                    hashes = hashing.window_hashes(hashed, width)
                    marked = _marked(known.value, hashes)
                    for run in np.split(marked, np.flatnonzero(np.diff(marked) != 1) + 1):
                        if len(run) >= least:
                            found.append({"first": int(run[0]), "words": b" ".join(words[run[0]:run[-1] + width]),
                                          "shingles": hashes[run].view(np.int64)})
                sizes.append(len(words))
                runs.append(found)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "row_key": frame["row_key"],
                                "n_words": sizes, "runs": runs})

    probed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
                         F.col("text").cast("binary").alias("text"))
    probed.mapInPandas(probe, "doc_id long, row_key long, n_words long, runs "
                              "array<struct<first int, words binary, shingles array<long>>>"
                       ).write.parquet(f"{folder}/documents")
    probed = spark.read.parquet(f"{folder}/documents")
    shingles = (probed.select("row_key", F.inline("runs"))
                .select("row_key", "first", "words", F.posexplode("shingles").alias("at", "shingle")))

    # The prefix of a window in order of rarity: its rarest shingle, with its offset.
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("count"))
    prefix = (ordered.join(counts, "shingle")
              .groupBy("item_id", "size", "window")
              .agg(F.min(F.struct("count", "shingle", "offset")).alias("rarest"))
              .select("item_id", "size", "window", "rarest.shingle", "rarest.offset"))

    begin = F.col("at") - F.col("offset")  # of the window, in the run
    run = F.split(F.col("words").cast("string"), " ")
    start = F.col("first") + begin
    hits = (shingles.join(prefix, "shingle")
            .where((begin >= 0) & (begin + F.col("size") <= F.size(run)))
            .where(F.array_join(F.slice(run, begin + 1, F.col("size")), " ") == F.col("window").cast("string"))
            .groupBy("row_key").agg(
                F.sort_array(F.collect_set(F.struct(start.alias("start"), (start + F.col("size")).alias("stop")))).alias("spans"),
                F.sort_array(F.collect_set("item_id")).alias("items")))
    return probed.select("doc_id", "row_key", "n_words").join(hits, "row_key", "left").select(
        "doc_id", "n_words", F.coalesce(_covered(F.col("spans")), F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "row_key")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage."""
    hit = contamination(docs, benchmark, window_words).where("n_hit > 0").select(F.col("row_key").alias("_row_key"))
    return (docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
            .join(hit, "_row_key", "left_anti").drop("_row_key"))
