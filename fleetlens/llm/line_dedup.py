"""Removes lines that recur in many documents, keeping them in one.

A first pass over all lines fills two Bloom filters: a hash already in the once-seen filter
enters the twice-seen filter. Only lines in the second are shuffled, and confirmed exactly by
counting their documents. Both filters have a fixed size; when they fill up, more lines are
shuffled, but results stay the same.

The counts then go back to the documents that hold the lines. The most common lines, of which
there can only be a few, are broadcast, so their holders never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import hashing
from fleetlens.sources.tables import workspace

ASCII_SPACE = b" \t\n\v\f\r"
FILTER_BITS = 27
MOST_COMMON = 10_000  # lines with over one in so many of all occurrences; there can't be more of them


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: ASCII white space at the ends and the case of A-Z don't count."""
    return line.strip(ASCII_SPACE).lower()


def _long_keys(text: bytes | None, min_chars: int) -> list[bytes]:
    """Distinct keys of at least ``min_chars`` code points."""
    keys = {line_key(line) for line in (text or b"").split(b"\n") if len(line) >= min_chars}
    return [k for k in keys if len(k) >= min_chars and (k.isascii() or len(k.decode("utf-8", "replace")) >= min_chars)]


def seen_twice(docs: DataFrame, min_chars: int, filter_bits: int = FILTER_BITS) -> bytes:
    """The twice-seen filter over the line keys of all documents."""
    def emit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = ((hashing.word_hashes(_long_keys(t, min_chars)),) for f in frames for t in f["text"])
        for segment, data in hashing.batched(hashes, hashing.packed_by_segment):
            yield pd.DataFrame({"segment": [segment], "hashes": [data]})

    bits = filter_bits - hashing.SEGMENT_BITS

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for segment, rows in hashing.by_segment(frames):
            once, twice = np.zeros(1 << bits, bool), np.zeros(1 << bits, bool)
            for row in rows:
                for data in row["hashes"]:
                    values = hashing.unpacked(data)
                    first, second = hashing.slots(values, bits)
                    again = once[first] & once[second]
                    again[1:] |= values[1:] == values[:-1]
                    twice[first[again]] = twice[second[again]] = True
                    once[first] = once[second] = True
            if twice.any():
                yield pd.DataFrame({"segment": [segment],
                                    "part": [np.packbits(twice, bitorder="little").tobytes()]})

    parts = (docs.select(F.col("text").cast("binary").alias("text"))
             .mapInPandas(emit, "segment int, hashes binary")
             .repartition("segment").sortWithinPartitions("segment")
             .mapInPandas(fill, "segment int, part binary"))
    return hashing.collect_filter(parts, filter_bits)


def _with_keeper(found: DataFrame, min_docs: int) -> DataFrame:
    """``found(row_id, key)`` with ``keeper``: the last of a key's documents, null if they are too few."""
    spark = found.sparkSession
    path = f"{workspace(spark, 'lines')}/keys"
    # Partial counts per task come first, so a line found everywhere doesn't crowd one task.
    (found.groupBy("key")
     .agg(F.count("*").alias("places"), F.count_distinct("row_id").alias("n"), F.max("row_id").alias("last"))
     .where(F.col("places") >= min_docs)
     .select("key", "places", F.when(F.col("n") >= min_docs, F.col("last")).alias("keeper"))
     .write.parquet(path))
    keys = spark.read.parquet(path)
    total = keys.agg(F.sum("places")).first()[0] or 0
    is_common = F.col("places") * MOST_COMMON > total
    common = keys.where(is_common).select("key", F.struct("keeper").alias("common"))
    others = keys.where(~is_common & F.col("keeper").isNotNull()).select(
        F.col("key").alias("meet"), F.col("keeper").alias("other_keeper"))
    # Rows of common lines are settled by now; a digest of their document spreads them over all tasks.
    spread = F.unhex(F.md5(F.col("row_id").cast("string").cast("binary")))
    return (found.join(F.broadcast(common), "key", "left")
            .withColumn("meet", F.when(F.col("common").isNull(), F.col("key")).otherwise(spread))
            .join(others, "meet", "left")
            .select("row_id", "key", F.coalesce("common.keeper", "other_keeper").alias("keeper")))


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` without recurring lines; adds ``n_lines`` and ``n_dropped``.

    Lines whose key has at least ``min_chars`` code points and occurs in at least ``min_docs``
    (2 or more) documents stay only in the document with the largest doc_id that holds them,
    there in every place. A null text counts as one empty line and becomes an empty text.
    Rows with the same doc_id count as one document; rows without a doc_id have their lines
    counted as one further document that never wins over others. Columns of the added names are replaced.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    spark = docs.sparkSession
    suspects = spark.sparkContext.broadcast(seen_twice(docs, min_chars, filter_bits))

    def suspect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        twice = hashing.HashFilter(suspects.value)
        for frame in frames:
            ids, keys = [], []
            for doc_id, text in zip(frame["row_id"], frame["text"]):
                lines = _long_keys(text, min_chars)
                if lines:
                    held = np.flatnonzero(twice.holds(hashing.word_hashes(lines)))
                    ids += [doc_id] * len(held)
                    keys += [xxhash.xxh3_128_digest(lines[i]) for i in held]
            yield pd.DataFrame({"row_id": ids, "key": keys})

    row_id = F.coalesce(F.col("doc_id"), F.lit(-(2 ** 63)))
    found = (docs.select(row_id.alias("row_id"), F.col("text").cast("binary").alias("text"))
             .mapInPandas(suspect, "row_id long, key binary"))
    drops = (_with_keeper(found, min_docs).where("row_id <> keeper")
             .groupBy("row_id").agg(F.collect_set("key").alias("_drop")))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cleaned(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        out = []
        for text, drop in zip(texts, drops):
            lines = (text or b"").split(b"\n")
            kept = lines
            if drop is not None:
                drop = set(drop)
                kept = [x for x in lines if len(x) < min_chars or xxhash.xxh3_128_digest(line_key(x)) not in drop]
            out.append((b"\n".join(kept).decode("utf-8", "replace"), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = docs.select(*others, "text", row_id.alias("_row_id")).join(
        drops.withColumnRenamed("row_id", "_row_id"), "_row_id", "left")
    joined = joined.withColumn("_clean", cleaned(F.col("text").cast("binary"), "_drop"))
    order = [F.col("_clean.text").alias("text") if c == "text" else F.col(c)
             for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*order, "_clean.n_lines", "_clean.n_dropped")
