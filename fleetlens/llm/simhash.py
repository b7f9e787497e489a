"""Near-duplicate documents by 64-bit SimHash and meet-in-the-middle ball hashing.

Two fingerprints at most three bits apart share a variant that is one flip from one of them
and at most two flips from the other. Parity says who takes two: three differing bits mean
one fingerprint has an even and the other an odd number of ones. So even fingerprints emit
themselves and all single flips; odd ones also emit double flips, but only those with both
bits in the same half, since two of any three bits share a half.

Only (bucket, fingerprint) rows are shuffled, a bucket being 16 bits of the variant; the task
that receives a bucket writes out its variants, finds those that collide and verifies the
bit distance. A variant links its members to one of them, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.sources.tables import workspace

BUCKET_BITS = 0x000000FF000000FF  # eight bits of each half
BLOCK_SHINGLES = 65_536  # shingles hashed at a time, so long texts need little memory
VARIANTS_AT_ONCE = 4_000_000


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of the lower-cased (A-Z) word shingles; 0 for a text without words.

    Words are runs of bytes other than ASCII white space. A bit is set if it is set in more
    than half of the shingles' XXH64 values (seed 42); repeated shingles count each time.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK_SHINGLES):
        stop = min(start + BLOCK_SHINGLES, total)
        shingles = map(b" ".join, zip(*(words[start + k:stop + k] for k in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)),
                             np.uint64, stop - start)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def flip_masks(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Flips that even and odd fingerprints apply; together they span ``max_distance`` bits."""
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3")
    single = [1 << i for i in range(64)]
    double = [single[i] | single[j] for half in (range(32), range(32, 64))
              for i, j in combinations(half, 2)]
    even = [0] + single * (max_distance >= 1)
    odd = [0] + single * (max_distance >= 2) + double * (max_distance >= 3)
    return np.array(even, np.uint64), np.array(odd, np.uint64)


def _colliding(buckets: np.ndarray, prints: np.ndarray, masks, max_distance: int) -> pd.DataFrame:
    """Verified links among the fingerprints of complete buckets."""
    moved = (prints ^ buckets) & np.uint64(BUCKET_BITS)
    is_odd = np.bitwise_count(prints) & 1
    plan = []  # (rows, flips that lead these rows into their bucket)
    for parity, flips in enumerate(masks):
        inside = flips & np.uint64(BUCKET_BITS)
        rows = np.flatnonzero(is_odd == parity)
        order = rows[np.argsort(moved[rows], kind="stable")]
        values, starts = np.unique(moved[order], return_index=True)
        for value, group in zip(values, np.split(order, starts[1:])):
            plan.append((group, flips[inside == value]))
    parts = 1 + sum(len(r) * len(m) for r, m in plan) // VARIANTS_AT_ONCE
    found = []
    for part in range(parts):
        variants, sources, flipped = [], [], []
        for rows, flips in plan:
            # In slices, so a large group of copies is never expanded at once.
            for at in range(0, len(rows), 1 + VARIANTS_AT_ONCE // max(1, len(flips))):
                some = rows[at:at + 1 + VARIANTS_AT_ONCE // max(1, len(flips))]
                made = (prints[some][:, None] ^ flips).ravel()
                source = np.repeat(some, len(flips))
                bits = np.tile(np.bitwise_count(flips), len(some))
                if parts > 1:
                    mine = (made * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts) == part
                    made, source, bits = made[mine], source[mine], bits[mine]
                variants.append(made)
                sources.append(source)
                flipped.append(bits)
        made = np.concatenate(variants)
        order = np.argsort(made)
        made = made[order]
        same = np.concatenate([[False], made[1:] == made[:-1]])
        grouped = same | np.concatenate([same[1:], [False]])
        order, first = order[grouped], np.flatnonzero(~same[grouped])
        if not len(order):
            continue
        # The member with the fewest flips leads; within reach of it, all others are linked.
        source, bits = np.concatenate(sources)[order], np.concatenate(flipped)[order]
        rank = (bits.astype(np.int64) << 40) | source
        leader = np.minimum.reduceat(rank, first) & ((1 << 40) - 1)
        leader = np.repeat(leader, np.diff(np.append(first, len(order))))
        a, b = prints[leader], prints[source]
        near = (a != b) & (np.bitwise_count(a ^ b) <= max_distance)
        found.append(pd.DataFrame({"a": a[near].view(np.int64), "b": b[near].view(np.int64)})
                     .drop_duplicates())
    return pd.concat(found).drop_duplicates() if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at most ``max_distance`` bits apart.

    The links have the same connected components as the set of all such pairs.
    """
    masks = flip_masks(max_distance)
    reach = [F.lit([int(x) for x in np.unique(m & np.uint64(BUCKET_BITS))]) for m in masks]
    emitted = prints.select("fingerprint", F.explode(
        F.when(F.bit_count("fingerprint") % 2 == 0, reach[0]).otherwise(reach[1])).alias("flip"))
    emitted = emitted.select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).bitwiseAND(F.lit(BUCKET_BITS)).alias("bucket"),
        "fingerprint")

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []
        rows = 0
        for frame in frames:
            kept.append(frame)
            rows += len(frame)
            if rows < 100_000:
                continue
            # The last bucket may go on in the next batch.
            frame = pd.concat(kept)
            open_ = frame["bucket"].to_numpy() == frame["bucket"].iloc[-1]
            if not open_.all():
                done = frame[~open_]
                yield _colliding(done["bucket"].to_numpy().view(np.uint64),
                                 done["fingerprint"].to_numpy().view(np.uint64), masks, max_distance)
                frame = frame[open_]
            kept, rows = [frame], 0
        if kept:
            frame = pd.concat(kept)
            yield _colliding(frame["bucket"].to_numpy().view(np.uint64),
                             frame["fingerprint"].to_numpy().view(np.uint64), masks, max_distance)

    return (emitted.repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(link, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id, group, row_key`` for every row of ``docs(doc_id, text)``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest doc_id reachable over
    links of at most ``max_distance`` differing bits. Null and wordless texts have fingerprint
    zero and are linked like any other. Repeated rows come out repeated; a null doc_id takes
    the component of its fingerprint. ``group`` is one number for each component, also where no
    row has a doc_id; ``row_key`` is the XXH64 of doc_id and text. Other columns are ignored.
    """
    spark = docs.sparkSession

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = (fingerprint(t, shingle_words) for t in texts)
        return pd.Series(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    path = f"{workspace(spark, 'simhash')}/fingerprints"
    docs.select("doc_id", simhash(F.col("text").cast("binary")).alias("fingerprint"),
                F.xxhash64("doc_id", "text").alias("row_key")).write.parquet(path)
    prints = spark.read.parquet(path)
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(firsts.select("fingerprint"), max_distance))
    rooted = (firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = rooted.join(smallest, "root").select("fingerprint", "component_id", F.col("root").alias("group"))
    return prints.join(component, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id",
        "group", "row_key")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest doc_id.

    A row without a doc_id stays only if its group has no other. Repeated rows count as copies.
    """
    rank = F.struct(F.isnull("doc_id"), "doc_id", "row_key")
    chosen = (near_duplicates(docs, shingle_words, max_distance)
              .groupBy("group").agg(F.min(rank)["row_key"].alias("_row_key")).select("_row_key"))
    return (docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
            .join(chosen, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key"))
