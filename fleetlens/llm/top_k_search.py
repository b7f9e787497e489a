"""Exact nearest vectors by inner product, skipping blocks that can't reach the best k.

Stored vectors form blocks of consecutive rows. A block's largest and smallest value in each
dimension bound what a query can score there. Each task takes its blocks in order of that
bound, scores them whole from their vectors, and stops a query once the bound of what is left
falls below its k-th best. Queries go out in batches of fixed size, one after the other, and
the results of each are stored before the next, so memory and plans don't grow with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.sources.tables import workspace

BLOCK_ROWS = 1024
QUERY_BATCH = 4096
EXACT = float(2**53)  # whole numbers below are exact in floating point


def quantized(vectors: DataFrame, scale: float = 64.0) -> DataFrame:
    """``vec_id, vector``: each component times ``scale``, rounded down, as double.

    Rows without a vec_id and vectors that are null, empty or hold a null or non-finite component are left out.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size(values) > 0) & finite)
            .select("vec_id", F.transform(values, lambda x: F.floor(x * scale).cast("double")).alias("vector")))


def _matrix(vectors, width: int) -> np.ndarray:
    """Rows of equal width; missing components count as zero, further ones meet none of a query's."""
    if all(len(v) == width for v in vectors):
        return np.stack(list(vectors))
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:min(width, len(v))] = v[:width]
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row, ties to smaller ids."""
    if scores.shape[1] > k:
        # All that tie with the k-th stay in the running until ids decide.
        kth = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
        most = int((scores >= kth[:, None]).sum(axis=1).max())
        near = np.argpartition(-scores, min(most, scores.shape[1]) - 1, axis=1)[:, :most]
        scores, ids = np.take_along_axis(scores, near, 1), np.take_along_axis(ids, near, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_blocks(queries: np.ndarray, query_ids: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]],
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's best k among ``blocks`` of ``(ids, vectors)``; -inf pads."""
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    bounds = np.stack([positive @ m.max(axis=0) + negative @ m.min(axis=0) for _, m in blocks], axis=1)
    order = np.argsort(-bounds, axis=1)
    scores = np.full((len(queries), k), -np.inf)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    alive = np.arange(len(queries))
    for step in range(len(blocks)):
        block = order[alive, step]
        # A block at the k-th score may still hold a tie with a smaller id.
        go_on = bounds[alive, block] >= scores[alive, -1]
        alive, block = alive[go_on], block[go_on]
        if not len(alive):
            break
        for b in np.unique(block):
            rows = alive[block == b]
            block_ids, vectors = blocks[b]
            new = queries[rows] @ vectors.T
            new_ids = np.broadcast_to(block_ids, new.shape)
            new = np.where(new_ids == query_ids[rows][:, None], -np.inf, new)
            scores[rows], ids[rows] = _best(np.hstack([scores[rows], new]), np.hstack([ids[rows], new_ids]), k)
    return scores, ids


def search_exactly(queries: np.ndarray, query_ids: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]],
                   k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(query id, ids, scores)`` of each query's best k, with scores too large for floating point.

    All vectors are scored in whole numbers; scores beyond the range of a long count as its limits.
    """
    whole = np.frompyfunc(int, 1, 1)
    limits = int(np.iinfo(np.int64).min), int(np.iinfo(np.int64).max)
    ids, vectors = np.concatenate([i for i, _ in blocks]), whole(np.concatenate([v for _, v in blocks]))
    for query_id, query in zip(query_ids, whole(queries)):
        scores = np.clip(vectors @ query, *limits).astype(np.int64)
        others = np.flatnonzero(ids != query_id)
        best = others[np.lexsort((ids[others], ~scores[others]))[:k]]  # ~ turns the order round without overflow
        yield query_id, ids[best], scores[best]


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` highest inner products.

    Both tables have ``vec_id, vector`` of whole numbers as doubles. Ties go to the smaller
    vec_id; a row is no candidate for a query of the same vec_id; queries with fewer candidates
    return all. Vectors repeated under one vec_id are searched and returned once each.
    """
    spark = vectors.sparkSession
    queries = queries.dropDuplicates(["vec_id"]).withColumn(
        "batch", F.floor((F.row_number().over(Window.partitionBy(F.pmod(F.xxhash64("vec_id"), F.lit(64))).orderBy("vec_id")) - 1)
                         / (QUERY_BATCH // 64))).select("vec_id", "vector", "batch")
    folder = workspace(spark, "search")
    queries.repartition("batch").write.partitionBy("batch").parquet(f"{folder}/queries")
    queries = spark.read.schema(queries.schema).parquet(f"{folder}/queries")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    batches = queries.select("batch").distinct().orderBy("batch").collect()
    for (batch,) in batches:
        rows = queries.where(F.col("batch") == batch).select("vec_id", "vector").toPandas()  # QUERY_BATCH at most
        width = max(map(len, rows["vector"]))
        sent = spark.sparkContext.broadcast((rows["vec_id"].to_numpy(np.int64), _matrix(rows["vector"], width)))

        def search(frames: Iterator[pd.DataFrame], sent=sent, width=width) -> Iterator[pd.DataFrame]:
            query_ids, matrix = sent.value
            blocks = []
            for frame in frames:
                ids = frame["vec_id"].to_numpy(np.int64)
                stored = _matrix(frame["vector"], width)
                blocks += [(ids[i:i + BLOCK_ROWS], stored[i:i + BLOCK_ROWS]) for i in range(0, len(ids), BLOCK_ROWS)]
            if not blocks:
                return
            largest = max(np.abs(m).max() for _, m in blocks) * np.abs(matrix).max() * width
            if largest >= EXACT:
                for query_id, ids, scores in search_exactly(matrix, query_ids, blocks, k):
                    yield pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores})
                return
            scores, ids = search_blocks(matrix, query_ids, blocks, k)
            held = np.isfinite(scores)
            yield pd.DataFrame({"query_id": np.broadcast_to(query_ids[:, None], ids.shape)[held],
                                "vec_id": ids[held], "score": scores[held].astype(np.int64)})

        found = vectors.select("vec_id", "vector").mapInPandas(search, "query_id long, vec_id long, score long")
        (found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
         .write.mode("append").parquet(f"{folder}/found"))
        sent.destroy()
    if not batches:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return spark.read.parquet(f"{folder}/found")
