"""Hard negatives: rows of another label that score a little below an anchor's best rows of its own.

Stored vectors are dealt into groups of bounded size, and every anchor goes to each group. There a
vertical scan (BOND) reads one dimension after the other as a column, in the order of the anchor's
largest components. What the dimensions still to come can add at least and at most bounds every
score; candidates that can't get in are dropped, until the exact scores of the rest are known.
A first search finds the positives of each anchor, a second one the rows in the score windows that
follow from them.

Scores are inner products of whole numbers, exact at any size; those beyond the range of a long
count as its limits. Rows without id, label or vector, or with a null or non-finite component, take
no part. Shorter vectors count as padded with zeros. Rows repeated under one id are returned once each; an
anchor's own id is never its candidate. Ties go to the smaller id. Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.hashing import by_segment

GROUP_ROWS = 65_536  # stored vectors that one task holds, on average
LEAST_ROWS = 1024
STEP = 8  # dimensions read between two looks at the candidates
EXACT = 2**53  # whole numbers below are exact in floating point
LONG = np.iinfo(np.int64)


class Columns:
    """Stored vectors by dimension, with the limits of each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, np.ascontiguousarray(rows.T)
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)
        self.largest = float(np.abs(self.values).max(initial=0))

    def exact(self) -> Columns:
        """The same with Python's whole numbers, for scores that floating point would round."""
        whole = object.__new__(Columns)
        whole.ids, whole.labels, whole.largest = self.ids, self.labels, 0.0
        whole.values, whole.low, whole.high = map(_whole, (self.values, self.low, self.high))
        return whole

    def scan(self, anchor: np.ndarray, rows: np.ndarray, stays: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that stay to the end, and their scores.

        ``stays(lowest, highest)`` tells from the limits of their scores which candidates may get in.
        """
        size = min(len(anchor), len(self.values))
        order = np.argsort(-np.abs(anchor[:size]), kind="stable")
        ends = np.sort(np.stack([anchor[:size] * self.low[:size], anchor[:size] * self.high[:size]]), axis=0)[:, order]
        scores = np.zeros(len(rows), self.values.dtype)
        for start in range(0, size, STEP):
            read, rest = order[start:start + STEP], ends[:, start + STEP:].sum(axis=1)
            scores = scores + anchor[read] @ self.values[np.ix_(read, rows)]
            near = stays(_as_long(scores + rest[0]), _as_long(scores + rest[1]))
            rows, scores = rows[near], scores[near]
        return rows, _as_long(scores)


def _as_long(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, int(LONG.min), int(LONG.max)) if scores.dtype == object else scores


def _whole(values: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(values)


def _matrix(vectors: pd.Series, scale: float) -> np.ndarray:
    """Components times ``scale``, rounded down; one row for each vector."""
    width = max(map(len, vectors))
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    limit = np.finfo(float).max
    with np.errstate(over="ignore"):
        return np.floor(np.clip(rows * scale, -limit, limit))


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties by the smaller id."""
    return np.lexsort((ids, -scores))[:count] if scores.dtype != object else np.array(
        sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))[:count], int)


def _at_least(count: int) -> Callable:
    """Keeps what may be among the ``count`` highest scores."""
    def stays(lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
        if len(lowest) <= count:
            return np.ones(len(lowest), bool)
        return (highest >= np.partition(lowest, len(lowest) - count)[len(lowest) - count]).astype(bool)
    return stays


def positives_in(stored: Columns, anchor: np.ndarray, row, count: int) -> Iterator[tuple]:
    """``(id, score)`` of the anchor's best rows of its own label."""
    same = np.flatnonzero((stored.labels == row.label) & (stored.ids != row.vec_id))
    rows, scores = stored.scan(anchor, same, _at_least(count))
    for i in _first(scores, stored.ids[rows], count):
        yield stored.ids[rows[i]], scores[i]


def negatives_in(stored: Columns, anchor: np.ndarray, row, count: int, low: int, high: int) -> Iterator[tuple]:
    """``(positive id, its score, id, score)`` of the best rows of other labels in each positive's window."""
    # The whole scores from low to high percent of the positive's.
    windows = [(p["id"], p["score"], -(-low * int(p["score"]) // 100), high * int(p["score"]) // 100)
               for p in row.positives if p["score"] >= 0]
    if not windows:
        return
    least, most = min(w[2] for w in windows), max(w[3] for w in windows)
    other = np.flatnonzero((stored.labels != row.label) & (stored.ids != row.vec_id))
    rows, scores = stored.scan(anchor, other, lambda lowest, highest: ((highest >= least) & (lowest <= most)).astype(bool))
    for positive, score, start, end in windows:
        inside = np.flatnonzero(((scores >= start) & (scores <= end)).astype(bool))
        for i in inside[_first(scores[inside], stored.ids[rows[inside]], count)]:
            yield positive, score, stored.ids[rows[i]], scores[i]


def _search(stored: DataFrame, anchors: DataFrame, find: Callable, columns: list[str], scale: float) -> DataFrame:
    """Results of ``find`` for every anchor in every group of stored vectors."""
    rows = stored.count()
    least = min(stored.sparkSession.sparkContext.defaultParallelism, rows // LEAST_ROWS)
    groups = max(rows // GROUP_ROWS, least) + 1
    dealt = (stored.withColumn("segment", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("anchor", F.lit(False))
             .unionByName(anchors.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
                          .withColumn("anchor", F.lit(True)), allowMissingColumns=True)
             .repartition(groups, "segment").sortWithinPartitions("segment", "anchor"))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, pieces in by_segment(frames):
            held, block, whole = [], None, None
            for piece in pieces:
                held.append(piece[~piece["anchor"]])
                asking = piece[piece["anchor"]]
                if not len(asking):
                    continue
                if block is None:
                    group = pd.concat(held)
                    if not len(group):
                        break
                    block = Columns(group["vec_id"].to_numpy(np.int64), group["label"].to_numpy(np.int64), _matrix(group["vector"], scale))
                found = []
                for row, anchor in zip(asking.itertuples(), _matrix(asking["vector"], scale)):
                    at = block
                    if np.abs(anchor).max(initial=0) * block.largest * max(len(anchor), 1) >= EXACT:
                        whole = whole or block.exact()
                        at, anchor = whole, _whole(anchor)
                    found += [(row.vec_id, *map(int, hit)) for hit in find(at, anchor, row)]
                yield pd.DataFrame(found, columns=columns, dtype="int64")

    return dealt.mapInPandas(search, ", ".join(f"{c} long" for c in columns))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, scale: float = 1.0) -> DataFrame:
    """For each anchor and positive, the best rows of other labels at ``low`` to ``high`` percent of its score.

    Both tables have ``vec_id, label, embedding``; anchors are rows of ``vectors``. Components are
    multiplied by ``scale`` and rounded down. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.
    """
    def usable(rows: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
            F.col("vec_id").cast("long"), F.col("label").cast("long"), values.alias("vector"))

    def best(found: DataFrame, keys: list[str], item: str, score: str, count: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), item))
        return found.withColumn("rank", rank).where(F.col("rank") <= count)

    stored = usable(vectors)
    asking = (usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
              .select("vec_id", "row.label", "row.vector"))
    near = best(_search(stored, asking, lambda block, anchor, row: positives_in(block, anchor, row, positives),
                        ["vec_id", "id", "score"], scale), ["vec_id"], "id", "score", positives)
    windows = near.groupBy("vec_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = _search(stored, asking.join(windows, "vec_id"),
                    lambda block, anchor, row: negatives_in(block, anchor, row, negatives, low, high),
                    ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], scale)
    return best(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
