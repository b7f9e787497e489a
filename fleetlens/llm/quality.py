"""A quality score for texts by a small convolutional network over bytes, in numpy.

Filters slide over the bytes of overlapping chunks that cover the whole text; each keeps its
strongest response in a chunk. The chunks' responses are averaged and combined into one
probability. A filter's weight for a byte at a place is one entry of a table, so applying a
filter means looking up and adding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 512
WIDTH = 6
STEP = CHUNK - WIDTH + 1  # neighbouring chunks overlap, so every run of WIDTH bytes lies in one
FILTERS = 16
CHUNKS_AT_ONCE = 256


def _chunks(text: bytes) -> np.ndarray:
    """All chunks of a text as rows of bytes; the last is padded with zeros."""
    count = max(1, -(-(len(text) - WIDTH + 1) // STEP))
    data = np.zeros((count - 1) * STEP + CHUNK, np.uint8)
    data[:len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[::STEP]


@dataclass
class QualityModel:
    tables: np.ndarray  # WIDTH x 256 x FILTERS
    bias: np.ndarray
    output: np.ndarray
    offset: float

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Response of each filter at each place of each chunk."""
        places = chunks.shape[1] - WIDTH + 1
        total = self.tables[0][chunks[:, :places]]
        for i in range(1, WIDTH):
            total += self.tables[i][chunks[:, i:i + places]]
        return total

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        return np.maximum(self.responses(chunks).max(axis=1) + self.bias, 0)

    def score(self, text: bytes) -> float:
        """Probability that the text is good, from all of its bytes."""
        chunks = _chunks(text)
        total = sum(self.pooled(chunks[i:i + CHUNKS_AT_ONCE]).sum(axis=0, dtype=np.float64)
                    for i in range(0, len(chunks), CHUNKS_AT_ONCE))
        return float(1 / (1 + np.exp(-(total / len(chunks) @ self.output + self.offset))))


def fit(texts: list[bytes], labels: np.ndarray, epochs: int = 4, rate: float = 0.01, seed: int = 1) -> QualityModel:
    """Learns filters and weights by gradient descent (Adam) on all chunks of each text."""
    rng = np.random.default_rng(seed)
    share = float(np.clip(np.mean(labels), 0.01, 0.99)) if len(labels) else 0.5
    model = QualityModel(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                         rng.normal(0, 0.1, FILTERS).astype(np.float32), float(np.log(share / (1 - share))))
    if len(set(np.asarray(labels).tolist())) < 2:
        model.output[:] = 0
        return model
    chunked = [_chunks(text) for text in texts]
    rows, targets = np.concatenate(chunked), np.repeat(np.asarray(labels, np.float32), [len(c) for c in chunked])
    names = ("tables", "bias", "output", "offset")
    mean = {n: np.zeros_like(getattr(model, n)) for n in names}
    square = {n: np.zeros_like(getattr(model, n)) for n in names}
    steps = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 64):
            batch = order[at:at + 64]
            chunks = rows[batch]
            responses = model.responses(chunks)
            strongest = responses.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(responses, strongest[:, None], 1)[:, 0] + model.bias, 0)
            error = (1 / (1 + np.exp(-(pooled @ model.output + model.offset))) - targets[batch]) / len(batch)
            back = error[:, None] * model.output * (pooled > 0)
            tables = np.zeros_like(model.tables)
            for i in range(WIDTH):
                met = np.take_along_axis(chunks, strongest + i, 1)
                np.add.at(tables[i], (met, np.arange(FILTERS)), back)
            steps += 1
            for name, slope in zip(names, (tables, back.sum(axis=0), pooled.T @ error, error.sum())):
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope ** 2
                step = rate * (mean[name] / (1 - 0.9 ** steps)) / (np.sqrt(square[name] / (1 - 0.99 ** steps)) + 1e-8)
                setattr(model, name, getattr(model, name) - step)
    model.tables, model.bias = model.tables.astype(np.float32), model.bias.astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame, texts_per_label: int = 1500) -> QualityModel:
    """Learns from ``docs(doc_id, text)`` and ``labels(doc_id, quality)``, quality being 0 or 1.

    About ``texts_per_label`` documents of each label, chosen by the hash of their doc_id, go to
    the driver with their whole texts. Rows with a null are left out; a doc_id labelled twice is used once.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    sizes = {q: n for q, n in known.groupBy("quality").count().collect()}
    share = F.when(F.col("quality") == 1, min(1.0, texts_per_label / max(1, sizes.get(1, 0)))).otherwise(
        min(1.0, texts_per_label / max(1, sizes.get(0, 0))))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # The sample's size is set by texts_per_label, so it may be sent to every task.
    rows = (docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", F.col("text").cast("binary").alias("text"), "quality")
            .toPandas().sort_values(["doc_id", "text"]))
    return fit([bytes(t) for t in rows["text"]], rows["quality"].to_numpy(np.float32))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is good (0 to 1).

    Null and empty texts are scored like a chunk of zero bytes. An existing ``score`` column is replaced.
    """
    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t or b"") for t in texts], dtype="float64")

    return docs.withColumn("score", rate(F.col("text").cast("binary")))
