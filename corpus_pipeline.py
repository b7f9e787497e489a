"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage gets all documents that the one before it kept and returns those it keeps itself,
with the columns it was given; the last returns token ids and decodes them. Stages are written as Parquet
below ``spark.checkpoint.dir``, so a later one never repeats the work of an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import byte_bpe, decontamination, language_id, line_dedup, simhash
from fleetlens.llm.queries import rank_file
from fleetlens.sources.tables import read_table, workspace


def _on_text(docs: DataFrame, operation: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Applies ``operation``, which may add columns of any name, and returns the columns of ``docs``."""
    names = {c: c if c in ("doc_id", "text") else f"_column_{i}" for i, c in enumerate(docs.columns)}
    done = operation(docs.toDF(*names.values()))
    return done.select(*[F.col(new).alias(old) for old, new in names.items()])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language can be told, since they hold no words.

    Without labelled documents no language is known; then all documents with words stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(language_id.has_words(F.col("text")))
    return docs.where(language_id.prediction(F.col("text"), model)["lang_pred"] != language_id.UNDETERMINED)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes long lines shared by three or more documents from all but one; updates ``n_chars``."""
    cleaned = _on_text(docs, line_dedup.dedup_lines)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with nearly equal fingerprints."""
    return _on_text(docs, simhash.keep_one_of_each)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with ten words in a row from an item of the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _on_text(docs, lambda d: decontamination.without_benchmark(d, benchmark))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a digest of the text decoded from them."""
    encoded = byte_bpe.encode_documents(docs.select("doc_id", "text"), rank_file(), decoded="decoded")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_common_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    folder = workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
