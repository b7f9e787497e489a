"""The operations applied to stored tables, each as a function of a session and a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (byte_bpe, decontamination, language_id, line_dedup, quality, secret_scan, simhash,
                           substring_dedup, top_k_search, warc)
from fleetlens.sources.tables import read_table, workspace


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _fold(doc_id: Column, folds: int) -> Column:
    """Which of several folds a document is in, from its doc_id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A tokenizer's rank file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are at most three bits apart, step by step."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_distance=3)
    return found.select("doc_id", "fingerprint", "component_id")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_documents(docs, rank_file(), decoded="decoded")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _sha256(F.array_join("items", ",")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 35-word passages that occur more than once."""
    cleaned = substring_dedup.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without long lines that three or more documents share."""
    cleaned = line_dedup.dedup_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of each document, learned from two thirds of the labelled documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(F.col("doc_id"), 3) == 1, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What WARC archives of all pages give back: full records and revisits of equal payloads."""
    folder = workspace(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document, learned from three quarters of the labelled documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "quality")
    held_out = F.coalesce(_fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = quality.train(docs, labels.where(~held_out))
    scored = quality.score(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, access keys and other secrets in each document: counts and places."""
    found = secret_scan.scan(read_table(spark, root, "documents").select("doc_id", "text"))
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        _sha256(listed(of_kind("assign", "access", "hex"))).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    stored = top_k_search.quantized(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    return top_k_search.top_k(stored.where("vec_id % 20 = 0"), stored, k=20)
