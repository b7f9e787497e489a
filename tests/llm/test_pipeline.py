import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import byte_bpe, queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents in which each stage has something to do."""
    path = str(tmp_path_factory.mktemp("tables"))
    plain = lambda seed: " ".join(f"w{chr(97 + i % 26)}{chr(97 + i * seed % 23)}{chr(97 + i * i * seed % 19)}" for i in range(120))
    item = "these ten words are an item of the benchmark itself here"
    texts = {0: plain(3), 1: plain(3), 2: "12 34", 3: None, 4: f"{plain(5)} {item}", 5: plain(7)}
    texts |= {i: f"{plain(i)}\nA line that many documents share" for i in (11, 13, 17)}
    rows = [(i, t, "en" if i % 2 else None, len(t or ""), 1.5, "x") for i, t in texts.items()]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, score double, ids string")
     .write.parquet(os.path.join(path, "documents.parquet")))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = source = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == source.dtypes
        docs = docs.checkpoint()
        kept.append(sorted(r.doc_id for r in docs.collect()))
    everything = [0, 1, 4, 5, 11, 13, 17]
    assert kept == [everything, everything, [0, 4, 5, 11, 13, 17], [0, 5, 11, 13, 17]]
    rows = {r.doc_id: r for r in docs.collect()}
    assert [("share" in rows[i].text) for i in (11, 13, 17)] == [False, False, True]
    assert all(r.n_chars == len(r.text) and r.score == 1.5 and r.ids == "x" for r in rows.values())
    machine = byte_bpe.transducer(queries.rank_file())
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id: machine.decode(np.array(r.ids)) for r in encoded} == {i: r.text for i, r in rows.items()}
    assert {r.doc_id: r.decoded_sha256 for r in encoded} == {
        i: hashlib.sha256(r.text.encode()).hexdigest() for i, r in rows.items()}


def test_stages_take_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_documents_without_labels_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, docs, folder)
    assert kept.dtypes == docs.dtypes
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5, 11, 13, 17]
