import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from fleetlens.llm import byte_bpe


@pytest.fixture(scope="module")
def rank_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    odd = ["", " ", "\n\n  x", "a" * 3000, " " * 500, "it's they'LL 12345 x²½  　z", "🙂👩‍👩‍👧 é̂ ퟿￿", "<|endoftext|>"]
    alphabet = "aeinorst  '.,\n\t19éß中🙂́"
    ascii_only = ["".join(rng.choices([chr(c) for c in range(128)] + [" ", "'s", "\n"] * 20, k=200)) for _ in range(200)]
    return odd + ascii_only + ["".join(rng.choices(alphabet, k=rng.randint(1, 400))) for _ in range(300)]


def test_equals_the_tokenizer_library(rank_file, texts, monkeypatch):
    machine = byte_bpe.transducer(rank_file)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=machine.ranks, special_tokens={})
    expected = [library.encode_ordinary(t) for t in texts]
    assert [machine.encode(t).tolist() for t in texts] == expected
    # Bounds on what is kept only cost time.
    monkeypatch.setattr(byte_bpe, "MAX_TRANSITIONS", 50)
    monkeypatch.setattr(byte_bpe, "MAX_PIECES", 5)
    assert [machine.encode(t).tolist() for t in texts] == expected
    assert [machine.decode(np.array(ids), step=1) for ids in expected] == texts


def test_very_long_words(rank_file):
    """Time grows with the length: a million letters take seconds."""
    machine = byte_bpe.transducer(rank_file)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=machine.ranks, special_tokens={})
    rng = random.Random(8)
    for word in ("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=50_000)), "=" * 50_000, "ab" * 30_000):
        assert machine.encode(word).tolist() == library.encode_ordinary(word)
    began = time.process_time()
    million = "".join(rng.choices("etaoin", k=1_000_000))
    assert machine.decode(machine.encode(million)) == million
    assert time.process_time() - began < 60


def test_documents_return_whole(spark, rank_file, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, None, None), (0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = byte_bpe.encode_documents(docs, rank_file, decoded="at_once")
    back = encoded.select("doc_id", "text", "ids", "at_once", byte_bpe.decoded_text(F.col("ids"), rank_file).alias("back")).collect()
    assert len(back) == len(rows)
    assert all(r.back == r.at_once == (r.text or "") and (r.text or r.ids == []) for r in back)
    assert byte_bpe.encode_documents(docs.limit(0), rank_file).count() == 0


def test_batches_are_cut_by_text_size(monkeypatch):
    monkeypatch.setattr(byte_bpe, "SLICE_BYTES", 10)
    texts = [b"", None, b"a" * 4, b"b" * 25, b"", b"c" * 3, b"d" * 9]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.binary())})
    parts = list(byte_bpe._slices(batch, batch.column(0)))
    assert len(parts) > 1 and [t for _, part in parts for t in part] == [(t or b"").decode() for t in texts]
    assert [t for rows, _ in parts for t in rows.column(0).to_pylist()] == texts
