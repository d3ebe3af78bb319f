"""Token ids against a public tokenizer library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import sys

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from aulamart.llm import bpe


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read()


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_perfect_hash_has_no_collisions():
    for n in (0, 1, 2, 7, 5000):
        hashes = np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64)
        assert sorted(bpe.PerfectHash(hashes).places(hashes).tolist()) == list(range(n))


def test_every_character(spark, vocabulary, reference):
    every = [chr(i) for i in range(sys.maxunicode + 1) if not 0xD800 <= i < 0xE000]
    texts = ["a" + " x".join(every[i:i + 2000]) for i in range(0, len(every), 2000)]
    found = bpe.encode_texts(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), vocabulary, ["id"]).collect()
    assert {r.id: r.tokens for r in found} == dict(enumerate(map(reference.encode_ordinary, texts)))


def test_odd_texts(spark, odd_texts, vocabulary, reference):
    texts = [*odd_texts, "it's  we'll\n\n  end  ", "<|endoftext|>", "a" * 3000, "\t 　 x"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id int, text string, tokens int")
    encoded = bpe.encode_texts(docs, vocabulary, ["id", "tokens"])
    found = bpe.decode_tokens(encoded.withColumn("decoded", F.lit(3)), vocabulary).collect()
    assert {r.id: r.tokens for r in found} == {i: reference.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.id: bytes(r.decoded) for r in found} == {i: (t or "").encode() for i, t in enumerate(texts)}
    assert bpe.decode_tokens(encoded.limit(0), vocabulary).count() == 0


def test_documents(spark, data_dir, reference):
    root = os.path.join(data_dir, "sf0.001")
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    want = {}
    for row in spark.read.parquet(f"{root}/documents.parquet").collect():
        ids = reference.encode_ordinary(row.text or "")
        want[row.doc_id] = (len(ids), digest(" ".join(map(str, ids))), digest(row.text or ""))
    assert {r.doc_id: tuple(r)[1:] for r in bpe.round_trip(spark, root).collect()} == want
