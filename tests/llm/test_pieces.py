import hashlib
import os
import random

import pytest
import sentencepiece

from aircast.llm import pieces
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def path(tokenizers):
    return os.path.join(tokenizers, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


def test_ids_equal_the_librarys_on_random_text(path, library):
    rng = random.Random(5)
    parts = ["at", "ion", "ti", "on", "er", "the", "aa", "a", " ", "  ", "\n", "é", "▁", "字"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(3000)]
    assert [i.tolist() for i in pieces.encode_texts(path, texts)] == [i + [2] for i in library.encode(texts)]


def test_round_trip_digests(spark, docs, path, library):
    got = {r.doc_id: r for r in pieces.round_trip_digests(docs(ODD_TEXTS).withColumnRenamed("lang", "id"), path).collect()}
    assert len(got) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "") + [2]
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_encode_then_decode(spark, docs, path, library):
    table = docs(ODD_TEXTS)
    encoded = pieces.encode(table, path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t or "") + [2] for i, t in enumerate(ODD_TEXTS)}
    decoded = {r.doc_id: r.text for r in pieces.decode(encoded, path).collect()}
    assert decoded == {i: (t or "").replace("▁", " ") for i, t in enumerate(ODD_TEXTS)}
    assert pieces.encode(table.limit(0), path).count() == 0
