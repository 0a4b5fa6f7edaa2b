import os
import uuid
import zlib

import numpy as np
import pytest

from aircast.llm import idcoder, token_archive
from tests.llm.conftest import ODD_TEXTS


@pytest.mark.parametrize("ids", [[], [0], [7] * 5000, list(range(3000)), [2**18 - 1, 0] * 700])
def test_blocks_round_trip(ids):
    assert idcoder.decode_block(idcoder.encode_block(np.array(ids, int))).tolist() == ids


def test_random_blocks_round_trip_and_shrink():
    rng = np.random.default_rng(3)
    for n in (10, 300, 2000, 70_000):
        ids = np.minimum(rng.zipf(1.4, n), 40_000)
        block = idcoder.encode_block(ids)
        assert (idcoder.decode_block(block) == ids).all()
    assert len(block) < 1.2 * n  # two bytes an id when stored plainly


def test_damaged_blocks_are_refused():
    block = bytearray(idcoder.encode_block(np.arange(900) % 13))
    block[-5] ^= 16
    with pytest.raises(ValueError):
        idcoder.decode_block(bytes(block))
    with pytest.raises(ValueError):
        idcoder.decode_block(b"no block")


def test_archive_equals_direct_encoding(spark, docs, tokenizers, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "a <|startoftext|> b", "x<|startoftext|>y"]
    # Ids with gaps, and one id that two rows share.
    table = docs([(3 * i, t) for i, t in enumerate(texts)] + [(0, "repeated id")])
    folder = f"{tmp_path}/{uuid.uuid4().hex}"
    token_archive.write(table, folder, path)
    got = sorted(token_archive.digests(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted([3 * i for i in range(len(texts))] + [0])
    start = 0
    for r in got:
        assert r.start == start
        start += r.n_tokens
    want = {3 * i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    for r in got[2:]:
        assert r.n_tokens == len(want[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(want[r.doc_id], "<u4").tobytes())
    assert {r.doc_id: r.ids for r in token_archive.read(spark, folder).where("doc_id > 0").collect()} == {k: v for k, v in want.items() if k}


def test_empty_table(spark, docs, tokenizers, tmp_path):
    folder = f"{tmp_path}/{uuid.uuid4().hex}"
    token_archive.write(docs([(1, "x")]).limit(0), folder, os.path.join(tokenizers, "word_bpe_49k.json"))
    assert token_archive.digests(spark, folder).count() == 0
