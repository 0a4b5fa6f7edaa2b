import os
import random
from collections import defaultdict
from itertools import combinations

from aircast.llm import packing
from tests.llm.conftest import ODD_TEXTS


def padding(histogram, bounds):
    return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in histogram)


def test_boundaries_have_the_least_padding():
    rng = random.Random(4)
    for _ in range(300):
        histogram = [(n, rng.randint(1, 9)) for n in rng.sample(range(1, 50), rng.randint(1, 8))]
        lengths, buckets = sorted(n for n, _ in histogram), rng.randint(1, 5)
        bounds = packing.best_boundaries(histogram, buckets)
        least = min(padding(histogram, [*cut, lengths[-1]]) for k in range(min(buckets, len(lengths))) for cut in combinations(lengths[:-1], k))
        assert len(bounds) <= buckets and padding(histogram, bounds) == least
    assert packing.best_boundaries([], 3) == []


def test_batches_hold_every_row_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_ROWS", 50)  # many blocks with few rows
    rng = random.Random(5)
    lengths = [(i, 40 if i % 3 else rng.randint(1, 300)) for i in range(900)]
    got = packing.packed(spark.createDataFrame(lengths, "doc_id long, n_tokens long"), buckets=4, batch_tokens=256).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in got) == lengths
    batches = defaultdict(list)
    for r in got:
        assert r.n_tokens <= r.bucket_length
        batches[r.bucket_length, r.batch].append(r.place)
    last = {b: max(k for length, k in batches if length == b) for b, _ in batches}
    for (length, k), places in batches.items():
        room = max(1, 256 // length)
        assert sorted(places) == list(range(len(places))) and len(places) <= room
        assert len(places) == room or k == last[length]


def test_documents(docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    table = docs(ODD_TEXTS).withColumnRenamed("lang", "batch")
    got = packing.pack_documents(table, path, table.columns)
    assert len(set(got.columns)) == len(got.columns)
    sizes = {r.doc_id: r.n_tokens for r in got.collect()}
    assert len(sizes) == len(ODD_TEXTS) and sizes[0] == sizes[1] == 1 and sizes[5] == 3
    assert packing.pack_documents(table.limit(0), path, ["doc_id"]).count() == 0
