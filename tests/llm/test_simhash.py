import random

import pytest
import xxhash
from pyspark.sql import functions as F

from aircast.llm import simhash
from aircast.llm.components import components
from tests.llm.conftest import ODD_TEXTS


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, linked):
    """Smallest reachable key of each key, by repeated sweeps over all pairs."""
    group = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if group[a] < group[b] and linked(values[a], values[b]):
                    group[b] = group[a]
                    changed = True
    return group


def near_copies():
    """Made-up documents with exact copies, light edits and unrelated ones."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=400)
        texts.append(" ".join(base))
        for _ in range(rng.randint(1, 5)):
            base = list(base)
            base[rng.randrange(400)] = rng.choice(words)
            texts.append(" ".join(base))
    return texts


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_groups_equal_all_pairs(spark, docs, distance):
    texts = [*ODD_TEXTS[:12], *ODD_TEXTS[14:], *near_copies()]
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    want = plain_groups(prints, lambda a, b: (a ^ b).bit_count() <= distance)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs(texts), 3, distance).collect()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == want


def test_many_values_around_one(spark):
    """All one-bit neighbours of a value share a variant with it and are one group."""
    values = [5] + [5 ^ (1 << b) for b in range(63)] + [1 << 62 | 1 << 40 | 1 << 41]
    distinct = spark.createDataFrame([(v,) for v in values], "bits long")
    pairs = {(r.a, r.b) for r in simhash.close_pairs(distinct, 2).collect()}
    assert all((a ^ b).bit_count() <= 2 for a, b in pairs)
    found = {r.node: r.component for r in components(simhash.close_pairs(distinct, 2)).collect()}
    want = plain_groups({v: v for v in values}, lambda a, b: (a ^ b).bit_count() <= 2)
    assert found == {k: v for k, v in want.items() if k in found}
    assert set(values) - set(found) == {v for v in values if list(want.values()).count(want[v]) == 1}


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    mixed = [(i, i + 7) for i in range(2000, 2100)]
    links = spark.createDataFrame(chain + star + mixed, "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert all(got[i] == 0 for i in range(201)) and all(got[1000 + i] == 1000 for i in range(300))
    assert all(got[i] == 2000 + (i - 2000) % 7 for i in range(2000, 2107))


def test_empty_table_and_repeated_ids(spark, docs):
    assert simhash.near_duplicates(docs([(1, "x")]).limit(0)).count() == 0
    got = simhash.near_duplicates(docs([(4, "one two three"), (4, "one two three"), (9, "one two three")]).withColumn("bits", F.lit(1)))
    assert sorted((r.doc_id, r.component_id) for r in got.collect()) == [(4, 4), (4, 4), (9, 4)]


def test_one_row_of_each_group_stays(docs):
    """Also when a file landed twice, rows have no id, or different texts share one."""
    texts = [(4, "one two three"), (4, "one two three"), (9, "one two three"), (None, "one two three"),
             (None, "all without an id"), (None, "all without an id"), (9, "a text of its own")]
    kept = simhash.representatives(docs(texts).withColumn("row", F.lit(1)))
    assert kept.columns[-1] == "row"
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("a text of its own", 9), ("all without an id", None), ("one two three", 4)]
