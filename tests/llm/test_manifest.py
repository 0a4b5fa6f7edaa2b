"""Merkle manifests against a plain recursive version."""

import hashlib
import uuid

import pytest
from pyspark.sql import functions as F

from aircast.llm import manifest
from aircast.plans.store import work_root

FIELDS = ["doc_id", "lang", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def grow(nodes):
    """Top of a list of digests and the siblings of each, from the bottom up."""
    paths = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for path, i in zip(paths, at):
            run = runs[i // 8]
            path.append((run[:i % 8], run[i % 8 + 1:]))
        nodes, at = [digest(*r) for r in runs], [i // 8 for i in at]
    return nodes[0], paths


def expected(rows, altered):
    """Leaf, subroot, root, digest of the proof and the root from the altered row."""
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r[0], leaf(r), r) for r in rows if r[1] == lang)
        trees[lang] = own, *grow([x[1] for x in own])
    root, above = grow([trees[lang][1] for lang in langs])
    out = []
    for lang, upper in zip(langs, above):
        own, top, paths = trees[lang]
        for (i, d, row), path in zip(own, paths):
            way, folded = path + upper, leaf(altered(row))
            for left, right in way:
                folded = digest(*left, folded, *right)
            out.append((i, d, top, root, digest(*[x for left, right in way for x in left + right]), folded, folded == root))
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("rank", F.lit("clash")).withColumn("group", F.lit(1)).repartition(5)


def proven(spark, rows):
    text = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    out = manifest.proven(table(spark, rows), f"{work_root(spark)}/manifest-{uuid.uuid4().hex}", {"text": text}, FIELDS)
    return sorted(tuple(r) for r in out.collect())


def lowered(row):
    return (row[0], row[1], row[2] and row[2].lower()) if row[0] % 3 == 0 else row


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 8}, {"en": 9}, {"en": 600, "de": 1, None: 65, "tr": 8, "": 2},
    {f"l{k}": 1 + k % 10 for k in range(70)},
])
def test_equals_recursive_version(spark, sizes):
    rows = [(k * 1000 + i, lang, [f"Text {i} Ş", "", None][i % 7 % 3]) for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    assert proven(spark, rows) == expected(rows, lowered)


def test_repeated_rows_are_all_proven(spark):
    rows = [(1, "en", "same")] * 20 + [(2, "en", "other"), (2, "en", "another")]
    out = proven(spark, rows)
    assert out == expected(rows, lowered) and len(out) == 22


def test_empty_table(spark):
    assert proven(spark, []) == []


def test_requests_for_some_leaves(spark):
    rows = [(i, "en", str(i)) for i in range(100)]
    leaves = table(spark, rows).select(F.col("lang").alias("group"), F.col("doc_id").alias("id"), manifest.row_digest(*[F.col(c) for c in FIELDS]).alias("leaf"))
    made = manifest.write(leaves, f"{work_root(spark)}/manifest-{uuid.uuid4().hex}")
    asked = made.leaves(spark).where("id in (0, 63, 99)").select("tree", "rank", "id")
    found = manifest.proofs(spark, made, asked).select("id", "digest", manifest.folded(F.col("digest"), F.col("proof")).alias("top")).collect()
    assert sorted((r.id, r.digest) for r in found) == [(i, leaf(rows[i])) for i in (0, 63, 99)]
    assert {r.top for r in found} == {made.root}
