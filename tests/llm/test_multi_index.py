import numpy as np
from pyspark.sql import functions as F

from aircast.llm import multi_index
from tests.llm.test_simhash import plain_groups


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "BLOCK", 16)  # crowded cells are cut
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 16))
    near = [c + 0.12 * rng.standard_normal(16) for c in centres for _ in range(rng.integers(1, 12))]
    vectors = [v.astype(np.float32).tolist() for v in near] + [centres[0].astype(np.float32).tolist()] * 40
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(len(rows) + i, v, 0) for i, v in enumerate(odd)] + [(9000, vectors[0], None), (9001, [1.0, 2.0], 0), (9002, [2.0, 4.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in multi_index.linked_vectors(table).collect()}
    assert set(got) == {r[0] for r in rows}

    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v, _ in rows[:len(vectors)]}
    linked = lambda a, b: a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93
    want = {a: sum(linked(a, b) for b in unit if b != a) for a in unit}
    found = sum(got[i].n_links for i in unit)
    assert all(got[i].n_links <= n for i, n in want.items())
    assert found >= 0.95 * sum(want.values())
    groups = plain_groups({i: i for i in unit}, linked)
    assert sum(got[i].component_id == g for i, g in groups.items()) >= 0.95 * len(groups)
    for i, _, _ in rows[len(vectors):-2]:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert (got[9001].n_links, got[9002].component_id, got[9002].kept) == (1, 9001, False)
    assert multi_index.linked_vectors(table.limit(0)).count() == 0


def test_visitors_of_a_small_cell_are_dealt_out(spark, monkeypatch):
    """Neither side of a comparison grows with the visitors or the members of a cell, and every pair meets once."""
    monkeypatch.setattr(multi_index, "BLOCK", 500)
    row = "id long, label string, size long, vector array<double>"
    index = spark.createDataFrame([(i, "a", 1, [1.0], 0 if i < 3 else 1) for i in range(3000)], f"{row}, cell long")
    visited = spark.createDataFrame([(i, "a", 1, [1.0], [0, 1]) for i in range(3000)], f"{row}, cells array<long>")
    keys = ["cell", "block", "part"]
    queries, members = ({tuple(r[:3]): r["count"] for r in side.groupBy(*keys).count().collect()} for side in multi_index.dealt(index, visited))
    assert max(queries.values()) <= 500 and max(members.values()) <= 500
    for cell, own in ((0, 3), (1, 2997)):
        assert sum(n * members.get(k, 0) for k, n in queries.items() if k[0] == cell) == own * 3000


def test_vectors_of_one_component(spark):
    rows = [(1, [2.0], 0), (2, [0.5], 0), (3, [-1.0], 0), (4, [0.0], 0), (5, [3.0], 1), (5, [3.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("size", F.lit("clash"))
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in multi_index.linked_vectors(table).collect())
    assert got == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4), (5, 1, 5), (5, 1, 5)]
