"""Near-duplicate vectors through an inverted multi-index.

Each half of a vector has its own codebook, and the pairs of codewords form a
grid of cells.  A vector is stored in one cell.  To find its neighbours, the
cells are visited in ascending order of the least distance at which they can
hold one, up to a cut-off that reaches the target recall; every candidate is
then verified by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircast.llm.components import components
from aircast.llm.storage import staged

#: Vectors that the codebooks are fitted on, at most.
SAMPLE = 20_000
#: Codewords of each half.
CODEWORDS = 32
#: Members of a cell, and visitors, that are compared at a time, at most.
BLOCK = 4096


class Codebooks:
    """Two codebooks and the cut-off of the visits, fitted on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, threshold: float, recall: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.half = sample.shape[1] // 2
        self.words = [self._fit(part, rng) for part in (sample[:, :self.half], sample[:, self.half:])]
        # The hardest neighbours lie at the threshold itself: draw them in random directions
        # and see how far a search must go to reach their cells.
        noise = rng.standard_normal(sample.shape)
        noise -= (noise * sample).sum(1, keepdims=True) * sample
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        near = threshold * sample + np.sqrt(1 - threshold ** 2) * noise
        first, second = self.bounds(sample)
        a, b = self.cells(near)
        rows = np.arange(len(sample))
        self.cut = float(np.quantile(first[rows, a] + second[rows, b], recall)) if len(sample) else 0.0

    @staticmethod
    def _distances(part: np.ndarray, words: np.ndarray) -> np.ndarray:
        return (part ** 2).sum(1)[:, None] - 2 * part @ words.T + (words ** 2).sum(1)

    def _fit(self, part: np.ndarray, rng: np.random.Generator, rounds: int = 15) -> np.ndarray:
        distinct = np.unique(part, axis=0)
        words = distinct[rng.choice(len(distinct), min(CODEWORDS, len(distinct)), replace=False)]
        for _ in range(rounds):
            near = self._distances(part, words).argmin(1)
            sums = np.stack([np.bincount(near, part[:, d], len(words)) for d in range(part.shape[1])], 1)
            sizes = np.bincount(near, minlength=len(words))[:, None]
            words = np.where(sizes > 0, sums / np.maximum(sizes, 1), words)
        return words

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codeword of each half."""
        parts = vectors[:, :self.half], vectors[:, self.half:]
        return tuple(self._distances(p, w).argmin(1) for p, w in zip(parts, self.words))

    def bounds(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, the squared distance from every vector to every codeword's region, from below."""
        out = []
        for part, words in zip((vectors[:, :self.half], vectors[:, self.half:]), self.words):
            far = self._distances(part, words)
            own = far.argmin(1)
            apart = np.sqrt(np.maximum(self._distances(words, words), 0))[own]
            # The border between two regions is halfway between their codewords.
            gap = np.maximum(far - far.min(1, keepdims=True), 0) / np.maximum(2 * apart, 1e-9)
            gap[np.arange(len(own)), own] = 0
            out.append(gap ** 2)
        return out

    def visits(self, vector_bounds: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, int]]:
        """Multi-sequence traversal: cells of one vector in ascending order of their bound, up to the cut-off."""
        import heapq

        first, second = vector_bounds
        rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        heap, seen = [(first[rows[0]] + second[columns[0]], 0, 0)], {(0, 0)}
        while heap and heap[0][0] <= self.cut + 1e-12:
            _, i, j = heapq.heappop(heap)
            yield int(rows[i]), int(columns[j])
            for i, j in ((i + 1, j), (i, j + 1)):
                if i < len(rows) and j < len(columns) and (i, j) not in seen:
                    seen.add((i, j))
                    heapq.heappush(heap, (first[rows[i]] + second[columns[j]], i, j))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors, in double precision, from a column of arrays of one length."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    flat = flat / np.maximum(np.abs(flat).max(axis=1, keepdims=True), 1e-300)  # no overflow in the norm
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _compare(queries: pa.Table, members: pa.Table, threshold: float) -> pa.Table:
    """Count the links between earlier queries and later members, and span what they connect."""
    q, m = queries["id"].to_numpy(), members["id"].to_numpy()
    links = np.zeros((len(q), len(m)), bool)
    if len(q) and len(m):
        links = (_matrix(queries["vector"]) @ _matrix(members["vector"]).T >= threshold) & (q[:, None] < m[None, :])
        rows, columns = links.any(1), links.any(0)
        links, q, m = links[rows][:, columns], q[rows], m[columns]
        q_size, m_size = queries["size"].to_numpy()[rows], members["size"].to_numpy()[columns]
    if not links.size or not links.any():
        return pa.table({"id": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
    # A star per connected group says as much as all its links.
    root, last = q.copy(), None
    while last is None or (root != last).any():
        last = root
        of_member = np.where(links, root[:, None], np.iinfo(np.int64).max).min(0)
        root = np.minimum(root, np.where(links, of_member[None, :], np.iinfo(np.int64).max).min(1))
    return pa.table({"id": np.concatenate([q, m]), "n": np.concatenate([links @ m_size, q_size @ links]).astype(np.int64),
                     "root": np.concatenate([root, of_member])})


def linked_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.98, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label are linked when their cosine is at least
    ``threshold``; ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the vector that has it.  Null, empty and zero vectors, those
    with null or non-finite components, and those without a label link with
    nothing.  Vectors of different length are never compared.  Equal vectors
    are searched for once, and each of their rows counts.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[label_col].alias("label"), vectors[vector_col].alias("vector"))
    fine = (F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("vector", lambda x: x != 0))
    usable = rows.where(fine)
    distinct = staged(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("size")), "distinct-vectors")
    parts = []
    for width in sorted(r[0] for r in distinct.select(F.size("vector")).distinct().collect()):
        of_width = distinct.where(F.size("vector") == width)
        if width == 1:  # a zero more leaves every cosine as it is, and both halves something to look at
            of_width = of_width.withColumn("vector", F.concat("vector", F.array(F.lit(0).cast(distinct.schema["vector"].dataType.elementType))))
        parts.append(_search(of_width, threshold, recall))
    if not parts:
        return vectors.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    found = staged(found, "vector-links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(found.where("root < id").select(F.col("root").alias("a"), F.col("id").alias("b")).distinct())
    classes = (distinct.join(counts, "id", "left").join(groups, distinct["id"] == groups["node"], "left")
               .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("size") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    of_usable = usable.join(classes, ["label", "vector"]).select("id", "n_links", "component_id")
    rest = rows.where(~F.coalesce(fine, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return of_usable.unionAll(rest).select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def _shares(rows: Column) -> Column:
    """Number of shares of at most BLOCK rows; rows are dealt by hash, so shares of a larger number are left a tenth of room."""
    return F.when(rows <= BLOCK, 1).otherwise(F.ceil(rows * 1.1 / BLOCK)).cast("long")


def dealt(index: DataFrame, visited: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Visitors and members of every cell by ``label``, ``cell``, ``block`` and ``part``.

    The members of a crowded cell are cut into blocks and its visitors into
    parts, each by their own number, and every part meets every block.
    """
    visits = visited.withColumn("cell", F.explode("cells")).drop("cells")
    blocks = index.groupBy("label", "cell").agg(_shares(F.count("*")).alias("blocks")).join(
        visits.groupBy("label", "cell").agg(_shares(F.count("*")).alias("parts")), ["label", "cell"])
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    queries = visits.join(blocks, ["label", "cell"]).withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), "parts")).withColumn("block", each("blocks"))
    members = index.join(blocks, ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("part", each("parts"))
    columns = ["label", "cell", "block", "part", "id", "size", "vector"]
    return queries.select(columns), members.select(columns)


def _search(distinct: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``id``, ``n`` (links found) and ``root`` of distinct vectors of one length."""
    sample = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()["vector"]
    books = Codebooks(_matrix(sample), threshold, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = books.cells(_matrix(batch.column("vector"))) if len(batch) else (np.zeros(0, int),) * 2
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(a * CODEWORDS + b, pa.int64())], [*batch.schema.names, "cell"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            bounds = books.bounds(_matrix(batch.column("vector")))
            cells = [[a * CODEWORDS + b for a, b in books.visits(v)] for v in zip(*bounds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], [*batch.schema.names, "cells"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    index = staged(distinct.mapInArrow(place, f"{kinds}, cell long"), "vector-cells")
    visited = staged(distinct.mapInArrow(visit, f"{kinds}, cells array<long>"), "vector-visits")
    queries, members = dealt(index, visited)
    keys = ["label", "cell", "block", "part"]
    return queries.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(
        lambda q, m: _compare(q, m, threshold), "id long, n long, root long")
