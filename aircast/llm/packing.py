"""Pack documents into token-budget batches of similar length.

Sequences in a batch are padded to a common length, so the boundaries of the
length buckets decide how much is wasted.  Dynamic programming over the global
length histogram finds the boundaries with the least padding.  Inside a bucket
every sequence takes up the bucket's length, and a batch holds as many as the
token budget allows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aircast.llm.storage import staged

#: Documents that are numbered together; about this many rows go through one sorted group.
BLOCK_ROWS = 20_000

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    """A byte-level BPE tokenizer from a file of base64 tokens and ranks."""
    import base64

    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_lengths(docs: DataFrame, ranks_path: str, columns: list[str], text_col: str = "text") -> DataFrame:
    """The named columns in a struct ``row``, and ``n_tokens`` of each whole text with its end token."""
    rows = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), docs[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(ranks_path).encode_ordinary
        for batch in batches:
            sizes = [len(encode(t or "")) + 1 for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sizes, pa.int64())], ["row", "n_tokens"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, n_tokens long")


def best_boundaries(histogram: list[tuple[int, int]], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets with the least padding in total.

    ``histogram`` holds (length, documents).  With C documents and T tokens up
    to a length, a bucket from just above length i to length j pads
    j * (C[j] - C[i]) - (T[j] - T[i]) tokens.  For a fixed i that is a line in
    j, so the best i for every j lies on a lower envelope of lines, and a layer
    of the programme takes time in proportion to the number of lengths.
    """
    histogram = sorted(histogram)
    lengths = [0] + [n for n, _ in histogram]
    count, total = [0], [0]
    for length, docs in histogram:
        count.append(count[-1] + docs)
        total.append(total[-1] + length * docs)
    n = len(lengths)
    cost = [0] + [None] * (n - 1)  # with no bucket only the empty prefix is covered
    cuts: list[list[int]] = []
    for _ in range(min(buckets, n - 1)):
        # Lines value(x) = -count[i] * x + (cost[i] + total[i]), steeper for each later i.
        hull: list[int] = []
        offset = lambda i: cost[i] + total[i]
        new, cut, at = [0] + [None] * (n - 1), [0] * n, 0
        for j in range(1, n):
            i = j - 1
            if cost[i] is not None:
                while len(hull) > at + 1 and ((offset(i) - offset(hull[-2])) * (count[hull[-1]] - count[hull[-2]])
                                              <= (offset(hull[-1]) - offset(hull[-2])) * (count[i] - count[hull[-2]])):
                    hull.pop()
                hull.append(i)
            x = lengths[j]
            while at + 1 < len(hull) and offset(hull[at + 1]) - count[hull[at + 1]] * x <= offset(hull[at]) - count[hull[at]] * x:
                at += 1
            new[j] = offset(hull[at]) - count[hull[at]] * x + x * count[j] - total[j]
            cut[j] = hull[at]
        cost = new
        cuts.append(cut)
    bounds, j = [], n - 1
    for cut in reversed(cuts):
        if j == 0:
            break
        bounds.append(lengths[j])
        j = cut[j]
    return bounds[::-1]


def packed(lengths: DataFrame, buckets: int, batch_tokens: int) -> DataFrame:
    """Add ``bucket_length``, ``batch`` and ``place`` to a table with ``n_tokens``.

    Batches are numbered from 0 inside each bucket.  A batch holds
    max(1, batch_tokens // bucket_length) documents, so only documents that are
    longer than the budget by themselves exceed it; the last batch of a bucket
    may have room left.  Every row gets a place; repeated rows get one each.
    """
    table = staged(lengths.withColumn("order", F.monotonically_increasing_id()), "token-lengths")
    # One row per distinct length; its size is bounded by the longest text, not by the corpus.
    histogram = [tuple(r) for r in table.groupBy("n_tokens").count().collect()]
    bounds = best_boundaries(histogram, buckets)
    bucket = F.element_at(F.filter(F.lit(bounds or [0]).cast("array<bigint>"), lambda b: b >= F.col("n_tokens")), 1)
    # Number the documents of a bucket block by block, so that a full bucket is spread over many tasks.
    blocks = max(1, -(-sum(n for _, n in histogram) // BLOCK_ROWS))
    placed = table.select("*", bucket.alias("bucket_length"), F.pmod(F.xxhash64("order"), F.lit(blocks)).alias("block"))
    sizes = placed.groupBy("bucket_length", "block").count()
    before = F.sum("count").over(Window.partitionBy("bucket_length").orderBy("block")) - F.col("count")
    offsets = sizes.select("bucket_length", "block", before.alias("before"))
    number = F.row_number().over(Window.partitionBy("bucket_length", "block").orderBy("order")) - 1
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    ranked = placed.withColumn("number", number).join(offsets, ["bucket_length", "block"]).withColumn("number", F.col("number") + F.col("before"))
    return ranked.withColumns({"batch": F.floor(F.col("number") / room), "place": F.pmod("number", room)}).drop("order", "block", "before", "number")


def pack_documents(docs: DataFrame, ranks_path: str, columns: list[str], buckets: int = 16, batch_tokens: int = 65_536,
                   text_col: str = "text") -> DataFrame:
    """The named columns of every document with ``n_tokens``, ``bucket_length``, ``batch`` and ``place``.

    A null text counts as empty and takes up its end token.  An empty table
    gives an empty result.  An input column with one of the new names gives way
    to the new one.
    """
    new = ["n_tokens", "bucket_length", "batch", "place"]
    kept = [c for c in columns if c not in new]
    return packed(token_lengths(docs, ranks_path, kept, text_col), buckets, batch_tokens).select("row.*", *new)
