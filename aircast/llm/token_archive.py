"""Token archives: the ids of a corpus in document order, as compressed blocks.

An archive is a folder of Parquet files, so that any store Spark writes to can
hold it and a lost task leaves nothing half written.  A row is one block:

=========  ==========================================================
``part``   number of the range of document ids that the block is from
``before`` ids of that range in earlier blocks
``docs``   document ids of the block, ascending
``sizes``  number of ids of each document, its end id included
``ids``    the ids, as coded by :mod:`aircast.llm.idcoder`
=========  ==========================================================

Blocks hold whole documents and are decoded independently of each other.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aircast.llm.idcoder import BLOCK_IDS, decode_block, encode_block
from aircast.llm.lexicon import Lexicon, steps

#: Joins words for one call of the tokenizer; a special token splits texts before anything else.
MARK = "<|startoftext|>"
#: ASCII letters with or without marks behind them; an apostrophe may begin a contraction and is left alone.
WORD_AND_MARKS = re.compile(r"([A-Za-z]+)([!#$%&*+,./:;?@^_`|~=)\]}>\"-]*)")
#: Parts of words remembered at a time; bounds memory only.
PARTS = 600_000


@lru_cache(maxsize=2)
def _lexicon(path: str) -> Lexicon:
    """Word -> ids by the tokenizers library.

    Sound for tokenizers that never join text across a space or line feed.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    mark = tokenizer.token_to_id(MARK)

    known: dict[str, list[int]] = {}  # letters and marks, each without the other

    def learn(parts: set[str]) -> None:
        if len(known) > PARTS:
            known.clear()
        new = sorted(parts.difference(known))
        # Plain lower-case letters need no clean-up and go straight to the merges of the library's model.
        plain = [p for p in new if p.isascii() and p.isalpha() and p.islower()]
        known.update((p, [t.id for t in tokenizer.model.tokenize(p)]) for p in plain)
        rest = [p for p in new if p not in known and MARK not in p]
        groups = [rest[i:i + 500] for i in range(0, len(rest), 500)]
        for group, found in zip(groups, tokenizer.encode_batch([MARK.join(g) + MARK for g in groups], add_special_tokens=False)):
            flat = np.array(found.ids)
            ends = np.flatnonzero(flat == mark)
            known.update(zip(group, (flat[a:b].tolist() for a, b in zip(np.append(0, ends[:-1] + 1), ends))))
        known.update((p, tokenizer.encode(p, add_special_tokens=False).ids) for p in new if p not in known)

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Letters and the marks after them are never merged, so "word," costs no more than "word".
        halves = [(m[1].lower(), m[2]) if (m := WORD_AND_MARKS.fullmatch(w)) else (w, "") for w in words]
        learn({h for pair in halves for h in pair})
        each = [known[a] + known[b] if b else known[a] for a, b in halves]
        return np.fromiter(chain.from_iterable(each), np.int64), np.array([len(x) for x in each])

    return Lexicon(encode_words, limit=800_000)


def write(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every whole text and write the archive to the new folder ``path``.

    Documents are ordered by ``id_col``, nulls first; rows with equal ids are
    all kept, side by side.  A null text counts as empty and holds the end id
    alone.  Other columns are ignored.
    """
    ordered = (docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, part = _lexicon(tokenizer_path), TaskContext.get().partitionId()
        before, held = 0, 0
        names: list[int | None] = []
        sizes: list[np.ndarray] = []
        parts: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            coded = encode_block(np.concatenate(parts))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([names], pa.list_(pa.int64())),
                 pa.array([np.concatenate(sizes)], pa.list_(pa.int64())), pa.array([coded], pa.binary())],
                ["part", "before", "docs", "sizes", "ids"])

        for batch in batches:
            ids = batch.column("id").to_pylist()
            done = 0
            for texts in steps([t or "" for t in batch.column("text").to_pylist()]):
                flat, counts = lexicon.encode([t.replace("\n", " ").split(" ") for t in texts])
                parts.append(np.insert(flat, np.cumsum(counts), end_id))
                sizes.append(counts + 1)
                names += ids[done:done + len(texts)]
                done += len(texts)
                held += len(parts[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    before, held, names, sizes, parts = before + held, 0, [], [], []
        if names:
            yield block()

    ordered.mapInArrow(run, "part int, before long, docs array<long>, sizes array<long>, ids binary").write.option(
        "compression", "none").parquet(path)


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks, each with the number of ids of the corpus before it."""
    blocks = spark.read.parquet(path)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)
    # One row per range of document ids, which is one per task that wrote the archive.
    parts = blocks.groupBy("part").agg(F.max(F.col("before") + size).alias("n"))
    first = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("part", first.alias("offset"))
    return blocks.join(F.broadcast(offsets), "part").select((F.col("offset") + F.col("before")).alias("start"), "docs", "sizes", "ids")


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: document ids, their starts, their sizes and all ids."""
    for start, docs, sizes, ids in zip(*(batch.column(c).to_pylist() for c in ("start", "docs", "sizes", "ids"))):
        sizes = np.array(sizes, np.int64)
        yield docs, start + np.cumsum(sizes) - sizes, sizes, decode_block(ids)


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, starts, sizes, ids in _documents(batch):
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(starts), pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32)))],
                    ["doc_id", "start", "ids"])

    return _blocks(spark, path).mapInArrow(run, "doc_id long, start long, ids array<int>")


def digests(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of an archive: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum is the unsigned CRC-32 of the decoded ids as little-endian
    unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, starts, sizes, ids in _documents(batch):
                raw = memoryview(ids.astype("<u4").tobytes())
                ends = np.cumsum(sizes) * 4
                sums = [zlib.crc32(raw[e - 4 * n:e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(starts), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _blocks(spark, path).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
