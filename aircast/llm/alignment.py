"""Align the tokens of two tokenizers over a corpus through an inverted index of linked id pairs.

Tokens of the two tokenizers are linked where their bytes overlap.  Documents
are numbered within blocks; for every linked pair of ids a block keeps a
compressed bitmap of the documents that hold it, and further bit planes for how
often.  Blocks share no documents, so the bits set for a pair in all of them
add up to the number of documents.  Those counts go back to the blocks, where
the bitmaps hand them to the documents.

Both tokenizers are first applied to units: a word with the white space before
it.  Neither ever joins text across the start of a unit, so a unit is aligned
once, however often it occurs.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.llm.lexicon import STEP_CHARS, ranges
from aircast.llm.pieces import SPACE, PieceModel
from aircast.llm.storage import staged
from aircast.llm.tallies import packed, unpacked

#: How the byte-level tokenizer splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNIT = re.compile(r"[ \n]*[^ \n]+|[ \n]+\Z")
#: Where a unit may start in texts with other white space than spaces and line feeds.
START = re.compile(r"(?<=\S)(?=[ \n])")
OTHER_SPACE = re.compile(r"[^\S \n]")
#: Units remembered at a time; the rarer half is forgotten when there are more.
UNITS = 600_000
#: Characters and documents in a block; a longer text is a block of its own.
BLOCK_CHARS, BLOCK_DOCS = 8_000_000, 1 << 16
#: Pairs that one task counts at a time, about.
COUNTED = 4_000_000
ID_BITS = 24

BLOCKS = ("block long, docs array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, "
          "n_pairs long, pairs binary, holders binary, sizes binary, words binary, bits binary, planes array<binary>, places array<binary>")
TYPES = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()), "array<binary>": pa.list_(pa.binary())}
SCHEMA = pa.schema([(name, TYPES[kind]) for name, kind in map(str.split, BLOCKS.split(", "))])


class Aligner:
    """Both tokenizers and the aligned units seen so far."""

    def __init__(self, ranks_path: str, model_path: str):
        import tiktoken

        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.split = tiktoken.Encoding("units", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = PieceModel(model_path)
        if not self.pieces.byte_fallback or any(b"\n" in s and len(s) > 1 for s in self.pieces.surface):
            raise ValueError("only piece models with byte fallback and without pieces across lines are supported")
        self.a_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_bytes[list(ranks.values())] = [len(t) for t in ranks]
        self.b_bytes = np.array([len(s) for s in self.pieces.surface])
        #: Decimal ids with the mark that follows them in a written group.
        self.names = {mark: [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes)))] for mark in ",|;\n"}
        self.units: dict[str, int] = {}
        self.texts: list[str] = []
        self.counts, self.ends, self.links, self.uses = np.zeros((0, 4), np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, new: list[str]) -> None:
        """Tokenize units with both tokenizers and link their tokens."""
        each = list(map(self.split.encode_ordinary, new))
        n_a = np.array([len(x) for x in each])
        a = np.fromiter((i for ids in each for i in ids), np.int64, n_a.sum())
        # The piece model puts a space before each word; one that isn't there is a piece of its own and taken off.
        spaced = np.array([u[0] == " " for u in new])
        b, n_b = self.pieces.encode_words([u[1:] if s else u for u, s in zip(new, spaced.tolist())])
        drop = (np.cumsum(n_b) - n_b)[~spaced]
        b, n_b = np.delete(b, drop), n_b - ~spaced
        ends_a, ends_b = np.cumsum(self.a_bytes[a]), np.cumsum(self.b_bytes[b])
        # Every stretch between neighbouring ends of either kind lies in one token of each: that is a link.
        ends = np.union1d(ends_a, ends_b)
        links = a[np.searchsorted(ends_a, ends)] << ID_BITS | b[np.searchsorted(ends_b, ends)]
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last = ends_a[np.cumsum(n_a) - 1]
        until = lambda x: np.diff(np.searchsorted(x, last, side="right"), prepend=0)
        n_links = until(ends)
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, until(both), n_links], axis=1)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(n_links)])
        self.links = np.concatenate([self.links, links])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
        self.texts += self._written(a, b, ends_a, ends_b, both, last)
        self.units.update(zip(new, range(len(self.units), len(self.units) + len(new))))

    def _written(self, a, b, ends_a, ends_b, both, last) -> list[str]:
        """Each unit's groups as text: ``a1,a2|b1;a3|b2``."""
        group = np.concatenate([np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)])
        order = np.argsort(group * 2 + np.repeat([0, 1], [len(a), len(b)]), kind="stable")
        closes_a, closes_b = np.isin(ends_a, both), np.isin(ends_b, both).astype(np.int64)
        marks = np.concatenate([closes_a, 2 * closes_b + np.isin(ends_b, last)])[order].tolist()
        names = [self.names[m] for m in ",|;\n"]
        return "".join([names[m][i] for m, i in zip(marks, np.concatenate([a, b])[order].tolist())]).split("\n")[:-1]

    def _forget(self) -> None:
        """Keep the half of the units that was used most."""
        keep = np.sort(np.argsort(-self.uses, kind="stable")[:UNITS // 2])
        names = list(self.units)
        lengths = np.diff(self.ends)[keep]
        self.links, self.ends = self.links[ranges(self.ends[keep], lengths)], np.append(0, np.cumsum(lengths))
        self.counts, self.uses = self.counts[keep], self.uses[keep] // 2
        self.texts = [self.texts[i] for i in keep.tolist()]
        self.units = {names[i]: n for n, i in enumerate(keep.tolist())}

    def align(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, str]:
        """Numbers of tokens, groups and links, all linked pairs, and the groups as text."""
        codes = np.fromiter(map(self.units.__getitem__, units), np.int64, len(units))
        np.add.at(self.uses, codes, 1)
        starts = self.ends[codes]
        return self.counts[codes].sum(axis=0), self.links[ranges(starts, self.ends[codes + 1] - starts)], ";".join([self.texts[c] for c in codes.tolist()])

    def know(self, units: set[str]) -> None:
        if len(self.units) > UNITS:
            self._forget()
        if new := sorted(units.difference(self.units)):
            self._learn(new)


def split_units(text: str) -> list[str]:
    """Cut a text where both tokenizers always do."""
    return UNIT.findall(text) if not OTHER_SPACE.search(text) else [u for u in START.split(text) if u]


def segments(text: str | None) -> Iterator[str]:
    """A space and the text, long ones in parts that are whole units.

    A text with the piece model's own mark for spaces can't be told from one
    with spaces, and has no tokens.
    """
    if not text or SPACE in text:
        return
    text, at = " " + text, 0
    while len(text) - at > 2 * STEP_CHARS and (cut := START.search(text, at + STEP_CHARS)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


@lru_cache(maxsize=1)
def load(ranks_path: str, model_path: str) -> Aligner:
    return Aligner(ranks_path, model_path)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sum of the counts of each."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class _Block:
    """Documents being aligned, and their links."""

    def __init__(self):
        self.docs: list[int | None] = []
        self.totals: list[np.ndarray] = []
        self.digests: list[str] = []
        self.keys: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.chars = 0

    def add(self, doc: int | None, parts: list[list[str]], chars: int, aligner: Aligner) -> None:
        total, digest = np.zeros(4, np.int64), hashlib.sha256()
        for k, units in enumerate(parts):
            counts, links, groups = aligner.align(units)
            total += counts
            digest.update((";" * (k > 0) + groups).encode())
            links.sort()
            first = np.flatnonzero(np.diff(links, prepend=-1))
            self.keys.append(links[first] << 16 | len(self.docs))
            self.counts.append(np.diff(np.append(first, len(links))))
        self.docs.append(doc)
        self.totals.append(total)
        self.digests.append(digest.hexdigest() if parts else "")
        self.chars += chars

    def record(self, number: int) -> pa.RecordBatch:
        """The block as a row of ``BLOCKS``: per pair, 64 documents to a word of the bitmap, words without a bit left out."""
        none = [np.zeros(0, np.int64)]
        keys, counts = _summed(np.concatenate(self.keys or none), np.concatenate(self.counts or none))
        pair, doc = keys >> 16, keys & 0xFFFF
        bit = np.uint64(1) << (doc & 63).astype(np.uint64)
        first = np.flatnonzero(np.diff(keys >> 6, prepend=-1))
        union = lambda bits: np.bitwise_or.reduceat(bits, first) if len(first) else bits
        bits, word = union(bit), (keys >> 6)[first]
        starts = np.flatnonzero(np.diff(word >> 10, prepend=-1))
        holders = np.add.reduceat(np.bitwise_count(bits).astype(np.int64), starts) if len(starts) else starts
        planes, places = [], []
        more = counts - 1  # the bitmap itself says once
        while more.any():
            plane = union(bit * (more & 1).astype(np.uint64))
            at = np.flatnonzero(plane)
            planes.append(packed(plane[at].view(np.int64)))
            places.append(packed(np.diff(at, prepend=0)))
            more = more >> 1
        pairs = pair[first][starts]
        columns = [[number], [self.docs], *[[c.tolist()] for c in np.array(self.totals).T], [self.digests], [len(pairs)], [packed(np.diff(pairs, prepend=0))],
                   [packed(holders)], [packed(np.diff(np.append(starts, len(word))))], [packed(word & 1023)], [packed(bits.view(np.int64))], [planes], [places]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA)], SCHEMA.names)


def index(docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted index of a corpus: one row of ``BLOCKS`` per block of documents."""
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = load(ranks_path, model_path), TaskContext.get().partitionId() << 33
        block, waiting, chars = _Block(), [], 0

        def flush() -> None:
            aligner.know({u for _, parts, _ in waiting for units in parts for u in units})
            for doc, parts, size in waiting:
                block.add(doc, parts, size, aligner)
            waiting.clear()

        for batch in batches:
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                size = len(text or "")
                waiting.append((doc, [split_units(s) for s in segments(text)], size))
                chars += size
                full = block.chars + chars >= BLOCK_CHARS or len(block.docs) + len(waiting) >= BLOCK_DOCS
                if full or chars >= STEP_CHARS:
                    flush()
                    chars = 0
                if full:
                    yield block.record(number)
                    block, number = _Block(), number + 1
        flush()
        if block.docs:
            yield block.record(number)

    return rows.mapInArrow(run, BLOCKS)


def _parts(pairs: np.ndarray, parts: int) -> tuple[np.ndarray, list[int]]:
    """Deal pairs over tasks by their first id: their order by task, and where each task's begin."""
    part = ((pairs >> ID_BITS) * 0x9E3779B1 >> 8) % parts
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1)).tolist()


def counted(blocks: DataFrame, parts: int) -> DataFrame:
    """For each block and part: twice the number of documents that hold each pair, plus one if none of its first id is held by more."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, holders in zip(*(batch.column(c).to_pylist() for c in ("block", "pairs", "holders"))):
                pairs, holders = np.cumsum(unpacked(pairs)), unpacked(holders)
                order, cuts = _parts(pairs, parts)
                pairs, holders = pairs[order], holders[order]
                some = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(some), pa.int64()), pa.array([k for k, _, _ in some], pa.int64()),
                     pa.array([packed(np.diff(pairs[a:b], prepend=0)) for _, a, b in some], pa.binary()), pa.array([packed(holders[a:b]) for _, a, b in some], pa.binary())],
                    ["block", "part", "pairs", "holders"])

    def answer(rows: pa.Table) -> pa.Table:
        each = [np.cumsum(unpacked(p.as_py())) for p in rows["pairs"]]
        pairs, total = _summed(np.concatenate(each), np.concatenate([unpacked(h.as_py()) for h in rows["holders"]]))
        first = np.flatnonzero(np.diff(pairs >> ID_BITS, prepend=-1))
        most = np.repeat(np.maximum.reduceat(total, first), np.diff(np.append(first, len(pairs))))
        known = total * 2 + (total == most)
        return pa.table({"block": rows["block"], "part": rows["part"], "known": pa.array([packed(known[np.searchsorted(pairs, own)]) for own in each], pa.binary())})

    asks = blocks.select("block", "pairs", "holders").mapInArrow(ask, "block long, part long, pairs binary, holders binary")
    return asks.groupBy("part").applyInArrow(answer, "block long, part long, known binary")


def _spread(bits: np.ndarray, base: np.ndarray, values: np.ndarray, sums: np.ndarray) -> None:
    """Add each word's values to the sums of the documents whose bits are set in it."""
    while len(bits):
        low = bits & (~bits + np.uint64(1))
        np.add.at(sums, base + np.bitwise_count(low - np.uint64(1)), values)
        bits = bits ^ low
        left = bits != 0
        bits, base, values = bits[left], base[left], values[left]


def aligned(docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align every whole text; one row per document.

    ``n_a`` and ``n_b`` count the tokens of the byte-level tokenizer (on a space
    and the text) and of the piece model, ``n_groups`` the stretches between
    places where both end a token, ``n_links`` the overlapping pairs.  A pair
    counts as many documents of the corpus as hold it; ``count_sum`` adds that
    up over a document's links, and ``n_best`` counts the links whose pair is
    the commonest of its first id.  ``groups_sha256`` covers the ids by group.

    Null and empty texts, and texts that contain the mark that the piece
    model uses for spaces, have no tokens: zeros and an empty digest.  Repeated
    rows are documents of their own; other columns are ignored.
    """
    blocks = staged(index(docs, ranks_path, model_path, id_col, text_col), "pair-bitmaps", "none")
    pairs = blocks.agg(F.sum("n_pairs")).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-pairs // COUNTED))
    answers = counted(blocks, parts).groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "known"))).alias("answers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                links, best = np.zeros((2, len(row["docs"])), np.int64)
                if row["n_pairs"]:
                    order, _ = _parts(np.cumsum(unpacked(row["pairs"])), parts)
                    known = np.empty(len(order), np.int64)
                    known[order] = np.concatenate([unpacked(a["known"]) for a in row["answers"]])
                    known = np.repeat(known, unpacked(row["sizes"]))
                    base, bits = unpacked(row["words"]) * 64, unpacked(row["bits"]).view(np.uint64)
                    _spread(bits, base, known, links)
                    _spread(bits, base, known & 1, best)
                    for k, (plane, places) in enumerate(zip(row["planes"], row["places"])):
                        at, plane = np.cumsum(unpacked(places)), unpacked(plane).view(np.uint64)
                        _spread(plane, base[at], known[at] << k, links)
                        _spread(plane, base[at], (known[at] & 1) << k, best)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["docs"], pa.int64()), *[pa.array(row[c], pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                     pa.array(best), pa.array((links - best) // 2), pa.array(row["groups_sha256"], pa.string())],
                    ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    found = blocks.join(answers, "block", "left").select(
        "docs", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_pairs", "pairs", "sizes", "words", "bits", "planes", "places", "answers")
    return found.mapInArrow(run, "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string").withColumnRenamed("id", id_col)
