"""Score texts with a language model of their own corpus.

A text is its words, with A-Z in lower case, and an end.  Two models predict it.
One reads the running text bit by bit and mixes hashed contexts that reach over
word borders (:mod:`aircast.llm.bit_mixing`).  The other knows how often each
word occurs in all training documents and leaves new words to the first.  How
far to trust either is learned while a text is read, from how well it predicted
the text so far.  The text's own earlier words are mixed in as well, with a
weight that grows from word to word.

Documents are dealt into groups of a fixed volume, so tables, groups and word
counts grow with the corpus.  A group warms up on training texts of its
neighbour, scores each of its own training texts before learning from it, and
then scores its held-out texts without learning from them.  The texts are shuffled
once; after that only distinct words travel, to be counted and sent back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.llm.bit_mixing import Mixer
from aircast.llm.storage import staged
from aircast.llm.tallies import packed, unpacked

FOLDS, HELD_OUT = 5, 1
#: Words that a text must have before they weigh as much as the rest of the corpus.
OWN_WORDS = 1000
#: Bytes of text that share one set of tables, and bytes of the neighbour's texts that they learn from first, about.
GROUP_BYTES, WARM_BYTES = 16_000_000, 2_000_000
#: Bytes of text that are hashed together, about; they stay in the processor's cache.
RUN_BYTES = 32_000
WARM_UP, TRAINING, HELD = range(3)


def dealt(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text``, ``group`` and ``kind``, each group in one partition with its warm-up first and held-out texts last.

    Rows are dealt by their place in the table, so that no repeated id or text fills a group.
    """
    size = docs.agg(F.sum(F.octet_length(docs[text_col]))).first()[0] or 0
    groups = max(2, -(-size // GROUP_BYTES))
    warm = min(1.0, WARM_BYTES * groups / max(size, 1))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), F.monotonically_increasing_id().alias("row"))
    held = F.crc32(F.coalesce(F.col("id").cast("string"), F.lit("None")).cast("binary")) % FOLDS == HELD_OUT
    group = F.pmod(F.xxhash64("row"), F.lit(groups))
    lent = ~held & (F.pmod(F.xxhash64("row", F.lit(1)), F.lit(1000)) < 1000 * warm)
    own = F.struct(group.alias("group"), F.when(held, HELD).otherwise(TRAINING).alias("kind"))
    other = F.struct(((group + 1) % groups).alias("group"), F.lit(WARM_UP).alias("kind"))
    return rows.select("id", "text", "row", F.explode(F.when(lent, F.array(own, other)).otherwise(F.array(own))).alias("to")).select(
        "id", "text", "row", "to.*").repartitionById(groups, F.col("group").cast("int")).sortWithinPartitions("group", "kind", "row").drop("row")


def _runs(texts: list[list[bytes]], sizes: list[int]) -> Iterator[list[list[bytes]]]:
    """Whole texts, about ``RUN_BYTES`` at a time."""
    at = size = 0
    for end, n in enumerate(sizes, 1):
        size += n
        if size >= RUN_BYTES or end == len(sizes):
            yield texts[at:end]
            at, size = end, 0


def shortened(values: np.ndarray) -> bytes:
    """Numbers of any size in two bytes each, rounded to eight binary digits."""
    return ((values.astype("<f4").view("<u4") + np.uint32(0x8000)) >> np.uint32(16)).astype("<u2").tobytes()


def restored(data: bytes) -> np.ndarray:
    return (np.frombuffer(data, "<u2").astype("<u4") << np.uint32(16)).view("<f4").astype(float)


def chunked(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows of ``chunk``, its documents (ids, sizes, words as numbers, natural log of one over each token's probability) and its distinct words with their training count."""
    rows = dealt(docs, id_col, text_col)
    kind_of_id = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, group, mixer = TaskContext.get().partitionId(), 0, None, None
        for batch in batches:
            place = batch.column("group").to_numpy() * 3 + batch.column("kind").to_numpy()
            cuts = [*np.flatnonzero(np.diff(place, prepend=-1)).tolist(), len(place)]
            for a, b in zip(cuts, cuts[1:]):
                if group != place[a] // 3:
                    group, mixer = place[a] // 3, Mixer()
                kind, own = place[a] % 3, batch.slice(a, b - a)
                texts = [(t.as_py() or "").encode().lower().split() for t in own.column("text")]
                lengths = pa.compute.binary_length(own.column("text")).fill_null(0).to_pylist()
                costs = [mixer.costs(some, kind != HELD) for some in _runs(texts, lengths)]
                if kind == WARM_UP:
                    continue
                codes: dict[bytes, int] = {b"": 0}  # the empty word is the end of a text
                for words in texts:
                    for w in set(words).difference(codes):
                        codes[w] = len(codes)
                sizes = [len(words) for words in texts]
                flat = np.fromiter((codes[w] for words in texts for w in words), np.int32, sum(sizes))
                seen = np.bincount(flat, minlength=len(codes)) * (kind == TRAINING)
                seen[0] = len(texts) * (kind == TRAINING)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(part << 32) + number], pa.int64()), pa.ListArray.from_arrays([0, b - a], own.column("id")), pa.array([kind == HELD]),
                     pa.array([sizes], pa.list_(pa.int64())), pa.array([packed(flat)], pa.binary()),
                     pa.array([shortened(np.concatenate(costs))], pa.binary()), pa.array([[sum(map(len, words)) for words in texts]], pa.list_(pa.int64())),
                     pa.ListArray.from_arrays([0, len(codes)], pa.array(list(codes), pa.binary())),
                     pa.ListArray.from_arrays([0, len(codes)], pa.array(seen, pa.int64()))],
                    ["chunk", "ids", "held_out", "sizes", "codes", "costs", "bytes", "words", "seen"])
                number += 1

    return staged(rows.mapInArrow(run, f"chunk long, ids array<{kind_of_id}>, held_out boolean, sizes array<long>, codes binary, costs binary, bytes array<long>, "
                                       "words array<binary>, seen array<long>"), "word-chunks")


def earlier(codes: np.ndarray) -> np.ndarray:
    """How often each word occurred before in its text."""
    order = np.argsort(codes, kind="stable")
    own = codes[order]
    first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])) if len(own) else order
    times = np.empty(len(codes), np.int64)
    times[order] = np.arange(len(own)) - np.repeat(first, np.diff(np.append(first, len(own))))
    return times


def times(codes: np.ndarray) -> np.ndarray:
    """How often each word occurs in its text."""
    _, place, n = np.unique(codes, return_inverse=True, return_counts=True)
    return n[place]


def trusted(models: np.ndarray) -> np.ndarray:
    """Natural log probabilities (tokens) from those of several models (models x tokens), each weighing as much as the probability it gave to the text so far."""
    so_far = np.cumsum(models, axis=1)
    most = so_far.max(0)
    return np.diff(most + np.log(np.exp(so_far - most).mean(0)), prepend=0)


def adapted(codes: np.ndarray, alone: np.ndarray) -> float:
    """Log10 probability of one text's words and end, given that of each by the corpus."""
    alone, before = alone.copy(), earlier(codes)
    again = np.flatnonzero(before)
    alone[again] = np.log10(before[again] / OWN_WORDS + 10 ** alone[again])
    # Each probability is shared between OWN_WORDS words' worth of corpus and the words read so far.
    return float(alone.sum() - np.log10(1 + np.arange(len(codes) + 1) / OWN_WORDS).sum())


def scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its log10 probabilities.

    Documents whose CRC-32 of the id, as text, leaves remainder 1 by 5 are held
    out; the model learns from the others.  ``n_tokens`` counts the words and
    the end, ``n_known`` those that occur in training, of which there are
    ``train_tokens``.  ``base_score`` uses smoothed word frequencies,
    ``score`` the model, which judges a training text as if it were new, and ``bits_per_byte`` is the model's cost by the
    bytes of the words with one separator each.  A null text is an end alone;
    repeated rows count and are scored each; an empty table gives an empty
    result.
    """
    chunks = chunked(docs, id_col, text_col)
    listed = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "seen")).alias("place", "w")).select(
        "chunk", "place", F.col("w.words").alias("word"), F.col("w.seen").alias("seen"))
    counts = staged(listed.groupBy("word").agg(F.sum("seen").alias("c")), "word-counts")
    known = counts.where("c > 0")
    n, v, once, twice = (x or 0 for x in known.agg(F.sum("c"), F.count("*"), F.count_if(F.col("c") == 1), F.count_if(F.col("c") == 2)).first())
    held_back = (once + 0.5) / (once + 2 * twice + 1)  # taken off every count for new words
    back = listed.select("chunk", "place", "word").join(known, "word").select(F.col("chunk").alias("of"), "place", "c")

    def add_up(chunk: pa.Table, found: pa.Table) -> pa.Table:
        c = np.zeros(chunk["n_words"][0].as_py(), np.int64)
        c[found["place"].to_numpy()] = found["c"].to_numpy()
        base = np.log10((c + 0.5) / (n + 0.5 * (v + 1)))
        sizes, held = chunk["sizes"][0].values.to_numpy(), chunk["held_out"][0].as_py()
        codes, spelled = unpacked(chunk["codes"][0].as_py()), -restored(chunk["costs"][0].as_py())
        ends = np.cumsum(sizes)

        def totals(values: np.ndarray) -> np.ndarray:
            """Sums over the words of each text and its end, one text at a time to keep them exact to the last digits."""
            own = values[codes]
            return np.array([own[e - k:e].sum() for e, k in zip(ends, sizes)]) + values[0]

        total = np.empty(len(sizes))
        for k, (end, words_) in enumerate(zip(ends, sizes)):
            own, bits = codes[end - words_:end], spelled[end - words_ + k:end + k + 1]
            models = [bits]
            if n:
                text = np.append(own, 0)
                elsewhere = c[text] - (0 if held else times(text))
                with np.errstate(divide="ignore"):
                    models.append(np.logaddexp(np.log(np.maximum(elsewhere - held_back, 0) / n), bits + np.log(held_back * v / n)))
            total[k] = adapted(own, trusted(np.stack(models)) / np.log(10))
        return pa.table({
            "id": chunk["ids"][0].values, "held_out": np.full(len(sizes), held), "n_tokens": sizes + 1, "n_known": totals((c > 0).astype(np.int64)),
            "train_tokens": np.full(len(sizes), n), "base_score": totals(base), "score": total,
            "bits_per_byte": -total * np.log2(10) / (chunk["bytes"][0].values.to_numpy() + sizes + 1)})

    kind = docs.schema[id_col].dataType.simpleString()
    return chunks.withColumn("n_words", F.size("words")).drop("words", "seen").groupBy("chunk").cogroup(back.groupBy("of")).applyInArrow(
        add_up, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
                "bits_per_byte double").withColumnRenamed("id", id_col)
