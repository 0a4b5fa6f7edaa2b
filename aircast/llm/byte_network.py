"""A small convolutional network over the bytes of a text, in numpy.

Every byte, marked if the four bytes up to it also stood shortly before, is a
vector.  Learned filters look at overlapping windows of 16 bytes over the whole
text, each filter keeps its strongest response, and two layers turn those into
one probability.  The network knows nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircast.llm.lexicon import steps
from aircast.llm.storage import staged

#: A window is two blocks of this many bytes, and windows start at every block.
BLOCK = 8
WIDTH = 8  # numbers that stand for a byte
FILTERS, HIDDEN = 64, 16
#: How far back a repetition is noticed, in bytes.
REACH = 32
NOTHING = 512  # the code of positions past the end of a text
#: Blocks between texts, so that no text repeats the one before it.
GAP = 1 + -(-(REACH + 3) // BLOCK)
#: Blocks that are filtered at a time; bounds memory only.
SPAN = 8192
#: Training reads at most so many labelled texts, of so many bytes altogether.
SAMPLE_ROWS = 3000
SAMPLE_BYTES = 16_000_000
GROUP = 32  # texts in a training step


def coded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts in blocks, one row each, and the text that every block belongs to (-1 between texts)."""
    blocks = np.array([max(1, -(-len(t) // BLOCK)) for t in texts])
    own = np.repeat(np.tile([0, -1], len(texts)), np.stack([blocks, np.full(len(texts), GAP)], 1).ravel())
    own[own == 0] = np.repeat(np.arange(len(texts)), blocks)
    raw = np.frombuffer(b"".join(t.ljust((n + GAP) * BLOCK, b"\0") for t, n in zip(texts, blocks.tolist())), np.uint8)
    four = np.lib.stride_tricks.sliding_window_view(np.concatenate([np.zeros(3, np.uint8), raw]), 4)
    codes = raw.astype(np.int16)
    for at in range(0, len(raw), 1 << 16):
        near = np.ascontiguousarray(four[max(0, at - REACH):at + (1 << 16)]).view(np.uint32).ravel()
        again = np.zeros(len(near), bool)
        for back in range(1, min(REACH + 1, len(near))):
            again[back:] |= near[back:] == near[:-back]
        codes[at:at + (1 << 16)] += again[min(at, REACH):] * np.int16(256)
    starts = np.cumsum(np.append(0, blocks[:-1] + GAP)) * BLOCK
    for start, text, n in zip(starts.tolist(), texts, blocks.tolist()):
        codes[start + len(text):start + (n + GAP) * BLOCK] = NOTHING
    return codes.reshape(-1, BLOCK), own


class Network:
    """Weights by name; ``score`` gives the probability of label 1 for each text."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.normal(size=shape) * shape[0] ** -0.5).astype(np.float32)
        self.weights = {
            "bytes": draw(NOTHING + 1, WIDTH) * np.float32((NOTHING + 1) ** 0.5), "filters": draw(2 * BLOCK * WIDTH, FILTERS),
            "floor": np.zeros(FILTERS, np.float32), "mix": draw(FILTERS, HIDDEN), "level": np.zeros(HIDDEN, np.float32),
            "last": draw(HIDDEN), "odds": np.zeros(1, np.float32)}
        self.weights["bytes"][NOTHING] = 0

    def responses(self, codes: np.ndarray) -> np.ndarray:
        """Every filter's response to the window that starts at each block; past the last block there is nothing."""
        blocks = self.weights["bytes"][codes].reshape(len(codes), -1)
        first, second = np.split(self.weights["filters"], 2)
        both = blocks @ np.concatenate([first, second], axis=1)
        out = both[:, :FILTERS].copy()
        out[:-1] += both[1:, FILTERS:]
        return out

    def strongest(self, codes: np.ndarray, own: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Per text and filter, the strongest response and the block where it begins."""
        best, place = np.full((texts, FILTERS), -np.inf, np.float32), np.zeros((texts, FILTERS), np.int64)
        for at in range(0, len(codes), SPAN):
            found = self.responses(codes[at:at + SPAN + 1])[:SPAN]
            of = own[at:at + SPAN]
            cuts = np.append(np.flatnonzero(np.diff(of, prepend=-2)), len(of)).tolist()
            for a, b in zip(cuts, cuts[1:]):
                if of[a] >= 0:
                    top = found[a:b].argmax(axis=0)
                    value = found[a:b][top, np.arange(FILTERS)]
                    better = value > best[of[a]]
                    best[of[a]][better], place[of[a]][better] = value[better], at + a + top[better]
        return best, place

    def _head(self, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w = self.weights
        seen = np.maximum(best + w["floor"], 0)
        mixed = np.maximum(seen @ w["mix"] + w["level"], 0)
        return seen, mixed, 1 / (1 + np.exp(-np.clip(mixed @ w["last"] + w["odds"], -30, 30)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        codes, own = coded(texts)
        return self._head(self.strongest(codes, own, len(texts))[0])[2].astype(np.float64)

    def slopes(self, texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean log loss changes with each weight; only the strongest windows matter."""
        w, (codes, own) = self.weights, coded(texts)
        best, place = self.strongest(codes, own, len(texts))
        seen, mixed, score = self._head(best)
        out = (score - labels) / len(texts)
        to_mixed = np.outer(out, w["last"]) * (mixed > 0)
        to_seen = (to_mixed @ w["mix"].T) * (seen > 0)
        windows = codes[np.stack([place, np.minimum(place + 1, len(codes) - 1)], axis=-1)].reshape(len(texts), FILTERS, -1)
        to_bytes = np.zeros_like(w["bytes"])
        np.add.at(to_bytes, windows.ravel(), (to_seen[..., None] * w["filters"].T).reshape(-1, WIDTH))
        to_bytes[NOTHING] = 0
        return {"bytes": to_bytes, "filters": np.einsum("tf,tfw->wf", to_seen, w["bytes"][windows].reshape(len(texts), FILTERS, -1)),
                "floor": to_seen.sum(axis=0), "mix": seen.T @ to_mixed, "level": to_mixed.sum(axis=0), "last": mixed.T @ out, "odds": out.sum(keepdims=True)}


def train(texts: list[bytes], labels: list[int], rate: float = 0.003, seed: int = 0) -> Network:
    """Fit a network by Adam steps: every text at least four times, and 400 steps or more on small samples."""
    net, wanted, random = Network(seed), np.array(labels, np.float32), np.random.default_rng(seed)
    mean, spread = ({k: np.zeros_like(v) for k, v in net.weights.items()} for _ in range(2))
    step = 0
    for _ in range(max(4, -(-400 * GROUP // max(len(texts), GROUP)))):
        order = random.permutation(len(texts))
        for group in np.split(order, range(GROUP, len(order), GROUP)):
            step += 1
            for name, slope in net.slopes([texts[i] for i in group], wanted[group]).items():
                mean[name] += 0.1 * (slope - mean[name])
                spread[name] += 0.01 * (slope * slope - spread[name])
                size = np.sqrt(spread[name] / (1 - 0.99 ** step)) + 1e-7
                net.weights[name] -= (rate * mean[name] / (1 - 0.9 ** step) / size).astype(np.float32)
    return net


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text") -> Network | None:
    """Train on a bounded sample of the labelled documents; None when there are none.

    The sample is drawn by a hash of the id, up to ``SAMPLE_ROWS`` labels, and
    its texts are read whole until ``SAMPLE_BYTES`` are used up.
    """
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).where("label in (0, 1)")
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    sample = staged(texts.join(F.broadcast(drawn), "id"), "labelled-texts")
    order = F.xxhash64("id", "text")
    sizes = sample.select(order.alias("at"), F.octet_length("text").alias("size")).orderBy("at").limit(SAMPLE_ROWS).collect()
    within = np.cumsum([r["size"] for r in sizes]) <= SAMPLE_BYTES
    if not within.any():
        return None
    last = sizes[int(within.sum()) - 1]["at"]
    rows = sample.where(order <= last).orderBy(order).collect()
    return train([r["text"].encode() for r in rows], [r["label"] for r in rows])


def scores(docs: DataFrame, network: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, the probability of label 1, for every whole text.

    A null text counts as empty and is scored like one; repeated rows are kept
    and other columns are ignored.  Without a network every score is one half.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0)]
            for texts in steps([t or "" for t in batch.column("text").to_pylist()]):
                found.append(network.score([t.encode() for t in texts]) if network else np.full(len(texts), 0.5))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.concatenate(found))], ["id", "score"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str, folds: int = 5, fold: int = 0) -> Column:
    """Whether a row belongs to the fold that nothing is learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold
