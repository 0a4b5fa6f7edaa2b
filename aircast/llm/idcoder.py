"""Adaptive context-mixing range coder for token ids.

One block of ids is coded by up to ``LANES`` coders in lock step.  Lane k owns
the k-th run of consecutive ids, every step codes one id per lane, and all
lanes share one model that learns from the step's ids before the next step.
The decoder sees the same ids in the same order, so it rebuilds the same
model.  A block starts with an empty model and needs nothing outside itself.

The model mixes three predictions of the next id: what last followed the two
ids before it, what last followed the one before it, and the frequencies so far
(orders 2, 1 and 0).  The two context predictions weigh as much as they have
proved right at the same confidence.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDC1"
LANES = 4096
#: Ids in a lane of a full block.
LANE_IDS = 256
BLOCK_IDS = LANES * LANE_IDS
SCALE = 24  # bits of the probability scale
LOW = 30  # bits below the 32 that are shifted out at once
TABLE = 18  # bits of a context's slot number
TOP = 7  # highest confidence
#: New confidence by 8 * hit + old confidence.
TRUST = np.concatenate([np.maximum(np.arange(TOP + 1) // 2, 1), np.minimum(np.arange(TOP + 1) + 1, TOP)]).astype(np.int8)
UNITS = 19  # bits of the sum of all frequencies
EVERY = 8  # steps between new frequencies and weights, once a block is under way


class _Model:
    """Shared state; ``predict`` is called before and ``learn`` after each step."""

    def __init__(self, ids: int, lanes: int):
        self.count = np.ones(ids)
        self.fresh: list[np.ndarray] = []  # ids not yet in the frequencies
        self.step = 0
        self.next = [np.full(1 << TABLE, -1, np.int32) for _ in range(2)]
        self.sure = [np.zeros(1 << TABLE, np.int8) for _ in range(2)]
        # How often each context was right, by the confidence of both.
        self.right = np.ones((2, (TOP + 1) ** 2))
        # Without a guess yet, confidence is 0 and the guess has no weight.
        self.right[0, :TOP + 1] = self.right[1, ::TOP + 1] = 0
        self.seen = np.full((TOP + 1) ** 2, 4.0)
        self.one, self.two = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)

    def _refresh(self) -> None:
        """Turn the counts so far into frequencies that sum to 2**UNITS."""
        if self.fresh:
            self.count += np.bincount(np.concatenate(self.fresh), minlength=len(self.count)) * 32.0
            self.fresh = []
        own = 1 + (self.count * (((1 << UNITS) - len(self.count)) / self.count.sum())).astype(np.int64)
        own[np.argmax(own)] += (1 << UNITS) - own.sum()
        self.own, self.total = own, np.cumsum(own) - own
        self.id_at = np.repeat(np.arange(len(own), dtype=np.int32), own)
        self.share = (self.right / self.seen * ((1 << SCALE) - (1 << 20))).astype(np.int64)

    def predict(self) -> None:
        if self.step < EVERY or self.step % EVERY == 0:
            self._refresh()
        self.step += 1
        first = self.one * 0x9E3779B1
        self.slots = (first >> 8) & ((1 << TABLE) - 1), ((first + self.two * 0x85EBCA6B) >> 9) & ((1 << TABLE) - 1)
        self.guess = g, h = [self.next[k][self.slots[k]].astype(np.int64) for k in (0, 1)]
        self.trust = [self.sure[k][self.slots[k]] for k in (0, 1)]
        self.gate = self.trust[0].astype(np.int64) * (TOP + 1) + self.trust[1]
        v, w = self.share[0][self.gate], self.share[1][self.gate]
        # The guesses in ascending order of id, as intervals laid over the frequencies.
        self.a, self.b = np.minimum(g, h), np.maximum(g, h)
        self.wa = v + (w - v) * (g > h)
        self.wb = v + w - self.wa
        # Frequencies take what the guesses leave; each id keeps at least one unit.
        self.unit = ((1 << SCALE) - v - w) >> UNITS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each lane's id on the probability scale."""
        start = self.total[ids] * self.unit + self.wa * (self.a < ids) + self.wb * (self.b < ids)
        return start, self.own[ids] * self.unit + self.wa * (self.a == ids) + self.wb * (self.b == ids)

    def find(self, at: np.ndarray) -> np.ndarray:
        """The id whose interval holds each lane's position."""
        # Past a guess, its weight is taken off; within it, the position falls back to the guess's own units.
        for guess, weight in ((self.b, self.wb), (self.a, self.wa)):
            start = self.total[guess] * self.unit + (self.wa * (self.a < guess) if guess is self.b else 0)
            at = np.minimum(at, np.maximum(start, at - weight))
        return self.id_at[np.minimum((at / self.unit).astype(np.int64), (1 << UNITS) - 1)].astype(np.int64)

    def learn(self, ids: np.ndarray) -> None:
        hits = [g == ids for g in self.guess]
        if self.step <= EVERY or self.step % 4 == 0:  # a share of the steps says enough about the weights
            self.seen += np.bincount(self.gate, minlength=len(self.seen))
            # An id that both contexts predict counts for the longer one.
            self.right[1] += np.bincount(self.gate[hits[1]], minlength=len(self.seen))
            self.right[0] += np.bincount(self.gate[hits[0] & ~hits[1]], minlength=len(self.seen))
        for slot, hit, sure, guess, following, trust in zip(self.slots, hits, self.trust, self.guess, self.next, self.sure):
            # A trusted guess survives a miss with half its confidence.
            following[slot] = ids + (guess - ids) * (sure > 1)
            trust[slot] = TRUST[(hit.view(np.int8) << 3) + sure]
        self.fresh.append(ids)
        self.one, self.two = ids, self.one


def _shape(n: int) -> tuple[int, int]:
    """Lanes and steps for n ids; lanes are kept long, so that small blocks stay small."""
    lanes = max(1, min(LANES, n // LANE_IDS))
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """Code one block of ids from 0 to 2**18 - 1; an empty block is valid."""
    ids = np.ascontiguousarray(ids, np.int64)
    n, alphabet = len(ids), int(ids.max()) + 1 if len(ids) else 1
    if alphabet > 1 << 18 or (n and ids.min() < 0):
        raise ValueError("ids must lie between 0 and 2**18 - 1")
    lanes, steps = _shape(n)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:n] = ids
    grid = grid.reshape(lanes, steps).T
    model = _Model(alphabet, lanes)
    low, size = np.zeros(lanes, np.int64), np.full(lanes, (1 << 62) - 1, np.int64)
    words = np.zeros((steps + 1, lanes), np.int64)  # 32-bit digits, with a carry above
    used = np.zeros(lanes, np.int64)
    lane = np.arange(lanes)
    for step in range(steps if n else 0):
        model.predict()
        start, width = model.interval(grid[step])
        part = size >> SCALE
        low += start * part
        size = width * part
        out = np.flatnonzero(size < 1 << LOW)
        words[used[out], out] = low[out] >> LOW
        used[out] += 1
        low[out] = (low[out] & ((1 << LOW) - 1)) << 32
        size[out] <<= 32
        model.learn(grid[step])
    # One digit names a value inside the last interval; the zeros after it are implied.
    words[used, lane] = (low + (1 << LOW) - 1) >> LOW
    for row in range(steps, 0, -1):
        words[row - 1] += words[row] >> 32
        words[row] &= 0xFFFFFFFF
    lengths = used + 1
    body = lengths.astype("<u4").tobytes() + words.T[np.arange(steps + 1) < lengths[:, None]].astype("<u4").tobytes()
    head = struct.pack("<4sIII", MAGIC, n, alphabet, zlib.crc32(ids.astype("<u4").tobytes()))
    return head + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of one block; raises ``ValueError`` when the block is damaged."""
    try:
        magic, n, alphabet, check = struct.unpack_from("<4sIII", block)
        lanes, steps = _shape(n)
        lengths = np.frombuffer(block, "<u4", lanes, 16).astype(np.int64)
        flat = np.frombuffer(block, "<u4", offset=16 + 4 * lanes).astype(np.int64)
        if magic != MAGIC or alphabet > 1 << 18 or lengths.sum() != len(flat) or lengths.max() > steps + 1:
            raise ValueError("not a block of ids, or a damaged one")
    except struct.error as e:
        raise ValueError("not a block of ids, or a damaged one") from e
    flat = np.append(flat, 0)
    at, end = np.cumsum(lengths) - lengths, np.cumsum(lengths)

    def digit(lane) -> np.ndarray:
        got = np.where(at[lane] < end[lane], flat[np.minimum(at[lane], len(flat) - 1)], 0)
        at[lane] += 1
        return got

    every = np.arange(lanes)
    code = digit(every) << LOW
    following = digit(every)  # the 30 low bits come from the next digit, whose last 2 bits stay over
    code |= following >> 2
    spare = following & 3
    model, size = _Model(alphabet, lanes), np.full(lanes, (1 << 62) - 1, np.int64)
    grid = np.zeros((steps, lanes), np.int64)
    for step in range(steps if n else 0):
        model.predict()
        part = size >> SCALE
        ids = model.find(np.clip(code // part, 0, (1 << SCALE) - 1))
        start, width = model.interval(ids)
        code -= start * part
        size = width * part
        out = np.flatnonzero(size < 1 << LOW)
        following = digit(out)
        code[out] = (code[out] << 32) | (spare[out] << 30) | (following >> 2)
        spare[out] = following & 3
        size[out] <<= 32
        model.learn(ids)
        grid[step] = ids
    ids = grid.T.reshape(-1)[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("the checksum of a block of ids does not match")
    return ids
