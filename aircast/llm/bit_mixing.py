"""Predict running text bit by bit from hashed contexts, mixed by gated weights that learn while they read.

The last two and four bytes, the word so far, and the word so far after the one and the
two words before it each name a slot in a table of bit counts.  A logistic mixer
adds up what the five slots say, with weights chosen by how many of them were
seen before.  Texts are read in steps of some thousand bytes: a step is
predicted first, then counted, and the weights move towards the contexts that
were right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CONTEXTS = 5
#: Each table holds 2**LINE_BITS lines of 16 slots: a context has one for the high half of the next byte, and one more for each low half.
LINE_BITS = 18
#: Bytes that are predicted before the tables learn from them: few at first, so that little text teaches much.
FIRST_STEP, STEP_BYTES = 64, 2048
#: Counts are halved beyond this, so that a slot follows its text.
MOST = 60
#: Weight of "no opinion" in a slot's counts.
PRIOR = 0.3
RATE = 0.02
SPACE, END = 0x20, 0x0A

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = 0xD6E8FEB86659FD93
_MARKS = (np.arange(1, 257, dtype=np.uint64) * _MIX) ^ (np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD) >> np.uint64(17))


def _slot_rules() -> tuple[np.ndarray, np.ndarray]:
    """What a slot (zeros + 64 * ones) says for a bit that turns out 0 or 1 (+ 4096), and the slot afterwards."""
    zeros, ones = np.meshgrid(np.arange(64), np.arange(64))
    odds = np.log((ones + PRIOR) / (zeros + PRIOR))

    def counted(hit: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        full = hit >= MOST
        return np.where(full, hit // 2, hit) + 1, np.where(full, other // 2, other)

    zero, kept_ones = counted(zeros, ones)
    one, kept_zeros = counted(ones, zeros)
    after = np.concatenate([(zero + 64 * kept_ones).ravel(), (kept_zeros + 64 * one).ravel()])
    return np.concatenate([-odds.ravel(), odds.ravel()]).astype(np.float32), after.astype(np.uint16)


SAYS, AFTER = _slot_rules()
_HALVES = np.stack([np.arange(256) >> 4, np.arange(256) & 15])
#: By bit and byte: the bit's slot within its line, and what its outcome adds to an entry of the rules.
_PLACES = (_HALVES[:, None] >> np.arange(4, 0, -1)[:, None] | 1 << np.arange(4)[:, None]).reshape(8, 256)
_OUTCOME = (np.arange(256) >> np.arange(7, -1, -1)[:, None] & 1) << 12


def stream(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts (a space after each word, then an end), the size of each token, and the place of each text's first byte, by byte."""
    data = np.frombuffer(b"".join(b" ".join(words) + b" \n" if words else b"\n" for words in texts), np.uint8)
    ends = np.flatnonzero((data == SPACE) | (data == END))
    sizes = np.diff(ends, prepend=-1)
    last = np.flatnonzero(data == END)
    return data, sizes, np.repeat(np.concatenate([[0], last[:-1] + 1]), np.diff(last, prepend=-1)) if len(last) else last


def contexts(data: np.ndarray, sizes: np.ndarray, text_start: np.ndarray) -> np.ndarray:
    """Hashes (contexts x bytes) of what comes before each byte within its text."""
    n = len(data)
    place = np.arange(n) - text_start
    past, found = np.zeros(n, np.uint64), []
    for back in range(1, 5):
        shifted = np.zeros(n, np.uint64)
        shifted[back:] = data[:-back]
        past |= np.where(place >= back, shifted, 0) << np.uint64(8 * (back - 1))
        if back in (2, 4):
            found.append((past + np.uint64(back << 40)) * _MIX)
    # The sum of marks times powers of an odd number, moved back to the word's start, is the same wherever the word stands.
    power = np.full(n + 1, _ODD, np.uint64)
    power[0] = 1
    inverse = np.full(n + 1, pow(_ODD, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_MARKS[data] * np.cumprod(power)[:-1], dtype=np.uint64)])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    back_to = np.cumprod(inverse)[starts]
    word = (total[:-1] - np.repeat(total[starts], sizes)) * np.repeat(back_to, sizes)
    whole = (total[ends] - total[starts]) * back_to
    before = np.concatenate([np.zeros(1, np.uint64), whole[:-1]])
    before[starts == text_start[starts]] = 0
    word ^= word >> np.uint64(31)
    before = (before ^ before >> np.uint64(29)) * _MIX
    second = np.concatenate([np.zeros(1, np.uint64), before[:-1]])
    second[starts == text_start[starts]] = 0
    both = (before ^ second >> np.uint64(27)) * np.uint64(_ODD) + second
    found += [word * _MIX, (word + np.repeat(before, sizes) + np.uint64(1)) * np.uint64(_ODD), (word + np.repeat(both, sizes) + np.uint64(2)) * np.uint64(_ODD)]
    return np.stack(found)


class Mixer:
    """Tables of bit counts and the weights that mix them; empty at first."""

    def __init__(self) -> None:
        self.tables = np.zeros((CONTEXTS, 16 << LINE_BITS), np.uint16)
        self.learned = 0
        self.weights = np.full((CONTEXTS, 8, CONTEXTS + 1), 0.3, np.float32)

    def costs(self, texts: list[list[bytes]], learn: bool) -> np.ndarray:
        """Natural log of one over the probability of each token: the words of each text, then its end."""
        data, sizes, text_start = stream(texts)
        if not len(data):
            return np.zeros(0)
        hashes = contexts(data, sizes, text_start)
        each, at = np.empty(len(data), np.float32), 0
        while at < len(data):
            step = slice(at, at + min(max(FIRST_STEP, self.learned // 32), STEP_BYTES) if learn else at + STEP_BYTES)
            each[step] = self._step(data[step], hashes[:, step], learn)
            self.learned += len(data[step]) if learn else 0
            at = step.stop
        return np.add.reduceat(each, np.cumsum(sizes) - sizes, dtype=np.float64)

    def _step(self, data: np.ndarray, hashes: np.ndarray, learn: bool) -> np.ndarray:
        shift, high = np.uint64(64 - LINE_BITS), (data >> 4).astype(np.uint64) * np.uint64(2) + np.uint64(3)
        lines = np.stack([hashes >> shift, (hashes ^ hashes >> np.uint64(32)) * (high * _MIX) >> shift], 1).astype(np.int64) << 4
        places, outcome = _PLACES.take(data, axis=1), _OUTCOME.take(data, axis=1)
        says, slot = np.empty((CONTEXTS, 8, len(data)), np.float32), np.empty((8, len(data)), np.int64)
        known = np.zeros(len(data), np.int64)
        for k, table in enumerate(self.tables):
            np.add(places[:4], lines[k, 0], out=slot[:4])
            np.add(places[4:], lines[k, 1], out=slot[4:])
            state = table.take(slot)
            known += state[0] > 0
            state = state + outcome
            SAYS.take(state, out=says[k], mode="clip")
            if learn:
                table[slot.ravel()] = AFTER.take(state).ravel()
        odds = np.einsum("kib,kib->ib", says, self.weights.take(known, axis=2))
        wrong = np.exp(np.clip(-odds, -20, 20))
        if learn:
            gates = (known[:, None] == np.arange(CONTEXTS + 1)).astype(np.float32)
            says *= wrong / (1 + wrong)
            self.weights += RATE * (says @ gates) / np.maximum(gates.sum(0), 1) ** 0.5
        return np.log1p(wrong).sum(0)
