"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

The words of a batch lie in one flat array of symbols.  Each round finds the
best-ranked adjacent pair of every word with a segmented minimum, merges its
occurrences from the left, and closes the gaps; words without a mergeable pair
leave the array.  The ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aircast.llm.lexicon import Lexicon, steps

SPACE = "▁"
NONE = np.iinfo(np.int64).max
#: A run of spaces belongs to the word after it.
WORDS = re.compile(" *[^ ]+| +$")


class PieceModel:
    """The merge table, byte pieces and surface forms of one ``.model`` file.

    Supports BPE models with identity normalisation, a dummy prefix and kept
    spaces; others raise ``ValueError``.
    """

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as pb

        proto = pb.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        norm, kind = proto.normalizer_spec, pb.ModelProto.SentencePiece
        if (proto.trainer_spec.model_type != pb.TrainerSpec.BPE or norm.precompiled_charsmap or not norm.add_dummy_prefix
                or norm.remove_extra_whitespaces or not norm.escape_whitespaces
                or any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in proto.pieces)):
            raise ValueError("only BPE models with identity normalisation and a dummy prefix are supported")
        pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kind.NORMAL}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("pieces that span words are not supported")
        self.size = len(proto.pieces)
        self.end_id = next(i for i, p in enumerate(proto.pieces) if p.piece == "</s>")
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kind.UNKNOWN)
        self.bytes = np.full(256, self.unknown, np.int64)
        self.surface = [b""] * self.size
        for i, p in enumerate(proto.pieces):
            if p.type == kind.BYTE:
                self.bytes[int(p.piece[3:5], 16)] = i
                self.surface[i] = bytes([int(p.piece[3:5], 16)])
            elif p.type == kind.NORMAL:
                self.surface[i] = p.piece.replace(SPACE, " ").encode()
            elif p.type == kind.UNKNOWN:
                self.surface[i] = (proto.trainer_spec.unk_surface or " ⁇ ").encode()
        self.byte_fallback = proto.trainer_spec.byte_fallback

        # A symbol is a piece id, or size + code point for a character that is no piece.
        self.symbols = np.arange(0x110000, dtype=np.int64) + self.size
        for p, i in pieces.items():
            if len(p) == 1:
                self.symbols[ord(p)] = i
        # Ranks: best score first; pieces of equal score share a rank.
        score = np.array([-p.score for p in proto.pieces])
        self.rank = np.unique(score, return_inverse=True)[1].astype(np.int64)
        part = lambda s: pieces.get(s, self.size + ord(s) if len(s) == 1 else None)
        merges = {(a, b): i for p, i in pieces.items() for k in range(1, len(p))
                  if (a := part(p[:k])) is not None and (b := part(p[k:])) is not None}
        self.span = self.size + 0x110000
        keys = np.array([a * self.span + b for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.merged = keys[order], np.array(list(merges.values()), np.int64)[order]
        # After merging a pair into such a piece, a neighbour may rank as well or better:
        # only the first occurrence is merged before looking again.
        self.alone = np.zeros(self.size, bool)
        for side in (self.keys // self.span, self.keys % self.span):
            whole = side < self.size
            better = self.rank[self.merged[whole]] <= self.rank[side[whole]]
            self.alone[side[whole][better]] = True

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece each pair merges into, -1 for none."""
        keys = left * self.span + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.merged[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that each follow one space, flat, and the number of ids per word."""
        text = "".join(" " + w for w in words).replace(" ", SPACE)
        symbols = self.symbols[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
        into = np.full(len(symbols), -1, np.int64)  # what a symbol and its right neighbour merge into
        same = np.flatnonzero(word[1:] == word[:-1])
        into[same] = self._pairs(symbols[same], symbols[same + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            rank = np.where(into >= 0, self.rank[into], NONE)
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            ready = np.repeat(best == NONE, lengths)
            if ready.any():
                done.append((word[ready], symbols[ready]))
                symbols, word, into, rank = (x[~ready] for x in (symbols, word, into, rank))
                lengths, best = lengths[best != NONE], best[best != NONE]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, lengths))
            first = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])
            # Of overlapping occurrences (aaa), every second one counts, from the left.
            run = np.maximum.accumulate(np.where(np.concatenate([[True], np.diff(at) > 1]) | first, np.arange(len(at)), 0))
            at = at[first | (((np.arange(len(at)) - run) % 2 == 0) & ~self.alone[into[at]])]
            symbols[at] = into[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))  # positions once the right halves are gone
            symbols, word, into = symbols[keep], word[keep], into[keep]
            for i in (at, at[at > 0] - 1):
                into[i] = -1
                i = i[i + 1 < len(word)]
                i = i[word[i] == word[i + 1]]
                into[i] = self._pairs(symbols[i], symbols[i + 1])
        word, symbols = (np.concatenate(x) for x in zip(*done)) if done else (word, symbols)
        order = np.argsort(word, kind="stable")
        word, symbols = self._fall_back(word[order], symbols[order])
        return symbols, np.bincount(word, minlength=len(words))

    def _fall_back(self, word: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spell characters that are no pieces as byte pieces, or as the unknown piece."""
        odd = np.flatnonzero(symbols >= self.size)
        if not len(odd):
            return word, symbols
        if not self.byte_fallback:
            symbols[odd] = self.unknown
            return word, symbols
        spelled = [chr(c).encode() for c in (symbols[odd] - self.size).tolist()]
        counts = np.ones(len(symbols), np.int64)
        counts[odd] = [len(s) for s in spelled]
        is_odd = np.zeros(len(symbols), bool)
        is_odd[odd] = True
        word, is_odd, symbols = (np.repeat(x, counts) for x in (word, is_odd, symbols))
        symbols[is_odd] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        return word, symbols

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; control ids have none."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def split_words(text: str) -> list[str]:
    """Cut a text before each run of spaces; one space before every word is implied."""
    if not text:
        return []
    text = text.replace(SPACE, " ")
    words = text.split(" ")
    return words if "" not in words else [w[1:] for w in WORDS.findall(" " + text)]


@lru_cache(maxsize=2)
def load(path: str) -> tuple[PieceModel, Lexicon]:
    model = PieceModel(path)
    return model, Lexicon(model.encode_words, limit=600_000)


def encode_texts(path: str, texts: list[str]) -> Iterator[np.ndarray]:
    """Ids of each text, with the end id last."""
    model, lexicon = load(path)
    for run in steps(texts):
        ids, counts = lexicon.encode([split_words(t) for t in run])
        for own in np.split(ids, np.cumsum(counts)[:-1]):
            yield np.append(own, np.int32(model.end_id))


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``ids``, the piece ids with an end id.

    A null text counts as empty and gives the end id alone; repeated rows are
    kept, and other columns are dropped.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = list(encode_texts(model_path, [t or "" for t in batch.column("text").to_pylist()]))
            ends = np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)]).astype(np.int32)
            flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(ends, pa.array(flat.astype(np.int32)))], ["id", "ids"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per input row: ``id_col`` and the decoded ``text``; null ids give a null text."""
    rows = encoded.select(encoded[id_col].alias("id"), encoded[ids_col].alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _ = load(model_path)
        for batch in batches:
            texts = [None if i is None else model.decode(i) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)


def round_trip_digests(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text in one pass and report both results as digests.

    ``n_tokens`` counts the ids with the end id, ``ids_sha256`` covers the
    decimal ids joined by single spaces, ``decoded_sha256`` the decoded text.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _ = load(model_path)
        decimal = [str(i) for i in range(model.size)]
        for batch in batches:
            out: list[tuple[int, str, str]] = []
            for ids in encode_texts(model_path, [t or "" for t in batch.column("text").to_pylist()]):
                own = ids.tolist()
                out.append((len(own), hashlib.sha256(" ".join(map(decimal.__getitem__, own)).encode()).hexdigest(),
                            hashlib.sha256(model.decode(own).encode()).hexdigest()))
            n, a, b = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)
