"""Token alignment against the two tokenizer libraries and plain loops over bytes."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from aircast.llm import alignment
from tests.llm.conftest import ODD_TEXTS


def byte_values():
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@pytest.fixture(scope="module")
def libraries(tokenizers):
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizers, "piece_bpe_32k.model"))
    value = byte_values()
    size_a = lambda i: bytes(value[c] for c in a.id_to_token(i))

    def size_b(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    return lambda t: [(i, size_a(i)) for i in a.encode(" " + t, add_special_tokens=False).ids], lambda t: [(i, size_b(i)) for i in b.encode(t)]


def spans(tokens):
    at = 0
    for i, raw in tokens:
        yield i, at, at + len(raw)
        at += len(raw)


def expected(texts, libraries):
    each, holders = [], Counter()
    for text in texts:
        a, b = (encode(text or "") for encode in libraries)
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a, b = [], []
        a, b = list(spans(a)), list(spans(b))
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if lo <= s and e <= hi) for side in (a, b)) for lo, hi in zip([0, *ends], ends)] if len(whole) < 5000 else None
        links, k = [], 0
        for i, s, e in a:
            while k and b[k - 1][2] > s:
                k -= 1
            while k < len(b) and b[k][1] < e:
                if b[k][2] > s:
                    links.append((i, b[k][0]))
                k += 1
        holders.update(set(links))
        each.append((len(a), len(b), len(ends), links, groups))
    most = defaultdict(int)
    for (i, _), n in holders.items():
        most[i] = max(most[i], n)
    return [(n_a, n_b, n_groups, len(links), sum(holders[p] == most[p[0]] for p in links), sum(holders[p] for p in links),
             groups and hashlib.sha256(";".join(groups).encode()).hexdigest() if groups != [] else "") for n_a, n_b, n_groups, links, groups in each]


def check(spark, docs, texts, libraries, tokenizers):
    out = alignment.aligned(docs(texts), os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), os.path.join(tokenizers, "piece_bpe_32k.model")).collect()
    found = {r.doc_id: tuple(r)[1:] for r in out}
    assert len(out) == len(texts)
    for i, want in enumerate(expected(texts, libraries)):
        got = found[i]
        assert got[:6] == want[:6] and want[6] in (None, got[6]), (texts[i] or "")[:100]


#: Made-up texts with white space of every kind.
SPACES = ["a\n  b\n\nc \n d", "tab\t x\r\n y\r\n\r\nz", "end \n", "end  ", "\n", "\x1c!\x1c a", "no\u00a0break \u3000 wide\u2028line", "!\x85 x", "};\r\n  foo();\r\n", "&\x00 \x00"]


def test_equals_libraries(spark, docs, libraries, tokenizers):
    check(spark, docs, ODD_TEXTS + SPACES, libraries, tokenizers)


def test_random_texts(spark, docs, libraries, tokenizers, monkeypatch):
    r = random.Random(5)
    parts = [" ", " ", " ", "\n", "\t", "the", "Ing", "ş", "€", "日本", "12", "'s", "'", ",", ".", "_", "$$", "\r", "é", "Word", "token", "😀", "<s>", "</s>", "<|endoftext|>", "{", "}"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 60))) for _ in range(1500)]
    check(spark, docs, texts, libraries, tokenizers)


def test_segments_join_to_the_text():
    text = "some words\nand \t more  words " * 200_000
    parts = list(alignment.segments(text))
    assert len(parts) > 1 and "".join(parts) == " " + text
    assert list(alignment.segments("a ▁ b")) == list(alignment.segments(None)) == []


def test_rare_units_are_forgotten(tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "UNITS", 10)
    aligner = alignment.Aligner(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    for k in range(6):
        units = [" often", *[f" word{k}{j}," for j in range(8)]]
        aligner.know(set(units))
        counts, links, groups = aligner.align(units)
        assert counts.sum() > 0 and len(links) == counts[3] and groups.count(";") == counts[2] - 1
    assert " often" in aligner.units and len(aligner.units) < 25


def test_empty_table(spark, docs, tokenizers):
    assert alignment.aligned(docs(["x"]).limit(0), os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), os.path.join(tokenizers, "piece_bpe_32k.model")).collect() == []
