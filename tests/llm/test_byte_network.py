"""The byte network against plain loops, on odd texts and on texts that it hasn't seen."""

import random

import numpy as np
import pytest

from aircast.llm import byte_network as bn

#: Made-up texts that are odd in form.
ODD = [b"", b"a", b"\0\0\0\0", b"exactly 16 bytes", "ığüş 😀".encode(), b"again again again again ", b"x" * 300, bytes(range(256)) * 3]


def plain_codes(text):
    full = b"\0\0\0" + text
    four = [full[i:i + 4] for i in range(len(text))]
    # Before a text lie only gaps, whose four bytes are zeros.
    return [b + 256 * (f in four[max(0, i - bn.REACH):i] or (f == b"\0" * 4)) for i, (b, f) in enumerate(zip(text, four))]


def plain_score(net, text):
    w = {k: v.astype(float) for k, v in net.weights.items()}
    codes = plain_codes(text)
    blocks = max(1, -(-len(text) // bn.BLOCK))
    codes += [bn.NOTHING] * ((blocks + 1) * bn.BLOCK - len(codes))
    best = np.max([w["bytes"][codes[i * bn.BLOCK:(i + 2) * bn.BLOCK]].ravel() @ w["filters"] for i in range(blocks)], axis=0)
    mixed = np.maximum(np.maximum(best + w["floor"], 0) @ w["mix"] + w["level"], 0)
    return 1 / (1 + np.exp(-(mixed @ w["last"] + w["odds"][0])))


def test_scores_equal_plain_loops():
    net = bn.Network(3)
    assert net.score(ODD) == pytest.approx([plain_score(net, t) for t in ODD], abs=1e-4)


def test_long_texts_are_read_to_their_end():
    net = bn.Network(1)
    body = bytes(random.Random(1).choices(range(97, 123), k=bn.SPAN * bn.BLOCK * 2 + 5))
    assert net.score([b"k", body, b"k"])[1] == pytest.approx(plain_score(net, body), abs=1e-4)


def test_slopes_equal_differences():
    net, labels = bn.Network(2), np.array([1, 0, 1, 0, 1, 0, 1, 0], np.float32)
    slopes = net.slopes(ODD, labels)

    def loss():
        p = np.array([plain_score(net, t) for t in ODD])
        return -np.log(np.where(labels > 0, p, 1 - p)).mean()

    for name, at in [("last", 3), ("mix", 70), ("filters", 1234), ("odds", 0), ("bytes", ord("a") * bn.WIDTH + 2)]:
        flat = net.weights[name].reshape(-1)
        old = flat[at]
        values = []
        for shift in (0.002, -0.002):
            flat[at] = old + shift
            values.append(loss())
        flat[at] = old
        assert slopes[name].reshape(-1)[at] == pytest.approx((values[0] - values[1]) / 0.004, rel=0.1, abs=1e-4), name


def made_up(n, seed):
    """Invented texts: good ones are plain words, bad ones carry symbols or repeat a word, somewhere."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("aeiourstlnmd", k=r.randint(2, 8)))
    out = []
    for i in range(n):
        words = [word() for _ in range(r.randint(20, 200))]
        at = r.randrange(len(words) - 10)
        if i % 4 == 0:
            words[at:at + 10] = [w + r.choice(["$$$", "###", "%%%"]) for w in words[at:at + 10]]
        elif i % 4 == 1:
            words[at:at + 10] = [words[at]] * 10
        out.append((i + seed * 100_000, " ".join(words), int(i % 4 > 1)))
    return out


def test_learns_what_labels_mark(spark, docs):
    rows = made_up(600, 1)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(1, None), (77, 1)], "doc_id long, quality int")
    net = bn.fit(docs([r[:2] for r in rows]), labels, "quality")
    new = made_up(200, 2)
    found = {r.doc_id: r.score for r in bn.scores(docs([r[:2] for r in new]), net).collect()}
    assert np.mean([(found[i] >= 0.5) == y for i, _, y in new]) > 0.95


def test_odd_tables(spark, docs):
    texts = [(1, None), (2, ""), (3, "same"), (3, "same"), (None, "without id")]
    net = bn.Network(0)
    found = bn.scores(docs(texts), net).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.doc_id in (1, 2)}) == 1
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert bn.fit(docs(texts), none, "quality") is None
    assert {r.score for r in bn.scores(docs(texts), None).collect()} == {0.5}
    assert bn.scores(docs(texts).limit(0), net).collect() == []
