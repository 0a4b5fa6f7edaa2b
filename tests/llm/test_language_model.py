import math
import random
import zlib
from collections import Counter

import numpy as np

from aircast.llm import bit_mixing, language_model
from tests.llm.conftest import ODD_TEXTS


def test_base_scores_and_held_out_texts(docs):
    rng = random.Random(3)
    parts = ["ka", "to", "mi", "ren", "sol", "du"]
    # Made-up prose: a few frequent words and many rare ones from the same syllables.
    texts = [" ".join(rng.choice(["the", "of", "And"]) if rng.random() < 0.5 else "".join(rng.choices(parts, k=rng.randint(2, 4)))
                      for _ in range(rng.randint(5, 150))) for _ in range(300)]
    texts = [*ODD_TEXTS, *texts]
    words = {i: (t or "").encode().lower().split() + [b""] for i, t in enumerate(texts)}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in words}
    count = Counter(w for i, own in words.items() if not held[i] for w in own)
    n, v = sum(count.values()), len(count)
    got = {r.doc_id: r for r in language_model.scores(docs(texts)).collect()}
    assert len(got) == len(texts)
    for i, own in words.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(own), sum(count[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own), rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0
    # The base names no new word, so spelling it out, letter by letter, comes on top.
    new = [i for i in words if held[i] and i >= len(ODD_TEXTS)]
    spelled = sum((len(w) + 1) * math.log10(27) for i in new for w in words[i] if not count[w])
    assert sum(got[i].score for i in new) > sum(got[i].base_score for i in new) - spelled


def test_empty_table(docs):
    assert language_model.scores(docs(["x"]).limit(0)).count() == 0


def test_every_bit_context_gives_a_distribution():
    """Whatever was read, the probabilities of all next bytes add up to one."""
    rng = random.Random(2)
    mixer = bit_mixing.Mixer()
    texts = [[rng.choice([b"the", b"cat", b"sat", b"\xc3\xa9t\xc3\xa9"]) for _ in range(rng.randrange(40))] for _ in range(200)]
    assert len(mixer.costs(texts, True)) == sum(len(t) + 1 for t in texts)
    for hashes in bit_mixing.contexts(*bit_mixing.stream(texts[:3])).T[:60]:
        each = mixer._step(np.arange(256, dtype=np.uint8), np.repeat(hashes[:, None], 256, 1), False)
        assert math.isclose(np.exp(-each.astype(float)).sum(), 1, rel_tol=1e-4)


def test_short_numbers_keep_their_size():
    values = np.array([0, 1e-6, 0.1, 9.7, 300.5, 2e6])
    assert np.allclose(language_model.restored(language_model.shortened(values)), values, rtol=1 / 256)


def test_contexts_depend_on_the_text_alone():
    """A text has the same contexts wherever it stands, and scoring without learning changes nothing."""
    own, other = [b"one", b"two", b"one", b"two"], [b"something", b"else"]
    alone = bit_mixing.contexts(*bit_mixing.stream([own]))
    assert np.array_equal(bit_mixing.contexts(*bit_mixing.stream([other, [], own]))[:, -alone.shape[1]:], alone)
    mixer = bit_mixing.Mixer()
    mixer.costs([own] * 20, True)
    first = mixer.costs([own, other], False)
    assert np.array_equal(first, mixer.costs([own, other], False))
    # What was read often has become likely.
    assert first[:4].sum() < first[5:7].sum() / 4
    assert len(mixer.costs([], True)) == 0


def test_adapting_to_a_text_keeps_a_distribution():
    """After any history, the probabilities of all next words and of the end add up to one."""
    corpus, own = np.log10(np.array([0.1, 0.5, 0.3, 0.1])), language_model.OWN_WORDS

    def score(words):
        return language_model.adapted(np.array(words, np.int64), corpus[[*words, 0]])

    for history in ([], [1, 1, 2], [3] * 50):
        at = len(history)
        end = 0.1 * own / (own + at)
        text = score(history) - math.log10(end)
        following = [score([*history, w]) - math.log10(0.1 * own / (own + at + 1)) - text for w in (1, 2, 3)]
        assert math.isclose(sum(10 ** x for x in following) + end, 1, rel_tol=1e-9)


def test_trust_follows_the_better_model():
    """The mix of two models is a distribution and comes close to the better one."""
    good, bad = np.log([0.7, 0.2, 0.1]), np.log([0.2, 0.2, 0.6])
    past = [0, 0, 1, 0, 0]
    last = [language_model.trusted(np.stack([good[[*past, w]], bad[[*past, w]]]))[-1] for w in range(3)]
    assert math.isclose(np.exp(last).sum(), 1, rel_tol=1e-9)
    assert np.exp(last)[0] > 0.68


def test_word_order_counts(docs):
    """A text in its usual order is likelier than the same words shuffled, also when its words are all equally common."""
    rng = random.Random(5)
    follows = {f"w{k}": [f"w{(3 * k + j) % 40}" for j in (1, 2)] for k in range(40)}

    def text():
        words = [f"w{rng.randrange(40)}"]
        while len(words) < 60:
            words.append(rng.choice(follows[words[-1]]))
        return words

    # Made-up sentences in which every word has two possible followers.
    held = [i for i in range(2000) if zlib.crc32(str(i).encode()) % 5 == 1]
    train = [i for i in range(2000) if i not in set(held)]
    fluent = text()
    shuffled = rng.sample(fluent, len(fluent))
    rows = [(i, " ".join(text())) for i in train[:200]] + [(held[0], " ".join(fluent)), (held[1], " ".join(shuffled))]
    got = {r.doc_id: r for r in language_model.scores(docs(rows)).collect()}
    assert math.isclose(got[held[0]].base_score, got[held[1]].base_score, rel_tol=1e-9)
    assert got[held[0]].score > got[held[1]].score + 30
    # Training texts are judged as if they were new.
    mean = sum(got[i].score for i in train[:200]) / 200
    assert abs(mean - got[held[0]].score) < 10
