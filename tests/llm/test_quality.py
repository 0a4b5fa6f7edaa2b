import re

from aircast.llm import quality
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words, windows = WORD.findall(text), {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def made_up():
    """Good texts, texts full of symbols, and texts that repeat themselves, all made up."""
    good = [" ".join(f"word{(i * 7 + k * k) % 97}" + ("." if k % 9 == 8 else "") for k in range(60 + i)) for i in range(60)]
    symbols = [" ".join(f"thing{k + i}***" for k in range(50)) for i in range(8)]
    repeats = [("the same eight words come back again now " * 9) + str(i) for i in range(8)]
    return good, symbols, repeats


def test_counts_and_verdicts(docs):
    good, symbols, repeats = made_up()
    texts = [*ODD_TEXTS, *good, *symbols, *repeats, "a b c d e f g h i\na b c d e f g h i\n \nx", "one\r\none\none"]
    got = {r.doc_id: r for r in quality.judged(docs(texts), ["doc_id"]).select("row.doc_id", "*").collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    first = len(ODD_TEXTS)
    kept = [got[first + k].kept for k in range(len(good) + len(symbols) + len(repeats))]
    assert all(kept[:len(good)]) and not any(kept[len(good):])


def test_filter_keeps_rows_and_columns(spark, docs):
    good, symbols, _ = made_up()
    table = docs([(1, good[0]), (1, good[0]), (2, symbols[0]), *enumerate(good[1:], 3)]).withColumnRenamed("lang", "n_words")
    left = quality.good_documents(table)
    assert left.columns == table.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 1, *range(3, len(good) + 2)]
    assert quality.good_documents(table.limit(0)).count() == 0
