"""Helpers for the tests of the training-data operators."""

import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

#: Made-up texts that are odd in form: nulls, no words, one word, other scripts, runs of spaces, a very long text.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "two words", "  leading and  double spaces ", "tab\tand\r\nline", "ÉTÉ Straße ΣΑΣ İstanbul",
             "日本語 テキスト", "emoji 😀😀", "<|endoftext|> and <s> </s>", "x" * 3000, "long text of many words " * 4000,
             "same text twice over", "same text twice over", "▁ literal ▁▁ marks", "é combining", "it's they'll don't."]


@pytest.fixture
def docs(spark):
    """Build a documents table from texts, or from (id, text) pairs."""
    def build(texts):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, "en", "made-up", len(t or "")) for i, t in pairs]
        return spark.createDataFrame(rows, DOCS).repartition(3)
    return build


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
