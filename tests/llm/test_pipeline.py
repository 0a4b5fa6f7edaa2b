import os

import corpus_pipeline
from aircast.plans.store import work_root
from tests.llm.test_quality import made_up


def test_stages_take_effect(spark, docs, tmp_path):
    good, symbols, repeats = made_up()
    secret = good[0] + " password=0123456789abcdef0"  # made up
    texts = [*good[1:], secret, good[5], *symbols, *repeats, None, ""]
    folder = str(tmp_path)
    docs(texts).write.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    # One of two equal texts, no symbols, no repeats, no empty texts.
    assert 4 in got and len(good) not in got and set(got) <= set(range(len(good)))
    assert len(got) >= len(good) - 3
    assert got[len(good) - 1].text.endswith(" [assign]") and got[len(good) - 1].n_chars == len(got[len(good) - 1].text)
    assert got[4].bucket_length >= got[4].n_tokens


def test_empty_corpus(spark, docs, tmp_path):
    docs(["x"]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_only_the_last_table_is_left(spark, docs, tmp_path):
    docs(made_up()[0]).write.parquet(f"{tmp_path}/documents.parquet")
    folder = f"{work_root(spark)}/llm"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() > 0
    assert len(set(os.listdir(folder)) - before) == 1
