"""Clean a document corpus and pack it for training.

``STAGES`` run in order; each takes ``(spark, docs, folder)`` and works on all
documents that the stage before it kept.  ``run`` writes every stage's result as
Parquet in the shared working folder and reads it back for the next, so a
lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm import credentials, packing, quality, simhash
from aircast.llm.queries import table, tokenizer_file
from aircast.llm.storage import delete, discarding, staged


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the weighted quality rules judge good; null and empty texts fail."""
    return quality.good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each near-duplicate group; texts without words are one group."""
    return simhash.representatives(docs, words_per_shingle=3, max_distance=2)


def redact_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by their kind; null and empty texts stay."""
    return credentials.redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in a token-budget batch of its length bucket; a null text holds the end token alone."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), docs.columns)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_copies),
    ("secret scan", redact_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; only the last one's table is left."""
    docs, before = table(spark, folder, "documents"), None
    for name, stage in STAGES:
        with discarding(spark) as tables:
            docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
            written = tables.pop()
        if before:
            delete(spark, before)
        before = written
    return docs
