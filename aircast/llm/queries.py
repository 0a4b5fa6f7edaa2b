"""Corpus jobs over one data folder, each a function ``(spark, folder) -> DataFrame``.

Tokenizer files come from the folder named by the environment variable
``TOKENIZER_DIR`` on every machine.
"""

from __future__ import annotations

import os
import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm import alignment, byte_network, chat, credentials, language_model, manifest, multi_index, packing, pieces, quality, simhash, token_archive
from aircast.plans.store import work_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token archive, read it back and report where each document lies."""
    path = f"{work_root(spark)}/llm/token-archive-{uuid.uuid4().hex}"
    token_archive.write(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_archive.digests(spark, path)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprints of 3-word shingles, up to 2 bits apart."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words_per_shingle=3, max_distance=2)


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document as word pieces and decode it again, with digests of both."""
    return pieces.round_trip_digests(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the weighted votes of simple rules."""
    found = quality.judged(table(spark, folder, "documents"), ["doc_id"])
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def length_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into batches of 65,536 tokens over 16 length buckets with the least padding."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), ["doc_id"])


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with its turns in legal order, rendered for training."""
    return chat.repaired(table(spark, folder, "conversations"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with one label, at a cosine of 0.93 or more."""
    return multi_index.linked_vectors(table(spark, folder, "embeddings"), threshold=0.93)


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with the weak parts that others confirm."""
    return credentials.scan(table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a language model of the other documents."""
    return language_model.scores(table(spark, folder, "documents"))


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write a manifest of all documents and prove every one of them against it.

    To show that changes are noticed, every third document (by the CRC-32 of
    its id) is checked with its text in lower case.
    """
    docs = table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(changed, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    path = f"{work_root(spark)}/llm/manifest-{uuid.uuid4().hex}"
    return manifest.proven(docs, path, {"text": text}, ["doc_id", "source", "lang", "n_chars", "text"])


def text_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, learned from the labelled documents of four folds out of five."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    network = byte_network.fit(docs, labels.where(~byte_network.held_out("doc_id")), "quality")
    found = byte_network.scores(docs, network)
    return found.select("doc_id", byte_network.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align the byte-level tokens of every document with its word pieces."""
    return alignment.aligned(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
