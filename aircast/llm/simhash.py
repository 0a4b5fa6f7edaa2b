"""SimHash near-duplicate groups by meet-in-the-middle ball hashing.

Every distinct fingerprint emits itself and all variants within half the
radius.  Two fingerprints within the radius share at least one variant, so one
shuffle on the variants finds every close pair, whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircast.llm.components import components
from aircast.llm.storage import staged

#: Hashes handled at a time; bounds the memory of the bit counts.
STEP_HASHES = 1 << 18


def fingerprint(text: str, words_per_shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    Letters A-Z are lower-cased; words are runs of anything but ASCII white
    space.  A bit is set when it is set in over half of the shingle hashes
    (XXH64 with seed 42).
    """
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), STEP_HASHES):
        part = hashes[at:at + STEP_HASHES].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words_per_shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``bits``, its fingerprint as a signed long."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t or "", words_per_shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits.view(np.int64))], ["id", "bits"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, bits long").withColumnRenamed("id", id_col)


def variants(bits: Column, distance: int) -> Column:
    """A fingerprint and every value that differs from it in up to ``distance`` bits."""
    flips = [sum(1 << b for b in chosen) for k in range(distance + 1) for chosen in combinations(range(64), k)]
    signed = [f - (1 << 64) if f >= 1 << 63 else f for f in flips]
    return F.transform(F.lit(signed), lambda flip: bits.bitwiseXOR(flip))


def close_pairs(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links between distinct fingerprints ``bits``: ``a`` < ``b``, at most ``max_distance`` bits apart.

    With an even distance all values that share a variant are linked to the
    least of them, which keeps every group connected without all its pairs: a
    variant lies within half the radius of each, so they are within the
    radius of each other.  With an odd distance, half the radius is rounded
    down on one side and up on the other, and every candidate is verified.
    """
    near, far = max_distance // 2, max_distance - max_distance // 2
    # Each value grows into many rows, so the few bytes of all values are spread over all tasks first.
    distinct = distinct.repartition(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    balls = distinct.select("bits", F.explode(variants(F.col("bits"), near)).alias("variant"))
    if near == far:
        least = balls.groupBy("variant").agg(F.min("bits").alias("a"), F.max("bits").alias("most"), F.count("*").alias("n")).where("n > 1")
        # Most shared variants have two owners; only the others need their members again.
        two = least.where("n = 2").select("a", F.col("most").alias("b"))
        # Spark takes the exploded variants for as small as the fingerprints and might broadcast them: the other side is hashed.
        more = balls.join(least.where("n > 2").select("variant", "a").hint("shuffle_hash"), "variant").where("bits > a").select("a", F.col("bits").alias("b"))
        found = two.unionAll(more)
    else:
        wide = distinct.select(F.col("bits").alias("other"), F.explode(variants(F.col("bits"), far)).alias("variant"))
        found = balls.join(wide.hint("merge"), "variant").select(F.least("bits", "other").alias("a"), F.greatest("bits", "other").alias("b"))
    return found.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)).distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id reachable over
    links.  Texts without words, nulls included, have fingerprint zero and are
    linked like any other.  Repeated rows are kept; an empty table gives an
    empty result; a null id never becomes a ``component_id`` unless its whole
    group has none.
    """
    marked = staged(fingerprints(docs, words_per_shingle, id_col, text_col), "fingerprints")
    # Copies share a fingerprint: from here on there is one row per distinct value.
    distinct = marked.groupBy("bits").agg(F.min(id_col).alias("first"))
    groups = components(staged(close_pairs(distinct, max_distance), "fingerprint-links"))
    joined = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("group"))
    least = joined.groupBy("group").agg(F.min("first").alias("component_id"))
    named = joined.join(least, "group").select("bits", "component_id")
    return marked.join(named, "bits").select(
        id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def representatives(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, columns unchanged: the one with the smallest id.

    Rows are told apart even when they share an id or have none.  Of several
    rows with the smallest id one is kept; a row without an id only stands for
    a group in which no row has one.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    # Row numbers hold for one reading of the input, so they are written down before use.
    keyed = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    place = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    groups = near_duplicates(keyed.select(place.alias("place"), F.col(text_col).alias("text")), words_per_shingle, max_distance, "place", "text")
    copies = groups.where(F.col("place.row") != F.col("component_id.row")).select(F.col("place.row").alias(row))
    # The list of copies grows with the corpus, so it is never broadcast.
    return keyed.join(copies.hint("merge"), row, "left_anti").select(docs.columns)
