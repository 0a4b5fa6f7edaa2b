"""Train/test splits without shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_split(rows: DataFrame, key: str = "location", time: str = "date",
                  test_size: float = 0.1) -> DataFrame:
    """Global position in (key, time) order; the last ceil(test_size * n) rows are test.

    No global sort: rows are numbered within each key, and each key's offset
    comes from a running sum over the per-key counts, a table with one row per
    key that is joined back (a size-checked broadcast when small).
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_m"))
    total = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        key,
        F.coalesce(F.sum("_m").over(running), F.lit(0)).alias("_offset"),
        F.sum("_m").over(total).alias("_n"))
    w = Window.partitionBy(key).orderBy(time)
    numbered = rows.withColumn("_rn", F.row_number().over(w)).join(offsets, key)
    position = (F.col("_offset") + F.col("_rn")).cast("bigint")
    cut = F.col("_n") - F.ceil(F.col("_n") * F.lit(test_size))
    return numbered.withColumn("position", position) \
        .withColumn("split", F.when(F.col("position") > cut, "test").otherwise("train")) \
        .drop("_rn", "_offset", "_n")


def per_key_split(rows: DataFrame, key: str = "location", time: str = "date",
                  test_size: float = 0.1) -> DataFrame:
    """Within each key, the last ceil(test_size * m) rows by time are test."""
    w = Window.partitionBy(key).orderBy(time)
    whole = Window.partitionBy(key)
    m = F.count(F.lit(1)).over(whole)
    rn = F.row_number().over(w)
    return rows.withColumn("split", F.when(rn > m - F.ceil(m * F.lit(test_size)), "test").otherwise("train"))


def split_counts(split: DataFrame, key: str = "location") -> DataFrame:
    """Rows and distinct keys per split; an empty split still appears with zeros."""
    names = split.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_distinct(key).alias("locations"))
    return names.join(counts, "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("locations", F.lit(0)).cast("bigint").alias("locations"))
