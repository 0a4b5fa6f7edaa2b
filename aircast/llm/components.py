"""Connected components of a link table by alternating star contraction.

Each round points every node at the smallest node it knows, so path lengths
shrink geometrically.  A node's links are only ever reduced with ``min`` and
re-joined, never gathered into one row or sent to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.llm.storage import staged


def _stars(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node it knows."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()


def _point_down(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    moved = links.join(least, "b").select(F.col("least").alias("a"), F.col("a").alias("b")).where("a < b")
    return least.select(F.col("least").alias("a"), "b").unionAll(moved).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has two columns ``a`` < ``b`` of one orderable type, without
    nulls.  Nodes without links do not appear.  Every round is written to the
    shared folder, so a lost executor costs one round at most.
    """
    links = links.select("a", "b")
    while True:
        # Stars only: no node is both the smaller and the larger end of links, and none has two centres.
        state = links.groupBy("b").agg(F.count("*").alias("n"), F.min("a").alias("least"))
        centres = links.select(F.col("a").alias("b")).distinct()
        if state.where("n > 1").isEmpty() and centres.join(state, "b", "left_semi").isEmpty():
            break
        links = staged(_point_down(_stars(links)), "component-links")
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionAll(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
