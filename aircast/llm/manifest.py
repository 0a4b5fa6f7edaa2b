"""Merkle manifests: one digest vouches for a whole table, and a short proof for each of its rows.

The rows of every group are the leaves of a tree whose nodes hold eight
children each, and the groups' own tree joins them into one root.  A digest is
the lower-case hexadecimal SHA-256 of what it stands for.  Inner nodes are kept
as records from a digest to the digests of its children, so that equal content
is stored once and whoever trusts a digest can check everything below it.

A manifest is a folder of Parquet tables:

===================  =====================================================
``leaves``           the leaves, with their ``tree`` and ``rank`` in it
``records``          ``digest`` and ``children`` by ``height`` above the leaves
``groups/records``   the same for the tree over the groups
``subroots``         ``tree``, its ``size`` in leaves, ``height`` and ``subroot``
===================  =====================================================
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircast.llm.storage import staged

BITS = 3  # binary digits of a child's number
FANOUT = 1 << BITS
SIZE = 64  # characters of a digest
#: monotonically_increasing_id() counts a task's rows in this many low bits.
ROW_BITS = 33


def framed(value: Column) -> Column:
    """A value as its number of bytes, a colon and its text, or ``-`` for null, so that values joined stay apart."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """Digest of a row's values in the given order."""
    return F.sha2(F.concat(*map(framed, values)), 256)


def _placed(leaves: DataFrame, path: str) -> DataFrame:
    """Write leaves in order of ``tree``, ``id``, ``leaf``, with their ``rank`` in their tree and its ``size``.

    Rows are sorted by ranges over all tasks.  A leaf's number is its place in
    its task's run of the tree plus the sizes of the runs before it, so no tree
    has to fit into one task.
    """
    order = ["tree", "id", "leaf"]
    placed = staged(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), "sorted-leaves").withColumn("run", F.shiftright("at", ROW_BITS))
    runs = placed.groupBy("tree", "run").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "run", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    ranked = placed.join(runs, ["tree", "run"]).withColumn("rank", F.col("at") + F.col("shift")).drop("run", "shift", "at")
    ranked.write.parquet(path)
    return leaves.sparkSession.read.parquet(path)


def _grow(leaves: DataFrame, path: str) -> DataFrame:
    """Write the records of all inner nodes; returns ``tree``, ``size``, ``height`` and ``subroot`` of every tree.

    Every level has an eighth of the nodes below it, and a group never holds
    more than eight of them.
    """
    spark = leaves.sparkSession
    level = leaves.select("tree", "rank", "size", F.col("size").alias("left"), F.col("leaf").alias("digest"))
    tops, height, most = [], 0, leaves.agg(F.max("size")).first()[0] or 0
    while True:
        tops.append(level.where("left = 1").select("tree", "size", F.lit(height).alias("height"), F.col("digest").alias("subroot")))
        if most <= 1:
            return tops[0] if not height else _united(tops)
        height, most = height + 1, -(-most // FANOUT)
        run = F.array_sort(F.collect_list(F.struct("rank", "digest")))
        nodes = (level.where("left > 1").groupBy("tree", F.shiftright("rank", BITS).alias("rank"), "size", "left")
                 .agg(F.array_join(run["digest"], "").alias("children")))
        nodes.select("tree", "rank", "size", F.ceil(F.col("left") / FANOUT).alias("left"),
                     F.sha2("children", 256).alias("digest"), "children").write.parquet(f"{path}/height={height}")
        level = spark.read.parquet(f"{path}/height={height}")


def _united(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


@dataclass(frozen=True)
class Manifest:
    """A written manifest; ``root`` is None for an empty table."""

    path: str
    root: str | None
    groups_height: int

    def leaves(self, spark: SparkSession) -> DataFrame:
        """The written leaves with ``tree``, ``rank`` and the ``size`` of their tree."""
        return spark.read.parquet(f"{self.path}/leaves")


def write(leaves: DataFrame, path: str) -> Manifest:
    """Write the manifest of ``group``, ``id`` and ``leaf`` rows to the new folder ``path``.

    Leaves ascend by id within their group and groups by name, nulls first and
    texts by their UTF-8 bytes.  Rows that share an id are all leaves, ordered
    by digest; further columns are stored with the leaves.
    """
    spark = leaves.sparkSession
    # Sorting by ranges reads its input twice, so digests are worked out before.
    digests = staged(leaves.withColumn("tree", framed(leaves["group"])), "leaves")
    placed = _placed(digests, f"{path}/leaves")
    _grow(placed, f"{path}/records").write.parquet(f"{path}/subroots")
    names = placed.where("rank = 0").select("tree", "group").join(spark.read.parquet(f"{path}/subroots"), "tree")
    groups = _placed(names.select(F.lit("").alias("tree"), F.col("group").alias("id"), F.col("subroot").alias("leaf"), F.col("tree").alias("name")),
                     f"{path}/groups/leaves")
    top = _grow(groups, f"{path}/groups/records").first()
    return Manifest(path, top["subroot"] if top else None, top["height"] if top else 0)


def _descend(starts: DataFrame, requests: DataFrame, records: str, height: int) -> DataFrame:
    """Follow every request from its tree's top to its leaf, one level at a time.

    ``starts`` are the tops with their ``height``, ``digest`` and the ``steps``
    taken before; ``requests`` name leaves by ``tree`` and ``rank``.  The
    octal digits of a rank say which child to take.  Requests share each
    step of a way that they have in common.
    """
    spark = starts.sparkSession
    carried = [c for c in starts.columns if c not in ("tree", "height", "digest", "steps")]

    def tops(h: int) -> DataFrame:
        return starts.where(F.col("height") == h).select("tree", F.lit(0).cast("long").alias("rank"), "digest", "steps", *carried)

    found = tops(height)
    # All places on the ways to the requested leaves, by their height.
    heights = F.sequence(F.lit(1), F.lit(max(height - 1, 1)))
    places = requests.select("tree", "rank", F.explode(heights).alias("at")).select(
        "tree", "at", F.expr(f"shiftright(rank, {BITS} * at)").alias("rank")).distinct()
    places = staged(places, "places") if height > 1 else places
    for h in range(height, 0, -1):
        kept = spark.read.parquet(f"{records}/height={h}").groupBy("digest").agg(F.min("children").alias("children"))
        wanted = requests if h == 1 else places.where(F.col("at") == h - 1).drop("at")
        wanted = wanted.withColumnRenamed("rank", "to").withColumn("rank", F.shiftright("to", BITS))
        at = F.col("to").bitwiseAND(FANOUT - 1).cast("int") * SIZE
        step = F.struct(F.substring("children", F.lit(1), at).alias("left"),
                        F.substring("children", at + SIZE + 1, F.lit(FANOUT * SIZE)).alias("right"))
        payload = [c for c in wanted.columns if c not in ("tree", "rank", "to")]
        found = found.join(kept, "digest").join(wanted, ["tree", "rank"]).select(
            "tree", F.col("to").alias("rank"), F.substring("children", at + 1, F.lit(SIZE)).alias("digest"),
            F.array_append("steps", step).alias("steps"), *carried, *payload)
        if h > 1:
            # Written at each level, an eighth of the next: plans stay small, and a lost executor costs one level.
            found = staged(found.unionByName(tops(h - 1)), "ways")
    alone = tops(0) if height else found
    alone = alone.join(requests, ["tree", "rank"])
    return alone if not height else found.unionByName(alone)


def proofs(spark: SparkSession, manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Prove that leaves belong to the manifest, for requests by ``tree`` and ``rank``.

    Adds ``digest`` (the leaf as the manifest knows it), ``subroot``, ``root``
    and ``proof``: from the leaf's run upwards, the digests to the ``left`` and
    to the ``right`` of the way.  Requests for leaves that do not exist give no row.
    """
    trees = spark.read.parquet(f"{manifest.path}/subroots")
    names = spark.read.parquet(f"{manifest.path}/groups/leaves")
    start = names.limit(0).select("tree") if manifest.root is None else spark.range(1).select(F.lit("").alias("tree"))
    start = start.select("tree", F.lit(manifest.groups_height).alias("height"), F.lit(manifest.root).cast("string").alias("digest"),
                         F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("steps"))
    groups = _descend(start, names.select("tree", "rank", "name"), f"{manifest.path}/groups/records", manifest.groups_height)
    tops = groups.select(F.col("name").alias("tree"), "digest", "steps", F.col("digest").alias("subroot"), F.lit(manifest.root).alias("root"))
    highest = trees.agg(F.max("height")).first()[0] or 0
    ways = _descend(tops.join(trees.select("tree", "height"), "tree"), requests, f"{manifest.path}/records", highest)
    return ways.withColumn("proof", F.reverse("steps")).drop("steps")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all digests of a proof, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def proven(docs: DataFrame, path: str, altered: dict[str, Column], fields: list[str], group_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """Write the manifest of a table and check every row, as it may have been ``altered``, against it.

    A row's leaf covers its ``fields``.  ``altered`` holds what some fields
    read at the time of the check; a row is ``verified`` when its leaf, worked
    out again, and its proof lead to the root.  Nulls in any field have a leaf
    of their own, repeated rows are all proven, other columns are ignored, and
    an empty table gives an empty result.
    """
    leaves = docs.select(
        docs[group_col].alias("group"), docs[id_col].alias("id"), row_digest(*[docs[c] for c in fields]).alias("leaf"),
        row_digest(*[altered.get(c, docs[c]) for c in fields]).alias("found"))
    manifest = write(leaves, path)
    requests = manifest.leaves(docs.sparkSession).select("tree", "rank", "id", "leaf", "found")
    ways = proofs(docs.sparkSession, manifest, requests)
    return ways.select(F.col("id").alias(id_col), "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                       folded(F.col("found"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
