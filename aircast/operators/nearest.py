"""Nearest places on the globe, found through a grid that grows coarser where places are few."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Places in the fullest cell of the first grid, at most.
CROWD = 256
#: Each grid's cells are so many times wider than the one before.
STEP = 4
SPOT = ["lat", "lon"]
#: Grids are laid through the unit ball around the globe's middle, where poles and date line are nothing special.
WIDEST, NARROWEST = 2.0, 1e-7


def _point(lat: Column, lon: Column) -> Column:
    a, b = F.radians(lat), F.radians(lon)
    return F.array(F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a))


def _cell(size: float) -> Column:
    return F.transform("point", lambda x: F.floor(x / size))


def _around(size: float) -> Column:
    """A point's own cell and the 26 around it."""
    steps = F.sequence(F.lit(-1), F.lit(1))
    cell = _cell(size)
    return F.flatten(F.flatten(F.transform(steps, lambda x: F.transform(steps, lambda y: F.transform(
        steps, lambda z: F.array(cell[0] + x, cell[1] + y, cell[2] + z))))))


def _apart(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Squared half chord between two places; it rises with the great-circle distance."""
    a, b = F.radians(lat), F.radians(other_lat)
    return F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(other_lon) - F.radians(lon)) / 2), 2)


def _first(rows: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of each spot, as a list ``near`` in that order."""
    top = rows.withColumn("place", F.row_number().over(Window.partitionBy(*SPOT).orderBy(*order))).where(F.col("place") <= n)
    return top.groupBy(*SPOT).agg(F.array_sort(F.collect_list(F.struct(*order))).alias("near"))


def nearest_places(places: DataFrame, k: int, key: str = "location_id") -> DataFrame:
    """``key``, ``neighbour`` and its ``rank`` for the ``k`` nearest other places, ties to the smaller key.

    Places at equal coordinates are one spot, which the search handles once,
    with no more of its keys than can matter.  It starts with cells of at most
    ``CROWD`` spots and looks into a spot's cell and those around it: every
    place closer than a cell's width is there.  Spots that don't find enough
    places that close go on with wider cells.  Places without coordinates have
    no neighbours and are none.
    """
    known = places.select(F.col(key).alias("id"), *SPOT).where("lat is not null and lon is not null and not isnan(lat) and not isnan(lon)")
    spots = _first(known, ["id"], k + 1).select(*SPOT, F.col("near.id").alias("ids"), _point(F.col("lat"), F.col("lon")).alias("point")).checkpoint()
    size = WIDEST
    while size > NARROWEST and (spots.groupBy(_cell(size)).count().agg(F.max("count")).first()[0] or 0) > CROWD:
        size /= STEP
    found, left = [], spots
    while True:
        cells = spots.select(F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), "ids", _cell(size).alias("cell"))
        pairs = left.select(*SPOT, F.explode(_around(size)).alias("cell")).join(cells, "cell")
        apart = _apart(*map(F.col, ("lat", "lon", "other_lat", "other_lon")))
        near = _first(pairs.select(*SPOT, apart.alias("apart"), F.explode("ids").alias("id")), ["apart", "id"], k + 1)
        if size >= WIDEST:
            found.append(near)
            break
        near = near.withColumn("done", (F.size("near") > k) & (4 * F.element_at("near", -1)["apart"] <= size * size)).checkpoint()
        found.append(near.where("done").drop("done"))
        left = spots.join(near.where("not done").select(*SPOT), SPOT, "left_semi")
        if near.where("not done").isEmpty():
            break
        size = min(size * STEP, WIDEST)
    others = known.join(reduce(DataFrame.unionByName, found), SPOT).select(
        "id", F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k).alias("near"))
    return others.select(F.col("id").alias(key), F.posexplode("near").alias("rank", "n")).select(
        key, F.col("n.id").alias("neighbour"), (F.col("rank") + 1).alias("rank"))
