"""Merge overlapping and revised fetches into current hourly readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.functions.names import trim_name


def latest_readings(rows: DataFrame, measures: Sequence[str],
                    keys: Sequence[str] = ("location_id", "time"),
                    order: Sequence[str] = ("fetched_at", "response_id", "pos")) -> DataFrame:
    """Keep, per key, the row that sorts last by ``order``; it supplies every measure.

    A later fetch replaces an earlier one even where its value is NULL.  The
    ``max`` of a struct is a declarative aggregate, so each task pre-reduces
    its own rows before the shuffle: the many overlapping fetches of one busy
    location collapse map-side, and the key includes the hour, so no single
    location lands in one task.  Landed copies tie on every field, so the
    result does not depend on landing order or duplicates.
    """
    keys, order = list(keys), list(order)
    best = F.max(F.struct(*order, *measures)).alias("_best")
    return rows.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{m}").alias(m) for m in measures],
        F.col(f"_best.{order[1]}").alias(order[1]))


def join_feeds(weather: DataFrame, air: DataFrame,
               keys: Sequence[str] = ("location_id", "time")) -> DataFrame:
    """Inner equi-join of two hourly feeds: an hour present in only one is dropped.

    Both inputs come out of aggregations hashed on the same keys, so the
    sort-merge join reuses that partitioning without another exchange.
    """
    w = weather.drop("response_id")
    a = air.drop("response_id")
    return w.join(a, list(keys), "inner")


def registry(locations: DataFrame) -> DataFrame:
    """The location dimension with the trimmed registry name as ``city``."""
    return locations.select("location_id", trim_name(F.col("name")).alias("city"))


def attach_city(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Keep registered locations and tag rows with their trimmed name.

    The registry has one row per location and stays small, so Spark's
    size-checked broadcast (``autoBroadcastJoinThreshold``) applies; a larger
    registry falls back to a shuffled join on its own.
    """
    return df.join(registry(locations), "location_id", "inner")
