"""Daily rollups and dense calendars."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircast.functions.bands import risk_band
from aircast.schema import DAILY_AGGREGATES, DAILY_MEASURES


def _aggregate(kind: str, col: str) -> Column:
    c = F.col(col)
    if kind == "mean":
        return F.avg(c).alias(col)
    if kind == "sum":
        # The sum of no values is 0, as a resampled total would be.
        return F.coalesce(F.sum(c), F.lit(0.0)).alias(col)
    if kind == "max":
        return F.max(c).alias(col)
    if kind == "min":
        return F.min(c).alias(col)
    raise ValueError(f"unknown aggregate {kind!r}")


def daily_rollup(hourly: DataFrame, keys: Sequence[str] = ("location_id",), time: str = "time",
                 aggregates: Mapping[str, str] = DAILY_AGGREGATES,
                 hours: str | None = "hours") -> DataFrame:
    """Group hourly rows by key and local date of ``time``.

    Missing values are skipped; a mean or maximum of none is NULL and a sum of
    none is 0.  ``hours`` counts the hourly rows of the day.
    """
    keys = list(keys)
    aggs = [_aggregate(kind, col) for col, kind in aggregates.items()]
    if hours:
        aggs = [F.count(F.lit(1)).alias(hours)] + aggs
    return hourly.groupBy(*keys, F.to_date(F.col(time)).alias("date")).agg(*aggs)


def drop_incomplete(df: DataFrame, cols: Sequence[str] = DAILY_MEASURES) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    return df.na.drop("any", subset=list(cols))


def dense_days(daily: DataFrame, keys: Sequence[str] = ("location_id",), date: str = "date",
               zero_cols: Sequence[str] = ("rain", "hours")) -> DataFrame:
    """One row per key for every day between its first and last date.

    Each present row emits itself and the absent days up to the next present
    date, found with ``lead`` over the key's dates: one sort per key and no
    join.  Added days have ``filled`` = 1, zero in ``zero_cols`` and NULL
    elsewhere; present days have ``filled`` = 0.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(date)
    nxt = F.lead(F.col(date)).over(w)
    values = [c for c in daily.columns if c not in keys and c != date]
    with_next = daily.withColumn("_upto", F.coalesce(F.date_sub(nxt, 1), F.col(date)))
    days = with_next.withColumn("_day", F.explode(F.sequence(F.col(date), F.col("_upto"))))
    real = F.col("_day") == F.col(date)
    out = []
    for c in values:
        if c in zero_cols:
            out.append(F.when(real, F.col(c)).otherwise(F.lit(0).cast(daily.schema[c].dataType)).alias(c))
        else:
            out.append(F.when(real, F.col(c)).alias(c))
    return days.select(*keys, F.col("_day").alias(date),
                       F.when(real, 0).otherwise(1).cast("int").alias("filled"), *out)


def band_hours(hourly: DataFrame, keys: Sequence[str] = ("location_id",), time: str = "time",
               value: str = "aqi") -> DataFrame:
    """Hours per key, day of ``time`` and risk band of ``value``.

    A plain count per group, reduced map-side before the shuffle; the groups
    are keys times days times a handful of bands.
    """
    return hourly.groupBy(*keys, F.to_date(time).alias("date"), risk_band(F.col(value)).alias("band")) \
        .agg(F.count(F.lit(1)).alias("hours"))
