"""Each location's air as its neighbours see it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.operators.nearest import nearest_places
from aircast.plans.history import upsert_daily_history
from aircast.plans.store import work_root
from aircast.sources.tables import Landing


def estimates(daily: DataFrame, locations: DataFrame, k: int) -> DataFrame:
    """Mean AQI of each location's ``k`` nearest neighbours per day, beside its own.

    Every reading goes to the locations that it is a neighbour of and to its own
    one, so the daily table is shuffled once.
    """
    near = nearest_places(locations, k).select("location_id", F.col("neighbour").alias("of"), F.lit(False).alias("own"))
    own = locations.select("location_id", F.col("location_id").alias("of"), F.lit(True).alias("own"))
    seen = daily.select(F.col("location_id").alias("of"), "date", "aqi").join(near.unionByName(own), "of")
    other = ~F.col("own")
    return seen.groupBy("location_id", "date").agg(
        F.count_if(other).alias("neighbours"), F.avg(F.when(other, F.col("aqi"))).alias("estimate"),
        F.max(F.when(F.col("own"), F.col("aqi"))).alias("aqi")).where("neighbours > 0")


def neighbour_estimates(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Estimate every location's daily AQI from its ``k`` nearest neighbours, to fill missing days and to spot faulty stations."""
    work_root(spark)  # where the search for neighbours keeps its steps
    return estimates(upsert_daily_history(spark, root), Landing(spark, root).locations, k)
