"""How each location's air stood against the yearly European limit values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircast.plans.history import latest_air
from aircast.sources.tables import Landing

#: Highest pm10 of a day, no2 of an hour and eight-hour mean of o3 (µg/m³) that count as kept.
DAY_PM10, HOUR_NO2, EIGHT_HOURS_O3 = 50, 200, 120
#: Days or hours above those, or yearly means, that a year may have.
ALLOWED = {"pm10_day": 35, "no2_hour": 18, "o3_8h": 25, "pm10_year": 40, "no2_year": 40, "pm2_5_year": 25}
#: Readings that a day's and an eight-hour mean need.
DAY_READINGS, EIGHT_HOURS_READINGS = 18, 6


def limits(hourly: DataFrame) -> DataFrame:
    """One row per location, calendar year and rule with something to judge, from hourly readings.

    Only readings on the full hour count.  ``value`` is the number of days or
    hours above a limit, or the yearly mean.  An eight-hour mean ends at an
    hour with a reading and belongs to that hour's day.
    """
    number = F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("time"))
    eight = Window.partitionBy("location_id").orderBy("number").rangeBetween(-7, 0)
    hours = hourly.where(F.date_trunc("hour", "time") == F.col("time")).withColumn("number", number)
    enough = F.col("o3").isNotNull() & (F.count("o3").over(eight) >= EIGHT_HOURS_READINGS)
    hours = hours.withColumn("o3_mean", F.when(enough, F.round(F.avg("o3").over(eight), 6)))
    pollutants = ["pm10", "pm2_5", "no2", "o3"]
    days = hours.groupBy("location_id", F.to_date("time").alias("date")).agg(
        *[f(p).alias(f"{p}_{name}") for p in pollutants for f, name in ((F.sum, "sum"), (F.count, "hours"))],
        F.count_if(F.col("no2") > HOUR_NO2).alias("no2_high"), F.max("o3_mean").alias("o3_mean"))
    pm10 = F.when(F.col("pm10_hours") >= DAY_READINGS, F.round(F.col("pm10_sum") / F.col("pm10_hours"), 6))
    years = days.withColumn("pm10_mean", pm10).groupBy("location_id", F.year("date").alias("year")).agg(
        *[F.sum(f"{p}_{name}").alias(f"{p}_{name}") for p in pollutants for name in ("sum", "hours")], F.sum("no2_high").alias("no2_high"),
        *[F.count(f"{p}_mean").alias(f"{p}_judged") for p in ("pm10", "o3")],
        F.count_if(F.col("pm10_mean") > DAY_PM10).alias("pm10_high"), F.count_if(F.col("o3_mean") > EIGHT_HOURS_O3).alias("o3_high"))

    def rule(name: str, pollutant: str, judged: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("rule"), F.when(F.col(judged) > 0, value.cast("double")).alias("value"),
                        F.lit(float(ALLOWED[name])).alias("allowed"), F.col(f"{pollutant}_hours").alias("hours"))

    mean = lambda p: F.try_divide(F.col(f"{p}_sum"), F.col(f"{p}_hours"))
    rules = [rule("pm10_day", "pm10", "pm10_judged", F.col("pm10_high")), rule("no2_hour", "no2", "no2_hours", F.col("no2_high")),
             rule("o3_8h", "o3", "o3_judged", F.col("o3_high")), *[rule(f"{p}_year", p, f"{p}_hours", mean(p)) for p in ("pm10", "no2", "pm2_5")]]
    return years.select("location_id", "year", F.inline(F.array(*rules))).where("value is not null").select(
        "location_id", "year", "rule", "value", "allowed", (F.col("value") <= F.col("allowed")).cast("int").alias("met"), "hours")


def yearly_limits_report(spark: SparkSession, root: str) -> DataFrame:
    """Which yearly limit values for particles, nitrogen dioxide and ozone each location kept."""
    return limits(latest_air(Landing(spark, root)))
