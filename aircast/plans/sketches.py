"""Small monthly summaries of all hourly readings, which answer for longer periods without the hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.functions.timefmt import month_start
from aircast.plans.history import observations
from aircast.plans.published import publish
from aircast.schema import HOURLY_MEASURES
from aircast.sources.tables import Landing

#: Size of a quantile sketch; ranks are off by about a third of a percent of the values.
RANKS = 1000
#: Base-two logarithm of the slots that count locations; numbers are off by about one percent.
SLOTS = 14


def summaries(hourly: DataFrame) -> DataFrame:
    """One row per measure and month: ``hours``, a sketch of the ``places`` seen and one of the values' ``ranks``."""
    cells = hourly.unpivot(["location_id", "time"], HOURLY_MEASURES, "measure", "value").where("value is not null")
    return cells.groupBy("measure", month_start(F.to_date("time")).alias("month")).agg(
        F.count("*").alias("hours"), F.hll_sketch_agg("location_id", SLOTS).alias("places"), F.kll_sketch_agg_double("value", RANKS).alias("ranks"))


def periods(monthly: DataFrame) -> DataFrame:
    """Months, quarters, years and the whole time from monthly summaries, by merging their sketches."""
    whole = F.lit(None).cast("date")  # begins with the measure's earliest month
    starts = [F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in (
        ("month", F.col("month")), ("quarter", F.trunc("month", "quarter")), ("year", F.trunc("month", "year")), ("all", whole))]
    merged = monthly.select("*", F.inline(F.array(*starts))).groupBy("measure", "period", "start").agg(
        F.coalesce("start", F.min("month")).alias("period_start"), F.sum("hours").alias("hours"),
        F.hll_sketch_estimate(F.hll_union_agg("places")).alias("locations"), F.kll_merge_agg_double("ranks", RANKS).alias("ranks"))
    return merged.select("measure", "period", "period_start", "hours", "locations", *[
        F.kll_sketch_get_quantile_double("ranks", F.lit(q / 100)).alias(f"p{q}") for q in (50, 90, 99)])


def monthly_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Publish one summary per measure and month, and report months, quarters, years and the whole time from those alone."""
    return periods(publish(summaries(observations(Landing(spark, root))), root, "monthly_sketches"))
