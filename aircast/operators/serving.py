"""Serving-side operators over filled live series, one series per response."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast.functions.timefmt import is_weekend
from aircast.operators.rollup import daily_rollup, dense_days
from aircast.schema import CONDITION_CARDS, DISPLAY_FALLBACKS, HOURLY_MEASURES

KEY = "response_id"


def live_daily(filled: DataFrame) -> DataFrame:
    """Filled hours rolled up to local days per response, empty days inside added.

    The request's location and time ride along as grouping keys; they are
    fixed per response, so the data stays partitioned by response alone and
    every later step (target day, lags) runs without another exchange.
    """
    keys = (KEY, "location_id", "requested_at")
    daily = daily_rollup(filled, keys, "time", hours=None)
    return dense_days(daily, keys, "date", zero_cols=("rain",))


def _with_target(daily: DataFrame) -> DataFrame:
    """Add each response's target day: tomorrow (request date + 1) when present, else the last day."""
    w = Window.partitionBy(KEY)
    tomorrow = F.date_add(F.to_date("requested_at"), 1)
    tm = F.max(F.when(F.col("date") == tomorrow, F.col("date"))).over(w)
    return daily.withColumn("target_date", F.coalesce(tm, F.max("date").over(w)))


def target_day(daily: DataFrame) -> DataFrame:
    """Day to forecast per response, from its live daily rows."""
    return _with_target(daily).groupBy(KEY).agg(
        F.any_value("location_id").alias("location_id"),
        F.any_value("requested_at").alias("requested_at"),
        F.max("target_date").alias("target_date"))


def serving_features(daily: DataFrame, alignment: str = "target") -> DataFrame:
    """The sixteen model features of each response's target day T, plus ``target_date``.

    ``alignment="target"`` serves as the live path does: weather and calendar
    of T, pollutants and ``aqi`` of T-1 (also as ``aqi_lag1``), ``aqi_lag2``
    of T-2.  ``alignment="training"`` builds the row of D = T-1 exactly as
    training does: everything from D, lags from D-1 and D-2.  The daily rows
    are dense, so a lag of n rows is n days; a day outside the window is NULL.
    Lags and the target day are windows over one partitioning by response,
    followed by a filter: no join.
    """
    w = Window.partitionBy(KEY).orderBy("date")
    pollutants = ["pm10", "pm2_5", "no2", "o3"]
    weather = ["temp", "humidity", "wind_speed", "wind_dir", "rain"]
    if alignment == "target":
        shift_w, shift_p = 0, 1
    elif alignment == "training":
        shift_w, shift_p = 1, 1
    else:
        raise ValueError("alignment must be 'target' or 'training'")

    def at(col: str, back: int):
        return F.col(col) if back == 0 else F.lag(col, back).over(w)

    cal_date = F.date_sub(F.col("date"), shift_w)
    extra = 1 if alignment == "training" else 0
    lagged = _with_target(daily).select(
        KEY, "location_id", "date", "target_date",
        *[at(c, shift_w).alias(c) for c in weather],
        *[at(c, shift_p).alias(c) for c in pollutants],
        at("aqi", shift_p).alias("aqi"),
        at("aqi", shift_p + extra).alias("aqi_lag1"),
        at("aqi", shift_p + 1 + extra).alias("aqi_lag2"))
    rows = lagged.where(F.col("date") == F.col("target_date"))
    return rows.select(
        KEY, F.col("location_id").alias("location"),
        F.month(cal_date).cast("int").alias("month"),
        F.dayofyear(cal_date).cast("int").alias("day_of_year"),
        is_weekend(cal_date).alias("is_weekend"),
        *weather, "aqi", "aqi_lag1", "aqi_lag2", *pollutants, "target_date")


def _nearest(measures: Sequence[str]) -> F.Column:
    """The row whose time is nearest the request; a tie goes to the earlier time, then the smaller position."""
    dist = F.abs(F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("time")))
    return F.min_by(F.struct("location_id", "requested_at", "time", *measures), F.struct(dist, F.col("time"), F.col("pos")))


def _last_positive(measure: str) -> F.Column:
    return F.max_by(F.col(measure), F.when(F.col(measure) > 0, F.col("pos")))


def nearest_observation(filled: DataFrame, measures: Sequence[str] = HOURLY_MEASURES) -> DataFrame:
    """Per response, the row whose time is nearest the request, either way."""
    return filled.groupBy(KEY).agg(_nearest(measures).alias("_r")).select(KEY, "_r.*")


def last_positive(filled: DataFrame, measures: Sequence[str] = HOURLY_MEASURES) -> DataFrame:
    """Per response and measure, the value above 0 at the largest position, else NULL."""
    return filled.groupBy(KEY).agg(*[_last_positive(m).alias(m) for m in measures])


def current_conditions(filled: DataFrame, fallbacks: Mapping[str, float] = DISPLAY_FALLBACKS,
                       measures: Sequence[str] = HOURLY_MEASURES) -> DataFrame:
    """Nearest reading with NULL or zero values replaced for display.

    A NULL or 0 takes the latest positive value of the window, else the
    measure's fallback, else stays as it was.  Negative values are kept.  One
    aggregate per response finds both; the input is already partitioned so.
    """
    found = filled.groupBy(KEY).agg(_nearest(measures).alias("_r"), *[_last_positive(m).alias(f"_lp_{m}") for m in measures])
    cols = []
    for m in measures:
        v = F.col(f"_r.{m}")
        fb = F.lit(fallbacks[m]) if m in fallbacks else v
        cols.append(F.when(v.isNull() | (v == 0), F.coalesce(F.col(f"_lp_{m}"), fb)).otherwise(v).alias(m))
    return found.select(KEY, "_r.location_id", "_r.requested_at", "_r.time", *cols)


def one_decimal(v) -> F.Column:
    """Text with one decimal, rounded half-even on the exact binary value; NULL shows 0.0."""
    return F.call_function("format_number", F.coalesce(v, F.lit(0.0)), F.lit("0.0"))


def whole_number(v) -> F.Column:
    """Text rounded to a whole number, half-even on the exact binary value."""
    return F.call_function("format_number", v, F.lit("0"))


def conditions_report(conditions: DataFrame, cards=CONDITION_CARDS) -> DataFrame:
    """Eight display cards per response: card number, measure, title, value, text, unit."""
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("card"), F.lit(m).alias("measure"), F.lit(t).alias("title"),
                 F.col(m).cast("double").alias("value"), F.lit(u).alias("unit"))
        for i, (m, t, u) in enumerate(cards)])
    rows = conditions.select(KEY, F.inline(entries))
    return rows.select(KEY, F.col("card").cast("int").alias("card"), "measure", "title", "value",
                       one_decimal(F.col("value")).alias("display"), "unit")
