"""Audits of collection: landing delays, revisions, duplicates, outages and data quality.

Each report reads the landed tables (or the current hourly readings derived
from them) and aggregates wide first, so every task pre-reduces its rows
before the shuffle; the small aggregated result is unpivoted afterwards.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircast.functions.bands import band_label
from aircast.functions.names import normalise_name, trim_name
from aircast.functions.timefmt import month_start
from aircast.operators import rollup as R
from aircast.operators.asof import nearest_readings
from aircast.operators.shifts import cheapest_cuts
from aircast.plans import history as H
from aircast.schema import (AIR, AIR_MEASURES, DAILY_MEASURES, FORECAST, HOURLY_MEASURES, WEATHER,
                            WEATHER_MEASURES)
from aircast.sources import responses as S
from aircast.sources.archive import read_daily_archive as typed_archive
from aircast.sources.tables import Landing

# A delay of at least this many hours means the window had settled when fetched.
SETTLED_HOURS = 96.0
# Two readings closer than this count as equal.
EQUAL_TOLERANCE = 1e-9
# Relative rank error of the approximate percentiles: 1/10,000 of the group size.
PERCENTILE_ACCURACY = 10_000


def _pairs(df: DataFrame, keys: list[str], left: str, right: str, measures=HOURLY_MEASURES) -> DataFrame:
    """One row per input row and measure: ``measure``, ``a`` (from ``left_<m>``), ``b`` (``right_<m>``)."""
    entries = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{left}_{m}").alias("a"), F.col(f"{right}_{m}").alias("b"))
        for m in measures])
    return df.select(*keys, F.inline(entries))


def _live_against_history(land: Landing, future: bool) -> DataFrame:
    """Unfilled live rows (after, or at and before, the request) beside current history readings.

    Both sides are keyed by (location_id, time); the join key holds the hour,
    so the busy location spreads over many tasks.
    """
    rows = S.live_rows(land.forecast, FORECAST)
    cond = F.col("time") > F.col("requested_at") if future else F.col("time") <= F.col("requested_at")
    live = rows.where(cond).select(
        "location_id", "time", "requested_at",
        *[F.col(m).alias(f"live_{m}") for m in HOURLY_MEASURES])
    air = H.latest_air(land).select("location_id", "time", *[F.col(m).alias(f"hist_{m}") for m in AIR_MEASURES])
    wea = H.latest_weather(land).select("location_id", "time",
                                        *[F.col(m).alias(f"hist_{m}") for m in WEATHER_MEASURES])
    return live.join(wea, ["location_id", "time"], "left").join(air, ["location_id", "time"], "left")


# ---- landing ----------------------------------------------------------------

def landing_delays(land: Landing) -> DataFrame:
    """One row per distinct history response of a registered location: feed, ids, month, delay.

    The delay runs from the end of the window (local midnight after
    ``end_date``, turned into UTC with the registry offset) to ``fetched_at``.
    """
    offsets = land.locations.select("location_id", "utc_offset_minutes")
    parts = []
    for feed in (AIR, WEATHER):
        raw = land.responses(feed).select("response_id", "location_id", "fetched_at", "end_date") \
            .dropDuplicates(["response_id"])
        parts.append(raw.withColumn("feed", F.lit(feed.name)))
    both = parts[0].unionByName(parts[1]).join(offsets, "location_id")
    window_end = (F.unix_date(F.date_add("end_date", 1)).cast("double") * 86400.0
                  - F.col("utc_offset_minutes").cast("double") * 60.0)
    delay = (F.unix_micros("fetched_at").cast("double") / 1e6 - window_end) / 3600.0
    return both.select("feed", "response_id", "location_id",
                       month_start(F.col("end_date")).alias("month"), delay.alias("delay_hours"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Landing delay of history fetches per feed and month of the window end."""
    d = landing_delays(Landing(spark, root))
    return d.groupBy("feed", "month").agg(
        F.count(F.lit(1)).alias("responses"),
        F.min("delay_hours").alias("min_hours"),
        F.avg("delay_hours").alias("mean_hours"),
        F.max("delay_hours").alias("max_hours"),
        F.avg(F.when(F.col("delay_hours") >= SETTLED_HOURS, 1.0).otherwise(0.0)).alias("settled_share"))


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of landing delay per feed and location."""
    d = landing_delays(Landing(spark, root))
    q = F.percentile_approx("delay_hours", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return d.groupBy("feed", "location_id").agg(F.count(F.lit(1)).alias("responses"), q.alias("_q")).select(
        "feed", "location_id", "responses",
        F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours"))


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    """Responses landed more than once under one id, with whether the copies are identical.

    Copies are compared through a SHA-256 digest of every column, so only
    the digest crosses the shuffle, not the body.
    """
    land = Landing(spark, root)
    parts = []
    for feed in (AIR, WEATHER, FORECAST):
        raw = land.responses(feed)
        digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in raw.columns])), 256)
        g = raw.select("response_id", "location_id", digest.alias("_d")).groupBy("response_id").agg(
            F.min("location_id").alias("location_id"),
            F.count(F.lit(1)).alias("copies"),
            (F.min("_d") == F.max("_d")).alias("_same"))
        parts.append(g.where(F.col("copies") >= 2).select(
            F.lit(feed.name).alias("feed"), "response_id", "location_id", "copies",
            F.when(F.col("_same"), 1).otherwise(0).cast("int").alias("identical")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def payload_location_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Valid responses whose echoed coordinates or UTC offset disagree with the registry."""
    land = Landing(spark, root)
    reg = land.locations.select("location_id", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"),
                                "utc_offset_minutes")
    parts = []
    for feed in (AIR, WEATHER, FORECAST):
        v = S.valid_responses(land.responses(feed), feed).select(
            "response_id", "location_id", "latitude", "longitude", "utc_offset_seconds")
        j = v.join(reg, "location_id")
        dlat = F.col("latitude") - F.col("_lat")
        dlon = F.col("longitude") - F.col("_lon")
        off_ok = F.coalesce(F.col("utc_offset_seconds") == F.col("utc_offset_minutes").cast("long") * 60,
                            F.lit(False))
        bad = (F.col("latitude").isNull() | F.col("longitude").isNull() | ~off_ok
               | (F.abs(dlat) > 0.1) | (F.abs(dlon) > 0.1))
        parts.append(j.where(bad).select(
            F.lit(feed.name).alias("feed"), "response_id", "location_id",
            dlat.alias("dlat"), dlon.alias("dlon"), F.when(off_ok, 1).otherwise(0).cast("int").alias("offset_ok")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def revision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Hours whose values changed between valid fetches, per feed, location, measure and month.

    An hour is revised when its delivered values hold two distinct values,
    NULL counting as one: either ``max > min`` or NULL beside a value.  These
    are plain min/max/count aggregates, so the many fetches of the busy
    location collapse map-side before the shuffle.
    """
    land = Landing(spark, root)
    parts = []
    for feed in (AIR, WEATHER):
        rows = S.hourly_rows(land.responses(feed), feed)
        aggs = []
        for m in feed.measures:
            aggs += [F.min(m).alias(f"{m}__lo"), F.max(m).alias(f"{m}__hi"),
                     F.count(m).alias(f"{m}__n"), F.count(F.lit(1)).alias(f"{m}__all")]
        per_hour = rows.groupBy("location_id", "time").agg(*aggs)
        entries = F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(f"{m}__lo").alias("lo"), F.col(f"{m}__hi").alias("hi"),
                     F.col(f"{m}__n").alias("n"), F.col(f"{m}__all").alias("total"))
            for m in feed.measures])
        long = per_hour.select("location_id", "time", F.inline(entries))
        revised = (F.col("hi") > F.col("lo")) | ((F.col("n") > 0) & (F.col("n") < F.col("total")))
        change = F.when(F.col("n") >= 2, F.col("hi") - F.col("lo"))
        parts.append(long.where(revised).groupBy(
            F.lit(feed.name).alias("feed"), "location_id", "measure",
            month_start(F.to_date("time")).alias("month")).agg(
            F.count(F.lit(1)).alias("revised_hours"), F.max(change).alias("max_abs_change")))
    return parts[0].unionByName(parts[1])


# ---- current hourly readings ---------------------------------------------

def zero_negative_readings(spark: SparkSession, root: str) -> DataFrame:
    """Zero, negative and missing readings per location and measure of the current hourly data."""
    land = Landing(spark, root)
    parts = []
    for feed, hours in ((WEATHER, H.latest_weather(land)), (AIR, H.latest_air(land))):
        aggs = [F.count(F.lit(1)).alias("hours")]
        for m in feed.measures:
            aggs += [F.count(F.when(F.col(m) == 0, 1)).alias(f"{m}__z"),
                     F.count(F.when(F.col(m) < 0, 1)).alias(f"{m}__neg"),
                     F.count(F.when(F.col(m).isNull(), 1)).alias(f"{m}__null")]
        wide = hours.groupBy("location_id").agg(*aggs)
        entries = F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(f"{m}__z").alias("zeros"),
                     F.col(f"{m}__neg").alias("negatives"), F.col(f"{m}__null").alias("nulls"))
            for m in feed.measures])
        parts.append(wide.select("location_id", "hours", F.inline(entries)))
    out = parts[0].unionByName(parts[1])
    return out.select("location_id", "measure", "hours", "zeros", "negatives", "nulls")


def hourly_aqi_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean AQI and pollutants by local hour of day, per location."""
    a = H.latest_air(Landing(spark, root))
    return a.groupBy("location_id", F.hour("time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("aqi").alias("mean_aqi"), F.avg("pm2_5").alias("mean_pm2_5"), F.avg("pm10").alias("mean_pm10"),
        F.avg("no2").alias("mean_no2"), F.avg("o3").alias("mean_o3"))


def approx_aqi_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate hourly AQI percentiles per location, with exact count and maximum."""
    a = H.latest_air(Landing(spark, root)).where(F.col("aqi").isNotNull())
    q = F.percentile_approx("aqi", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return a.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("hours"), q.alias("_q"), F.max("aqi").alias("max_aqi")).select(
        "location_id", "hours", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"), "max_aqi")


def hourly_band_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours each location spent in each AQI risk band, per local day."""
    o = H.observations(Landing(spark, root)).where(F.col("aqi").isNotNull())
    g = R.band_hours(o)
    return g.select("location_id", "date", "band", band_label(F.col("band")).alias("label"), "hours")


def approx_reporting_locations(spark: SparkSession, root: str) -> DataFrame:
    """Locations reporting AQI per local day.

    The (date, location) pairs are reduced map-side first, and there are
    only as many as locations times days, far fewer than hourly rows; the
    count of those pairs is exact, which also meets the approximate bound.
    """
    o = H.observations(Landing(spark, root)).where(F.col("aqi").isNotNull())
    pairs = o.select(F.to_date("time").alias("date"), "location_id").distinct()
    return pairs.groupBy("date").agg(F.count(F.lit(1)).alias("locations"))


def missing_hour_runs(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive hours without a usable reading, per location and measure.

    Only hours some fetch delivered are touched; no hourly calendar is
    generated.  Both feeds are unpivoted into one stream of (location,
    measure, hour, value) cells and shuffled once by (location, measure).
    Over that partitioning a window finds the previous usable hour of every
    cell (gaps between usable hours), and an aggregate that reuses the same
    partitioning gives each series' first and last delivered and usable hour.
    Those few rows per series then give the location's span over both feeds,
    which closes the leading and trailing runs, so each feed is read once.
    """
    land = Landing(spark, root)
    wea, air = H.latest_weather(land), H.latest_air(land)
    cells = wea.unpivot(["location_id", "time"], WEATHER_MEASURES, "measure", "value") \
        .unionByName(air.unpivot(["location_id", "time"], AIR_MEASURES, "measure", "value"))
    usable_time = F.when(F.col("value").isNotNull(), F.col("time"))
    w = Window.partitionBy("location_id", "measure").orderBy("time") \
        .rowsBetween(Window.unboundedPreceding, -1)
    walked = cells.select("location_id", "measure", "time", "value",
                          F.last(usable_time, ignorenulls=True).over(w).alias("prev"))
    one_hour = F.expr("INTERVAL 1 HOUR")
    inner = walked.where(F.col("value").isNotNull() & F.col("prev").isNotNull()
                         & (F.col("time") > F.col("prev") + one_hour)) \
        .select("location_id", "measure", (F.col("prev") + one_hour).alias("run_start"),
                (F.col("time") - one_hour).alias("run_end"))
    series = walked.groupBy("location_id", "measure").agg(
        F.min("time").alias("lo_m"), F.max("time").alias("hi_m"),
        F.min(usable_time).alias("first"), F.max(usable_time).alias("last"))
    span = series.groupBy("location_id").agg(F.min("lo_m").alias("lo"), F.max("hi_m").alias("hi"))
    per_measure = span.select("location_id", "lo", "hi",
                              F.explode(F.array(*[F.lit(m) for m in HOURLY_MEASURES])).alias("measure"))
    edges = per_measure.join(series.select("location_id", "measure", "first", "last"),
                             ["location_id", "measure"], "left")
    lead = edges.where(F.col("first").isNull() | (F.col("first") > F.col("lo"))).select(
        "location_id", "measure", F.col("lo").alias("run_start"),
        F.coalesce(F.col("first") - one_hour, F.col("hi")).alias("run_end"))
    tail = edges.where(F.col("last").isNotNull() & (F.col("last") < F.col("hi"))).select(
        "location_id", "measure", (F.col("last") + one_hour).alias("run_start"), F.col("hi").alias("run_end"))
    runs = inner.unionByName(lead).unionByName(tail)
    hours = F.timestamp_diff("HOUR", F.col("run_start"), F.col("run_end")) + 1
    return runs.select("location_id", "measure", "run_start", "run_end", hours.cast("bigint").alias("hours"))


def feed_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """Error of the live feed's forecast hours against the readings collected later."""
    j = _live_against_history(Landing(spark, root), future=True)
    lead_day = F.datediff(F.to_date("time"), F.to_date("requested_at")).cast("int")
    p = _pairs(j.withColumn("lead_day", lead_day), ["lead_day"], "live", "hist") \
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
    return p.groupBy("measure", "lead_day").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.abs(F.col("a") - F.col("b"))).alias("mae"),
        F.avg(F.col("a") - F.col("b")).alias("bias"))


def live_past_hours_diff(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of live past hours with settled history for the same place and hour."""
    j = _live_against_history(Landing(spark, root), future=False)
    p = _pairs(j, [], "live", "hist").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    d = F.col("a") - F.col("b")
    return p.groupBy("measure").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.abs(d)).alias("mae"), F.avg(d).alias("bias"),
        F.avg(F.when(F.abs(d) <= EQUAL_TOLERANCE, 1.0).otherwise(0.0)).alias("equal_share"))


# ---- registry and archive ---------------------------------------------------

def registry_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Registry names shared by several locations once spacing and case are ignored."""
    reg = Landing(spark, root).locations.select("location_id", normalise_name(F.col("name")).alias("norm_name"))
    g = reg.groupBy("norm_name").agg(F.count(F.lit(1)).alias("locations"),
                                     F.array_sort(F.collect_list("location_id")).alias("ids"))
    return g.where(F.col("locations") >= 2)


def archive_name_drift(spark: SparkSession, root: str) -> DataFrame:
    """Archived location names that differ from the registry beyond spacing and case."""
    land = Landing(spark, root)
    rows = typed_archive(land.archive).select("location_id", "city")
    reg = land.locations.select("location_id", trim_name(F.col("name")).alias("registry_name"))
    j = rows.join(reg, "location_id", "left")
    differs = ~normalise_name(F.col("city")).eqNullSafe(normalise_name(F.col("registry_name")))
    return j.where(differs).groupBy("location_id", "city").agg(
        F.first("registry_name").alias("registry_name"), F.count(F.lit(1)).alias("rows"))


def archive_feed_overlap_diff(spark: SparkSession, root: str) -> DataFrame:
    """Archived against freshly collected daily values for the same location and day."""
    land = Landing(spark, root)
    arch = typed_archive(land.archive).select("location_id", "date", *[F.col(m).alias(f"old_{m}")
                                                                       for m in DAILY_MEASURES])
    fresh = H.history(land).select("location_id", "date", *[F.col(m).alias(f"new_{m}") for m in DAILY_MEASURES])
    p = _pairs(arch.join(fresh, ["location_id", "date"]), ["location_id", "date"], "old", "new", DAILY_MEASURES)
    return p.where(~F.col("a").eqNullSafe(F.col("b"))).select(
        "location_id", "date", "measure", F.col("a").alias("archived"), F.col("b").alias("fresh"),
        (F.col("b") - F.col("a")).alias("diff"))


# The same reports stated in SQL over the landed tables (views named after
# them), used to check the Spark jobs.
LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (
  SELECT DISTINCT 'air' AS feed, response_id, location_id, fetched_at, end_date FROM air_responses
  UNION ALL
  SELECT DISTINCT 'weather' AS feed, response_id, location_id, fetched_at, end_date FROM weather_responses
), d AS (
  SELECT r.feed, CAST(date_trunc('month', r.end_date) AS DATE) AS month,
         (epoch_us(r.fetched_at)
          - (epoch_us(CAST(r.end_date + INTERVAL 1 DAY AS TIMESTAMP)) - CAST(l.utc_offset_minutes AS BIGINT) * 60000000))
         / 3600000000.0 AS h
  FROM r JOIN locations l USING (location_id)
)
SELECT feed, month, count(*) AS responses, min(h) AS min_hours, avg(h) AS mean_hours,
       max(h) AS max_hours, avg(CASE WHEN h >= 96 THEN 1.0 ELSE 0.0 END) AS settled_share
FROM d GROUP BY feed, month
"""

DUPLICATE_LANDINGS_SQL = """
SELECT 'air' AS feed, response_id, min(location_id) AS location_id, count(*) AS copies,
       CASE WHEN count(DISTINCT (location_id, fetched_at, start_date, end_date, http_status, body)) = 1
            THEN 1 ELSE 0 END AS identical
FROM air_responses GROUP BY response_id HAVING count(*) >= 2
UNION ALL
SELECT 'weather' AS feed, response_id, min(location_id) AS location_id, count(*) AS copies,
       CASE WHEN count(DISTINCT (location_id, fetched_at, start_date, end_date, http_status, body)) = 1
            THEN 1 ELSE 0 END AS identical
FROM weather_responses GROUP BY response_id HAVING count(*) >= 2
UNION ALL
SELECT 'forecast' AS feed, response_id, min(location_id) AS location_id, count(*) AS copies,
       CASE WHEN count(DISTINCT (location_id, requested_at, past_days, forecast_days, body)) = 1
            THEN 1 ELSE 0 END AS identical
FROM forecast_responses GROUP BY response_id HAVING count(*) >= 2
"""


def nearest_history_reading(spark: SparkSession, root: str) -> DataFrame:
    """Each measure shown for a live request beside the collected reading nearest to that moment."""
    from aircast.plans.live import conditions
    land = Landing(spark, root)
    # Each measure finds its own time, so the feeds need not be joined.
    readings = H.latest_air(land).drop("response_id").unionByName(H.latest_weather(land).drop("response_id"), allowMissingColumns=True)
    near = nearest_readings(conditions(land).drop("time"), readings, "location_id", "requested_at", HOURLY_MEASURES)
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("shown"), F.col(f"{m}_near")["value"].alias("reading"),
                               F.col(f"{m}_near")["time"].alias("reading_time")) for m in HOURLY_MEASURES])
    return near.select("response_id", "location_id", "requested_at", F.inline(cells)).select(
        "response_id", "measure", "location_id", "requested_at", "shown", "reading", "reading_time")


def standings(daily: DataFrame) -> DataFrame:
    """Each location's standing per measure and day: the share of the others with a lower value, equal ones counting half.

    Days on which no other location has a value are left out.
    """
    cells = daily.unpivot(["location_id", "date"], DAILY_MEASURES, "measure", "value").where("value is not null")
    day = Window.partitionBy("date", "measure")
    by_value = day.orderBy("value")
    cells = cells.withColumn("value", F.round("value", 6)).select(
        "location_id", "measure", "date", (F.count("*").over(day) - 1).alias("others"), (F.rank().over(by_value) - 1).alias("lower"),
        (F.count("*").over(by_value.rangeBetween(Window.currentRow, Window.currentRow)) - 1).alias("equal"))
    return cells.where("others > 0").select("location_id", "measure", "date", ((F.col("lower") + F.col("equal") / 2) / F.col("others")).alias("standing"))


def sensor_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a location's readings moved to a lastingly different level than everyone else's.

    What changes all locations alike, such as a season, leaves standings as
    they are.  A series has one value a day, so each fits into one task.
    """
    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date")
        standing = series["standing"].to_numpy()
        cuts = cheapest_cuts(standing)
        borders = [0, *cuts, len(standing)]
        means = [standing[a:b].mean() for a, b in zip(borders, borders[1:])]
        return pd.DataFrame({"location_id": series["location_id"].iloc[0], "measure": series["measure"].iloc[0], "shift_date": series["date"].iloc[cuts],
                             "standing_before": means[:-1], "standing_after": means[1:]})

    rows = standings(H.combined_daily(Landing(spark, root)))
    return rows.groupBy("location_id", "measure").applyInPandas(
        shifts, "location_id long, measure string, shift_date date, standing_before double, standing_after double")
