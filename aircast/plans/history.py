"""Collection: landed history fetches to current hourly readings and the daily table."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircast.functions.bands import with_band
from aircast.functions.timefmt import month_start
from aircast.operators import latest as L
from aircast.operators import rollup as R
from aircast.plans import stored
from aircast.plans.published import current_version, new_version, publish
from aircast.schema import (AIR, BAND_EDGES, DAILY_AGGREGATES, DAILY_MEASURES, DEFAULT_AS_OF, FORECAST, HISTORY_START,
                            HOURLY_MEASURES, SETTLE_DAYS, WEATHER, Feed)
from aircast.sources import responses as S
from aircast.sources.archive import read_daily_archive as _typed_archive
from aircast.sources.archive import read_daily_csv, write_daily_csv as _write_csv
from aircast.sources.tables import Landing

#: The feeds that the daily table is collected from.
HISTORY = (AIR, WEATHER)
DAILY_COLUMNS = ["location_id", "date", *DAILY_MEASURES, "city"]


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


# ---- readers ---------------------------------------------------------------

def read_air_responses(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows of valid air-quality responses, canonical names."""
    return S.hourly_rows(Landing(spark, root).air, AIR)


def read_weather_responses(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows of valid weather responses, canonical names."""
    return S.hourly_rows(Landing(spark, root).weather, WEATHER)


def read_forecast_responses(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows of valid live responses inside each request window."""
    return S.live_rows(Landing(spark, root).forecast, FORECAST)


def parsed(land: Landing, feed: Feed) -> DataFrame:
    """All responses of a feed with their reject reason, as written by this job or parsed now."""
    return land.parsed[feed.name] if feed.name in land.parsed else S.parse_responses(land.responses(feed), feed)


def parse_once(land: Landing) -> None:
    """Write the parsed history feeds, so that a job with several results parses every body once."""
    for feed in HISTORY:
        land.parsed[feed.name] = publish(S.parse_responses(land.responses(feed), feed), land.root, f"parsed_{feed.name}")


def quarantine(land: Landing, feeds=(AIR, WEATHER, FORECAST)) -> DataFrame:
    """Rejected responses of the given feeds with their reason and month."""
    def rejected(feed: Feed) -> DataFrame:
        day = F.col("start_date") if feed.has_status else F.to_date("requested_at")
        return S.rejects(parsed(land, feed), feed).select(
            "feed", "response_id", "location_id", "reason", "landed", month_start(day).alias("month"))

    return reduce(DataFrame.unionByName, map(rejected, feeds))


def quarantine_responses(spark: SparkSession, root: str) -> DataFrame:
    """Publish every rejected response with the first reason it fails and how often it landed."""
    return publish(quarantine(Landing(spark, root)).drop("month"), root, "quarantine")


def fetch_counts(land: Landing, rejected: DataFrame) -> DataFrame:
    """Valid and rejected responses of both history feeds per location.

    Only ids are read here: what was not rejected is valid.
    """
    fetched = reduce(DataFrame.unionByName, [
        land.responses(f).select(F.lit(f.name).alias("feed"), "location_id", "response_id") for f in HISTORY]).distinct()
    judged = fetched.join(rejected.select("feed", "response_id", F.lit(True).alias("bad")), ["feed", "response_id"], "left")
    bad = F.coalesce("bad", F.lit(False))
    return judged.groupBy("location_id").agg(*[
        F.count_if((F.col("feed") == f.name) & (bad if kind == "rejected" else ~bad)).alias(f"{f.name}_{kind}")
        for f in HISTORY for kind in ("valid", "rejected")])


def any_valid(counts: DataFrame) -> bool:
    return not counts.where((F.col("air_valid") > 0) | (F.col("weather_valid") > 0)).isEmpty()


def location_outcomes(land: Landing, counts: DataFrame, daily: DataFrame) -> DataFrame:
    """Per registered location: whether its collection succeeded and which days it delivered."""
    days = daily.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("days"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    numbers = ["air_valid", "air_rejected", "weather_valid", "weather_rejected"]
    rows = L.registry(land.locations).join(counts, "location_id", "left").join(days, "location_id", "left").fillna(0, [*numbers, "days"])
    done = (F.col("air_valid") > 0) & (F.col("weather_valid") > 0)
    return rows.select("location_id", "city", F.when(done, "completed").otherwise("failed").alias("status"),
                       *numbers, "days", "first_date", "last_date")


def collection_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether each registered location's collection run succeeded, what was rejected and which days it delivered."""
    land = Landing(spark, root)
    parse_once(land)
    return location_outcomes(land, fetch_counts(land, quarantine(land, HISTORY)), history(land, as_of))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected responses per feed, location, month and reason."""
    q = quarantine(Landing(spark, root))
    return q.groupBy("feed", "location_id", "month", "reason").agg(
        F.count(F.lit(1)).alias("rejected"), F.sum("landed").alias("landed"))


def read_daily_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archived daily table with typed dates, rows landed twice counted once."""
    return _typed_archive(Landing(spark, root).archive).select(*DAILY_COLUMNS)


# ---- current hourly readings ---------------------------------------------

def latest(land: Landing, feed: Feed) -> DataFrame:
    """Current readings of one feed, from the stored tables when those hold all that has landed."""
    if store := stored.up_to_date(land):
        return stored.feed_hours(land, store, feed)
    return L.latest_readings(S.explode_hours(parsed(land, feed).where("reason is null"), feed), feed.measures)


def latest_air(land: Landing) -> DataFrame:
    return latest(land, AIR)


def latest_weather(land: Landing) -> DataFrame:
    return latest(land, WEATHER)


def latest_air_hours(spark: SparkSession, root: str) -> DataFrame:
    """Publish one current air reading per location and hour under the latest-fetch rule."""
    return publish(latest_air(Landing(spark, root)), root, "air_hours")


def latest_weather_hours(spark: SparkSession, root: str) -> DataFrame:
    """Publish one current weather reading per location and hour under the latest-fetch rule."""
    return publish(latest_weather(Landing(spark, root)), root, "weather_hours")


def observations(land: Landing) -> DataFrame:
    """Joined hours of registered locations, from the stored tables when those hold all that has landed."""
    if store := stored.up_to_date(land):
        return stored.hours(land, store)
    joined = L.join_feeds(latest_weather(land), latest_air(land))
    return L.attach_city(joined, land.locations).select(
        "location_id", "city", "time", *HOURLY_MEASURES)


def hourly_observations(spark: SparkSession, root: str) -> DataFrame:
    """Current weather and air readings joined hour by hour for registered locations."""
    return observations(Landing(spark, root))


# ---- daily tables -----------------------------------------------------------

def rollup(land: Landing) -> DataFrame:
    return R.daily_rollup(observations(land)).select(
        "location_id", "date", "hours", *DAILY_MEASURES)


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly observations rolled up to local days, incomplete days included."""
    return rollup(Landing(spark, root))


def dense_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup with every calendar day between a location's first and last."""
    return R.dense_days(rollup(Landing(spark, root))).select(
        "location_id", "date", "filled", "hours", *DAILY_MEASURES)


def settled_history(hourly: DataFrame, as_of, start: str = HISTORY_START,
                    settle_days: int = SETTLE_DAYS) -> DataFrame:
    """Complete settled days: from ``start`` to ``as_of`` minus ``settle_days``."""
    last = _as_date(as_of) - dt.timedelta(days=settle_days)
    kept = hourly.where((F.col("time") >= F.lit(start).cast("timestamp_ntz"))
                        & (F.to_date("time") <= F.lit(last)))
    daily = R.daily_rollup(kept, ("location_id", "city"), hours=None)
    return R.drop_incomplete(daily).select(*DAILY_COLUMNS)


def history(land: Landing, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Complete settled days, from the stored tables when those hold all that has landed."""
    if store := stored.up_to_date(land):
        return stored.days(land, store, as_of)
    return settled_history(observations(land), as_of)


def build_daily_history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Collect the clean daily table of settled history: one row per location and complete day.

    Publishes the rejected responses, the daily table and each location's
    outcome.  When every fetch failed, the published daily table stays as it
    was, and the result has no rows.
    """
    land = Landing(spark, root)
    parse_once(land)
    rejected = publish(quarantine(land, HISTORY).drop("month"), root, "history_quarantine")
    counts = publish(fetch_counts(land, rejected), root, "fetch_counts")
    daily = history(land, as_of)
    if any_valid(counts):
        daily = publish(daily, root, "daily")
    publish(location_outcomes(land, counts, daily), root, "collection_report")
    return daily


def write_daily_csv(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish the daily table as CSV for other tools and read it back typed.

    When every fetch failed, nothing is written and the earlier table, if
    any, is returned.
    """
    land = Landing(spark, root)
    if any_valid(fetch_counts(land, quarantine(land, HISTORY))):
        daily = history(land, as_of)
        new_version(spark, root, "daily_csv", lambda path: _write_csv(daily, path))
    path = current_version(spark, root, "daily_csv")
    return read_daily_csv(spark, path) if path else history(land, as_of).limit(0)


def merge_daily(target: DataFrame, source: DataFrame, keys=("location_id", "date")) -> DataFrame:
    """Source rows replace target rows with the same key; nothing is deleted.

    Both tables are tagged with a priority, unioned and reduced per key to
    the row of the best priority, so each input is read once and one shuffle
    on the key does the merge.  Running the merge again with the same source
    gives the same table.
    """
    keys = list(keys)
    values = [c for c in DAILY_COLUMNS if c not in keys]
    tagged = source.select(*DAILY_COLUMNS, F.lit(0).alias("_prio")).unionByName(
        target.select(*DAILY_COLUMNS, F.lit(1).alias("_prio")))
    best = F.min_by(F.struct(*values), F.col("_prio")).alias("_row")
    return tagged.groupBy(*keys).agg(best).select(*keys, "_row.*").select(*DAILY_COLUMNS)


def combined_daily(land: Landing, as_of=DEFAULT_AS_OF) -> DataFrame:
    return merge_daily(_typed_archive(land.archive), history(land, as_of))


def upsert_daily_history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish the archived daily table with freshly collected days merged in."""
    return publish(combined_daily(Landing(spark, root), as_of), root, "merged_daily")


def daily_history_as_known_at(spark: SparkSession, root: str,
                              known_at=dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The daily table as it stood at ``known_at`` (UTC): later fetches are ignored."""
    land = Landing(spark, root)

    def upto(df):
        return df.where(F.col("fetched_at") <= F.lit(known_at))

    air = L.latest_readings(S.hourly_rows(upto(land.air), AIR, dedupe=False), AIR.measures)
    wea = L.latest_readings(S.hourly_rows(upto(land.weather), WEATHER, dedupe=False), WEATHER.measures)
    hourly = L.attach_city(L.join_feeds(wea, air), land.locations)
    as_of = known_at.astimezone(dt.timezone.utc).date()
    return settled_history(hourly, as_of)


# ---- daily reports ---------------------------------------------------------

def pollution_episodes(spark: SparkSession, root: str, threshold: float = BAND_EDGES[2]) -> DataFrame:
    """Each location's runs of consecutive days with an AQI at or above ``threshold``.

    Days below it, without an AQI or without a row end a run.
    """
    place = Window.partitionBy("location_id")
    days = combined_daily(Landing(spark, root)).select("location_id", "date", "aqi", F.max("date").over(place).alias("last"))
    # Within a run, the date and the day's number among the bad days rise together.
    run = F.date_sub("date", F.row_number().over(place.orderBy("date")))
    bad = days.where(F.col("aqi") >= threshold).withColumn("run", run)
    return bad.groupBy("location_id", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("days"),
        F.max("aqi").alias("peak_aqi"), F.min_by("date", F.struct(-F.col("aqi"), F.col("date"))).alias("peak_date"),
        F.avg("aqi").alias("mean_aqi"), (F.max("date") == F.max("last")).cast("int").alias("ongoing")).drop("run")


def attach_location(spark: SparkSession, root: str, location_ids=None) -> DataFrame:
    """Archived daily rows tagged with their registry entry, optionally for chosen ids."""
    land = Landing(spark, root)
    reg = land.locations.select("location_id", L.trim_name(F.col("name")).alias("name"),
                                "lat", "lon", "timezone", "registry_order")
    rows = _typed_archive(land.archive)
    if location_ids is not None:
        ids = [int(x) for x in location_ids]
        rows = rows.where(F.col("location_id").isin(ids))
        reg = reg.where(F.col("location_id").isin(ids))
    return rows.join(reg, "location_id").select(
        "location_id", "date", "name", "lat", "lon", "timezone", "registry_order", *DAILY_MEASURES)


def preview_daily(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """First ``n`` archived daily rows in registry order, then date."""
    land = Landing(spark, root)
    rows = _typed_archive(land.archive).join(
        land.locations.select("location_id", "registry_order"), "location_id")
    top = rows.orderBy("registry_order", "date", "location_id").limit(n)
    w = Window.orderBy("registry_order", "date", "location_id")
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "location_id", "date", "aqi", "pm2_5", "temp")


def worst_aqi_bands(land: Landing, as_of=DEFAULT_AS_OF) -> DataFrame:
    return with_band(history(land, as_of).select("location_id", "date", "aqi"), "aqi")


def daily_worst_aqi_band(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each location's worst AQI on each complete settled day, with its risk band."""
    return worst_aqi_bands(Landing(spark, root), as_of)


def band_day_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Settled days per location, month and risk band, with the band's share of the month."""
    b = worst_aqi_bands(Landing(spark, root), as_of).withColumn("month", month_start(F.col("date")))
    counts = b.groupBy("location_id", "month", "band").agg(F.count(F.lit(1)).alias("days"))
    w = Window.partitionBy("location_id", "month")
    return counts.withColumn("share", F.col("days") / F.sum("days").over(w))


def monthly_pollutant_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly profile per location from the combined daily table."""
    d = combined_daily(Landing(spark, root), as_of)
    return d.groupBy("location_id", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("aqi").alias("mean_aqi"), F.max("aqi").alias("max_aqi"),
        F.avg("pm10").alias("mean_pm10"), F.avg("pm2_5").alias("mean_pm2_5"),
        F.avg("no2").alias("mean_no2"), F.avg("o3").alias("mean_o3"),
        F.avg("temp").alias("mean_temp"), F.sum("rain").alias("rain_total"),
        F.count(F.when(F.col("rain") > 0, 1)).alias("rainy_days"))


def worst_locations_per_day(spark: SparkSession, root: str, k: int = 10,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each day, the ``k`` locations with the highest daily AQI."""
    b = worst_aqi_bands(Landing(spark, root), as_of)
    w = Window.partitionBy("date").orderBy(F.col("aqi").desc(), F.col("location_id").asc())
    ranked = b.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("date", "rank", "location_id", "aqi", "band")


def feed_coverage_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per location and day: hours each feed delivered, hours joined, and completeness.

    The feeds are laid side by side by hour, then counted by day.  A day is
    complete when its joined hours give every daily measure a value.
    """
    land = Landing(spark, root)
    sides = [latest(land, f).drop("response_id").withColumn(f.name, F.lit(True)) for f in HISTORY]
    hours = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("location_id", "time").agg(
        *[F.max(c).alias(c) for c in (*HOURLY_MEASURES, "air", "weather")])
    air, weather = F.col("air").isNotNull(), F.col("weather").isNotNull()
    filled = [F.count(F.when(air & weather, F.col(m))) > 0 for m in HOURLY_MEASURES if DAILY_AGGREGATES[m] != "sum"]
    days = hours.groupBy("location_id", F.to_date("time").alias("date")).agg(
        F.count_if(air).alias("air_hours"), F.count_if(weather).alias("weather_hours"), F.count_if(air & weather).alias("joined_hours"),
        reduce(Column.__and__, filled).alias("filled"))
    settled = F.col("date").between(F.lit(HISTORY_START).cast("date"), F.lit(stored.last_settled(as_of)))
    return days.join(land.locations.select("location_id"), "location_id").select(
        "location_id", "date", "air_hours", "weather_hours", "joined_hours", (F.col("filled") & settled).cast("int").alias("complete"))


def refetch_windows(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Runs of settled days missing from the daily history, per location.

    Gaps between consecutive complete days are found with ``lag`` over each
    location's complete days; no calendar is generated.
    """
    land = Landing(spark, root)
    last_settled = _as_date(as_of) - dt.timedelta(days=SETTLE_DAYS)
    span = rollup(land).groupBy("location_id").agg(
        F.min("date").alias("lo"), F.least(F.max("date"), F.lit(last_settled)).alias("hi"))
    span = span.where(F.col("lo") <= F.col("hi"))
    done = history(land, as_of).select("location_id", "date").join(span, "location_id") \
        .where((F.col("date") >= F.col("lo")) & (F.col("date") <= F.col("hi")))
    w = Window.partitionBy("location_id").orderBy("date")
    gaps = done.select("location_id", F.lag("date").over(w).alias("prev"), "date")
    inner = gaps.where(F.col("prev").isNotNull() & (F.datediff("date", "prev") > 1)).select(
        "location_id", F.date_add("prev", 1).alias("first_date"), F.date_sub("date", 1).alias("last_date"))
    bounds = done.groupBy("location_id").agg(F.min("date").alias("first_done"),
                                             F.max("date").alias("last_done"))
    edges = span.join(bounds, "location_id", "left")
    lead_gap = edges.where(F.col("first_done").isNull() | (F.col("first_done") > F.col("lo"))).select(
        "location_id", F.col("lo").alias("first_date"),
        F.coalesce(F.date_sub("first_done", 1), F.col("hi")).alias("last_date"))
    tail_gap = edges.where(F.col("last_done").isNotNull() & (F.col("last_done") < F.col("hi"))).select(
        "location_id", F.date_add("last_done", 1).alias("first_date"), F.col("hi").alias("last_date"))
    runs = inner.unionByName(lead_gap).unionByName(tail_gap)
    return runs.withColumn("days", (F.datediff("last_date", "first_date") + 1).cast("bigint"))
