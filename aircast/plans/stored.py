"""The stored hourly and daily tables, brought up to date by each run from newly landed fetches only.

Readings lie in parts, one per month and bucket of locations.  A run reads the
fetches that landed since the last one, merges their hours into the parts they
touch, and writes those parts anew beside the old ones.  The index, which names
the files of every part, is replaced last and in one step: readers see all of a
run or nothing, and a run that fails can simply be repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.operators import latest as L
from aircast.operators import rollup as R
from aircast.plans.published import current, publish, table_folder
from aircast.schema import AIR, DAILY_MEASURES, DEFAULT_AS_OF, HISTORY_START, HOURLY_MEASURES, SETTLE_DAYS, WEATHER, Feed
from aircast.sources import responses as S
from aircast.sources.tables import Landing

FEEDS = (AIR, WEATHER)
FETCHES = tuple(f"{f.name}_responses" for f in FEEDS)
#: Buckets of locations in a new store; more make a run rewrite less, and more and smaller files.
BUCKETS = 8
#: Values closer than this share of the larger one count as equal.
TOLERANCE = 1e-9
INDEX = "month int, bucket int, run string, taken_until timestamp, landed long, as_of date, buckets int"


def last_settled(as_of) -> dt.date:
    """The last day whose readings are taken as final on the given date."""
    return (as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))) - dt.timedelta(days=SETTLE_DAYS)


@dataclass(frozen=True)
class Store:
    """One state of the stored tables: the run that wrote each part, and how far fetches were taken.

    There is one part per month and bucket, so their list is small.
    """

    folder: str
    parts: dict[tuple[int, int], str]
    taken_until: dt.datetime | None
    landed: int | None
    as_of: dt.date | None
    buckets: int

    def read(self, spark: SparkSession, table: str, parts=None) -> DataFrame | None:
        """The rows of some or all parts of ``readings`` or ``days``, or None when there are none."""
        runs: dict[str, list[int]] = {}
        for month, bucket in self.parts if parts is None else parts:
            if run := self.parts.get((month, bucket)):
                runs.setdefault(run, []).append(month * self.buckets + bucket)
        if not runs:
            return None
        base = f"{self.folder}/{table}"
        rows = spark.read.option("basePath", base).schema(SCHEMAS[table]).parquet(*[f"{base}/run={run}" for run in runs])
        number = F.col("month") * self.buckets + F.col("bucket")
        return rows.where(reduce(Column.__or__, [(F.col("run") == run) & number.isin(own) for run, own in runs.items()])).drop("run", "month", "bucket")


def _feed_struct(measures) -> str:
    return "struct<fetched_at: timestamp, response_id: bigint, pos: int, " + ", ".join(f"{m}: double" for m in measures) + ">"


SCHEMAS = {
    "readings": f"location_id bigint, time timestamp_ntz, air {_feed_struct(AIR.measures)}, weather {_feed_struct(WEATHER.measures)}, run string, month int, bucket int",
    "days": "location_id bigint, date date, " + ", ".join(f"{m} double" for m in DAILY_MEASURES) + ", run string, month int, bucket int",
}


def load(spark: SparkSession, root: str) -> Store | None:
    """The current state of the stored tables of a data folder, or None before the first run."""
    index = current(spark, root, "stored_index")
    if index is None:
        return None
    rows = index.collect()
    mark = next(r for r in rows if r["run"] is None)
    return Store(table_folder(spark, root, "stored"), {(r["month"], r["bucket"]): r["run"] for r in rows if r["run"]},
                 mark["taken_until"], mark["landed"], mark["as_of"], mark["buckets"])


def up_to_date(land: Landing) -> Store | None:
    """The stored tables if they hold everything that has landed by now, else None."""
    store = load(land.spark, land.root)
    return store if store and store.landed is not None and store.landed == land.files(FETCHES) else None


def hours(land: Landing, store: Store) -> DataFrame:
    """Hours with a current reading of both feeds at registered locations."""
    rows = store.read(land.spark, "readings")
    if rows is None:
        rows = land.spark.createDataFrame([], SCHEMAS["readings"])
    both = rows.where(F.col("air").isNotNull() & F.col("weather").isNotNull()).select("location_id", "time", "weather.*", "air.*")
    return L.attach_city(both.select("location_id", "time", *HOURLY_MEASURES), land.locations).select("location_id", "city", "time", *HOURLY_MEASURES)


def feed_hours(land: Landing, store: Store, feed: Feed) -> DataFrame:
    """One feed's current reading per location and hour, with the response it came from."""
    rows = store.read(land.spark, "readings")
    if rows is None:
        rows = land.spark.createDataFrame([], SCHEMAS["readings"])
    return rows.where(F.col(feed.name).isNotNull()).select(
        "location_id", "time", *[F.col(feed.name)[m].alias(m) for m in (*feed.measures, "response_id")])


def days(land: Landing, store: Store, as_of, parts=None) -> DataFrame:
    """Complete settled days of registered locations, from all parts or some."""
    rows = store.read(land.spark, "days", parts)
    if rows is None:
        rows = land.spark.createDataFrame([], SCHEMAS["days"]).drop("run", "month", "bucket")
    kept = rows.where(F.col("date").between(F.lit(HISTORY_START).cast("date"), F.lit(last_settled(as_of))))
    return L.attach_city(kept, land.locations).select("location_id", "date", *DAILY_MEASURES, "city")


def _month(date: Column) -> Column:
    return (F.year(date) * 100 + F.month(date)).cast("int")


def _in_parts(rows: DataFrame, date: Column, buckets: int) -> DataFrame:
    return rows.withColumns({"month": _month(date), "bucket": F.pmod(F.xxhash64("location_id"), F.lit(buckets)).cast("int")})


def _write(rows: DataFrame, path: str) -> None:
    """One file per part, written by one task."""
    rows.repartition("month", "bucket").write.partitionBy("month", "bucket").parquet(path)


def _fresh_readings(parsed: dict[str, DataFrame]) -> DataFrame:
    """The latest reading of each feed per location and hour, side by side."""
    def reduced(feed) -> DataFrame:
        rows = S.explode_hours(parsed[feed.name].where("reason is null"), feed)
        best = rows.groupBy("location_id", "time").agg(F.max(F.struct("fetched_at", "response_id", "pos", *feed.measures)).alias(feed.name))
        return best.select("location_id", "time", *[
            F.col(f.name) if f is feed else F.lit(None).cast(_feed_struct(f.measures)).alias(f.name) for f in FEEDS])

    return reduce(DataFrame.unionByName, map(reduced, FEEDS))


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days that were added, removed or changed between two daily tables, with their AQI on both sides."""
    keys = ["location_id", "date"]
    side = lambda df, name: df.select(*keys, F.struct(*DAILY_MEASURES).alias(name))
    both = side(before, "old").join(side(after, "new"), keys, "full")

    def differs(m: str) -> Column:
        a, b = F.col(f"old.{m}"), F.col(f"new.{m}")
        return ~a.eqNullSafe(b) & F.coalesce(F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b)), F.lit(True))

    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(reduce(Column.__or__, map(differs, DAILY_MEASURES)), "changed"))
    return both.select(*keys, change.alias("change"), F.col("old.aqi").alias("aqi_before"), F.col("new.aqi").alias("aqi_after")).where("change is not null")


def refresh(spark: SparkSession, root: str, until: dt.datetime | None = None, as_of=DEFAULT_AS_OF, start_over: bool = False) -> DataFrame:
    """Fold the fetches that landed since the last run into the stored tables; returns the days that changed.

    ``until`` takes only fetches up to and including that moment and leaves
    later ones for the next run.  ``start_over`` builds the tables anew.  A
    later fetch of an hour replaces an earlier one whatever the order they
    arrive in, so repeated landings change nothing.  Rejected fetches are
    published as ``stored_quarantine/<run>``.
    """
    land, old = Landing(spark, root), None if start_over else load(spark, root)
    store = old or Store(table_folder(spark, root, "stored"), {}, None, None, None, BUCKETS)
    landed = None if until else land.files(FETCHES)
    run = uuid.uuid4().hex
    parsed = {}
    for feed in FEEDS:
        new = land.responses(feed)
        if store.taken_until:
            new = new.where(F.col("fetched_at") > F.lit(store.taken_until))
        if until:
            new = new.where(F.col("fetched_at") <= F.lit(until))
        # Written once, so that every body is parsed once.
        S.parse_responses(new, feed).write.parquet(f"{store.folder}/fetches/run={run}/{feed.name}")
        parsed[feed.name] = spark.read.parquet(f"{store.folder}/fetches/run={run}/{feed.name}")
    reduce(DataFrame.unionByName, [S.rejects(parsed[f.name], f).drop("start_date") for f in FEEDS]).write.parquet(f"{store.folder}/quarantine/run={run}")

    latest = reduce(DataFrame.unionByName, [p.select(F.max("fetched_at").alias("at")) for p in parsed.values()]).agg(F.max("at")).first()[0]
    fresh = _in_parts(_fresh_readings(parsed), F.col("time"), store.buckets)
    touched = [tuple(r) for r in fresh.select("month", "bucket").distinct().collect()]
    if touched:
        kept = store.read(spark, "readings", touched)
        rows = fresh.drop("month", "bucket")
        merged = (rows if kept is None else rows.unionByName(kept)).groupBy("location_id", "time").agg(*[F.max(f.name).alias(f.name) for f in FEEDS])
        _write(_in_parts(merged, F.col("time"), store.buckets), f"{store.folder}/readings/run={run}")
    now = Store(store.folder, store.parts | {p: run for p in touched}, until or max(filter(None, (latest, store.taken_until)), default=None), landed,
                last_settled(as_of) + dt.timedelta(days=SETTLE_DAYS), store.buckets)
    if touched:
        rows = now.read(spark, "readings", touched).where(F.col("air").isNotNull() & F.col("weather").isNotNull()).select("location_id", "time", "weather.*", "air.*")
        daily = R.drop_incomplete(R.daily_rollup(rows, hours=None)).select("location_id", "date", *DAILY_MEASURES)
        _write(_in_parts(daily, F.col("date"), store.buckets), f"{store.folder}/days/run={run}")
    index = [(m, b, r, None, None, None, None) for (m, b), r in now.parts.items()]
    publish(spark.createDataFrame([*index, (None, None, None, now.taken_until, landed, now.as_of, now.buckets)], INDEX).coalesce(1), root, "stored_index")

    # Days also appear because they have settled since the last run.
    settled = store.as_of and last_settled(store.as_of)
    settling = [p for p in now.parts if settled and settled < last_settled(as_of) and p[0] >= settled.year * 100 + settled.month]
    compared = sorted({*touched, *settling})
    return changed_days(days(land, store, store.as_of or as_of, compared), days(land, now, as_of, compared))


def refresh_stored_history(spark: SparkSession, root: str, previous_run: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc),
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the stored tables as of ``previous_run``, fold in all later fetches, and list the days that changed by that."""
    refresh(spark, root, previous_run, as_of, start_over=True)
    return refresh(spark, root, as_of=as_of)
