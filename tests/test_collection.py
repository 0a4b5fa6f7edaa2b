"""Latest-fetch merge, joined hours and the daily table against brute-force versions."""

import json
import math

import pandas as pd

from aircast.plans import history
from aircast.schema import AIR, DAILY_AGGREGATES, DAILY_MEASURES, WEATHER
from aircast.sources import responses as S
from aircast.sources.tables import Landing


def exploded(spark, root, feed):
    """Hourly rows of valid responses, computed in pandas straight from the bodies."""
    land = Landing(spark, root)
    valid = S.parse_responses(land.responses(feed), feed).where("reason IS NULL") \
        .select("response_id").distinct()
    raw = land.responses(feed).join(valid, "response_id").select(
        "response_id", "location_id", "fetched_at", "body").toPandas()
    out = []
    for r in raw.itertuples():
        h = json.loads(r.body)["hourly"]
        for pos, t in enumerate(h["time"]):
            row = {"response_id": r.response_id, "location_id": r.location_id,
                   "fetched_at": r.fetched_at, "pos": pos, "time": pd.Timestamp(t)}
            for v, m in feed.variables.items():
                row[m] = h[v][pos]
            out.append(row)
    return pd.DataFrame(out)


def brute_latest(df, feed):
    df = df.sort_values(["location_id", "time", "fetched_at", "response_id", "pos"])
    # tail, not last(): last() would skip missing values column by column.
    return df.groupby(["location_id", "time"]).tail(1)[
        ["location_id", "time", *feed.measures, "response_id"]]


def same(a, b):
    return (a is None and b is None) or (a is not None and b is not None and
                                         (a == b or (isinstance(a, float) and math.isclose(a, b))))


def test_latest_air_hours_match_brute_force(spark, odd):
    want = brute_latest(exploded(spark, odd, AIR), AIR).set_index(["location_id", "time"])
    got = history.latest_air_hours(spark, odd).toPandas().set_index(["location_id", "time"])
    assert len(got) == len(want)
    for key, row in got.iterrows():
        for m in AIR.measures:
            a, b = row[m], want.loc[key, m]
            a = None if pd.isna(a) else a
            b = None if pd.isna(b) else b
            assert same(a, b), (key, m, a, b)


def test_daily_history_matches_brute_force(spark, small):
    hourly = history.hourly_observations(spark, small).toPandas()
    hourly = hourly[hourly["time"] >= pd.Timestamp("2023-01-01")]
    hourly = hourly[hourly["time"].dt.date <= pd.Timestamp("2025-01-05").date()]
    hourly["date"] = hourly["time"].dt.date
    agg = {m: ("sum" if k == "sum" else k) for m, k in DAILY_AGGREGATES.items()}
    daily = hourly.groupby(["location_id", "city", "date"]).agg(
        {m: ("mean" if k == "mean" else k) for m, k in agg.items()}).reset_index()
    # A sum over no values is 0; means and maxima over none are missing.
    nn = hourly.groupby(["location_id", "city", "date"])["rain"].count().reset_index(name="n")
    daily = daily.merge(nn, on=["location_id", "city", "date"])
    daily.loc[daily["n"] == 0, "rain"] = 0.0
    daily = daily.dropna(subset=DAILY_MEASURES)
    got = history.build_daily_history(spark, small).toPandas()
    assert len(got) == len(daily)
    merged = got.merge(daily, on=["location_id", "date"], suffixes=("", "_w"))
    assert len(merged) == len(got)
    for m in DAILY_MEASURES:
        assert ((merged[m] - merged[f"{m}_w"]).abs() < 1e-9).all(), m


def test_upsert_prefers_fresh_rows_and_keeps_the_rest(spark, odd):
    land = Landing(spark, odd)
    archive = history.read_daily_archive(spark, odd)
    fresh = history.build_daily_history(spark, odd)
    merged = history.upsert_daily_history(spark, odd)
    keys = ["location_id", "date"]
    assert merged.count() == merged.select(*keys).distinct().count()
    assert merged.count() == archive.select(*keys).unionByName(fresh.select(*keys)).distinct().count()
    diff = fresh.exceptAll(merged.select(*fresh.columns))
    assert diff.count() == 0
    assert land.locations.count() > 0


def test_quarantine_lists_each_rejected_response_once(spark, odd):
    q = history.quarantine_responses(spark, odd)
    assert q.count() == q.select("feed", "response_id").distinct().count()
    for feed in (AIR, WEATHER):
        bad = S.parse_responses(Landing(spark, odd).responses(feed), feed) \
            .where("reason IS NOT NULL").select("response_id").distinct().count()
        assert q.where(f"feed = '{feed.name}'").count() == bad
