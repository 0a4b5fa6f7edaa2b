"""Serving values of made-up requests, worked out by hand."""

import datetime as dt

import pytest

from aircast.operators import serving as SV
from aircast.schema import HOURLY_MEASURES

DAY = dt.date(2024, 2, 28)  # a Wednesday before a leap day
WEATHER = ["temp", "humidity", "wind_speed", "wind_dir", "rain"]
SCHEMA = "response_id long, location_id long, requested_at timestamp_ntz, pos int, time timestamp_ntz, " + ", ".join(f"{m} double" for m in HOURLY_MEASURES)


def request(response, days, at=dt.datetime(2024, 2, 28, 10, 30), hours=(6, 18), **special):
    """Two readings a day from ``days``: on day n every measure is 10 n in the morning and 10 n + 2 in the evening."""
    rows = []
    for n in days:
        for k, hour in enumerate(hours):
            time = dt.datetime.combine(DAY, dt.time(hour)) + dt.timedelta(days=n)
            values = {m: 10.0 * n + 2 * k for m in HOURLY_MEASURES}
            rows.append((response, 7, at, len(rows), time, *{**values, **special.get(f"d{n}h{hour}".replace("-", "_"), {})}.values()))
    return rows


def table(spark, *requests):
    return spark.createDataFrame([row for r in requests for row in r], SCHEMA).repartition(3)


def test_target_day_is_tomorrow_or_the_last_day(spark):
    daily = SV.live_daily(table(spark, request(1, range(-5, 2)), request(2, range(-5, 1)), request(3, range(-2, 4)), request(4, [-3])))
    found = {r.response_id: r.target_date for r in SV.target_day(daily).collect()}
    assert found == {1: dt.date(2024, 2, 29), 2: DAY, 3: dt.date(2024, 2, 29), 4: dt.date(2024, 2, 25)}


def test_features_mix_weather_of_the_day_with_air_of_the_day_before(spark):
    daily = SV.live_daily(table(spark, request(1, range(-5, 2)), request(2, [-5, -4, -2, -1, 0])))
    one, two = sorted(SV.serving_features(daily).collect(), key=lambda r: r.response_id)
    # Tomorrow is day 1: means 11, rain 10 + 12; the air before it is the highest of day 0, 2.
    assert (one.location, one.month, one.day_of_year, one.is_weekend, one.target_date) == (7, 2, 60, 0, dt.date(2024, 2, 29))
    assert [one[m] for m in WEATHER] == [11, 11, 11, 11, 22]
    assert [one[m] for m in ("aqi", "aqi_lag1", "aqi_lag2", "pm10", "pm2_5", "no2", "o3")] == [2, 2, -8, 2, 2, 2, 2]
    # Without tomorrow the target is day 0; day -1 is there.
    assert (two.target_date, two.temp, two.aqi, two.aqi_lag2) == (DAY, 1, -8, -18)


def test_a_missing_day_leaves_its_features_empty(spark):
    daily = SV.live_daily(table(spark, request(1, [-5, -4, -2, 1])))
    row = SV.serving_features(daily).first()
    assert (row.temp, row.aqi, row.aqi_lag1, row.aqi_lag2) == (11, None, None, None)


def test_training_alignment_takes_everything_from_the_day_before(spark):
    daily = SV.live_daily(table(spark, request(1, range(-5, 2))))
    row = SV.serving_features(daily, "training").first()
    # Day 0: mean 1, highest 2; the AQI one and two days earlier is -8 and -18.
    assert (row.day_of_year, row.temp, row.rain, row.pm10, row.aqi, row.aqi_lag1, row.aqi_lag2) == (59, 1, 2, 2, 2, -8, -18)


def test_nearest_observation_prefers_the_earlier_of_two(spark):
    at = dt.datetime(2024, 2, 28, 12)
    found = {r.response_id: r.time.hour for r in SV.nearest_observation(
        table(spark, request(1, [0], at), request(2, [0], at + dt.timedelta(minutes=1)), request(3, [0, 1], dt.datetime(2024, 2, 28, 23)))).collect()}
    assert found == {1: 6, 2: 18, 3: 18}


def test_conditions_replace_zeros_and_gaps_but_not_negatives(spark):
    now = dict(pm10=0.0, pm2_5=None, no2=-1.0, o3=0.0, temp=0.0, rain=None)
    never = {f"d{n}h{h}".replace("-", "_"): dict(o3=0.0, temp=-3.0, rain=0.0) for n in (-2, -1) for h in (6, 18)}
    filled = table(spark, request(1, [-2, -1, 0], dt.datetime(2024, 2, 28, 6), hours=(6,), d0h6=now, **{k: v for k, v in never.items() if k.endswith("h6")}))
    positives = SV.last_positive(filled).first()
    assert (positives.pm10, positives.o3, positives.aqi) == (None, None, None)  # day -1 and -2 hold negative values only
    shown = SV.current_conditions(filled).first()
    assert (shown.pm10, shown.pm2_5, shown.no2, shown.o3, shown.temp, shown.rain) == (40, 25, -1, 60, 0, None)
    later = table(spark, request(2, [1, 2, 3], dt.datetime(2024, 3, 2, 6), hours=(6,), d3h6=dict(pm10=0.0, temp=None)))
    shown = SV.current_conditions(later).first()
    assert (shown.pm10, shown.temp, shown.pm2_5) == (20, 20, 30)


def test_report_texts(spark):
    values = dict(pm2_5=12.25, pm10=12.35, no2=0.05, o3=1234.56, temp=-0.04, humidity=None, wind_speed=2.0, rain=0.25)
    shown = spark.createDataFrame([(5, *[values.get(m) for m in HOURLY_MEASURES])], "response_id long, " + ", ".join(f"{m} double" for m in HOURLY_MEASURES))
    cards = sorted(SV.conditions_report(shown).collect(), key=lambda r: r.card)
    assert [(r.card, r.measure, r.unit) for r in cards[:2]] == [(1, "pm2_5", "µg/m³"), (2, "pm10", "µg/m³")]
    # Python rounds the exact binary value half to even too.
    assert [r.display for r in cards] == [f"{values[r.measure] or 0.0:.1f}" for r in cards]
