"""Training inputs and daily operators on made-up rows, worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aircast.functions.bands import band_label, risk_band
from aircast.operators import features as FT
from aircast.operators import latest as L
from aircast.operators import rollup as R
from aircast.operators import split as SP
from aircast.plans import history, training
from aircast.schema import DAILY_MEASURES

D = dt.date


def test_calendar(spark):
    days = [D(2024, 2, 29), D(2024, 12, 31), D(2023, 12, 31), D(2024, 3, 2), D(2024, 3, 4), D(2024, 3, 1)]
    found = FT.calendar_features(spark.createDataFrame([(d,) for d in days], "date date")).collect()
    expected = {d: (d.month, d.timetuple().tm_yday, int(d.weekday() >= 5)) for d in days}
    assert {r.date: (r.month, r.day_of_year, r.is_weekend) for r in found} == expected
    assert expected[D(2024, 12, 31)][1] == 366


def test_lags_step_over_missing_days(spark):
    rows = [(1, D(2024, 1, d), float(d)) for d in (1, 2, 5, 6)] + [(2, D(2024, 1, 3), 99.0)]
    found = FT.lag_and_target(spark.createDataFrame(rows, "location_id long, date date, aqi double")).collect()
    assert {(r.location_id, r.date.day): (r.aqi_lag1, r.aqi_lag2, r.target_aqi) for r in found} == {
        (1, 1): (None, None, 2), (1, 2): (1, None, 5), (1, 5): (2, 1, 6), (1, 6): (5, 2, None), (2, 3): (None, None, None)}


def test_training_rows_are_complete(spark):
    rows = [(1, D(2024, 1, d), *[float(d)] * 10) for d in (1, 2, 5, 6)]
    daily = spark.createDataFrame(rows, "location_id long, date date, " + ", ".join(f"{m} double" for m in DAILY_MEASURES))
    row, = FT.training_table(daily, label_date=True).collect()
    assert (row.date, row.aqi, row.aqi_lag1, row.aqi_lag2, row.target_aqi, row.label_date) == (D(2024, 1, 5), 5, 2, 1, 6, D(2024, 1, 6))
    assert FT.training_table(daily, require_label=False).count() == 2


def test_bands_begin_at_their_edges(spark):
    values = [None, float("nan"), -5.0, 0.0, 19.999, 20.0, 39.999, 40.0, 60.0, 79.999, 80.0, 500.0]
    found = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").select("i", risk_band(F.col("v")).alias("b")).withColumn("l", band_label(F.col("b")))
    rows = sorted(found.collect())
    assert [r.b for r in rows] == [None, None, 0, 0, 0, 1, 1, 2, 3, 3, 4, 4]
    assert {r.b: r.l for r in rows} == {None: None, 0: "Mükemmel", 1: "İyi", 2: "Orta", 3: "Kötü", 4: "Tehlikeli"}


def test_feeds_join_on_hours_that_both_have(spark):
    hour = lambda h: dt.datetime(2024, 1, 1, h)
    weather = spark.createDataFrame([(1, hour(1), 5, 1.0), (1, hour(2), 6, 2.0), (2, hour(1), 7, 3.0)], "location_id long, time timestamp_ntz, response_id long, temp double")
    air = spark.createDataFrame([(1, hour(2), 8, 4.0), (1, hour(3), 9, 5.0), (2, hour(1), 9, None)], "location_id long, time timestamp_ntz, response_id long, aqi double")
    assert sorted(map(tuple, L.join_feeds(weather, air).collect())) == [(1, hour(2), 2.0, 4.0), (2, hour(1), 3.0, None)]


def test_dense_days_fill_only_between_first_and_last(spark):
    rows = [(1, D(2024, 2, 28), 3, 1.5, 9.0), (1, D(2024, 3, 2), 4, 2.5, 8.0), (2, D(2024, 1, 1), 1, 0.5, 7.0)]
    found = R.dense_days(spark.createDataFrame(rows, "location_id long, date date, hours long, rain double, aqi double")).collect()
    assert sorted(map(tuple, found)) == [
        (1, D(2024, 2, 28), 0, 3, 1.5, 9.0), (1, D(2024, 2, 29), 1, 0, 0.0, None), (1, D(2024, 3, 1), 1, 0, 0.0, None),
        (1, D(2024, 3, 2), 0, 4, 2.5, 8.0), (2, D(2024, 1, 1), 0, 1, 0.5, 7.0)]


def test_split_counts(spark):
    rows = [(1, D(2024, 1, d)) for d in range(1, 16)] + [(2, D(2024, 1, d)) for d in range(1, 7)]
    split = SP.ordered_split(spark.createDataFrame(rows, "location long, date date"))
    # A tenth of 21 rows, rounded up, is 3: the last days of the last location.
    assert sorted(map(tuple, split.where("split = 'test'").select("location", "date").collect())) == [(2, D(2024, 1, d)) for d in (4, 5, 6)]
    assert {r.split: (r.rows, r.locations) for r in SP.split_counts(split).collect()} == {"train": (18, 2), "test": (3, 1)}
    assert {tuple(r) for r in SP.split_counts(split.limit(0)).collect()} == {("train", 0, 0), ("test", 0, 0)}


def test_reports_on_the_test_rows(spark, odd):
    rows = sorted((r.location, r.date, r.target_aqi, r.aqi) for r in training.training_table(spark, odd).collect())
    test = rows[len(rows) - -(-len(rows) // 10):]
    values = [v for r in test for v in r[2:]]
    pairs = sorted(map(tuple, training.actual_vs_predicted(spark, odd).collect()))
    assert pairs == [(*r, min(values), max(values)) for r in test]
    trace = sorted(map(tuple, training.backtest_trace(spark, odd).collect()))
    assert trace == [(i, *r) for i, r in enumerate(test[:100])]


def test_archive_with_its_registry(spark, odd):
    places = {r.location_id: r for r in spark.read.parquet(f"{odd}/locations.parquet").collect()}
    days = {(r.location_id, r.date): r for r in history.read_daily_archive(spark, odd).collect()}
    found = history.attach_location(spark, odd).collect()
    assert {(r.location_id, r.date) for r in found} == {k for k in days if k[0] in places} and len(found) == len({(r.location_id, r.date) for r in found})
    assert all((r.lat, r.lon, r.registry_order, r.name) == (p.lat, p.lon, p.registry_order, p.name.strip()) and r.aqi == days[r.location_id, r.date].aqi
               for r in found for p in [places[r.location_id]])
    chosen = next(iter(places))
    assert {r.location_id for r in history.attach_location(spark, odd, [chosen]).collect()} <= {chosen}
    first = sorted((places[i].registry_order, d, i) for i, d in days if i in places)[:5]
    assert [(r.position, r.location_id, r.date) for r in sorted(history.preview_daily(spark, odd).collect())] == [(n + 1, i, d) for n, (_, d, i) in enumerate(first)]
