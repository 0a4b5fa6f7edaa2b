"""What the jobs publish, and the reports built on it."""

import datetime as dt

import pytest

from aircast.operators import model as M
from aircast.plans import history, live, training
from aircast.plans.published import current, current_version
from aircast.sources.archive import read_daily_csv, write_daily_csv
from aircast.sources.tables import Landing


def equal(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture()
def landing(spark, small, tmp_path):
    """A copy of the small tables that a test may change."""
    for name in ("locations", "air_responses", "weather_responses", "daily_archive"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def reject_all(spark, small, folder):
    """Every fetch answered with a server error, made up for the test."""
    for name in ("air_responses", "weather_responses"):
        rows = spark.read.parquet(f"{small}/{name}.parquet")
        failed = rows.selectExpr("* except (http_status)", "cast(500 as int) as http_status").select(*rows.columns)
        failed.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_failed_collection_leaves_the_daily_tables_alone(spark, small, landing):
    daily = history.build_daily_history(spark, landing)
    assert daily.count() > 0 and equal(daily, current(spark, landing, "daily"))
    assert equal(daily, history.write_daily_csv(spark, landing))
    assert equal(daily, history.write_daily_csv(spark, landing))
    assert equal(current(spark, landing, "collection_report"), history.collection_report(spark, landing))
    kept = current_version(spark, landing, "daily")
    before = daily.count()
    reject_all(spark, small, landing)
    assert history.build_daily_history(spark, landing).isEmpty()
    assert current_version(spark, landing, "daily") == kept and current(spark, landing, "daily").count() == before
    assert history.write_daily_csv(spark, landing).count() == before
    report = current(spark, landing, "collection_report")
    assert report.where("status <> 'failed' OR days <> 0 OR air_valid + weather_valid <> 0").isEmpty()
    assert current(spark, landing, "history_quarantine").where("reason <> 'http_status'").isEmpty()


def test_csv_keeps_every_text_and_number(spark, tmp_path):
    # Made-up names with all that CSV finds difficult.
    names = ["", None, 'a "b", c', "back\\slash\\", "two\nlines", "cr\r\nlf", "İzmir", '"', ",", "\\", "null", "#x", " x "]
    rows = [(i, dt.date(2024, 1, 1), *[0.1 * i + 1 / 3] * 9, 1e-17, name) for i, name in enumerate(names)]
    schema = read_daily_csv(spark, str(tmp_path)).schema
    daily = spark.createDataFrame(rows, schema)
    write_daily_csv(daily, f"{tmp_path}/daily")
    assert sorted(map(tuple, read_daily_csv(spark, f"{tmp_path}/daily").collect())) == rows
    write_daily_csv(daily.limit(0), f"{tmp_path}/none")
    assert read_daily_csv(spark, f"{tmp_path}/none").isEmpty()


def test_collection_report_counts_responses(spark, odd):
    land = Landing(spark, odd)
    valid = {name: {} for name in ("air", "weather")}
    for name, read in (("air", history.read_air_responses), ("weather", history.read_weather_responses)):
        for r in read(spark, odd).select("location_id", "response_id").distinct().collect():
            valid[name].setdefault(r.location_id, set()).add(r.response_id)
    fetched = {n: {(r.location_id, r.response_id) for r in t.select("location_id", "response_id").collect()}
               for n, t in (("air", land.air), ("weather", land.weather))}
    days = {}
    for r in history.build_daily_history(spark, odd).collect():
        days.setdefault(r.location_id, []).append(r.date)
    got = history.collection_report(spark, odd).collect()
    assert sorted(r.location_id for r in got) == sorted(r.location_id for r in land.locations.collect())
    for r in got:
        own = days.get(r.location_id, [])
        assert (r.days, r.first_date, r.last_date) == (len(own), min(own, default=None), max(own, default=None))
        for n in ("air", "weather"):
            good = len(valid[n].get(r.location_id, ()))
            assert (r[f"{n}_valid"], r[f"{n}_rejected"]) == (good, sum(i == r.location_id for i, _ in fetched[n]) - good)
        assert r.status == ("completed" if r.air_valid and r.weather_valid else "failed")


def test_pollution_episodes_match_a_day_by_day_walk(spark, odd):
    daily = sorted(history.upsert_daily_history(spark, odd).select("location_id", "date", "aqi").collect())
    last = {r.location_id: r.date for r in daily}
    runs = []
    for place, date, aqi in daily:
        if aqi is not None and aqi >= 60:
            if runs and runs[-1][0] == place and runs[-1][1][-1][0] == date - dt.timedelta(days=1):
                runs[-1][1].append((date, aqi))
            else:
                runs.append((place, [(date, aqi)]))
    want = []
    for place, days in runs:
        peak = max(a for _, a in days)
        want.append((place, days[0][0], days[-1][0], len(days), peak, min(d for d, a in days if a == peak),
                     pytest.approx(sum(a for _, a in days) / len(days)), int(days[-1][0] == last[place])))
    got = sorted(map(tuple, history.pollution_episodes(spark, odd).collect()))
    assert got and got == want


def test_forecasts_conditions_and_reports_are_published(spark, odd, tmp_path):
    path = f"{tmp_path}/model"
    with pytest.raises(FileNotFoundError):
        live.location_report(spark, odd, model_path=path)
    model, _ = training.fit_on_train(Landing(spark, odd), max_iter=2)
    M.save_model(model, path)
    forecasts = {r.response_id: r for r in live.forecast_next_day(spark, odd, path).collect()}
    assert current(spark, odd, "forecasts").count() == len(forecasts)
    assert equal(current(spark, odd, "current_conditions"), live.current_conditions(spark, odd))
    cards = {(r.response_id, r.measure): r.display for r in current(spark, odd, "condition_cards").collect()}
    requests = live.current_conditions(spark, odd).select("location_id", "requested_at", "response_id").collect()
    latest = {r.location_id: r for r in sorted(requests)}
    names = {r.location_id: r.name.strip() for r in Landing(spark, odd).locations.collect()}
    report = live.location_report(spark, odd, model_path=path).collect()
    assert {r.location_id for r in report} == set(latest) & set(names)
    for r in report:
        f = forecasts[r.response_id]
        assert (r.response_id, r.requested_at, r.city) == (latest[r.location_id].response_id, latest[r.location_id].requested_at, names[r.location_id])
        assert (r.target_date, r.forecast, r.label) == (f.target_date, f.display, f.label) and r.prediction == pytest.approx(f.prediction)
        assert all(r[m] == cards[r.response_id, m] for m in ("pm2_5", "pm10", "no2", "o3", "temp", "humidity", "wind_speed", "rain"))
    one = report[0].location_id
    assert [r.location_id for r in live.location_report(spark, odd, [one], path).collect()] == [one]
