"""The stored tables equal the jobs that read everything, whatever runs they were built by."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aircast.plans import history, stored, training
from aircast.sources.tables import Landing

UTC = dt.timezone.utc


def close(a, b, keys):
    """Same rows by key, values equal but for rounding."""
    key = lambda r: tuple(str(r[k]) for k in keys)
    left, right = ({key(r): r for r in df.collect()} for df in (a, b))
    assert left.keys() == right.keys()
    for k, row in left.items():
        for name, value in row.asDict().items():
            other = right[k][name]
            assert value == other or value == pytest.approx(other, rel=1e-9), (k, name)


@pytest.fixture()
def landing(spark, odd, tmp_path):
    """A copy of the odd tables that a test may add to."""
    for name in ("locations", "air_responses", "weather_responses", "daily_archive"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_runs_add_up_to_the_whole_history(spark, landing):
    land, moment = Landing(spark, landing), dt.datetime(2024, 7, 1, tzinfo=UTC)
    hourly, daily = history.observations(land).cache(), history.history(land).cache()
    early = history.daily_history_as_known_at(spark, landing, moment).cache()
    expected = {(r.location_id, r.date): r for r in daily.collect()}
    known = {(r.location_id, r.date): r for r in early.collect()}

    changes = {(r.location_id, r.date): r for r in stored.refresh_stored_history(spark, landing, moment).collect()}
    store = stored.up_to_date(land)
    close(stored.hours(land, store), hourly, ["location_id", "time"])
    close(stored.days(land, store, "2025-01-10"), daily, ["location_id", "date"])
    differ = lambda a, b: any(abs(a[m] - b[m]) > 1e-9 * max(abs(a[m]), abs(b[m])) for m in stored.DAILY_MEASURES)
    # Days that had not settled by the earlier moment were known to the first run all the same.
    for key in {k for k in expected.keys() | known.keys() if k[1] <= dt.date(2024, 6, 20)}:
        a, b = known.get(key), expected.get(key)
        kind = "added" if a is None else "removed" if b is None else "changed" if differ(a, b) else None
        row = changes.get(key)
        assert (row and row.change) == kind
        if row:
            assert (row.aqi_before, row.aqi_after) == (a and a.aqi, b and b.aqi)
    # With nothing new, nothing changes, and reports read the stored tables.
    assert stored.refresh(spark, landing).isEmpty()
    assert "/stored/days" in "".join(training.training_table(spark, landing).inputFiles())


def test_a_run_rewrites_only_what_new_fetches_touch(spark, landing):
    stored.refresh(spark, landing)
    before = stored.load(spark, landing)
    raw = spark.read.parquet(f"{landing}/air_responses.parquet").where("http_status = 200 and body like '%2024-03-%'").orderBy("response_id").limit(1)
    # The same reply, made up to arrive later once more, and a broken one.
    later = F.lit(dt.datetime(2025, 6, 1, tzinfo=UTC))
    new = raw.withColumns({"response_id": F.lit(10**12), "fetched_at": later}).unionByName(
        raw.withColumns({"response_id": F.lit(10**12 + 1), "fetched_at": later, "body": F.lit("<html>")}))
    new.write.mode("append").parquet(f"{landing}/air_responses.parquet")
    assert stored.up_to_date(Landing(spark, landing)) is None
    stored.refresh(spark, landing).collect()
    after = stored.load(spark, landing)
    written = {p for p in after.parts if after.parts[p] != before.parts.get(p)}
    assert 1 <= len(written) <= 2 and len({b for _, b in written}) == 1
    run = next(after.parts[p] for p in written)
    assert [r.response_id for r in spark.read.parquet(f"{after.folder}/quarantine/run={run}").collect()] == [10**12 + 1]
    land = Landing(spark, landing)
    with_all = stored.days(land, after, "2025-01-10")
    stored.refresh(spark, landing, start_over=True)
    close(with_all, stored.days(land, stored.load(spark, landing), "2025-01-10"), ["location_id", "date"])


def test_days_that_settle_are_reported(spark, landing):
    assert stored.refresh(spark, landing, as_of="2024-06-01").where("date > '2024-05-27'").isEmpty()
    new = stored.refresh(spark, landing, as_of="2024-07-01")
    assert new.where("change <> 'added' or date <= '2024-05-27' or date > '2024-06-26'").isEmpty()
    assert new.count() == history.history(Landing(spark, landing)).where("date > '2024-05-27' and date <= '2024-06-26'").count()


def test_nothing_landed(spark, landing):
    for name in ("air_responses", "weather_responses"):
        rows = spark.read.parquet(f"{landing}/{name}.parquet")
        spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{landing}/{name}.parquet")
    assert stored.refresh_stored_history(spark, landing).isEmpty()
    assert history.history(Landing(spark, landing)).isEmpty()
