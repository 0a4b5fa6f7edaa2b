"""Merged summaries against the exact figures."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right

from aircast.plans import history, sketches
from aircast.schema import HOURLY_MEASURES

BEGIN = {"month": lambda t: dt.date(t.year, t.month, 1), "quarter": lambda t: dt.date(t.year, (t.month - 1) // 3 * 3 + 1, 1), "year": lambda t: dt.date(t.year, 1, 1)}


def check(found, cells):
    """``cells``: (measure, time, location, value)."""
    groups, first = {}, {}
    for m, t, place, value in cells:
        first[m] = min(first.get(m, t), t)
        for period in (*BEGIN, "all"):
            groups.setdefault((m, period, BEGIN[period](t) if period in BEGIN else None), []).append((place, value))
    groups = {(m, p, start or BEGIN["month"](first[m])): own for (m, p, start), own in groups.items()}
    found = {(r.measure, r.period, r.period_start): r for r in found}
    assert found.keys() == groups.keys()
    for key, own in groups.items():
        row, values, places = found[key], sorted(v for _, v in own), len({p for p, _ in own})
        assert row.hours == len(own)
        assert abs(row.locations - places) <= (0.05 * places if places >= 50 else 0)
        for q in (50, 90, 99):
            low, high = bisect_left(values, row[f"p{q}"]) + 1, bisect_right(values, row[f"p{q}"])
            assert low <= high, "a value that occurs"
            off = max(low - q / 100 * len(values), q / 100 * len(values) - high, 0)
            assert off <= max(0.01 * len(values), 1), (key, q)


def test_odd_tables(spark, odd):
    hourly = history.hourly_observations(spark, odd).collect()
    check(sketches.monthly_sketches(spark, odd).collect(), [(m, r.time, r.location_id, r[m]) for r in hourly for m in HOURLY_MEASURES if r[m] is not None])


def test_many_locations_and_values(spark):
    r = random.Random(6)
    rows = [(r.randrange(3000), dt.datetime(2023, 1, 1) + dt.timedelta(hours=r.randrange(17000)), r.lognormvariate(3, 1)) for _ in range(60_000)]
    table = spark.createDataFrame(rows, "location_id long, time timestamp_ntz, aqi double").selectExpr(
        "location_id", "time", "aqi", *[f"cast(null as double) {m}" for m in HOURLY_MEASURES if m != "aqi"])
    check(sketches.periods(sketches.summaries(table)).collect(), [("aqi", t, p, v) for p, t, v in rows])
