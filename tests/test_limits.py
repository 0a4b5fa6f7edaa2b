"""Yearly limits against plain loops, on the odd tables and on made-up smog."""

import datetime as dt
import random

import pytest

from aircast.plans import history, limits


def plain(rows):
    """(location, time, {pollutant: value}) to {(location, year, rule): (value, met, hours)}."""
    series = {}
    for place, time, values in rows:
        for p, v in values.items():
            if v is not None and time.minute == time.second == 0:
                series.setdefault((place, p), {})[time] = v
    out = {}
    for (place, p), own in series.items():
        for year in {t.year for t in own}:
            here = {t: v for t, v in own.items() if t.year == year}
            days = {}
            for t, v in here.items():
                days.setdefault(t.date(), []).append((t, v))
            found = {}
            if p in ("pm10", "no2", "pm2_5"):
                found[f"{p}_year"] = sum(here.values()) / len(here)
            if p == "no2":
                found["no2_hour"] = sum(v > 200 for v in here.values())
            if p == "pm10" and (full := [d for d in days.values() if len(d) >= 18]):
                found["pm10_day"] = sum(round(sum(v for _, v in d) / len(d), 6) > 50 for d in full)
            if p == "o3":
                tops = []
                for d in days.values():
                    spans = [[own[t - dt.timedelta(hours=k)] for k in range(8) if t - dt.timedelta(hours=k) in own] for t, _ in d]
                    tops += [max(means)] if (means := [round(sum(s) / len(s), 6) for s in spans if len(s) >= 6]) else []
                if tops:
                    found["o3_8h"] = sum(m > 120 for m in tops)
            out |= {(place, year, rule): (v, int(v <= limits.ALLOWED[rule]), len(here)) for rule, v in found.items()}
    return out


def check(found, rows):
    found, want = {(r.location_id, r.year, r.rule): (r.value, r.met, r.hours) for r in found}, plain(rows)
    assert found.keys() == want.keys()
    assert all(found[k][0] == pytest.approx(want[k][0]) and found[k][1:] == want[k][1:] for k in want)


def test_made_up_smog(spark):
    r = random.Random(9)
    start = dt.datetime(2023, 11, 20)
    rows = [(p, start + dt.timedelta(hours=h, minutes=30 * (h % 50 == 0)), {m: r.choice([None, r.uniform(-1, 2 * mean)] if r.random() < 0.3 else [r.uniform(0, 2 * mean)])
             for m, mean in (("pm10", 50), ("pm2_5", 25), ("no2", 110), ("o3", 120))}) for p in (1, 2) for h in range(24 * 80) if r.random() < 0.9]
    rows += [(3, start, {"pm10": 1.0, "pm2_5": None, "no2": None, "o3": 500.0})]
    table = spark.createDataFrame([(p, t, *v.values()) for p, t, v in rows], "location_id long, time timestamp_ntz, pm10 double, pm2_5 double, no2 double, o3 double")
    check(limits.limits(table).collect(), rows)


def test_odd_tables(spark, odd):
    hours = history.latest_air_hours(spark, odd).collect()
    check(limits.yearly_limits_report(spark, odd).collect(), [(r.location_id, r.time, {m: r[m] for m in ("pm10", "pm2_5", "no2", "o3")}) for r in hours])
