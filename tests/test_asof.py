"""Nearest readings and exact ranks against plain loops."""

import datetime as dt
import random

from pyspark.sql import functions as F
from aircast.plans import audit, history, live
from aircast.schema import AIR_MEASURES, HOURLY_MEASURES


def nearest(series, at):
    """Time and value of the reading nearest to a moment, ties to the earlier."""
    return min(series, key=lambda r: (abs(r[0] - at), r[0]), default=(None, None))


def test_shown_values_beside_the_history(spark, odd):
    series = {}
    for feed in (history.latest_air_hours(spark, odd), history.latest_weather_hours(spark, odd)):
        for r in feed.collect():
            for m in set(feed.columns) & set(HOURLY_MEASURES):
                if r[m] is not None:
                    series.setdefault((r.location_id, m), []).append((r.time, r[m]))
    expected = {}
    for c in live.current_conditions(spark, odd).collect():
        for m in HOURLY_MEASURES:
            time, value = nearest(series.get((c.location_id, m), []), c.requested_at)
            expected[c.response_id, m] = (c.location_id, c.requested_at, c[m], value, time)
    found = {(r.response_id, r.measure): tuple(r)[2:] for r in audit.nearest_history_reading(spark, odd).collect()}
    assert found == expected and AIR_MEASURES[0] in {m for _, m in found}
