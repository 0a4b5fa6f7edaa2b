"""Validation and hourly explosion of landed responses."""

import datetime as dt
import json

from aircast.schema import AIR, FORECAST
from aircast.sources import responses as S

UTC = dt.timezone.utc


def air_body(times, **arrays):
    hourly = {"time": times, **arrays}
    return json.dumps({"latitude": 41.0, "longitude": 29.0, "utc_offset_seconds": 10800,
                       "timezone": "Europe/Istanbul", "hourly": hourly})


def full(times, value=1.0):
    return {v: [value] * len(times) for v in AIR.variables}


def landed(spark, items):
    # Made-up fetches for the test: id, status, body.
    fetched = dt.datetime(2024, 2, 1, tzinfo=UTC)
    data = [(rid, 7, fetched, dt.date(2024, 1, 1), dt.date(2024, 1, 1), status, body)
            for rid, status, body in items]
    return spark.createDataFrame(
        data, "response_id bigint, location_id bigint, fetched_at timestamp, start_date date, "
              "end_date date, http_status int, body string")


def test_reject_reasons_in_check_order(spark):
    t = ["2024-01-01T00:00", "2024-01-01T01:00"]
    short = full(t)
    short["ozone"] = [1.0]
    missing = full(t)
    del missing["pm10"]
    items = [
        (1, 200, air_body(t, **full(t))),
        (2, 429, '{"error": true, "reason": "Too many requests"}'),
        (3, 200, '{"latitude": 41.0, "hourly": {"time": ["2024-01-01T00:00"'),  # cut off
        (4, 200, "<html>bad gateway</html>"),
        (5, 200, '{"error": true}'),
        (6, 200, air_body(t, **missing)),
        (7, 200, air_body(t, **short)),
        (8, 200, air_body(["2024-01-01T00:00", "2024-13-01T01:00"], **full(t))),
        (9, 200, air_body(["2024-01-01T00:00", None], **full(t))),
        (10, None, air_body(t, **full(t))),
        # Deliberately damaged bodies, made up: other quotes, NaN, text behind the object.
        (11, 200, air_body(t, **full(t)).replace('"', "'")),
        (12, 200, air_body(t, **full(t)).replace("1.0", "NaN", 1)),
        (13, 200, air_body(t, **full(t)) + " done"),
        (14, 200, air_body(t, **full(t)) + "}"),
        (15, 200, air_body(t, **full(t)) + " \n"),
    ]
    got = dict(S.parse_responses(landed(spark, items), AIR).select("response_id", "reason").collect())
    assert got == {1: None, 2: "http_status", 3: "malformed_json", 4: "malformed_json",
                   5: "no_hourly", 6: "missing_array", 7: "length_mismatch", 8: "bad_time",
                   9: "bad_time", 10: "http_status", 11: "malformed_json", 12: "malformed_json",
                   13: "malformed_json", 14: "malformed_json", 15: None}


def test_hourly_rows_keep_nulls_and_positions(spark):
    t = ["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-01T02:00"]
    arrays = full(t, 5.0)
    arrays["pm10"] = [5.0, None, 7.0]
    raw = landed(spark, [(1, 200, air_body(t, **arrays)), (1, 200, air_body(t, **arrays))])
    out = S.hourly_rows(raw, AIR).orderBy("pos").collect()
    assert [r["pos"] for r in out] == [0, 1, 2]
    assert [r["pm10"] for r in out] == [5.0, None, 7.0]
    assert out[0]["time"] == dt.datetime(2024, 1, 1, 0, 0)


def test_live_rows_are_clipped_to_the_request_window(spark):
    times = [f"2024-01-0{d}T{h:02d}:00" for d in range(1, 5) for h in (0, 12)]
    hourly = {"time": times, **{v: [1.0] * len(times) for v in FORECAST.variables}}
    body = json.dumps({"utc_offset_seconds": 0, "hourly": hourly})
    raw = spark.createDataFrame(
        [(1, 7, dt.datetime(2024, 1, 3, 9), 1, 1, body)],
        "response_id bigint, location_id bigint, requested_at timestamp_ntz, past_days int, "
        "forecast_days int, body string")
    got = [r["time"].day for r in S.live_rows(raw, FORECAST).collect()]
    assert sorted(got) == [2, 2, 3, 3]
