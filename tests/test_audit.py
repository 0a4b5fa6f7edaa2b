"""Outage runs against a brute-force hourly calendar."""

import pandas as pd

from aircast.plans import audit
from aircast.plans import history as H
from aircast.schema import AIR_MEASURES, HOURLY_MEASURES, WEATHER_MEASURES
from aircast.sources.tables import Landing


def brute_force_runs(wea: pd.DataFrame, air: pd.DataFrame) -> set:
    """Walk every hour of each location's span over both feeds and cut runs of missing values."""
    cells = pd.concat([
        wea.melt(["location_id", "time"], WEATHER_MEASURES, "measure", "value"),
        air.melt(["location_id", "time"], AIR_MEASURES, "measure", "value")])
    span = pd.concat([wea[["location_id", "time"]], air[["location_id", "time"]]]) \
        .groupby("location_id")["time"].agg(["min", "max"])
    usable = {(r.location_id, r.measure, r.time) for r in cells.dropna(subset=["value"]).itertuples()}
    runs = set()
    for loc, (lo, hi) in span.iterrows():
        hours = pd.date_range(lo, hi, freq="h")
        for m in HOURLY_MEASURES:
            start = None
            for h in hours:
                if (loc, m, h) in usable:
                    if start is not None:
                        runs.add((loc, m, start, h - pd.Timedelta(hours=1)))
                        start = None
                elif start is None:
                    start = h
            if start is not None:
                runs.add((loc, m, start, hours[-1]))
    return runs


def test_missing_hour_runs_match_brute_force(spark, odd):
    land = Landing(spark, odd)
    wea = H.latest_weather(land).select("location_id", "time", *WEATHER_MEASURES).toPandas()
    air = H.latest_air(land).select("location_id", "time", *AIR_MEASURES).toPandas()
    got_df = audit.missing_hour_runs(spark, odd).toPandas()
    got = {(r.location_id, r.measure, pd.Timestamp(r.run_start), pd.Timestamp(r.run_end))
           for r in got_df.itertuples()}
    assert len(got) == len(got_df)
    assert got == brute_force_runs(wea, air)
    lengths = (got_df["run_end"] - got_df["run_start"]) / pd.Timedelta(hours=1) + 1
    assert (got_df["hours"] == lengths).all()
