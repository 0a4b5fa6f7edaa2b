"""The nightly refresh resumes after a failed stage and redoes no finished stage."""

import pytest

from aircast.plans import live


def test_new_files_start_a_new_run(spark, small, tmp_path):
    folder = str(tmp_path / "landing")
    for name in ("locations", "air_responses", "weather_responses", "forecast_responses", "daily_archive"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    first = live.refresh_dir(spark, folder, "2025-01-10")
    assert live.refresh_dir(spark, folder, "2025-01-10") == first
    # A table that is written again, with the same rows, counts as new.
    rows = spark.read.parquet(f"{small}/forecast_responses.parquet")
    rows.write.mode("overwrite").parquet(f"{folder}/forecast_responses.parquet")
    assert live.refresh_dir(spark, folder, "2025-01-10") != first
