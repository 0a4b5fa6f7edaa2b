"""Jobs whose result SQL can state, compared with that SQL run by DuckDB."""

import math
import os

import duckdb
import pytest

from aircast.plans import audit

TABLES = ["locations", "air_responses", "weather_responses", "forecast_responses", "daily_archive"]

CHECKS = {
    "late_arrival_report": (audit.late_arrival_report, audit.LATE_ARRIVAL_REPORT_SQL),
    "duplicate_landings": (audit.duplicate_landings, audit.DUPLICATE_LANDINGS_SQL),
}


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = CHECKS[name]
    root = os.path.join(data_root, folder)
    got = job(spark, root)
    cols = got.columns
    mine = sorted(tuple(r) for r in got.collect())
    con = duck(root)
    want = sorted(con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall())
    assert len(mine) == len(want)
    for a, b in zip(mine, want):
        assert all(close(x, y) for x, y in zip(a, b)), (a, b)
