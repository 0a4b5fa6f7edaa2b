"""The daily table left by earlier collection runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.functions.names import trim_name
from aircast.schema import DAILY_MEASURES


def read_daily_archive(archive: DataFrame) -> DataFrame:
    """Typed daily rows, one per (location_id, date).

    ``date`` is the leading YYYY-MM-DD of the text (a time of day after a
    space is ignored); ``city`` is trimmed, case kept.  Rows landed twice
    count once.
    """
    typed = archive.select(
        "location_id",
        F.to_date(F.substring(F.trim(F.col("date")), 1, 10)).alias("date"),
        *DAILY_MEASURES,
        trim_name(F.col("city")).alias("city"))
    return typed.dropDuplicates(["location_id", "date"])


DAILY_CSV_SCHEMA = ("location_id BIGINT, date DATE, temp DOUBLE, humidity DOUBLE, wind_speed DOUBLE, "
                    "wind_dir DOUBLE, rain DOUBLE, pm10 DOUBLE, pm2_5 DOUBLE, no2 DOUBLE, o3 DOUBLE, "
                    "aqi DOUBLE, city STRING")


#: Texts keep their spaces, quotation marks, backslashes and line breaks.
CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Stands for an empty text while reading, which would otherwise turn into NULL.
EMPTY = "\0"


def write_daily_csv(daily: DataFrame, path: str) -> None:
    """Write a daily table to the new folder ``path`` as CSV; every file starts with the column names."""
    daily.write.options(**CSV_OPTIONS).csv(path)


def read_daily_csv(spark, path: str) -> DataFrame:
    """Read a daily table written by ``write_daily_csv`` with its declared types."""
    rows = spark.read.schema(DAILY_CSV_SCHEMA).options(**CSV_OPTIONS, multiLine=True, emptyValue=EMPTY).csv(path)
    return rows.withColumn("city", F.when(F.col("city") != EMPTY, F.col("city")).when(F.col("city") == EMPTY, ""))
