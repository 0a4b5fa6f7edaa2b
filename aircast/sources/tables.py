"""Open the landed tables of one data folder.

Each table is a Parquet dataset named ``<root>/<table>.parquet``.  Nothing is
read until an action runs, so Catalyst prunes columns and pushes filters into
the scans of whatever the caller builds on top.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.schema import AIR, FORECAST, WEATHER, Feed


class Landing:
    """The project's tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Parsed responses by feed, where a job has written them for its later steps.
        self.parsed: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def files(self, names: Sequence[str]) -> int:
        """A number for the files that the named tables consist of now; it changes when any is added or written again."""
        parts = [self.table(n).select(F.lit(n).alias("name"), "_metadata.file_path", "_metadata.file_size",
                                      "_metadata.file_modification_time") for n in names]
        return reduce(DataFrame.unionAll, parts).distinct().agg(F.bit_xor(F.xxhash64("*"))).first()[0] or 0

    def responses(self, feed: Feed) -> DataFrame:
        return self.table(f"{feed.name}_responses")

    @property
    def air(self) -> DataFrame:
        return self.responses(AIR)

    @property
    def weather(self) -> DataFrame:
        return self.responses(WEATHER)

    @property
    def forecast(self) -> DataFrame:
        return self.responses(FORECAST)

    @property
    def locations(self) -> DataFrame:
        return self.table("locations")

    @property
    def archive(self) -> DataFrame:
        return self.table("daily_archive")
