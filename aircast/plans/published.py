"""Tables that jobs publish for dashboards, exports and later jobs.

Every publication writes a version of its own, and readers take the newest
complete one.  A job that fails half way, or that has nothing valid to
publish, therefore leaves the current table as it was.  Earlier versions stay
until the owner of the working folder removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.plans.store import fingerprint, table_dir


def table_folder(spark: SparkSession, root: str, name: str) -> str:
    return f"{table_dir(spark)}/published-{fingerprint(root)}/{name}"


def new_version(spark: SparkSession, root: str, name: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then list it as the table's newest version."""
    folder = table_folder(spark, root, name)
    path = f"{folder}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write(path)
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(f"{folder}/versions")
    return path


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest complete version, or None when nothing was published."""
    try:
        versions = spark.read.parquet(f"{table_folder(spark, root, name)}/versions")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return versions.agg(F.max("path")).first()[0]


def publish(df: DataFrame, root: str, name: str) -> DataFrame:
    """Make ``df`` the current version of a table of the data folder and read it back."""
    path = new_version(df.sparkSession, root, name, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The current version of a published table, or None."""
    path = current_version(spark, root, name)
    return spark.read.parquet(path) if path else None
