"""Cut lineage through tables written to the session's shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from aircast.plans.store import work_root


#: Tables to delete, for each block of ``discarding`` under way.
_discarded: list[list[str]] = []


def staged(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later stages restart from these files when an executor is lost, and
    expensive rows are not computed twice.
    """
    path = f"{work_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    for tables in _discarded:
        tables.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a table that this run has written."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def discarding(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the tables that ``staged`` writes inside the block when it ends; results must be written by then.

    A path taken off the list is kept.
    """
    tables: list[str] = []
    _discarded.append(tables)
    try:
        yield tables
    finally:
        _discarded.pop()
        for path in tables:
            delete(spark, path)
