"""Where jobs keep models, tables and stream checkpoints.

Everything lives under the shared folder the session names in
``spark.checkpoint.dir``.  Only a local session may leave it unset; a folder
under its SQL warehouse then stands in.  Jobs never write to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared working folder of this session, set as the checkpoint dir."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and (own := spark.sparkContext.getCheckpointDir()):
        # Spark adds a folder of its own for every session; what later sessions look for lies beside it.
        root = re.sub(r"/[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}/?$", "", own)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_aircast"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def full_path(folder: str) -> str:
    """A data folder by one name, whatever the working folder; paths with a scheme stay as they are."""
    return folder.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", folder) else os.path.abspath(folder)


def fingerprint(folder: str) -> str:
    """Short name of a data folder, for what is kept about it."""
    return hashlib.sha1(full_path(folder).encode()).hexdigest()[:12]


def model_dir(spark: SparkSession) -> str:
    return f"{work_root(spark)}/models"


def table_dir(spark: SparkSession) -> str:
    return f"{work_root(spark)}/tables"


def stream_dir(spark: SparkSession) -> str:
    return f"{work_root(spark)}/streams"
