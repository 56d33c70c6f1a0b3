"""Where jobs write: a folder under the shared directory the cluster names.

Written tables, staged versions and streaming checkpoints all live under
the directory configured as ``spark.checkpoint.dir``, which on a cluster is
shared storage every executor can reach. Jobs read it from the session and
never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

ROOT_FOLDER = "revgrid"
# Version of the on-disk layout of written outputs and checkpoints. Raising
# it makes jobs start from fresh locations instead of resuming from outputs
# written in an older layout.
LAYOUT_VERSION = 6


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session; fails when none is set."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        cp = spark.sparkContext.getCheckpointDir()
        value = os.path.dirname(cp.rstrip("/")) if cp else None
    if not value:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return value


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable location for a named output under the shared directory."""
    return "/".join([shared_dir(spark).rstrip("/"), ROOT_FOLDER, f"layout{LAYOUT_VERSION}", *parts])


def stored(df: DataFrame) -> DataFrame:
    """Write df once to the shared checkpoint folder and read it back, so lost executors cost no replay."""
    spark = df.sparkSession
    base = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    path = f"{base.rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
