"""Session settings the engine's jobs are planned for.

``cluster_settings`` returns the Spark settings to start a session with on a
cluster; ``apply_runtime_settings`` sets the ones that can change on a live
session. Nothing here is required for correct results; these settings keep
the plans fast and bounded at scale:

* adaptive execution re-plans joins from runtime sizes (a small side becomes
  a broadcast, a skewed partition of a hot SKU is split) and coalesces
  small shuffle partitions;
* the session time zone is UTC, although every day rule in the engine is
  written to be independent of it;
* streaming state lives in RocksDB instead of executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_settings(executors: int, cores_per_executor: int) -> dict[str, str]:
    """Settings for a session on ``executors`` x ``cores_per_executor`` cores.

    Shuffle partitions start at three per core; adaptive execution then
    coalesces them to about 256 MB each.
    """
    cores = executors * cores_per_executor
    return {**RUNTIME_SETTINGS, "spark.sql.shuffle.partitions": str(3 * cores)}


def apply_runtime_settings(spark: SparkSession) -> None:
    """Set the runtime-changeable settings on a live session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
