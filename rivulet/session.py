"""Session helpers shared by every job.

Jobs receive the caller's ``SparkSession``; they never build their own.
Two things are required of it:

* the session time zone is UTC, because event times are stored and labelled
  in UTC (``use_utc``);
* a shared folder for job outputs and streaming checkpoints.  It is taken
  from ``spark.checkpoint.dir``; when that is unset, it lies in the
  warehouse folder, which a cluster shares as well.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings these jobs are designed for on a large cluster; pass them to the
# session builder (``SparkSession.builder.config(map=CLUSTER_SETTINGS)``).
# Adaptive execution sizes shuffle partitions from measured data, splits
# skewed join partitions and turns joins into broadcasts once a side is
# measured small; RocksDB keeps streaming state off the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; below the warehouse when unset."""
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/rivulet/{job}/{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")
