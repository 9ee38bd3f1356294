"""Session settings the jobs rely on, and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings suited to large scans and skewed keys; pass them to the builder.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Start wide and let AQE coalesce: first-level aggregates (per frame,
    # per row value) have as many keys as the input has frames or rows.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.shuffle.partitions": "2048",
    # Streamed counts keep one state row per key with no watermark, so the
    # state lives on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Frames carry pixels (a 1080p frame is about 6 MB), so Arrow batches stay small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder jobs write below: spark.checkpoint.dir.

    Jobs that cut lineage or keep state write below it. When the session
    names no checkpoint folder, a folder under the session's warehouse
    location (spark.sql.warehouse.dir, shared storage on a cluster) is used
    instead. Spark's own default for that is a local folder, which only a local
    session may use: on a cluster each executor would write to its own disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        on_disk = bool(warehouse) and (warehouse.startswith("file:") or "://" not in warehouse)
        if not warehouse or (on_disk and not spark.sparkContext.master.startswith("local")):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = f"{warehouse.rstrip('/')}/_framewise_shared"
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, spark: SparkSession, name: str):
    """Write a frame to the shared folder and read it back, cutting lineage.

    Used where a costly plan (such as inference) would otherwise run twice.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
