"""Session-level helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Dates derived from timestamps (arrival day, order day, hour buckets) and
    timestamp text are defined in UTC, so every job calls this first.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """Folder for checkpoints, stream state and intermediate tables.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``
    (an error is raised when it is unset). Only a local-mode session without
    one (as in tests) gets a fresh local folder, registered as its
    checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        try:
            master = spark.sparkContext.master
        except Exception:
            master = spark.conf.get("spark.master", "")
        if not str(master).startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage: jobs keep "
                               "checkpoints and intermediate tables there")
        root = tempfile.mkdtemp(prefix="cityflow-work-")
        spark.conf.set("spark.checkpoint.dir", root)
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"


def cluster_settings(target_partition_bytes: str = "256m") -> dict[str, str]:
    """Session settings these jobs are designed for on a large cluster.

    Adaptive execution sizes shuffle partitions from run-time statistics
    (coalescing small ones, splitting skewed join partitions) and turns
    sort-merge joins into broadcasts when one side proves small; the state
    store keeps streaming state off the JVM heap.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_partition_bytes,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": target_partition_bytes,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
