"""Session settings the jobs rely on, and the shared work folder.

All day and hour buckets are UTC. Column expressions use epoch arithmetic
where they can, so they do not depend on the session time zone, but a few
built-ins (``hour`` after ``from_utc_timestamp``, date rendering) do, and
jobs therefore pin the session zone to UTC.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job applies to its session.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution re-plans joins and coalesces small shuffles at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Incident details may repeat a key; keep the last value instead of failing.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Python workers get texts in batches of this size, however long the texts are.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # State of streams goes to disk when it outgrows this memory, and is trimmed along with the next rows.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings to ``spark`` and return it."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared, fault-tolerant location: jobs
    cut lineage and keep intermediate tables there. Only a local session
    without the setting gets a private temporary folder, created here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="chataudit-")
    # getCheckpointDir returns this folder from now on.
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, table: str) -> str:
    """Path of a table stored as ``<folder>/<table>.parquet``."""
    return os.path.join(folder, f"{table}.parquet")
