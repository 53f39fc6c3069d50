"""Session settings and the shared working folder.

Jobs that write tables or cut lineage use the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system such as HDFS or an object
store), never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the plans are written for: adaptive execution re-plans joins from
# runtime sizes (broadcast only below the measured threshold, split skewed
# partitions), and timestamps are read and printed in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (latest version per report) on local disk rather than executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the plans assume."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared working folder for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory), which on a cluster names a shared folder. Where neither is
    set, a ``_apportion`` folder under the session's warehouse directory
    (the cluster's shared table location) is used and registered as the
    checkpoint directory; a cluster session whose warehouse is a local
    ``file:`` path is refused, since a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        local_master = spark.sparkContext.master.startswith("local")
        if not local_master and warehouse.startswith("file:"):
            raise ValueError("set spark.checkpoint.dir to a shared folder (HDFS, object store)")
        root = f"{warehouse.rstrip('/')}/_apportion"
    root = root.rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def fresh_output_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
