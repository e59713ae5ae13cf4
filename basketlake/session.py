"""Session settings and the shared work folder.

Every job that stores a table or cuts lineage writes below one shared folder: the
one the cluster names in ``spark.checkpoint.dir``. A job never invents a
machine-local folder on a cluster; only a local-mode session without that setting
gets a fresh temporary folder, so tests and single-machine runs still work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_RECOMMENDED_CONF = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed join
    # partitions and turn joins into broadcasts once a side is measured small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The state of stateful streams can grow with the data; RocksDB keeps it on local disk
    # instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


# Target bytes of one shuffle partition; adaptive execution coalesces smaller ones.
PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES,
                           minimum: int = 200, maximum: int = 200_000) -> int:
    """Initial shuffle width for a job reading ``input_bytes``: enough partitions that
    each holds about ``partition_bytes``, within ``[minimum, maximum]``. Adaptive
    execution then merges the small ones, so erring high costs little while erring
    low spills; the cap keeps every map task's shuffle bookkeeping bounded (at
    100 TB a partition then holds about 512 MB, which sorts and spills in place)."""
    return min(maximum, max(minimum, -(-input_bytes // partition_bytes)))


def scale_conf(input_bytes: int) -> dict[str, str]:
    """Session settings sized for a given input volume."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def build_session(master: str | None = None, app_name: str = "basketlake",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Open (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). Only a local-mode session with neither gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="basketlake-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh, unique folder below the work root for one job run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
