"""Session construction and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every payrisk session relies on: UTC wall clock, adaptive execution with skew
# handling, RocksDB for streaming state (large keyed state spills to local disk and is
# checkpointed incrementally), and no web UI.
BASE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Dimensions up to this size are broadcast; larger ones are joined by shuffle.
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "payrisk", master: str | None = None,
                  shuffle_partitions: int | None = None, max_partition_bytes: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session configured for payrisk jobs.

    On a cluster leave ``master`` unset and let the launcher decide; size
    ``shuffle_partitions`` so one shuffle partition holds roughly 128-256 MB (adaptive execution
    coalesces smaller ones), and ``max_partition_bytes`` (scan split size) so a task's input
    fits comfortably in executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if max_partition_bytes:
        conf["spark.sql.files.maxPartitionBytes"] = str(max_partition_bytes)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else one under the warehouse folder.

    Jobs put checkpoints and intermediate tables there so that a lost executor never loses
    state that lives only on its local disk.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = sc.getCheckpointDir()
        except Exception:
            root = None
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_payrisk"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/payrisk/{job}-{uuid.uuid4().hex[:12]}"
