"""Session settings and the shared work folder.

Every job here is plain DataFrame / SQL / Structured Streaming code, so the
only settings that matter for correctness are the session time zone (days are
UTC calendar days) and a shared folder for checkpoints and side tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Keeps the state of streams on the executors' disks instead of the JVM heap.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Settings a production session should carry.  AQE re-plans joins against the
# small per-day tables as broadcasts at runtime and splits skewed partitions;
# RocksDB keeps the streams' de-duplication state off the JVM heap and commits
# it through a changelog.
RECOMMENDED_CONF = {
    **ROCKSDB_STATE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "velotrail", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, state and side tables live under it, so that a lost
    executor or a restarted job finds them again.  When the session names no
    checkpoint folder, a ``_checkpoints`` folder in the session's warehouse
    is used and set as the session's checkpoint folder.  That is for local
    sessions only: on a cluster the warehouse may be a local path of each
    machine, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
