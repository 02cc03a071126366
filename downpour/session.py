"""Session helpers: where jobs may write, and the settings the jobs are tuned for."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library is designed around. On a cluster they belong in spark-defaults or on
# spark-submit; ``local_session`` applies them for local runs and tests.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Streaming state (e.g. hourly counts that accept late rows) lives in RocksDB, off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "downpour") -> SparkSession:
    """A local session with the recommended settings and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    return _started(builder, app)


def submitted_session(app: str = "downpour") -> SparkSession:
    """The session that spark-submit set up, with its master and sizes; a local one without it."""
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        return local_session(app=app)
    return _started(SparkSession.builder, app)


def _started(builder: SparkSession.Builder, app: str) -> SparkSession:
    builder = builder.appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local session has none, a fresh local folder is created and set, so that
    ``DataFrame.checkpoint`` and the jobs below have somewhere to write. On a cluster, whose
    machines don't share such a folder, a missing setting is an error.
    """
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="downpour-checkpoints-")
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, not yet existing location under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/downpour/{name}-{uuid.uuid4().hex[:12]}"
