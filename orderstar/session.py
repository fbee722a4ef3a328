"""Spark session defaults and the shared working folder.

Jobs that cut lineage or write intermediate tables put them under the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting (tests, a
laptop run) gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime join choice, partition
# coalescing, skew splitting), UTC session time and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keyed streaming state lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "orderstar", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session. When it is unset, a local session gets a fresh temporary
    folder; a cluster session must have it configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="orderstar-checkpoint-")
    sc.setCheckpointDir(folder)
    # setCheckpointDir creates a uniquely named subfolder; use that one.
    return (sc.getCheckpointDir() or folder).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working folder (not created here)."""
    base = spark.conf.get("spark.orderstar.output.dir", None) or checkpoint_root(spark) + "/orderstar"
    return "/".join([base.rstrip("/"), *parts])


def fresh_work_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under the shared working folder."""
    return work_path(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")


def run_concurrently(*tasks):
    """Run independent driver-side steps (each launching its own Spark jobs) at the same
    time and return their results in order. Spark schedules the jobs side by side."""
    from concurrent.futures import ThreadPoolExecutor
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
