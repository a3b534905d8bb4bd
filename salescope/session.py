"""Where jobs keep their checkpoints and written tables.

Streaming checkpoints, result stores and lineage cuts must live in a folder
that every executor and the Spark driver can reach. On a cluster that is the
folder named by ``spark.checkpoint.dir``; it is read from the session, never
invented. Only a local session without that setting gets a fresh temporary
folder, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    Raises on a cluster session without ``spark.checkpoint.dir``, since a
    machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception as exc:  # sessions without a local SparkContext
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set on this session") from exc
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="salescope-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set session settings for a while.

    A streaming query runs on a copy of the settings taken at its start, so it
    keeps them when the session's own values are restored right after.
    """
    previous = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def scale_settings(expected_keys: int, executor_cores: int = 4) -> dict[str, str]:
    """Session settings sized for runs with about ``expected_keys`` groups (SKUs and other keys).

    Apply them when building the session (or with ``spark-submit --conf``).
    Scans split the input into 256 MiB pieces. Aggregates shrink the data to
    about one row per key and map task before the shuffle, so the shuffle
    partition count follows the key count: roughly 1 million keys (about
    128 MiB of state or merge input) per partition, never fewer than the
    cores of 50 executors. Adaptive execution then coalesces small shuffle
    partitions and splits skewed join partitions at run time. For a
    streaming checkpoint the count is fixed when it first starts, so size it
    for the largest key count the stream will reach.
    """
    partitions = max(50 * executor_cores, -(-expected_keys // 1_000_000))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
