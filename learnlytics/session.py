"""Session-level helpers: where jobs keep intermediate tables, and the settings they rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local-mode session without the setting (as in tests) gets a fresh folder, kept as the context's
    checkpoint folder so that every later call agrees on it. On a cluster the setting is required: a
    folder on one machine would not be seen by the executors, nor survive the loss of that machine.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getConf().get(CHECKPOINT_CONF, None)
    if not root and not context.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="learnlytics-"))
    return (root or context.getCheckpointDir().removeprefix("file:")).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def use_small_python_batches(spark: SparkSession) -> None:
    """Send rows to Python tasks in batches of about 4 MB. A batch of whole texts otherwise holds up to
    10,000 of them, and memory has it several times: while it grows, on its way, and in Python."""
    spark.conf.set(BATCH_CONF, "4m")


def use_co_partitioned_bucket_joins(spark: SparkSession) -> None:
    """Let a join on (orderid, dt, dn) reuse tables bucketed on orderid alone, without a shuffle."""
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    spark.conf.set("spark.sql.sources.bucketing.enabled", "true")
