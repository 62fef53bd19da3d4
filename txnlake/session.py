"""Session settings and shared scratch locations.

Every job calls :func:`configure` so results do not depend on the caller's
session: times are UTC, ANSI mode stays on (bad casts go through ``try_*``),
and adaptive execution may re-plan joins and split skewed partitions.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Streams that remember every change keep their state on disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Sessions of a busy key are merged inside each task before the shuffle.
    "spark.sql.sessionWindow.merge.sessions.in.local.partition": "true",
    # Change messages are parsed once into all their fields. With this rule on,
    # Catalyst rewrites every field access into its own single-field parse, so
    # each message would be parsed once per field (about 20 times).
    "spark.sql.optimizer.enableJsonExpressionOptimization": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a private folder, so tests and single-machine
    runs work out of the box; on a cluster an unset directory is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnlake-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/txnlake/{label}-{uuid.uuid4().hex[:12]}"
