"""Session settings the reports rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Every period boundary (day, month, quarter) is a UTC boundary.
SESSION_TIME_ZONE = "UTC"

# Settings the jobs are designed for. The session owner applies them when building the
# session: adaptive execution re-plans joins from measured sizes, coalesces small
# shuffle partitions and splits skewed ones (hub addresses); the RocksDB state store
# keeps the streams' seen-key state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": SESSION_TIME_ZONE,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

#: Most bytes of rows in one batch for Python functions.
BATCH_BYTES = 4 << 20


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone so ``date_trunc`` cuts days at 00:00 UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


def work_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Jobs that persist state (loaders, published reports, incremental tables, stream
    checkpoints) write below it, so that a lost executor or a restarted driver finds
    the same files. A machine-local folder would not survive either, so on a cluster
    the setting is required; only a local-mode session without it gets a fresh folder
    of its own, which is then registered as its checkpoint folder.
    """
    # Spark checkpoints into a new random folder below the one it is given; that one is stable.
    root = spark.conf.get("spark.checkpoint.dir", None) or (spark.sparkContext.getCheckpointDir() or "").rpartition("/")[0]
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
                "before running jobs that keep state"
            )
        root = tempfile.mkdtemp(prefix="stakelens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_id() -> str:
    """A fresh identifier for the folders one run writes."""
    return uuid.uuid4().hex[:16]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register ``{work root}/checkpoints`` for ``DataFrame.checkpoint`` unless one is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{work_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of a few megabytes, however long their texts are.

    Spark holds a batch in several copies for each core, in its own process and in Python's;
    by default one may have 10,000 rows or 64 MB.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
