"""Session settings and shared-folder helpers used by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """All times in this library are naive UTC; render and parse them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables, checkpoints or stream state put them under this
    folder so that every executor can reach them and they survive executor loss.
    Only a local session without the setting gets a private folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for this job"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="venuespread-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store for new streams unless the session chose a provider.

    Stream state here (snapshot keys, seen response ids) can outgrow executor
    memory; RocksDB keeps it on local disk with the checkpoint as the durable
    copy.  A provider set explicitly in the session is left alone.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, _DEFAULT_STATE_STORE) == _DEFAULT_STATE_STORE:
        spark.conf.set(key, _ROCKSDB_STATE_STORE)


_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prefer_small_batches(spark: SparkSession) -> None:
    """Send rows to Python two megabytes at a time unless the session chose a size.

    Spark otherwise sends up to 10,000 rows at once.  With long texts each task
    then holds several copies of tens of megabytes, outside the heap and in its Python worker.
    """
    if _ARROW_BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(_ARROW_BATCH_BYTES, str(2 << 20))
