"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library is written for.  Adaptive execution
# re-plans joins and coalesces shuffle partitions from runtime sizes and splits
# skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen rows, running monthly totals) lives in RocksDB on
    # each executor's disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


# Streaming state on disk, in a bounded amount of memory; each micro-batch saves its changes only.
DISK_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": RECOMMENDED_CONF["spark.sql.streaming.stateStore.providerClass"],
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Half of it buffers writes; when many keys are new, writes wait for a smaller buffer.
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "1024",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in the ``with`` block keep their state on disk, whatever the session's settings.

    A stream restarted from a checkpoint goes on with the kind of state it began with.
    """
    before = {key: spark.conf.get(key, None) for key in DISK_STATE_CONF}
    try:
        for key, value in DISK_STATE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def build_session(master: str | None = None, app_name: str = "ledgerlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables the library writes (checkpoints, round trips, state of
    incremental loads) go under it so that every executor can read them and so
    that they outlive a lost executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if not folder and sc.master.startswith("local"):
        # A single-machine session: every task runs on this host, so a local
        # folder is shared by all of them.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and cut its lineage.

    Unlike a local checkpoint, the data survives the loss of the executors
    that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Operators that run Python on executors (``mapInPandas`` and stateful
    stream functions) call this first.  The package is zipped once per
    process and added with ``addPyFile``, which copies it to every executor.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-lib-"), "ledgerlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def staged_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` written once to a fresh folder of the shared folder and read back.

    The folder is deleted at the end of the ``with`` block, also when the job
    inside fails, so results must be written elsewhere before.
    """
    spark = df.sparkSession
    folder = new_work_folder(spark, label)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        df.write.parquet(folder)
        yield spark.read.parquet(folder)
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
