"""Session settings and the shared folder that jobs write to.

Jobs that write tables (cleaned catalog, placed orders, stream outputs) put them
under the cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``,
and cut long lineages with ``DataFrame.checkpoint()`` into the same folder. On a
cluster a missing setting is an error; only a local session, where one machine
is the whole cluster, falls back to a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Streaming state kept on local disk in RocksDB rather than in executor memory,
# so de-duplication and window state can grow past the heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Rows that a shuffle puts into one partition at most, about.
ROWS_PER_PARTITION = 500_000
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Lets what runs inside start shuffles of ``rows`` rows with so many partitions that each stays small.

    With a fixed number, a task's memory grows with the tables. Adaptive execution joins partitions
    that turn out small. Results must be computed inside, for instance with ``materialize``.
    """
    before = spark.conf.get(INITIAL_PARTITIONS_KEY, None)
    least = int(before or spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(INITIAL_PARTITIONS_KEY, str(max(least, -(-rows // ROWS_PER_PARTITION))))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(INITIAL_PARTITIONS_KEY)
        else:
            spark.conf.set(INITIAL_PARTITIONS_KEY, before)


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "mercato",
) -> SparkSession:
    """A local session with the settings the library is tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; the session time zone is UTC so that hour windows and dates of
    timestamps do not depend on the machine.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_DIR_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not _context_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and stream progress.

    It is ``spark.checkpoint.dir``. A local session without that setting gets
    a fresh folder of its own (one machine is the whole cluster there); any
    other session without it is an error.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or _context_checkpoint_dir(spark)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; jobs that write tables need a shared folder")
        root = tempfile.mkdtemp(prefix="mercato-")
        spark.sparkContext.setCheckpointDir(root)
        root = _context_checkpoint_dir(spark) or root
    if not _context_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes sure ``DataFrame.checkpoint()`` has the shared folder to write to."""
    shared_root(spark)


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder; jobs name a new one per run with ``fresh_path``."""
    return "/".join([shared_root(spark), "mercato", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never-used path under the shared folder, for one run's output."""
    return shared_path(spark, *parts, uuid.uuid4().hex)


def materialize(df):
    """Computes ``df`` once into the shared folder and returns a DataFrame over the result.

    For inputs that a job reads several times (statistics, then binning), so the
    upstream shuffles run once; the written copy also survives lost executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
