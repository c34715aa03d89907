"""Session helpers: shared scratch space, bounded broadcasts, table access."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
PARTITIONS_CONF = "spark.sql.shuffle.partitions"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def shared_folder(spark: SparkSession, name: str) -> str:
    """The folder ``name`` below the cluster's shared checkpoint dir, the same in every run.

    Written files must live on storage every executor can reach, so the
    folder is taken from ``spark.checkpoint.dir``; the library never falls
    back to a machine-local temporary folder.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that write intermediate files"
        )
    return os.path.join(base.rstrip("/"), name)


def shared_scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh shared folder for this run's intermediate files (stream checkpoints, lineage cuts)."""
    return shared_folder(spark, f"{purpose}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint dir, setting ``fallback`` only when unset.

    ``spark.checkpoint.dir`` cannot be changed on a running session, so the
    fallback goes to the context's checkpoint folder, which
    ``shared_scratch`` reads as well.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shuffle_partitions(spark: SparkSession) -> int:
    """Partition count for CPU-heavy stages after a shuffle.

    Token explodes and per-page windows cost far more than the compact
    HTML that is shuffled, so the count is fixed explicitly (adaptive
    execution would merge the small shuffle blocks into too few tasks):
    the session's shuffle partitions, at least one per core.
    """
    conf = int(spark.conf.get(PARTITIONS_CONF, "200"))
    return max(conf, spark.sparkContext.defaultParallelism)


@contextmanager
def partitions_by_size(df: DataFrame, column: str, part_bytes: int = 32 << 20) -> Iterator[None]:
    """Jobs planned and run meanwhile have a shuffle partition for every ``part_bytes`` of ``column``, and no fewer than the session's.

    What one task holds then stays the same however large the table is.
    """
    conf = df.sparkSession.conf
    before = conf.get(PARTITIONS_CONF)
    size = df.agg(F.sum(F.octet_length(column).cast("long"))).first()[0] or 0
    conf.set(PARTITIONS_CONF, str(max(int(before), -(-size // part_bytes))))
    try:
        yield
    finally:
        conf.set(PARTITIONS_CONF, before)


@contextmanager
def batches_by_size(spark: SparkSession, batch_bytes: int | None) -> Iterator[None]:
    """Jobs run meanwhile pass rows to Python in batches of about ``batch_bytes``; None leaves the session's setting."""
    before = spark.conf.get(BATCH_BYTES_CONF)
    if batch_bytes:
        spark.conf.set(BATCH_BYTES_CONF, str(batch_bytes))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_CONF, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where a costly intermediate result feeds several branches of a plan
    (a self-join would otherwise recompute it per branch). The checkpoint
    files go to the session's checkpoint folder, which must be shared
    storage on a cluster, so a lost executor does not lose them.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at shared storage before running this job")
    return df.checkpoint(eager=True)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Above the bound the frame is returned unchanged, so the join falls back
    to a shuffle join (and adaptive execution may still pick a broadcast at
    run time from measured sizes).  Only small lookup tables such as stop-word
    lists are passed here; the count is one cheap job over that table.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
