"""Intermediate tables in the cluster's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from textmill.session import batches_by_size, shared_scratch


def stored(df: DataFrame, purpose: str, partition_by: tuple[str, ...] = (), batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    The written table is computed once however often it is read, survives the
    loss of an executor, and tells the planner its size.  Python functions in
    ``df`` get their rows in batches of about ``batch_bytes`` where that is
    given, so that long texts don't fill the memory of a task.
    """
    path = shared_scratch(df.sparkSession, purpose)
    with batches_by_size(df.sparkSession, batch_bytes):
        df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
