"""Archive records as a stream: dedup, validation counts, per-record main text.

Each query reads the record table's files as a file stream, keeps its
progress and state in a checkpoint below ``spark.checkpoint.dir`` (so a
restart resumes without double counting), runs until the available input is
consumed (``availableNow``), and returns the sink's content.

A micro-batch takes files up to a total size, so that many small files don't
make many batches, and a batch has work for every core.

State: record-id dedup keeps one entry per id, on disk, so that a batch costs
what its own records cost; for unbounded streams pass
``event_time_slack`` to bound it with a watermark on ``warc_date`` (copies
of a record carry the same capture time).  The stage counts keep one row per
stage.  Main text needs no cross-record state: every micro-batch is run
through the batch extractor with ``foreachBatch``, each batch written to its
own folder, so a replayed batch replaces its own output.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions import http as H
from textmill.operators.classify import AS_SHIPPED
from textmill.session import read_table, shared_scratch

DEDUP_COLUMNS = ("record_id", "archive_path", "record_pos", "warc_type", "target_uri", "warc_date",
                 "content_length")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def record_stream(spark: SparkSession, data_dir: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """The ``warc_records`` files of ``data_dir`` as a stream; a batch takes at least one file."""
    schema = read_table(spark, data_dir, "warc_records").schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(f"{data_dir}/warc_records*.parquet")
    )


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started meanwhile keep their state in RocksDB; the default store copies all of it in memory with each batch."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def dedup_stream(stream: DataFrame, event_time_slack: str | None = None) -> DataFrame:
    """Pass each record id once."""
    s = stream.select(*DEDUP_COLUMNS)
    if event_time_slack is None:
        return s.dropDuplicates(["record_id"])
    return s.withWatermark("warc_date", event_time_slack).dropDuplicatesWithinWatermark(["record_id"])


def run_dedup(spark: SparkSession, source_dir: str, root: str, event_time_slack: str | None = None) -> DataFrame:
    """Consume the record files now in ``source_dir``; first copies go to ``root/out``.

    Progress and the seen-id state live in ``root/checkpoint``: a rerun with
    the same ``root`` reads only files that arrived since and still drops
    ids seen before the restart.
    """
    out = os.path.join(root, "out")
    stream = dedup_stream(record_stream(spark, source_dir), event_time_slack)
    w = stream.writeStream.format("parquet").option("path", out).outputMode("append")
    with state_on_disk(spark):
        _run(w, os.path.join(root, "checkpoint"))
    return spark.read.parquet(out)


def streaming_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records arriving as a stream, each record id passed on once."""
    return run_dedup(spark, data_dir, shared_scratch(spark, "stream-dedup"))


def stage_counts(stream: DataFrame) -> DataFrame:
    """Running count of response records per validation stage."""
    return (
        stream.where(H.is_response("warc_type"))
        .select(H.reject_stage().alias("reject_stage"))
        .groupBy("reject_stage").agg(F.count(F.lit(1)).alias("n_records"))
    )


def run_stage_counts(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Consume the record files now in ``source_dir`` and publish the stage counts.

    The running counts are streaming state in ``root/checkpoint``; each
    micro-batch replaces the published table ``root/out`` with the complete
    counts, so a batch replayed after a failure writes the same table again
    and a restart continues from the stored counts without double counting.
    """
    out = os.path.join(root, "out")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    w = stage_counts(record_stream(spark, source_dir)).writeStream.outputMode("complete").foreachBatch(publish)
    _run(w, os.path.join(root, "checkpoint"))
    return spark.read.parquet(out)


def streaming_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation stage counts kept up to date while records arrive."""
    return run_stage_counts(spark, data_dir, shared_scratch(spark, "stream-stages"))


def streaming_archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each response record, emitted batch by batch as records arrive."""
    from textmill.plans.jobs import record_extracts

    root = shared_scratch(spark, "stream-extract")
    out = os.path.join(root, "out")
    stop_words = read_table(spark, data_dir, "stop_words")

    def extract(batch: DataFrame, batch_id: int) -> None:
        result = record_extracts(batch, stop_words, AS_SHIPPED, all_records=False)
        result.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    stream = record_stream(spark, data_dir).where(H.is_response("warc_type"))
    _run(stream.writeStream.foreachBatch(extract), os.path.join(root, "checkpoint"))
    return spark.read.parquet(out).select("archive_path", "record_pos", "n_bytes", "content")
