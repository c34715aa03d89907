"""Streaming record jobs: results equal the batch jobs, restarts do not double count."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import ODD, SMALL
from textmill.operators.records import reject_report
from textmill.streaming.records import record_stream, run_dedup, run_stage_counts, streaming_reject_counts


def _split_records(src_dir: str, dst_dir: str) -> tuple[str, str]:
    table = pq.read_table(os.path.join(src_dir, "warc_records.parquet"))
    half = table.num_rows // 2
    first = os.path.join(dst_dir, "warc_records.parquet")
    second = os.path.join(dst_dir, "warc_records-2.parquet")
    pq.write_table(table.slice(0, half), first)
    return second, table.slice(half)


def test_stage_counts_equal_batch(spark):
    records = spark.read.parquet(f"{SMALL}/warc_records.parquet")
    want = {r.reject_stage: r.n_records for r in reject_report(records).collect()}
    got = {r.reject_stage: r.n_records for r in streaming_reject_counts(spark, SMALL).collect()}
    assert got == want


def test_stage_counts_survive_restart(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    second, rest = _split_records(ODD, str(src))
    root = str(tmp_path / "job")
    run_stage_counts(spark, str(src), root)
    pq.write_table(rest, second)  # more records arrive while the job is down
    got = {r.reject_stage: r.n_records for r in run_stage_counts(spark, str(src), root).collect()}
    records = spark.read.parquet(f"{ODD}/warc_records.parquet")
    assert got == {r.reject_stage: r.n_records for r in reject_report(records).collect()}


def test_dedup_survives_restart(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    second, rest = _split_records(ODD, str(src))
    root = str(tmp_path / "job")
    run_dedup(spark, str(src), root)
    pq.write_table(rest, second)
    out = run_dedup(spark, str(src), root)
    records = spark.read.parquet(f"{ODD}/warc_records.parquet")
    assert out.count() == records.select("record_id").distinct().count()
    assert out.select("record_id").distinct().count() == out.count()
    cols = out.columns
    assert out.exceptAll(records.select(*cols)).count() == 0


def test_dedup_with_watermark_keeps_one_copy(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    second, rest = _split_records(ODD, str(src))
    pq.write_table(rest, second)
    out = run_dedup(spark, str(src), str(tmp_path / "job"), event_time_slack="4 days")
    assert out.groupBy("record_id").count().where(F.col("count") > 1).count() == 0


def _record_files(folder, n_files: int) -> None:
    table = pq.read_table(os.path.join(ODD, "warc_records.parquet"))
    size = -(-table.num_rows // n_files)
    for k in range(n_files):
        pq.write_table(table.slice(k * size, size), folder / f"warc_records{f'-{k}' * (k > 0)}.parquet")


def test_small_files_share_a_batch(spark, tmp_path):
    _record_files(tmp_path, 5)
    sizes = {}
    for bytes_per_trigger in (1, 1 << 30):
        batches = []
        stream = record_stream(spark, str(tmp_path), bytes_per_trigger)
        query = stream.writeStream.foreachBatch(lambda batch, _: batches.append(batch.count())).trigger(availableNow=True)
        query.option("checkpointLocation", str(tmp_path / f"progress-{bytes_per_trigger}")).start().awaitTermination()
        sizes[bytes_per_trigger] = batches
    assert len(sizes[1]) == 5 and sizes[1 << 30] == [sum(sizes[1])]


def test_counts_over_many_files_take_one_batch(spark, tmp_path):
    _record_files(tmp_path, 4)
    counts = run_stage_counts(spark, str(tmp_path), str(tmp_path / "job"))
    records = spark.read.parquet(f"{ODD}/warc_records.parquet")
    assert sorted(counts.collect()) == sorted(reject_report(records).select(*counts.columns).collect())
    assert [os.path.basename(f) for f in glob.glob(str(tmp_path / "job/checkpoint/commits/*"))] == ["0"]


def test_seen_ids_are_kept_on_disk(spark, tmp_path):
    _record_files(tmp_path, 2)
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    run_dedup(spark, str(tmp_path), str(tmp_path / "job"))
    assert glob.glob(str(tmp_path / "job/checkpoint/state/0/*/*.zip"))  # RocksDB's snapshots
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_rejected_records_are_kept_with_their_stage(spark, tmp_path):
    from textmill.operators.records import write_rejected

    records = spark.read.parquet(f"{ODD}/warc_records.parquet")
    out = str(tmp_path / "rejected")
    write_rejected(records, out)
    kept = spark.read.parquet(out)
    counts = {r.reject_stage: r.n_records for r in reject_report(records).collect() if r.reject_stage != "ok"}
    assert {r.reject_stage: r["count"] for r in kept.groupBy("reject_stage").count().collect()} == counts
    assert set(kept.columns) >= {"record_id", "archive_path", "record_pos", "payload", "reject_stage"}
