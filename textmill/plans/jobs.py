"""The whole extraction job over archive records, and its restartable form.

``archive_extracts`` is the batch job: the listed archives' response
records → validation stages → HTTP bodies → paragraphs, classes, context →
main text per record.  ``archive_text_extract`` also writes one framed text
output per archive; ``incremental_archive_extract`` processes only archives
that have no finished output yet, a group of outputs at a time, so a rerun
after a stop redoes at most one group and ends with the same outputs.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions.http import STAGE_OK, http_body, payload_text
from textmill.functions.text import file_name, name_stem
from textmill.operators import records as R
from textmill.operators.archives import EXTRACT_DIR, listed_paths, output_names
from textmill.operators.classify import AS_SHIPPED, NAMED, Preset
from textmill.operators.extract import classified_paragraphs, extract_pages, page_contents
from textmill.session import partitions_by_size, read_table, shared_scratch
from textmill.sinks.framed import write_framed_outputs, write_framed_text
from textmill.sinks.warc import write_warc_files
from textmill.sources.warc import read_archive_ends, read_warc

KEYS = ("archive_path", "record_pos")


def usable_bodies(records: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """The HTML bodies of the response records that pass every validation stage: ``archive_path, record_pos``, ``carried`` and ``body``."""
    responses = records.select(*KEYS, *carried, "warc_type", "payload", "content_length")
    ok = R.with_reject_stage(responses).where(F.col("reject_stage") == STAGE_OK)
    return ok.select(*KEYS, *carried, http_body(payload_text()).alias("body")).where(R.has_root(F.col("body")))


def record_extracts(records: DataFrame, stop_words: DataFrame, preset: Preset = AS_SHIPPED,
                    all_records: bool = True, carried: tuple[str, ...] = ()) -> DataFrame:
    """Main text of every response record that passes validation.

    Records failing a stage (truncated, not UTF-8, no header end) and bodies
    with no root element are left out; the others get ``n_bytes`` and
    ``content`` (possibly empty). With ``all_records=False`` only records
    with a non-empty text are returned, and the records are read once.
    Columns in ``carried`` come along.
    """
    return extract_pages(usable_bodies(records, carried), stop_words, preset, (*KEYS, *carried), "body", all_pages=all_records)


def texts_by_language(bodies: DataFrame, stop_words: DataFrame, preset: Preset = NAMED, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Non-empty main text of each page, judged with the stop list that fits it best, which ``lang`` names."""
    classified = classified_paragraphs(bodies, stop_words, preset, keys, "body", lang=None)
    return page_contents(classified, (*keys, "lang")).select(*keys, "lang", "n_bytes", "content")


def archive_text_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job for multilingual crawls: main texts judged with the best-fitting stop list, one framed output per language."""
    root = shared_scratch(spark, "texts-by-language")
    table = os.path.join(root, "texts")
    records = read_table(spark, data_dir, "warc_records")
    with partitions_by_size(records, "payload"):
        texts_by_language(usable_bodies(records), read_table(spark, data_dir, "stop_words")).write.parquet(table)
    texts = spark.read.parquet(table)
    write_framed_text(texts, os.path.join(root, "languages"), partition_by=("lang",))
    return texts


def archive_extracts(spark: SparkSession, data_dir: str, preset: Preset = AS_SHIPPED,
                     paths: DataFrame | None = None) -> DataFrame:
    """Non-empty main text of every response of the listed archives (or of ``paths``)."""
    if paths is None:
        paths = listed_paths(read_table(spark, data_dir, "archive_listing"))
    records = read_table(spark, data_dir, "warc_records")
    mine = records.join(paths.select("archive_path"), "archive_path", "left_semi")
    out = record_extracts(mine, read_table(spark, data_dir, "stop_words"), preset, all_records=False)
    return out.withColumn("output", F.concat(name_stem(file_name("archive_path")), F.lit("_extract")))


def _write_outputs(extracts: DataFrame, root: str) -> None:
    """One framed output file per archive name, records in file order.

    Archives of different folders can have the same name; their records then
    follow each other in one output.
    """
    write_framed_outputs(extracts, root, "output", order=KEYS)


def archive_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: listed archives → main text of each HTML response, one framed output per archive.

    The extracts are first written as a table in the shared scratch folder;
    the framed outputs are written from that table and it is returned, so
    the extraction runs once and a lost executor never forces it to rerun.
    """
    root = shared_scratch(spark, "archive-extracts")
    table = os.path.join(root, "extracts")
    with partitions_by_size(read_table(spark, data_dir, "warc_records"), "payload"):
        archive_extracts(spark, data_dir).write.parquet(table)
    extracts = spark.read.parquet(table)
    _write_outputs(extracts, os.path.join(root, "extract"))
    return extracts.select(*KEYS, F.concat(F.lit("extract/"), F.col("output")).alias("output_name"),
                           "n_bytes", "content")


def extract_bytes_per_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run report: pages with non-empty main text and its bytes per archive, named preset."""
    texts = record_extracts(read_table(spark, data_dir, "warc_records"), read_table(spark, data_dir, "stop_words"), NAMED, all_records=False)
    return texts.groupBy("archive_path").agg(
        F.count(F.lit(1)).alias("n_pages"), F.sum("n_bytes").cast("long").alias("extract_bytes"))


def latest_texts(texts: DataFrame) -> DataFrame:
    """Of the texts of each URL, the one captured last.

    Captures of one time are told apart by archive path, then position.  They
    are chosen without their texts.  ``texts`` should be a stored table, as it
    is read twice.
    """
    newest_first = F.struct((-F.unix_micros("warc_date")).alias("age"), *KEYS)
    latest = texts.groupBy("target_uri").agg(F.min(newest_first).alias("capture")).select(*(f"capture.{k}" for k in KEYS))
    return texts.join(latest, list(KEYS), "left_semi").select("target_uri", "warc_date", *KEYS, "n_bytes", "content")


def captured_texts(records: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Non-empty main text of the records that have a URL, with ``target_uri`` and ``warc_date``, named preset."""
    named = records.where(F.col("target_uri").isNotNull())
    return record_extracts(named, stop_words, NAMED, all_records=False, carried=("target_uri", "warc_date"))


def latest_text_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each URL's latest capture that has any, written as a table and read back."""
    root = shared_scratch(spark, "latest-text")
    captures, latest_path = os.path.join(root, "captures"), os.path.join(root, "latest")
    records = read_table(spark, data_dir, "warc_records")
    with partitions_by_size(records, "payload"):
        captured_texts(records, read_table(spark, data_dir, "stop_words")).write.parquet(captures)
    latest_texts(spark.read.parquet(captures)).write.parquet(latest_path)
    return spark.read.parquet(latest_path)


def _if_written(load: Callable[[], DataFrame]) -> DataFrame | None:
    """The files that ``load`` reads, or None where nothing was written yet."""
    try:
        return load()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _unfinished(spark: SparkSession, data_dir: str, done_path: str) -> DataFrame:
    """Listed archives (``archive_path``, ``output_name``) whose output is not finished.

    An output is finished when the working folder already holds its extract,
    or when an earlier run noted all its archives in ``done_path``.  Archives
    that share an output are redone together.
    """
    archives = output_names(read_table(spark, data_dir, "archive_listing")).select("archive_path", "output_name")
    present = read_table(spark, data_dir, "local_files").where(F.col("file_path").startswith(EXTRACT_DIR))
    archives = archives.join(present, archives["output_name"] == present["file_path"], "left_anti")
    done = _if_written(lambda: spark.read.parquet(done_path))
    if done is None:
        return archives
    missing = archives.join(done, "archive_path", "left_anti").select("output_name").distinct()
    return archives.join(missing, "output_name", "left_semi")


def run_incremental(spark: SparkSession, data_dir: str, root: str, preset: Preset = AS_SHIPPED, groups: int = 4) -> int:
    """Process the listed archives that have no finished output under ``root``.

    Outputs go to ``root/extract`` (one file per archive name, replaced on
    rerun).  They are made in ``groups`` parts; once a part's outputs are
    committed, its archive paths are added to ``root/done``, so that a stop
    costs the current part only.  More groups lose less, but each reads the
    record table once.  Returns the number of archives processed in this run.
    """
    done_path, scratch = os.path.join(root, "done"), shared_scratch(spark, "incremental-run")
    todo_path = os.path.join(scratch, "todo")
    group = F.pmod(F.xxhash64("output_name"), F.lit(groups)).alias("part")
    _unfinished(spark, data_dir, done_path).select("archive_path", group).write.parquet(todo_path)
    todo = spark.read.parquet(todo_path)
    for part in sorted(r["part"] for r in todo.select("part").distinct().collect()):
        paths = todo.where(F.col("part") == part).select("archive_path")
        table = os.path.join(scratch, f"extracts-{part}")
        archive_extracts(spark, data_dir, preset, paths=paths).write.parquet(table)
        _write_outputs(spark.read.parquet(table), os.path.join(root, "extract"))
        paths.write.mode("append").parquet(done_path)
    return todo.count()


def incremental_archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restartable extraction: the extracts of the working folder once every archive is done.

    Extracts that the folder already holds stay as they are, the others are
    made; a second run finds nothing to do.  One row per output: its name, its
    size, and whether this job made it.
    """
    root = shared_scratch(spark, "incremental")
    run_incremental(spark, data_dir, root)
    if run_incremental(spark, data_dir, root):
        raise RuntimeError("a rerun found archives to do again")
    extracts = os.path.join(root, "extract")
    present = output_names(read_table(spark, data_dir, "archive_listing")).select("output_name").distinct().join(
        read_table(spark, data_dir, "local_files"), F.col("output_name") == F.col("file_path"))
    finished = present.select("output_name", F.col("byte_size").cast("long").alias("output_bytes"), F.lit(False).alias("made_now"))
    files = _if_written(lambda: spark.read.format("binaryFile").load(extracts))
    if files is None:
        return finished
    made = files.select(F.concat(F.lit(EXTRACT_DIR), file_name("path")), F.col("length"), F.lit(True))
    return finished.union(made)


def warc_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the record table as gzip WARC files (one per archive), then read them back."""
    root = shared_scratch(spark, "warc-files")
    write_warc_files(read_table(spark, data_dir, "warc_records"), root).write.format("noop").mode("overwrite").save()
    return read_warc(spark, root)


ARCHIVE_END_REPORT_SQL = """WITH r AS (
  SELECT *, octet_length(payload) AS present FROM warc_records
), c AS (
  SELECT archive_path, min(record_pos) AS cut_pos FROM r WHERE present < content_length GROUP BY archive_path
)
SELECT r.archive_path, count(*) FILTER (c.cut_pos IS NULL OR r.record_pos < c.cut_pos) AS n_complete,
       c.cut_pos IS NOT NULL AS ended_early,
       min(r.record_id) FILTER (r.record_pos = c.cut_pos) AS cut_record_id,
       min(r.content_length) FILTER (r.record_pos = c.cut_pos) AS declared_bytes,
       min(r.present) FILTER (r.record_pos = c.cut_pos) AS present_bytes
FROM r LEFT JOIN c ON r.archive_path = c.archive_path GROUP BY r.archive_path, c.cut_pos"""


def archive_end_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each archive file ended, so that files cut short can be fetched again."""
    root = shared_scratch(spark, "warc-files")
    write_warc_files(read_table(spark, data_dir, "warc_records"), root).write.format("noop").mode("overwrite").save()
    return read_archive_ends(spark, root)
