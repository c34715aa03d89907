"""A table of each URL's latest main text that follows a running crawl.

Archive files are taken in as they arrive in a folder, each once.  Every batch
of files adds its texts as a part of its own; a batch that is repeated after a
failure replaces its part.  Readers get the latest text of each URL out of all
parts, so the order of arrival and the size of batches make no difference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from textmill.plans.jobs import captured_texts, latest_texts
from textmill.sources.warc import read_warc
from textmill.storage import opened, qualified

TEXT_SCHEMA = "archive_path string, record_pos bigint, target_uri string, warc_date timestamp, n_bytes bigint, content string"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def arriving_files(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """The paths of the archive files below ``folder`` as a stream; their content isn't read."""
    return (
        spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
        # Files are taken in however old they are when they arrive.
        .options(recursiveFileLookup=True, pathGlobFilter="*.warc.gz", maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
        .load(folder).select("path")
    )


def take_in_archives(spark: SparkSession, folder: str, root: str, stop_words: DataFrame, files_per_batch: int = 256) -> DataFrame:
    """Take in the archives that arrived below ``folder`` since the last call, and return the table of latest texts.

    The table and the stream's progress lie below ``root``.  Archives must
    appear under their final names only when complete.  Without any, the table
    is empty.
    """
    texts = os.path.join(root, "texts")
    for path in (folder, texts):
        store, name = opened(qualified(spark, path))
        store.create_dir(name)
    below = opened(qualified(spark, folder))[1].rstrip("/") + "/"

    def take_in(batch: DataFrame, batch_id: int) -> None:
        names = [row["path"].split(below, 1)[1] for row in batch.collect()]  # at most files_per_batch
        records = read_warc(spark, folder, names).withColumnRenamed("record_seq", "record_pos")
        captured_texts(records, stop_words).write.mode("overwrite").parquet(os.path.join(texts, f"batch={batch_id}"))

    writer = arriving_files(spark, folder, files_per_batch).writeStream.foreachBatch(take_in)
    writer.option("checkpointLocation", os.path.join(root, "progress")).trigger(availableNow=True).start().awaitTermination()
    return latest_texts(spark.read.schema(TEXT_SCHEMA).parquet(texts)).withColumnRenamed("record_pos", "record_seq")
