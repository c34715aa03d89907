"""The crawl's archive listing: one archive path per text line.

The listing ships as a (usually gzip-compressed) text file.  ``read_listing``
reads it with Spark's text source, which decompresses ``.gz`` by suffix, and
numbers the lines in file order whether the file is read in one split
(gzip) or several (plain text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.functions.text import file_name, name_stem, strip_one_cr


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Listing text file (plain or gzip) → ``(line_no, archive_path)`` raw lines.

    Lines are split at LF only, so a CR before it stays in the line, exactly
    as in a listing table; ``clean_listing`` removes it. ``line_no`` is the
    0-based position in file order: each row's position inside its input
    split plus the number of lines in the splits before it (one small
    aggregate over the splits, not a global sort).
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("archive_path"),
    )
    sizes = raw.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # monotonically_increasing_id puts the split index in the upper 31 bits.
    local = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    return raw.join(F.broadcast(offsets), "_part").select(
        (F.col("_off") + local).alias("line_no"), "archive_path")


def clean_listing(listing: DataFrame) -> DataFrame:
    """One row per listing line: one trailing CR removed, empty lines dropped.

    Nothing else is trimmed, so a path with a trailing blank stays distinct.
    """
    return (
        listing.select("line_no", strip_one_cr("archive_path").alias("archive_path"))
        .where(F.col("archive_path") != "")
    )


def first_n(listing: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cleaned lines with the smallest line numbers (a sample run)."""
    return clean_listing(listing).orderBy("line_no").limit(n)


def distinct_paths(listing: DataFrame) -> DataFrame:
    """Each listed path once, with its first line number and how often it is listed."""
    return clean_listing(listing).groupBy("archive_path").agg(
        F.min("line_no").alias("first_line_no"),
        F.count(F.lit(1)).alias("n_listed"),
    )


def with_output_names(paths: DataFrame) -> DataFrame:
    """Add file name, stem and the extract output name of each archive path."""
    return (
        paths.withColumn("file_name", file_name("archive_path"))
        .withColumn("stem", name_stem("file_name"))
        .withColumn("output_name", F.concat(F.lit("extract/"), F.col("stem"), F.lit("_extract")))
    )
