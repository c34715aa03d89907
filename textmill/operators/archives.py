"""Archive bookkeeping: listing vs. working folder vs. records read.

The job keeps downloaded archives under ``warcs/<file name>`` and writes one
extract per archive to ``extract/<stem>_extract``; a download in progress is
``warcs/<file name>.tmp``.  These operators answer restart questions (what to
fetch, what is half-downloaded, what is stale) with joins on exact paths.
Each listing has one line per archive, so both sides of every join grow with
the crawl; Spark picks broadcast or shuffle joins from their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.sources.listing import clean_listing, with_output_names

WARCS_DIR = "warcs/"
EXTRACT_DIR = "extract/"


def listed_paths(listing: DataFrame) -> DataFrame:
    """Distinct cleaned archive paths of the listing."""
    return clean_listing(listing).select("archive_path").distinct()


def archives_to_fetch(listing: DataFrame, local_files: DataFrame) -> DataFrame:
    """Listed archives with no final local copy (temp files and extracts don't count)."""
    paths = listed_paths(listing).withColumn(
        "file_name", F.element_at(F.split("archive_path", "/", -1), -1)
    )
    have = local_files.select(F.col("file_path").alias("local_path")).where(
        F.col("local_path").startswith(WARCS_DIR)
    )
    return paths.join(
        have, F.concat(F.lit(WARCS_DIR), paths["file_name"]) == have["local_path"], "left_anti"
    ).select("archive_path", "file_name")


def interrupted_downloads(listing: DataFrame, local_files: DataFrame) -> DataFrame:
    """Listed archives with a ``.tmp`` download but no final file."""
    paths = listed_paths(listing).withColumn(
        "local_path", F.concat(F.lit(WARCS_DIR), F.element_at(F.split("archive_path", "/", -1), -1))
    )
    files = local_files.select("file_path", "byte_size", "modified_at")
    tmp = files.select(
        F.col("file_path").alias("tmp_path"),
        F.col("byte_size").alias("temp_bytes"),
        F.col("modified_at").alias("temp_modified_at"),
    )
    with_tmp = paths.join(tmp, F.concat(paths["local_path"], F.lit(".tmp")) == tmp["tmp_path"], "inner")
    final = files.select(F.col("file_path").alias("final_path"))
    return with_tmp.join(final, with_tmp["local_path"] == final["final_path"], "left_anti").select(
        "archive_path", "temp_bytes", "temp_modified_at"
    )


def run_status(listing: DataFrame, local_files: DataFrame) -> DataFrame:
    """Per listed archive: downloaded?, extract present?, extract size."""
    paths = with_output_names(listed_paths(listing))
    files = local_files.select("file_path", "byte_size")
    warcs = files.select(F.col("file_path").alias("warc_path")).where(F.col("warc_path").startswith(WARCS_DIR))
    extracts = files.select(
        F.col("file_path").alias("extract_path"), F.col("byte_size").alias("extract_bytes")
    ).where(F.col("extract_path").startswith(EXTRACT_DIR))
    out = paths.join(
        warcs, F.concat(F.lit(WARCS_DIR), paths["file_name"]) == warcs["warc_path"], "left"
    ).join(extracts, paths["output_name"] == extracts["extract_path"], "left")
    return out.select(
        "archive_path",
        F.col("warc_path").isNotNull().alias("downloaded"),
        F.col("extract_bytes").isNotNull().alias("has_extract"),
        "extract_bytes",
    )


def output_names(listing: DataFrame) -> DataFrame:
    """File name, stem and extract output name of every distinct listed path."""
    return with_output_names(listed_paths(listing)).select("archive_path", "file_name", "stem", "output_name")


def stale_extracts(listing: DataFrame, local_files: DataFrame) -> DataFrame:
    """Extract files that belong to no listed archive."""
    expected = output_names(listing).select(F.col("output_name")).distinct()
    extracts = local_files.where(F.col("file_path").startswith(EXTRACT_DIR))
    return extracts.join(expected, extracts["file_path"] == expected["output_name"], "left_anti").select(
        "file_path", "byte_size", "modified_at"
    )


def unread_listed_archives(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Listed archives no record was read from (anti join on the exact path)."""
    listed = clean_listing(listing).groupBy("archive_path").agg(F.min("line_no").alias("first_line_no"))
    read = records.select("archive_path").distinct()
    return listed.join(read, "archive_path", "left_anti")


def unlisted_record_archives(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Archives records were read from that the listing does not name."""
    per_archive = records.groupBy("archive_path").agg(F.count(F.lit(1)).alias("n_records"))
    listed = listed_paths(listing)
    return per_archive.join(listed, "archive_path", "left_anti")
