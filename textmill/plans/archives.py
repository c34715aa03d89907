"""Jobs over the archive listing and the local working folder.

Each function takes a session and the folder holding the tables
(``archive_listing``, ``local_files``, ``warc_records``) and returns a
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
tables of the same names; the tests run them in DuckDB as a reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import archives as A
from textmill.session import read_table
from textmill.sources.listing import clean_listing, distinct_paths, first_n

# The listing with one trailing CR removed and empty lines dropped.
_CLEAN = """cleaned AS (
  SELECT line_no, regexp_replace(archive_path, '\\r$', '') AS archive_path FROM archive_listing
), clean AS (SELECT * FROM cleaned WHERE archive_path <> ''),
paths AS (
  SELECT archive_path, regexp_extract(archive_path, '([^/]*)$', 1) AS file_name FROM clean GROUP BY archive_path
), named AS (
  SELECT archive_path, file_name, split_part(file_name, '.', 1) AS stem,
         'extract/' || split_part(file_name, '.', 1) || '_extract' AS output_name FROM paths
)"""


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_listing")


def _local(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "local_files")


LISTING_LINES_SQL = f"WITH {_CLEAN} SELECT line_no, archive_path FROM clean"


def listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive listing, one row per non-empty line, CR removed."""
    return clean_listing(_listing(spark, data_dir))


LISTING_FIRST_N_SQL = f"WITH {_CLEAN} SELECT line_no, archive_path FROM clean ORDER BY line_no LIMIT 10"


def listing_first_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` listed archives, as a sample run takes them."""
    return first_n(_listing(spark, data_dir), n)


LISTING_DISTINCT_PATHS_SQL = f"""WITH {_CLEAN}
SELECT archive_path, min(line_no) AS first_line_no, count(*) AS n_listed FROM clean GROUP BY archive_path"""


def listing_distinct_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed archive once with its first line and how often it is listed."""
    return distinct_paths(_listing(spark, data_dir))


ARCHIVE_OUTPUT_NAMES_SQL = f"WITH {_CLEAN} SELECT archive_path, file_name, stem, output_name FROM named"


def archive_output_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract output name of every listed archive."""
    return A.output_names(_listing(spark, data_dir))


ARCHIVES_TO_FETCH_SQL = f"""WITH {_CLEAN}
SELECT archive_path, file_name FROM paths
WHERE 'warcs/' || file_name NOT IN (SELECT file_path FROM local_files)"""


def archives_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed archives that have no local copy yet."""
    return A.archives_to_fetch(_listing(spark, data_dir), _local(spark, data_dir))


INTERRUPTED_DOWNLOADS_SQL = f"""WITH {_CLEAN}
SELECT p.archive_path, t.byte_size AS temp_bytes, t.modified_at AS temp_modified_at
FROM paths p JOIN local_files t ON t.file_path = 'warcs/' || p.file_name || '.tmp'
WHERE 'warcs/' || p.file_name NOT IN (SELECT file_path FROM local_files)"""


def interrupted_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed archives with a temporary download file but no final file."""
    return A.interrupted_downloads(_listing(spark, data_dir), _local(spark, data_dir))


ARCHIVE_RUN_STATUS_SQL = f"""WITH {_CLEAN}
SELECT n.archive_path, w.file_path IS NOT NULL AS downloaded, e.file_path IS NOT NULL AS has_extract,
       e.byte_size AS extract_bytes
FROM named n
LEFT JOIN local_files w ON w.file_path = 'warcs/' || n.file_name
LEFT JOIN local_files e ON e.file_path = n.output_name"""


def archive_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed archive: downloaded, extract present and its size."""
    return A.run_status(_listing(spark, data_dir), _local(spark, data_dir))


STALE_EXTRACTS_SQL = f"""WITH {_CLEAN}
SELECT file_path, byte_size, modified_at FROM local_files
WHERE starts_with(file_path, 'extract/') AND file_path NOT IN (SELECT output_name FROM named)"""


def stale_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract files in the working folder that belong to no listed archive."""
    return A.stale_extracts(_listing(spark, data_dir), _local(spark, data_dir))


UNREAD_LISTED_ARCHIVES_SQL = f"""WITH {_CLEAN}
SELECT archive_path, min(line_no) AS first_line_no FROM clean
WHERE archive_path NOT IN (SELECT archive_path FROM warc_records) GROUP BY archive_path"""


def unread_listed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed archives no record was read from."""
    return A.unread_listed_archives(_listing(spark, data_dir), read_table(spark, data_dir, "warc_records"))


UNLISTED_RECORD_ARCHIVES_SQL = f"""WITH {_CLEAN}
SELECT archive_path, count(*) AS n_records FROM warc_records
WHERE archive_path NOT IN (SELECT archive_path FROM clean) GROUP BY archive_path"""


def unlisted_record_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives records were read from that the listing does not name."""
    records = read_table(spark, data_dir, "warc_records").select("archive_path")
    return A.unlisted_record_archives(_listing(spark, data_dir), records)


def sample_listing(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Distinct paths among the first ``n`` listing lines (what a sample run fetches)."""
    return first_n(_listing(spark, data_dir), n).select("archive_path").distinct().withColumn(
        "file_name", F.element_at(F.split("archive_path", "/", -1), -1)
    )
