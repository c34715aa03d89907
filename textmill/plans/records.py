"""Jobs over the archive record table: selection, validation, reports.

Each function takes a session and the folder holding ``warc_records`` (and
``stop_words`` where named) and returns a DataFrame.  ``*_SQL`` constants are
the same results in plain SQL over tables of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.functions.entities import decode_html_references
from textmill.functions.http import sniff_charset
from textmill.operators import records as R
from textmill.operators.tokens import KIND_OPEN, enclosing_media, has_src, html_tokens, src_value
from textmill.session import read_table, shared_scratch
from textmill.sources.stopwords import stop_word_sets as _stop_word_sets


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warc_records")


RESPONSE_RECORDS_SQL = """SELECT archive_path, record_pos, record_id, warc_type, target_uri,
       octet_length(payload) AS payload_bytes
FROM warc_records WHERE warc_type IN ('response', 'continuation')"""


def response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that carry an HTTP response."""
    return R.response_summary(_records(spark, data_dir))


UTF8_RESPONSES_SQL = """SELECT archive_path, record_pos, decode(payload) AS response FROM warc_records
WHERE warc_type IN ('response', 'continuation') AND octet_length(payload) >= content_length
  AND try(decode(payload)) IS NOT NULL"""


def utf8_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete responses whose payload is valid UTF-8, as text."""
    return R.utf8_responses(_records(spark, data_dir))


# Valid, complete responses cut at the first CR LF CR LF.
_BODIES = """utf AS (
  SELECT archive_path, record_pos, decode(payload) AS response FROM warc_records
  WHERE warc_type IN ('response', 'continuation') AND octet_length(payload) >= content_length
    AND try(decode(payload)) IS NOT NULL
), cut AS (
  SELECT archive_path, record_pos, response,
         position((chr(13) || chr(10) || chr(13) || chr(10)) IN response) AS p FROM utf
), bodies AS (
  SELECT archive_path, record_pos, substr(response, 1, p - 1) AS header, substr(response, p + 4) AS body
  FROM cut WHERE p > 0
)"""

HTTP_BODY_SPLIT_SQL = f"""WITH {_BODIES}
SELECT archive_path, record_pos, header, body, strlen(body) AS body_bytes FROM bodies"""


def http_body_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and body of each valid response (first CR LF CR LF)."""
    return R.http_bodies(_records(spark, data_dir))


_STAGE = """CASE WHEN octet_length(payload) < content_length THEN 'truncated'
     WHEN try(decode(payload)) IS NULL THEN 'from_utf8'
     WHEN position((chr(13) || chr(10) || chr(13) || chr(10)) IN decode(payload)) = 0 THEN 'no_header_end'
     ELSE 'ok' END"""

RECORD_REJECT_REPORT_SQL = f"""SELECT reject_stage, count(*) AS n_records FROM (
  SELECT {_STAGE} AS reject_stage FROM warc_records WHERE warc_type IN ('response', 'continuation')
) GROUP BY reject_stage"""


def record_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many response records fall out at each validation stage.

    The rejected records themselves are set aside, with their stage, in a
    folder below the session's checkpoint folder.
    """
    records = _records(spark, data_dir)
    R.write_rejected(records, shared_scratch(spark, "rejected-records"))
    return R.reject_report(records)


REJECT_STAGE_BY_ARCHIVE_SQL = f"""SELECT archive_path, reject_stage, count(*) AS n_records FROM (
  SELECT archive_path, {_STAGE} AS reject_stage FROM warc_records
  WHERE warc_type IN ('response', 'continuation')
) GROUP BY archive_path, reject_stage"""


def reject_stage_by_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation stage counts per archive file."""
    return R.reject_report_by_archive(_records(spark, data_dir))


TRUNCATED_RECORDS_SQL = """SELECT archive_path, record_pos, record_id, warc_type, content_length,
       octet_length(payload) AS payload_bytes, content_length - octet_length(payload) AS missing_bytes
FROM warc_records WHERE octet_length(payload) < content_length"""


def truncated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records cut short by a truncated archive file."""
    return R.truncated_records(_records(spark, data_dir))


DUPLICATE_RECORD_REMOVAL_SQL = """SELECT record_id, archive_path, record_pos, warc_type, target_uri, warc_date,
       content_length, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY archive_path, record_pos) AS rn FROM warc_records
) WHERE rn = 1"""


def duplicate_record_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record id once (smallest archive path, then position)."""
    return R.dedup_records(_records(spark, data_dir))


ARCHIVE_RECORD_SUMMARY_SQL = """SELECT archive_path, count(*) AS n_records, count(DISTINCT record_id) AS n_distinct_ids,
       count(*) FILTER (WHERE warc_type IN ('response', 'continuation')) AS n_responses,
       sum(octet_length(payload)) AS payload_bytes, min(warc_date) AS first_date, max(warc_date) AS last_date,
       bool_or(octet_length(payload) < content_length) AS truncated
FROM warc_records GROUP BY archive_path"""


def archive_record_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive file: counts, bytes, time range, truncation."""
    return R.archive_summary(_records(spark, data_dir))


_S = "[\\t\\n\\x0B\\f\\r ]"
_Q = "['\"]?"
_CHARSET_RX = [
    f"(?i)meta{_S}+http-equiv={_Q}content-type{_Q}{_S}+content={_Q}[^'\"]*charset=([^'\"]+)",
    f"(?i)meta{_S}+content={_Q}[^'\"]*charset=([^'\"]+){_Q}{_S}+http-equiv={_Q}content-type{_Q}",
    f"(?i)meta{_S}+http-equiv={_Q}charset{_Q}{_S}+content={_Q}([^'\"]+)",
    f"(?i)meta{_S}+content={_Q}([^'\"]+){_Q}{_S}+http-equiv={_Q}charset{_Q}",
    f"(?i)meta{_S}+charset={_Q}([^'\"]+)",
]
CHARSET_SNIFF_SQL = f"""WITH {_BODIES}
SELECT archive_path, record_pos, COALESCE({", ".join("NULLIF(regexp_extract(body, '" + rx.replace("'", "''") + "', 1), '')" for rx in _CHARSET_RX)}, '') AS charset
FROM bodies"""


def charset_sniff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charset declared in the meta tags of each response body ('' if none)."""
    bodies = R.http_bodies(_records(spark, data_dir))
    return bodies.select("archive_path", "record_pos", sniff_charset(F.col("body")).alias("charset"))


def rootless_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response bodies with no root element, rejected before paragraph work."""
    return R.rootless_bodies(R.http_bodies(_records(spark, data_dir)))


def _body_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    bodies = R.http_bodies(_records(spark, data_dir)).select("archive_path", "record_pos", "body")
    return html_tokens(bodies, keys=("archive_path", "record_pos"), html="body")


def image_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One <IMAGE>src</IMAGE> mark per img tag with a src attribute, per body."""
    t = _body_tokens(spark, data_dir)
    imgs = t.where((F.col("kind") == KIND_OPEN) & (F.col("name") == "img") & has_src(F.col("token")))
    w = Window.partitionBy("archive_path", "record_pos").orderBy("seq")
    src = decode_html_references(src_value(F.col("token")))
    return imgs.select(
        "archive_path", "record_pos", (F.row_number().over(w) - 1).cast("int").alias("img_idx"), src.alias("src")
    ).withColumn("marker", F.concat(F.lit("<IMAGE>"), F.col("src"), F.lit("</IMAGE>")))


def media_markers_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video/audio marks: one per <source src> inside a video or audio element."""
    t = _body_tokens(spark, data_dir)
    page = Window.partitionBy("archive_path", "record_pos").orderBy("seq")
    kind, name = F.col("kind"), F.col("name")
    state = enclosing_media(kind, name, page.rowsBetween(Window.unboundedPreceding, -1))
    t = t.withColumn("media", state)
    marks = t.where((kind == KIND_OPEN) & (name == "source") & has_src(F.col("token"))
                    & F.col("media").isin("video", "audio"))
    tag = F.upper(F.col("media"))
    src = decode_html_references(src_value(F.col("token")))
    return marks.select(
        "archive_path", "record_pos",
        (F.row_number().over(page) - 1).cast("int").alias("media_idx"),
        F.col("media").alias("kind"), src.alias("src"),
        F.concat(F.lit("<"), tag, F.lit(">"), src, F.lit("</"), tag, F.lit(">")).alias("marker"),
    )


STOP_WORD_SETS_SQL = "SELECT DISTINCT lang, word FROM stop_words"


def stop_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-word lists as exact, case-sensitive sets per language."""
    return _stop_word_sets(read_table(spark, data_dir, "stop_words"))
