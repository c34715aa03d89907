"""Archive records: response selection, validation stages, dedup, reports.

All of these are narrow projections and filters over the record table, or a
single aggregation keyed by archive or record id, so they scale with the
record table and push the record-type filter down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions import http as H

RECORD_COLUMNS = (
    "record_id", "archive_path", "record_pos", "warc_type", "target_uri",
    "warc_date", "content_length", "payload",
)


def response_records(records: DataFrame) -> DataFrame:
    """Rows whose type is exactly 'response' or 'continuation'; repeats stay."""
    return records.where(H.is_response("warc_type"))


def response_summary(records: DataFrame) -> DataFrame:
    """Response rows without the payload, plus its byte length."""
    return response_records(records).select(
        "archive_path", "record_pos", "record_id", "warc_type", "target_uri",
        H.payload_bytes().alias("payload_bytes"),
    )


def with_reject_stage(records: DataFrame) -> DataFrame:
    """Response rows tagged with the first validation stage they fail ('ok' if none).

    Rows keep all their columns, so a caller can set the rejected ones aside
    (``reject_stage != 'ok'``) and pass the rest to extraction.
    """
    return response_records(records).withColumn("reject_stage", H.reject_stage())


def write_rejected(records: DataFrame, path: str) -> None:
    """Set the response records that fail a stage aside, whole, with their stage.

    They are written as Parquet below ``path``, one folder per stage, so a
    bad archive can be inspected or its records reprocessed later.
    """
    rejected = with_reject_stage(records).where(F.col("reject_stage") != H.STAGE_OK)
    rejected.write.partitionBy("reject_stage").mode("overwrite").parquet(path)


def reject_report(records: DataFrame) -> DataFrame:
    """How many response records fall out at each validation stage."""
    return (
        with_reject_stage(records.select("warc_type", "payload", "content_length"))
        .groupBy("reject_stage").agg(F.count(F.lit(1)).alias("n_records"))
    )


def reject_report_by_archive(records: DataFrame) -> DataFrame:
    """The validation stage report per archive file."""
    return (
        with_reject_stage(records.select("archive_path", "warc_type", "payload", "content_length"))
        .groupBy("archive_path", "reject_stage").agg(F.count(F.lit(1)).alias("n_records"))
    )


def utf8_responses(records: DataFrame) -> DataFrame:
    """Complete response records whose payload is valid UTF-8, decoded to text."""
    return (
        response_records(records)
        .where(~H.is_truncated() & H.is_valid_utf8())
        .select("archive_path", "record_pos", H.payload_text().alias("response"))
    )


def http_bodies(records: DataFrame) -> DataFrame:
    """Valid UTF-8 responses cut at the first CR LF CR LF into header and body."""
    resp = utf8_responses(records).where(H.has_header_end(F.col("response")))
    parts = F.split(F.col("response"), H.HEADER_END, 2)
    return resp.select(
        "archive_path", "record_pos",
        parts.getItem(0).alias("header"),
        parts.getItem(1).alias("body"),
    ).withColumn("body_bytes", F.octet_length("body").cast("long"))


def truncated_records(records: DataFrame) -> DataFrame:
    """Records whose payload is shorter than the declared content length."""
    pb = H.payload_bytes()
    return records.where(H.is_truncated()).select(
        "archive_path", "record_pos", "record_id", "warc_type", "content_length",
        pb.alias("payload_bytes"),
        (F.col("content_length") - pb).alias("missing_bytes"),
    )


def dedup_records(records: DataFrame) -> DataFrame:
    """Each record id once: the copy with the smallest (archive_path, record_pos).

    The min is taken over a struct whose first fields are the sort key, so
    this is one hash aggregation with map-side partial results; a record id
    written many times never gathers its copies into one sorted group.
    """
    rest = [c for c in RECORD_COLUMNS if c not in ("record_id",)]
    best = F.min(F.struct(*[F.col(c) for c in rest])).alias("best")
    return records.groupBy("record_id").agg(best).select("record_id", *[F.col(f"best.{c}").alias(c) for c in rest])


def archive_summary(records: DataFrame) -> DataFrame:
    """Per archive: record and response counts, bytes, time range, truncation."""
    pb = H.payload_bytes()
    return records.groupBy("archive_path").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("record_id").alias("n_distinct_ids"),
        F.count(F.when(H.is_response("warc_type"), 1)).alias("n_responses"),
        F.sum(pb).cast("long").alias("payload_bytes"),
        F.min("warc_date").alias("first_date"),
        F.max("warc_date").alias("last_date"),
        F.max(H.is_truncated()).alias("truncated"),
    )


def has_root(body: F.Column) -> F.Column:
    """True when the HTML parser finds a root element in ``body``.

    A root exists as soon as the body holds one element tag or any text that
    is not ASCII blank; an empty body, or one of only blanks, comments and
    declarations, has none.
    """
    blank = r"[\t\n\f\r ]"
    # Reads only up to the first tag or text.
    return body.rlike(rf"(?s)\A(?:{blank}++|<!--.*?(?:-->|\z)|<[!?][^>]*+(?:>|\z))*+(?!{blank}).")


def rootless_bodies(bodies: DataFrame) -> DataFrame:
    """Bodies that give the HTML parser no root element, rejected at the extraction stage."""
    return bodies.where(~has_root(F.col("body"))).select(
        "archive_path", "record_pos", "body_bytes",
        F.lit("extract_content").alias("reject_stage"),
    )
