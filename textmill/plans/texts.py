"""Jobs on the main texts of captures: their history, and pages in other charsets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions import http as H
from textmill.functions.charsets import decoded, encoding_name
from textmill.operators.ordered import PART, in_parts, neighbours, running_sum
from textmill.operators.records import has_root, response_records
from textmill.plans.jobs import KEYS, captured_texts, texts_by_language
from textmill.session import partitions_by_size, read_table, shared_scratch


def text_versions(captures: DataFrame, n_parts: int | None = None) -> DataFrame:
    """Every version of each URL's text: longest runs of successive captures with equal content.

    ``captures`` is a stored table of ``captured_texts``.  Texts are compared
    by their SHA-256 digests and move only once, for the first capture of each
    version.  A URL can have any number of captures.
    """
    order = ("warc_date", *KEYS)
    seen = captures.select("target_uri", *order, F.unhex(F.sha2("content", 256)).alias("digest"))
    seen = in_parts(seen, ["target_uri"], order, n_parts)
    seen = neighbours(seen, ["target_uri"], order, {"before": (F.col("digest"), False)}, PART)
    changed = F.when(F.col("digest").eqNullSafe(F.col("before")), 0).otherwise(1)
    seen = running_sum(seen, ["target_uri"], order, changed, "version_no", PART)
    versions = seen.groupBy("target_uri", "version_no").agg(
        F.min(F.struct(*order)).alias("first"), F.max("warc_date").alias("last_seen"), F.count(F.lit(1)).alias("n_captures"))
    texts = captures.select(*KEYS, "n_bytes", "content")
    return versions.select("target_uri", "version_no", F.col("first.warc_date").alias("first_seen"), "last_seen", "n_captures",
                           *(f"first.{k}" for k in KEYS)).join(texts, list(KEYS)).drop(*KEYS)


def texts_captured_once(records: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``captured_texts`` of each record id's first record.

    Later copies are left out by their texts: those are much smaller than the
    payloads, which stay where they are read.
    """
    place = F.struct(*KEYS)
    later_copies = (
        records.groupBy("record_id").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
        .join(records.select("record_id", *KEYS), "record_id").where(place > F.col("first")).select(*KEYS)
    )
    return captured_texts(records, stop_words).join(later_copies, list(KEYS), "left_anti")


def url_text_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each URL's main text with when it was seen; records written twice count once."""
    table = os.path.join(shared_scratch(spark, "text-history"), "captures")
    records = read_table(spark, data_dir, "warc_records")
    with partitions_by_size(records, "payload"):
        texts_captured_once(records, read_table(spark, data_dir, "stop_words")).write.parquet(table)
    return text_versions(spark.read.parquet(table))


def with_declared_charset(records: DataFrame) -> DataFrame:
    """The complete responses that aren't UTF-8, with ``body`` in bytes and its ``charset``, or a ``reject_reason``.

    A page's own declaration comes before that of the HTTP header.
    """
    others = response_records(records).where(~H.is_truncated() & ~H.is_valid_utf8())
    # In this charset every byte is one character, so positions are the same.
    content = F.decode("payload", "ISO-8859-1")
    in_header = F.regexp_extract(H.http_header(content), r"""(?im)^content-type:[^\r\n]*?;[\t ]*charset[\t ]*=[\t ]*["']?([^"';\s]+)""", 1)
    label = F.coalesce(F.nullif(H.sniff_charset(H.http_body(content)), F.lit("")), F.nullif(in_header, F.lit("")))
    start = F.instr(content, H.HEADER_END)
    found = others.withColumns({"label": label, "charset": encoding_name(label), "header_end": start})
    reason = (
        F.when(F.col("header_end") == 0, F.lit("no_header_end"))
        .when(F.col("label").isNull(), F.lit("no_charset"))
        .when(F.col("charset").isNull(), F.lit("unknown_charset"))
    )
    body = F.substring("payload", F.col("header_end") + len(H.HEADER_END), F.octet_length("payload"))
    return found.withColumns({"reject_reason": reason, "body": body}).drop("label", "header_end")


def other_charset_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the pages that aren't UTF-8, decoded as they declare and judged with the best-fitting stop list.

    Responses that can't be decoded are set aside whole, in a folder for each
    reason below ``undecoded``.
    """
    judged = with_declared_charset(read_table(spark, data_dir, "warc_records"))
    rejected = judged.where(F.col("reject_reason").isNotNull()).drop("body", "charset")
    rejected.write.partitionBy("reject_reason").parquet(os.path.join(shared_scratch(spark, "other-charsets"), "undecoded"))
    usable = judged.where(F.col("reject_reason").isNull())
    bodies = usable.select(*KEYS, "charset", decoded(F.col("body"), F.col("charset")).alias("body")).where(has_root(F.col("body")))
    return texts_by_language(bodies, read_table(spark, data_dir, "stop_words"), keys=(*KEYS, "charset")).select(
        *KEYS, "charset", "lang", "n_bytes", "content")
