"""Exact deduplication of texts by a 128-bit content hash.

Two texts are equal when they are the same after removing ASCII white space.
Rows are grouped by the MD5 of that content; the bytes of the contents inside
each group are then compared, so that a hash collision never joins two
different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.keys import row_key
from textmill.llm.store import stored

WHITE_SPACE = (" ", "\t", "\n", "\x0b", "\f", "\r")


def content(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for ch in WHITE_SPACE:
        out = F.replace(out, F.lit(ch), F.lit(""))
    return out


def md5_bytes(value: Column) -> Column:
    return F.unhex(F.md5(value))


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """The group of equal texts that each row belongs to, and which row stays.

    Returns one row per input row: the id, ``keep_id`` (the longest original
    text of the group, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the content.  Null and blank texts are equal to the
    empty text.  Of equally long texts, one with a null id stays only where there is no other.  Rows
    that repeat an id and its text are counted each and share one decision.
    Other columns of ``docs`` are ignored.  An empty table gives no rows.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
        content(F.col(text_col)).alias("content"),
    ).withColumn("hash", content_hash(F.col("content")))
    narrow = stored(
        rows.select("id", "n_chars", "hash", F.unhex(F.sha2("content", 256)).alias("sha")), "exact-dedup-hashes"
    )

    # Equal contents merge before the shuffle, so a text with many copies is sent once per task.
    collided = stored(
        rows.select("hash", "content").distinct().groupBy("hash").count().where("count > 1").select("hash"),
        "exact-dedup-collisions",
    )
    narrow = narrow.withColumn("variant", F.lit(""))
    if not collided.isEmpty():
        told_apart = rows.join(collided, "hash", "left_semi").select(
            "id", "n_chars", "hash", F.unhex(F.sha2("content", 256)).alias("sha"), F.col("content").alias("variant")
        )
        narrow = narrow.join(collided, "hash", "left_anti").select("id", "n_chars", "hash", "sha", "variant").union(told_apart)

    # The complement turns "smallest id" into "largest" and, unlike the negative, never overflows.
    best = F.max(F.struct("n_chars", F.bitwise_not("id").alias("id")))
    groups = stored(
        narrow.groupBy("hash", "variant")
        .agg(F.count(F.lit(1)).alias("size"), F.bitwise_not(best["id"]).alias("keep"))
        .where("size > 1"),
        "exact-dedup-groups",
    )
    joined = narrow.join(groups, ["hash", "variant"], "left")
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep"))
    return joined.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns kept.

    The longest original text stays, then the smallest id; ids may be null or
    repeat.  Rows are grouped whole, and copies merge before the shuffle.
    """
    text, key = docs[text_col], row_key(docs, id_col, text_col)
    same = content(text)
    # Rows equal in id and text are told apart by their other columns.
    others = F.to_json(F.struct(*[F.when(text.isNotNull(), F.lit("")).alias(c) if c == text_col else docs[c] for c in docs.columns]))
    rank = F.struct(
        (-F.char_length(F.coalesce(text, F.lit("")))).alias("n_chars"), docs[id_col].isNull().alias("no_id"), docs[id_col].alias("id"),
        F.bitwise_not(key["first"]).alias("first"), F.bitwise_not(key["second"]).alias("second"), others.alias("others"),
    )
    rows = docs.select(md5_bytes(same).alias("hash"), same.alias("content"), rank.alias("rank"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.groupBy("hash", "content").agg(F.min_by("row", "rank").alias("row")).select("row.*")
