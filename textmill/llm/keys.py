"""Removing single rows from tables whose ids may be null or repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Two 64-bit hashes of a row's id and text, ``first`` and ``second``; a null text counts as empty."""
    text = F.coalesce(docs[text_col], F.lit(""))
    return F.struct(F.xxhash64(docs[id_col], text).alias("first"), F.xxhash64(text, docs[id_col]).alias("second"))


def without_rows(docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str, repeated: DataFrame | None = None) -> DataFrame:
    """``docs`` without the rows whose ``row_key`` is in ``dropped``, all columns kept.

    Of the rows that share a key in ``repeated``, one stays: the first in
    order of all its columns, so a rerun keeps the same one.
    """
    key = row_key(docs, id_col, text_col)
    # A column name that the table doesn't have.
    name = "key" + "_" * max(map(len, docs.columns))
    if repeated is None or repeated.isEmpty():
        return docs.join(dropped.toDF(name), key == F.col(name), "left_anti")
    rows = docs.join(repeated.toDF(name), key == F.col(name), "left_semi")
    rows = rows.select(key.alias("key"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    single = rows.groupBy("key").agg(F.min_by("row", F.to_json("row")).alias("row"))
    return docs.join(dropped.union(repeated).toDF(name), key == F.col(name), "left_anti").union(single.select("row.*"))
