"""Cutting a table into ranges of a number column that hold about equal sizes."""

from __future__ import annotations

import json
from base64 import b64encode

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.store import stored


# Beyond this many, tasks take several ranges each, one after the other.
MOST_TASKS = 20_000


def with_ranges(rows: DataFrame, sizes: DataFrame, key: str, size: str, range_bytes: int, tie: Column) -> tuple[DataFrame, int]:
    """``rows`` with ``range``, numbered in order of ``key``, each of about ``range_bytes``; and how many ranges there are.

    ``sizes`` has the key, size and ``tie`` of every row.  Rows that share a
    key stay together up to a range's size; beyond it they are cut in order of
    ``tie``, a binary value, and only rows equal in both stay together.  The
    cuts depend on the data alone, not on a sample, so a rerun makes the same
    ranges.  Null keys come first.
    """
    by_key = stored(sizes.groupBy(F.col(key).alias("key")).agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("n")), "range-keys")
    is_large = (F.col("bytes") > range_bytes) & (F.col("n") > 1)
    large = by_key.where(is_large).select("key")
    has_large = not large.isEmpty()
    places = by_key.where(~is_large).select("key", F.lit(b"").alias("tie"), "bytes")
    if has_large:
        shared = sizes.join(large, sizes[key].eqNullSafe(large["key"]), "left_semi")
        places = places.union(shared.groupBy(key, "tie").agg(F.sum(size)))
    # The sample behind these parts decides where the sums are added up, not their values.
    places = stored(places.repartitionByRange("key", "tie").withColumn("part", F.spark_partition_id()), "range-places")
    before = lambda window: F.coalesce(F.sum("bytes").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = places.groupBy("part").agg(F.sum("bytes").alias("bytes")).select("part", before(Window.orderBy("part")).alias("start"))
    own = places.select("part", "key", "tie", before(Window.partitionBy("part").orderBy("key", "tie")).alias("at"))
    number = F.floor((F.col("start") + F.col("at")) / F.lit(range_bytes))
    first = F.min(F.struct("key", "tie"))
    cuts = sorted(own.join(parts, "part").groupBy(number.alias("number")).agg(first.alias("first")).collect())
    listed = json.dumps([{"key": c["first"]["key"], "tie": b64encode(c["first"]["tie"]).decode()} for c in cuts])
    firsts = F.from_json(F.lit(listed), "array<struct<key: bigint, tie: binary>>")
    place = F.struct(F.col(key).cast("long").alias("key"), (tie if has_large else F.lit(b"")).alias("tie"))
    # Binary search for the last range that starts at or before the row.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))] or [F.lit(1)])
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(firsts, at + step - 1) <= place, at + step).otherwise(at))
    return rows.withColumn("range", (found - 1).cast("long")), len(cuts)


def in_ranges(rows: DataFrame, sizes: DataFrame, key: str, size: str, range_bytes: int, tie: Column, order: tuple[str, ...]) -> DataFrame:
    """``rows`` as ``with_ranges`` numbers them, each range whole in one task and sorted by ``order``."""
    ranged, n_ranges = with_ranges(rows, sizes, key, size, range_bytes, tie)
    dealt = ranged.repartitionById(max(1, min(n_ranges, MOST_TASKS)), F.pmod("range", F.lit(MOST_TASKS)).cast("int"))
    return dealt.sortWithinPartitions("range", *order)
