"""Ranges of about equal sizes, whatever the ids are."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from textmill.llm.ranges import in_ranges, with_ranges


def test_uneven_null_and_repeated_ids_are_divided(spark):
    """Made-up ids: dense ones and one far away, many nulls, one id many times."""
    ids = [*range(1000), 10**12, *[None] * 1000, *[500] * 1000]
    rows = spark.createDataFrame([(i, f"{k:010d}".encode()) for k, i in enumerate(ids)], "id long, text binary").repartition(5)
    sizes = rows.select("id", F.octet_length("text").cast("long").alias("size"), F.col("text").alias("tie"))
    ranges = defaultdict(list)
    for r in with_ranges(rows, sizes, "id", "size", 1000, F.col("text"))[0].collect():
        ranges[r.range].append((r.id is not None, r.id or 0, bytes(r.text)))
    assert len(ranges) == 31 and max(map(len, ranges.values())) <= 101
    assert [row for k in sorted(ranges) for row in sorted(ranges[k])] == sorted(row for rows in ranges.values() for row in rows)


def test_each_range_has_a_task_of_its_own(spark):
    rows = spark.range(5000).selectExpr("id", "10L as size", "cast('' as binary) as tie")
    dealt = in_ranges(rows, rows, "id", "size", 1000, F.col("tie"), ("id",)).withColumn("task", F.spark_partition_id())
    tasks = dealt.groupBy("task").agg(F.count_distinct("range"), F.count("*")).collect()
    assert len(tasks) == 50 and {tuple(t)[1:] for t in tasks} == {(1, 100)}
