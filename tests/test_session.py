"""Session helpers: bounded broadcasts, checkpoints, scratch folders."""

from __future__ import annotations

from tests.conftest import SMALL
from textmill import session
from textmill.operators.classify import NAMED
from textmill.operators.extract import classified_paragraphs
from textmill.plans.jobs import captured_texts
from textmill.session import bounded_broadcast, materialize, partitions_by_size, shared_scratch, shuffle_partitions


def test_shuffle_partitions_at_least_one_per_core(spark):
    assert shuffle_partitions(spark) >= spark.sparkContext.defaultParallelism


def test_bounded_broadcast_hint_only_under_the_bound(spark):
    small = spark.range(10)
    assert "broadcast" in bounded_broadcast(small, 10)._jdf.queryExecution().logical().toString().lower()
    assert bounded_broadcast(small, 9) is small


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(50).selectExpr("id", "id * 2 AS twice")
    m = materialize(df)
    assert sorted(tuple(r) for r in m.collect()) == [(i, 2 * i) for i in range(50)]
    assert "Range" not in m._jdf.queryExecution().optimizedPlan().toString()


def test_scratch_folders_are_fresh(spark):
    a, b = shared_scratch(spark, "x"), shared_scratch(spark, "x")
    assert a != b


def test_page_partitions_are_not_merged(spark):
    pages = spark.createDataFrame([(k, f"<p>Text {k}</p>") for k in range(40)], "page_id long, html string")
    stops = spark.createDataFrame([("English", "the")], "lang string, word string")
    assert classified_paragraphs(pages, stops, NAMED).rdd.getNumPartitions() == shuffle_partitions(spark)


def test_capture_partitions_are_not_merged(spark):
    page = bytearray(b"HTTP/1.1 200 OK\r\n\r\n<p>Text</p>")
    records = spark.createDataFrame(
        [("a", k, "response", f"http://x/{k}", None, len(page), page) for k in range(40)],
        "archive_path string, record_pos long, warc_type string, target_uri string, warc_date timestamp, content_length long, payload binary")
    stops = spark.createDataFrame([("English", "the")], "lang string, word string")
    assert captured_texts(records, stops).rdd.getNumPartitions() == shuffle_partitions(spark)


def test_partitions_grow_with_the_input(spark):
    pages = spark.createDataFrame([(k, "<p>Text</p>") for k in range(400)] + [(400, None)], "page_id long, html string")
    stops = spark.createDataFrame([("English", "the")], "lang string, word string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with partitions_by_size(pages, "html", part_bytes=110):
        assert classified_paragraphs(pages, stops, NAMED).rdd.getNumPartitions() == 40
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with partitions_by_size(pages.limit(0), "html"):
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
