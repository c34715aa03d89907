"""Main-text extraction: presets, page results, the archive job and its restart."""

from __future__ import annotations

import glob
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import SMALL
from textmill.functions.text import WS_CHARS
from textmill.operators.archives import output_names
from textmill.operators.classify import AS_SHIPPED, NAMED, with_list_hits
from textmill.operators.documents import derive_stop_lists, revised_documents, source_good_text
from textmill.operators.extract import classified_paragraphs, extract_pages, extract_responses
from textmill.plans import jobs
from textmill.plans.jobs import archive_extracts, run_incremental
from textmill.sources.framed import frames


WHITE_SPACE = f"[{''.join(WS_CHARS)}]"


def _inputs(spark):
    return spark.read.parquet(f"{SMALL}/pages.parquet"), spark.read.parquet(f"{SMALL}/stop_words.parquet")


def test_shipped_thresholds_reduce_to_link_and_copyright(spark):
    pages, stops = _inputs(spark)
    c = classified_paragraphs(pages, stops, AS_SHIPPED)
    expected = (F.col("linked_char_count") == 0) & ~F.col("text").contains("©") & ~F.col("text").contains("&copy")
    assert c.where(expected != (F.col("finalclass") == "good")).count() == 0
    assert c.where(F.col("cfclass") != F.col("finalclass")).count() == 0


def test_named_classes_follow_the_decision_list(spark):
    pages, stops = _inputs(spark)
    c = classified_paragraphs(pages, stops, NAMED).cache()
    assert c.where(~F.col("cfclass").isin("good", "bad", "short", "neargood")).count() == 0
    assert c.where(~F.col("finalclass").isin("good", "bad")).count() == 0
    assert c.where((F.col("link_density") > F.lit(0.2).cast("float")) & (F.col("cfclass") != "bad")).count() == 0
    assert c.where((F.col("length") < 70) & (F.col("cfclass").isin("good", "neargood"))).count() == 0


def test_every_page_gets_one_row_of_good_text(spark):
    pages, stops = _inputs(spark)
    out = extract_pages(pages, stops, AS_SHIPPED)
    assert out.count() == pages.count() == out.select("page_id").distinct().count()
    good = classified_paragraphs(pages, stops, AS_SHIPPED).where(F.col("finalclass") == "good")
    by_page = {}
    for r in good.orderBy("page_id", "para_idx").collect():
        by_page[r.page_id] = by_page.get(r.page_id, "") + r.text + " "
    for r in out.collect():
        assert r.content == by_page.get(r.page_id, "")
        assert r.n_bytes == len(r.content.encode("utf-8"))


def test_response_strings(spark):
    _, stops = _inputs(spark)
    resp = spark.createDataFrame([
        (1, "HTTP/1.1 200 OK\r\nX: y\r\n\r\n<html><body><p>Main text here.</p></body></html>"),
        (2, "HTTP/1.1 200 OK\n\n<html><body><p>bare line feeds</p></body></html>"),
    ], "page_id long, response string")
    got = {r.page_id: r.content for r in extract_responses(resp, stops, AS_SHIPPED).collect()}
    assert got == {1: "Main text here. "}


def _outputs(root):
    """The bytes of every framed output below a run's folder."""
    return {os.path.basename(f): open(f, "rb").read() for f in glob.glob(os.path.join(root, "extract", "*"))}


@pytest.fixture(scope="module")
def working_folder(spark, tmp_path_factory):
    """One archive's records dealt over five archives: one is finished, two share a file name."""
    folder = str(tmp_path_factory.mktemp("crawl"))
    paths = ["a/0.warc.gz", "a/1.warc.gz", "b/1.warc.gz", "a/3.warc.gz", "a/4.warc.gz"]
    records = spark.read.parquet(f"{SMALL}/warc_records.parquet")
    records = records.where(F.col("archive_path") == records.agg(F.min("archive_path")).first()[0])
    dealt = F.element_at(F.array(*map(F.lit, paths)), (F.pmod(F.xxhash64("record_pos"), F.lit(5)) + 1).cast("int"))
    records = records.withColumn("archive_path", dealt)
    records.write.parquet(f"{folder}/warc_records.parquet")
    spark.read.parquet(f"{SMALL}/stop_words.parquet").write.parquet(f"{folder}/stop_words.parquet")
    spark.createDataFrame(list(enumerate(paths)), "line_no long, archive_path string").write.parquet(f"{folder}/archive_listing.parquet")
    finished = output_names(spark.read.parquet(f"{folder}/archive_listing.parquet")).where(F.col("archive_path") == paths[0])
    finished.select(F.col("output_name").alias("file_path"), F.lit(7).cast("long").alias("byte_size"),
                    F.current_timestamp().alias("modified_at")).write.parquet(f"{folder}/local_files.parquet")
    return folder


def test_incremental_run_survives_a_stop(spark, tmp_path, monkeypatch, working_folder):
    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")
    n = run_incremental(spark, working_folder, whole, groups=2)
    assert n > 0 and run_incremental(spark, working_folder, whole, groups=2) == 0
    write, calls = jobs._write_outputs, []

    def stop_at_second(extracts, root):
        calls.append(root)
        if len(calls) == 2:
            raise KeyboardInterrupt
        write(extracts, root)

    monkeypatch.setattr(jobs, "_write_outputs", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        run_incremental(spark, working_folder, stopped, groups=2)
    monkeypatch.undo()
    assert 0 < run_incremental(spark, working_folder, stopped, groups=2) < n
    assert _outputs(stopped) == _outputs(whole)

    # Every text of an archive without a finished extract is there, those of archives that share a name too.
    finished = {r.file_path for r in spark.read.parquet(f"{working_folder}/local_files.parquet").collect()}
    want = [r.content.encode() for r in archive_extracts(spark, working_folder).select("output", "content").collect()
            if f"extract/{r.output}" not in finished]
    assert sorted(t for data in _outputs(whole).values() for _, t in frames(io.BytesIO(data), "", 0, len(data))) == sorted(want)


def test_incremental_extract_lists_old_and_new_outputs(spark, working_folder):
    rows = jobs.incremental_archive_extract(spark, working_folder).collect()
    listing = output_names(spark.read.parquet(f"{working_folder}/archive_listing.parquet")).collect()
    assert sorted(r.output_name for r in rows) == sorted({r.output_name for r in listing})
    assert [r.output_bytes for r in rows if not r.made_now] == [7]


def test_latest_text_by_url(spark):
    got = {r.target_uri: r for r in jobs.latest_text_by_url(spark, SMALL).collect()}
    records = spark.read.parquet(f"{SMALL}/warc_records.parquet")
    texts = {(r.archive_path, r.record_pos): r.content
             for r in jobs.record_extracts(records, _inputs(spark)[1], NAMED).where("content <> ''").collect()}
    want = {}
    for r in records.where("target_uri is not null").select("target_uri", "warc_date", "archive_path", "record_pos").collect():
        if (r.archive_path, r.record_pos) in texts:
            rank = (-r.warc_date.timestamp(), r.archive_path, r.record_pos)
            want[r.target_uri] = min(want.get(r.target_uri, rank), rank)
    assert want and got.keys() == want.keys()
    for uri, (_, path, pos) in want.items():
        assert (got[uri].archive_path, got[uri].record_pos, got[uri].content) == (path, pos, texts[path, pos])


def test_pages_are_judged_with_the_list_that_fits_best(spark):
    pages = spark.read.parquet(f"{SMALL}/web_pages.parquet").select("page_id", F.col("html").alias("body")).where("html is not null")
    stops = _inputs(spark)[1]
    words = {}
    for r in stops.collect():
        words.setdefault(r.lang, set()).add(r.word)
    paragraphs_, hits = {}, {}
    for r in classified_paragraphs(pages, stops, NAMED, html="body").select("page_id", "text").collect():
        paragraphs_.setdefault(r.page_id, []).append(r.text)
    for page, texts in paragraphs_.items():
        found = [w for t in texts for w in re.split(WHITE_SPACE, t)]
        hits[page] = min((-sum(w in listed for w in found), lang) for lang, listed in words.items())[1]
    assert len(set(hits.values())) == len(words) > 1
    want = {(r.page_id, lang, r.content) for lang in words
            for r in extract_pages(pages, stops, NAMED, html="body", lang=lang, all_pages=False).collect() if hits[r.page_id] == lang}
    got = jobs.texts_by_language(pages, stops, keys=("page_id",))
    assert {(r.page_id, r.lang, r.content) for r in got.collect()} == want
    assert jobs.texts_by_language(pages, stops.limit(0), keys=("page_id",)).count() == 0


def test_archive_texts_with_one_list_are_those_of_the_run_report(spark, tmp_path):
    records, stops = spark.read.parquet(f"{SMALL}/warc_records.parquet"), _inputs(spark)[1]
    records.write.parquet(f"{tmp_path}/warc_records.parquet")
    stops.where("lang = 'English'").write.parquet(f"{tmp_path}/stop_words.parquet")
    rows = jobs.archive_text_by_language(spark, str(tmp_path)).collect()
    report = {r.archive_path: (r.n_pages, r.extract_bytes) for r in jobs.extract_bytes_per_archive(spark, str(tmp_path)).collect()}
    assert report and report == {a: (sum(r.archive_path == a for r in rows), sum(r.n_bytes for r in rows if r.archive_path == a)) for a in report}


def test_bucketed_top_words_equal_plain_ranking(spark):
    docs = spark.read.parquet(f"{SMALL}/documents.parquet")
    got = [tuple(r) for r in derive_stop_lists(docs, top_n=20, n_buckets=7).orderBy("lang", "rank").collect()]
    counts = {}
    for r in docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).collect():
        for w in r.text.split():
            counts[(r.lang, w)] = counts.get((r.lang, w), 0) + 1
    want = []
    for lang in sorted({k[0] for k in counts}):
        ranked = sorted(((-n, w) for (lg, w), n in counts.items() if lg == lang))[:20]
        want += [(lang, i + 1, w, -n) for i, (n, w) in enumerate(ranked)]
    assert got == want


def test_good_documents_of_a_source_in_order(spark):
    """Made-up documents with ids far apart; every third one has no stop words."""
    texts = {i * i * 10**9: ("the " if i % 3 else "other ") * 80 + str(i) for i in range(60)}
    docs = spark.createDataFrame([(k, "ab"[k % 4 > 0 or k > 10**12], t) for k, t in texts.items()], "doc_id long, source string, text string").repartition(7)
    stops = spark.createDataFrame([("English", "the")], "lang string, word string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = source_good_text(revised_documents(docs, stops)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sources = {r.doc_id: r.source for r in docs.collect()}
    wanted = {s: "".join(texts[k] + " " for k in sorted(texts) if sources[k] == s and texts[k].startswith("the")) for s in set(sources.values())}
    assert {r.source: (r.n_bytes, r.content) for r in found} == {s: (len(c), c) for s, c in wanted.items()}


def test_labels_of_good_paragraphs(spark):
    text = "the " * 80
    page = f"<body><h2>{text}</h2><ul><li>{text}</li></ul><p>{text}</p><h3>bad one</h3></body>"
    stops = spark.createDataFrame([("English", "the")], "lang string, word string")
    found = classified_paragraphs(spark.createDataFrame([(1, page)], "page_id long, html string"), stops, NAMED)
    assert [r.label for r in found.orderBy("para_idx").collect()] == ["h", "l", "p", None]


def test_archives_off_the_listing_count_in_the_run_report(spark, tmp_path):
    text = "the " * 80
    payload = f"HTTP/1.1 200 OK\r\n\r\n<p>{text}</p>".encode()
    rows = [("unlisted.warc.gz", i, "response", len(payload), payload) for i in range(3)]
    spark.createDataFrame(rows, "archive_path string, record_pos long, warc_type string, content_length long, payload binary").write.parquet(f"{tmp_path}/warc_records.parquet")
    spark.createDataFrame([("English", "the")], "lang string, word string").write.parquet(f"{tmp_path}/stop_words.parquet")
    (report,) = jobs.extract_bytes_per_archive(spark, str(tmp_path)).collect()
    assert (report.archive_path, report.n_pages, report.extract_bytes) == ("unlisted.warc.gz", 3, 3 * len(text + " "))


def test_texts_are_split_once_for_all_stop_lists(spark, capsys):
    stops = spark.createDataFrame([("English", "the"), ("German", "der"), ("German", "die")], "lang string, word string")
    texts = spark.createDataFrame([(1, "the der\u00a0die"), (2, ""), (3, None)], "id long, text string")
    counted = with_list_hits(texts, ["id"], stops, {"English": "en", "German": "de"})
    assert sorted(tuple(r) for r in counted.select("id", "n_pieces", "en", "de").collect()) == [(1, 3, 1, 2), (2, 1, 0, 0), (3, None, None, None)]
    counted.explain()
    assert capsys.readouterr().out.count("split(") == 1
