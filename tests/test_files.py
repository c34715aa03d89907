"""File sources and sinks: gzip WARC files, length-framed text outputs, listings."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import io
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.conftest import ODD
from textmill.plans.documents import framed_extract_read
from textmill.sinks.framed import file_name_of, write_framed_outputs, write_framed_text
from textmill.sources.framed import DamagedFrame, frames, read_framed
from textmill.sinks.warc import _record_bytes, write_warc_files
from textmill.sources.listing import clean_listing, read_listing
from textmill.sources.stopwords import read_stop_lists
from textmill.sources.warc import iter_records, read_warc

RECORD_SCHEMA = ("record_id string, archive_path string, record_pos long, warc_type string, target_uri string, "
                 "warc_date timestamp, content_length long, payload binary")
T0 = dt.datetime(2026, 11, 2, 3, 4, 5, 123456)


def _records(spark):
    # Made-up records: a request, a valid response, a Latin-1 response, a
    # response without the CR LF CR LF header end, and a truncated tail.
    ok = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<html><body><p>hi</p></body></html>"
    latin = b"HTTP/1.1 200 OK\r\n\r\n<p>caf\xe9</p>"
    bare = b"HTTP/1.1 200 OK\n\n<p>x</p>"
    rows = [
        ("<urn:uuid:1>", "a/one.warc.gz", 0, "warcinfo", None, T0, 4, b"info"),
        ("<urn:uuid:2>", "a/one.warc.gz", 10, "request", "http://x.example/", T0, 5, b"GET /"),
        ("<urn:uuid:3>", "a/one.warc.gz", 20, "response", "http://x.example/", T0, len(ok), ok),
        ("<urn:uuid:4>", "a/one.warc.gz", 30, "response", "http://y.example/", T0, len(latin), latin),
        ("<urn:uuid:5>", "b/two.warc.gz", 0, "response", "http://z.example/", T0, len(bare), bare),
        ("<urn:uuid:6>", "b/two.warc.gz", 10, "response", "http://z.example/a", T0, 999, ok),
        ("<urn:uuid:7>", "b/two.warc.gz", 20, "response", "http://z.example/b", T0, len(ok), ok),
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_warc_round_trip_stops_at_truncation(spark, tmp_path):
    root = str(tmp_path / "warcs")
    written = {r.archive_path: r.n_written for r in write_warc_files(_records(spark), root).collect()}
    assert written == {"a/one.warc.gz": 4, "b/two.warc.gz": 2}
    back = read_warc(spark, root).orderBy("archive_path", "record_seq").collect()
    assert [(r.archive_path, r.record_seq, r.record_id) for r in back] == [
        ("a/one.warc.gz", 0, "<urn:uuid:1>"), ("a/one.warc.gz", 1, "<urn:uuid:2>"),
        ("a/one.warc.gz", 2, "<urn:uuid:3>"), ("a/one.warc.gz", 3, "<urn:uuid:4>"),
        ("b/two.warc.gz", 0, "<urn:uuid:5>"),
    ]
    r = back[3]
    latin = b"HTTP/1.1 200 OK\r\n\r\n<p>caf\xe9</p>"
    assert r.warc_date == T0 and r.payload == latin and r.content_length == len(latin)
    assert back[0].target_uri is None
    assert not glob.glob(os.path.join(root, "**", "*.inprogress"), recursive=True)


def test_warc_round_trip_of_table(spark, tmp_path):
    records = spark.read.parquet(f"{ODD}/warc_records.parquet")
    root = str(tmp_path / "warcs")
    write_warc_files(records, root).collect()
    back = read_warc(spark, root)
    cols = ["archive_path", "record_id", "warc_type", "target_uri", "warc_date", "content_length", "payload"]
    complete = records.where(F.octet_length("payload") >= F.col("content_length"))
    # Every record read back was written, and every archive stops where its file was cut.
    assert back.select(*cols).exceptAll(records.select(*cols)).count() == 0
    truncated = records.where(F.octet_length("payload") < F.col("content_length")).select("archive_path").distinct()
    full = complete.join(truncated, "archive_path", "left_anti")
    assert back.join(truncated, "archive_path", "left_anti").count() == full.count()


def test_reader_handles_bare_streams(tmp_path):
    body = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    big = bytes(range(256)) * 64
    cut = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n" % len(big) + big
    member = gzip.compress(cut)
    path = tmp_path / "x.warc.gz"
    path.write_bytes(gzip.compress(body) + member[: len(member) // 2])
    with gzip.open(path, "rb") as fh:
        rows = list(iter_records(fh, "x"))
    assert [(r[1], r[7]) for r in rows] == [(0, b"abc")]


def _framed(data: bytes) -> list[bytes]:
    return [text for _, text in frames(io.BytesIO(data), "data", 0, len(data))]


def test_framed_text_round_trip(spark, tmp_path):
    texts = ["plain", "two\nlines\tand tab", "ünïcödé ©", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, content string")
    out = str(tmp_path / "framed")
    write_framed_text(df.coalesce(1), out)
    data = b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{out}/part-*")))
    assert sorted(_framed(data)) == sorted(t.encode() for t in texts if t)


def _all_files(root) -> dict[str, bytes]:
    return {str(f.relative_to(root)): f.read_bytes() for f in root.rglob("*") if f.is_file()}


def test_framed_outputs_replace_only_their_own(spark, tmp_path):
    schema = "name string, at int, content string"
    write_framed_outputs(spark.createDataFrame(
        [("x/a", 2, "one"), ("b", 0, "two"), ("x/a", 1, "3\tthree\n"), ("b", 1, ""), ("b", 2, None), (None, 0, "lost"), ("c", 0, "")], schema).repartition(3),
        str(tmp_path), "name", order=("at",))
    assert _all_files(tmp_path) == {"x/a": b"8\t3\tthree\n\n3\tone\n", "b": b"3\ttwo\n"}
    write_framed_outputs(spark.createDataFrame([("b", 0, "deux")], schema), str(tmp_path), "name")
    assert _all_files(tmp_path) == {"x/a": b"8\t3\tthree\n\n3\tone\n", "b": b"4\tdeux\n"}
    with pytest.raises(ValueError):
        write_framed_outputs(spark.createDataFrame([("../b", 0, "out")], schema), str(tmp_path), "name")


def test_failed_write_leaves_outputs_as_they_were(spark, tmp_path):
    write_framed_outputs(spark.createDataFrame([("a", "old")], "name string, content string"), str(tmp_path), "name")
    rows = spark.createDataFrame([("a", "new", 1), ("b", "new", 0)], "name string, content string, divisor int")
    failing = rows.withColumn("content", F.when(F.lit(1) / F.col("divisor") > 0, F.col("content")))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_framed_outputs(failing, str(tmp_path), "name")
    assert _all_files(tmp_path) == {"a": b"3\told\n"} and [p.name for p in tmp_path.iterdir()] == ["a"]


@pytest.mark.parametrize("part_bytes", [1, 50, 1 << 20])
def test_framed_files_read_back_whole_or_in_parts(spark, tmp_path, part_bytes):
    texts = [("a %+é/b", k, t) for k, t in enumerate(["12\tx", "\n", " \r\n7\t", "é" * 100, "same", "same", "\t\n" * 40])] + [
        (None, 0, "none"), ("null", 0, "word"), ("", 0, "empty"), (".", 0, "dot")]
    rows = spark.createDataFrame(texts, "source string, at int, content string").withColumn("file", file_name_of("source"))
    write_framed_outputs(rows, str(tmp_path), "file", order=("at",))
    names = {r.file: r.source for r in rows.collect()}
    got = [(names[r.file], r.record_no, r.n_bytes, r.content) for r in read_framed(spark, str(tmp_path), part_bytes).collect()]
    assert sorted(got, key=str) == sorted(((s, k, len(t.encode()), t) for s, k, t in texts), key=str)


def test_sources_are_named_by_their_files(spark, tmp_path, capsys):
    rows = [(k, source, f"text {k}") for k, source in enumerate(["a %+é/b", None, "null", "", ".", "of-", "a %+é/b"])]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    read = framed_extract_read(spark, str(tmp_path))
    assert sorted((str(r.source), r.content) for r in read.collect()) == sorted((str(source), text) for _, source, text in rows)
    read.explain()
    assert "Join" not in capsys.readouterr().out  # a join could send all texts to the driver


@pytest.mark.parametrize("data", [b"3\tab", b"x\ta\n", b"2\tab", b"2\tabc\n", b"1" * 30])
def test_damaged_frames_are_errors(data):
    with pytest.raises(DamagedFrame):
        _framed(b"1\ta\n" + data)


def test_listing_text_plain_and_gzip(spark, tmp_path):
    lines = b"crawl/a.warc.gz\r\ncrawl/b.warc.gz \ncrawl/a.warc.gz\n\n"
    plain, packed = tmp_path / "paths.txt", tmp_path / "paths.txt.gz"
    plain.write_bytes(lines)
    packed.write_bytes(gzip.compress(lines))
    for path in (plain, packed):
        got = [r.archive_path for r in clean_listing(read_listing(spark, str(path))).orderBy("line_no").collect()]
        assert got == ["crawl/a.warc.gz", "crawl/b.warc.gz ", "crawl/a.warc.gz"]


def test_stop_list_files(spark, tmp_path):
    (tmp_path / "English.txt").write_text("the\nThe\nthe\nof,\n")
    (tmp_path / "Hungarian.txt").write_text("a\naz\n")
    got = {(r.lang, r.word) for r in read_stop_lists(spark, str(tmp_path)).collect()}
    assert got == {("English", "the"), ("English", "The"), ("English", "of,"), ("Hungarian", "a"),
                   ("Hungarian", "az")}


def test_record_type_filter_is_taken_by_the_reader(spark, tmp_path):
    root = str(tmp_path / "warcs")
    write_warc_files(_records(spark), root).collect()
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        df = read_warc(spark, root).where(F.col("warc_type").isin("response", "continuation"))
        got = [(r.archive_path, r.record_seq, r.record_id) for r in df.orderBy("archive_path", "record_seq").collect()]
    finally:
        spark.conf.unset("spark.sql.python.filterPushdown.enabled")
    assert got == [("a/one.warc.gz", 2, "<urn:uuid:3>"), ("a/one.warc.gz", 3, "<urn:uuid:4>"),
                   ("b/two.warc.gz", 0, "<urn:uuid:5>")]


def test_skipping_records_keeps_positions(tmp_path):
    def rec(kind, body):
        return (b"WARC/1.1\r\nWARC-Type: %s\r\nContent-Length: %d\r\n\r\n" % (kind, len(body))) + body + b"\r\n\r\n"

    path = tmp_path / "y.warc.gz"
    path.write_bytes(b"".join(gzip.compress(rec(k, b)) for k, b in [
        (b"request", b"GET /"), (b"response", b"HTTP/1.1 200 OK\r\n\r\nx"), (b"metadata", b"m" * 5000)]))
    with gzip.open(path, "rb") as fh:
        rows = list(iter_records(fh, "y", frozenset({"response"})))
    assert [(r[1], r[3]) for r in rows] == [(1, "response")]


def test_listing_numbers_lines_across_splits(spark, tmp_path):
    lines = [f"crawl/{i:05d}.warc.gz" for i in range(3000)]
    path = tmp_path / "big.txt"
    path.write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_listing(spark, str(path))
        assert df.rdd.getNumPartitions() > 1
        got = [(r.line_no, r.archive_path) for r in df.orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == list(enumerate(lines))


def test_record_cut_by_two_bytes_is_not_read():
    """A made-up record that declares ten bytes and has eight."""
    def read(payload):
        row = SimpleNamespace(warc_type="response", record_id="<x>", warc_date=None, target_uri=None, content_length=10, payload=payload)
        return [r[-1] for r in iter_records(io.BytesIO(_record_bytes(row)), "x")]

    assert read(b"0123456789") == [b"0123456789"]
    assert read(b"01234567") == []


def test_read_errors_are_not_taken_for_the_end():
    class Broken(io.BytesIO):
        def readline(self, *args):
            raise OSError("connection lost")

    with pytest.raises(OSError, match="connection lost"):
        list(iter_records(Broken(), "x"))


def test_unreadable_headers_cost_one_record_and_cuts_are_told():
    # Made-up records: bad length, bad date, Latin-1 address, no fields, then one cut by a byte.
    def record(fields, payload=b"ab"):
        return b"WARC/1.1\r\n" + fields + b"\r\n" + payload + b"\r\n\r\n"

    data = (record(b"WARC-Record-ID: 1\r\nContent-Length: x2\r\n") + record(b"WARC-Record-ID: 2\r\nContent-Length: 2\r\nWARC-Date: soon\r\n")
            + record(b"WARC-Record-ID: 3\r\nContent-Length: 2\r\nWARC-Target-URI: http://x/\xe9\r\n") + record(b"", b"")
            + record(b"WARC-Record-ID: 4\r\nContent-Length: 2\r\n"))
    for size, ending in [(len(data), (4, False, None, None, None)), (len(data) - 5, (3, True, "4", 2, 1)),
                         (len(data) - 6, (3, True, "4", 2, 0)), (len(data) - 8, (3, True, "4", 2, 0))]:
        end = []
        ids = [r[2] for r in iter_records(io.BufferedReader(io.BytesIO(data[:size])), "a", end=end)]
        assert ids == ["2", "3", None] + ["4"] * (size == len(data))
        assert end == [ending]
    packed = gzip.compress(data)
    end = []
    list(iter_records(gzip.open(io.BytesIO(packed[:-20])), "a", end=end))
    assert end[0][1]
