"""Archive index, arriving archives, text history and other charsets, on small made-up archives."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import random
from itertools import groupby

import pytest

from textmill.functions.charsets import byte_table, decode, encoding_labels
from textmill.plans.jobs import captured_texts, latest_texts
from textmill.plans.texts import text_versions, texts_captured_once, with_declared_charset
from textmill.sinks.warc import write_warc_files
from textmill.sources.captures import index_archives, placed_records, read_captures
from textmill.sources.warc import read_warc
from textmill.streaming.archives import take_in_archives

SCHEMA = "archive_path string, record_pos long, record_id string, warc_type string, target_uri string, warc_date timestamp, content_length long, payload binary"
DAY = dt.datetime(2026, 11, 1)


def page(text: str, header: str = "Content-Type: text/html") -> bytes:
    return f"HTTP/1.1 200 OK\r\n{header}\r\n\r\n<p>{text}</p>".encode()


def record(archive: str, pos: int, payload: bytes, url: str = "http://x/", minute: int = 0, cut: int = 0, kind: str = "response") -> tuple:
    return (archive, pos, f"<{archive}-{pos}>", kind, url, DAY + dt.timedelta(minutes=minute), len(payload) + cut, payload)


def test_records_are_read_from_their_own_bytes(spark, scratch):
    rnd = random.Random(3)
    rows = [record(f"c/{a}.warc.gz", 10 * i, rnd.randbytes(rnd.choice([0, 1, 900, 70_000])), minute=i) for a in "ab" for i in range(12)]
    rows += [record("c/a.warc.gz", 200, b"cut", cut=4), record("c/a.warc.gz", 210, b"lost"), record("only-cut.warc.gz", 0, b"", cut=1)]
    write_warc_files(spark.createDataFrame(rows, SCHEMA), scratch).collect()
    index_archives(spark, scratch).write.parquet(scratch + "/index")
    index = spark.read.parquet(scratch + "/index")
    found = read_captures(index, scratch, split_bytes=100_000)
    columns = ["archive_path", "record_seq", "record_id", "warc_type", "target_uri", "warc_date", "payload"]
    assert sorted(found.select(*columns).collect()) == sorted(read_warc(spark, scratch).select(*columns).collect())
    places = sorted((r.archive_path, r.member_offset, r.member_bytes) for r in index.collect())
    assert len(places) == 24
    for _, mine in groupby(places, key=lambda p: p[0]):
        at = 0
        for _, offset, size in mine:
            assert offset == at
            at += size
    one = read_captures(index.where("record_seq = 7 and archive_path like '%b.warc.gz'"), scratch).collect()
    assert [bytes(r.payload) for r in one] == [rows[19][-1]]


def test_index_of_unusual_archives():
    one = b"WARC/1.1\r\nWARC-Record-ID: 1\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    member = gzip.compress(one)
    places = lambda data: [(r[1], r[2], r[6], r[7]) for r in placed_records(io.BytesIO(data), "a")]
    assert places(b"") == []
    # A member without a readable record takes its place in the file, but has no row.
    other = gzip.compress(b"WARC/1.1\r\nContent-Length: x\r\n\r\n")
    assert places(member + other + member) == [(0, "1", 0, len(member)), (1, "1", len(member) + len(other), len(member))]
    assert places(member + member[:20]) == [(0, "1", 0, len(member))]
    with pytest.raises(ValueError, match="several records"):
        places(gzip.compress(one + one))


def made_up_captures(seed: int = 5) -> list[tuple]:
    rnd = random.Random(seed)
    return [record(f"{a}.warc.gz", i, page(rnd.choice("xyz") * 240), rnd.choice(["http://a/", "http://a/", "http://b/"]), rnd.randint(0, 9))
            for a in "pqrs" for i in range(9)]


@pytest.fixture
def always_good(spark):
    """A stop list that every text of one word fits."""
    return spark.createDataFrame([("English", c * 240) for c in "xyz"], "lang string, word string")


@pytest.mark.parametrize("order, per_batch", [("pqrs", 1), ("srqp", 3)])
def test_order_of_arrival_makes_no_difference(spark, scratch, always_good, order, per_batch):
    rows = made_up_captures()
    for arriving in (order[:1], order[1:]):
        write_warc_files(spark.createDataFrame([r for r in rows if r[0][0] in arriving], SCHEMA), scratch + "/in").collect()
        table = take_in_archives(spark, scratch + "/in", scratch + "/table", always_good, per_batch)
    best = {}
    for archive, pos, _, _, url, date, _, payload in rows:
        best[url] = min(best.get(url, (dt.timedelta.max,)), (DAY - date, archive, pos, payload.decode().split("<p>")[1][:240] + " "))
    assert {(r.target_uri, DAY - r.warc_date, r.archive_path, r.record_seq, r.content) for r in table.collect()} == {(u, *b) for u, b in best.items()}
    # Nothing new arrived: nothing is taken in again.
    again = take_in_archives(spark, scratch + "/in", scratch + "/table", always_good, per_batch)
    assert sorted(again.collect()) == sorted(table.collect())
    assert spark.read.parquet(scratch + "/table/texts").count() == len(rows)


def test_no_archives_yet(spark, scratch, always_good):
    assert take_in_archives(spark, scratch + "/in", scratch + "/table", always_good).collect() == []


def test_versions_of_a_text(spark, scratch, always_good):
    rows = made_up_captures(8)
    captured_texts(spark.createDataFrame(rows, SCHEMA), always_good).write.parquet(scratch + "/texts")
    texts = spark.read.parquet(scratch + "/texts")
    wanted = set()
    for url in {r[4] for r in rows}:
        mine = sorted((r[5], r[0], r[1], r[7].decode().split("<p>")[1][:240] + " ") for r in rows if r[4] == url)
        for number, (content, run) in enumerate(groupby(mine, key=lambda r: r[3]), 1):
            run = list(run)
            wanted.add((url, number, run[0][0], run[-1][0], len(run), 241, content))
    for n_parts in (1, 6):
        assert {tuple(r) for r in text_versions(texts, n_parts).collect()} == wanted
    assert latest_texts(texts).count() == 2


def test_encodings():
    labels = encoding_labels()
    assert [labels[k] for k in ("iso-8859-1", "latin1", "utf8", "iso-8859-9", "gb2312", "iso88592", "x-cp1251", "iso-8859-16")] == [
        "windows-1252", "windows-1252", "utf-8", "windows-1254", "gbk", "iso-8859-2", "windows-1251", "iso-8859-16"]
    assert decode(b"\x80\x81\xe9", "windows-1252") == "€\x81\xe9"
    assert decode(b"a\xff\xfeb", "utf-8") == "a��b"
    assert decode(b"\xaa\xe1", "windows-1253") == "�α"
    assert decode(b"\xd6\xd0", "gbk") == "中"
    assert decode(b"\xef\xbb\xbf\xc3\xa9", "windows-1252") == "\xe9"
    assert decode(b"x", "replacement") == "�" and decode(b"", "replacement") == ""
    for name in set(labels.values()):
        assert decode(b"", name) == ""
        if name not in ("replacement", "iso-2022-jp") and not name.startswith("utf-16"):
            assert decode(b"plain text", name) == "plain text"
    assert len(byte_table("koi8-u")) == 256


def test_which_charset_a_page_declares(spark):
    latin = "<p>caf\xe9".encode("latin-1")
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; {}\r\n\r\n"
    cases = [
        (head.format('Charset="ISO-8859-2"').encode() + latin, None, "iso-8859-2"),
        (head.format("charset=utf-8").encode() + b'<meta charset="latin1">' + latin, None, "windows-1252"),
        (head.format("q=1").encode() + latin, "no_charset", None),
        (head.format("charset=klingon").encode() + latin, "unknown_charset", None),
        (b"HTTP/1.1 200 OK\n\n" + latin, "no_header_end", None),
    ]
    rows = [record("a", i, payload) for i, (payload, _, _) in enumerate(cases)]
    rows += [record("a", 90, page("is UTF-8")), record("a", 91, latin, cut=1), record("a", 92, latin, kind="request")]
    found = with_declared_charset(spark.createDataFrame(rows, SCHEMA)).orderBy("record_pos").collect()
    assert [(r.reject_reason, r.charset) for r in found] == [(reason, charset) for _, reason, charset in cases]
    assert bytes(found[0].body) == latin


def test_copies_are_left_out_without_moving_payloads(spark):
    text = page("the cat and the dog " * 20)
    first, other = record("a", 1, text), record("b", 1, text)
    later = [(archive, pos, first[2], *first[3:]) for archive, pos in (("a", 7), ("b", 0))]
    stop_words = spark.createDataFrame([("English", "the"), ("English", "and")], "lang string, word string")
    texts = texts_captured_once(spark.createDataFrame([*later, other, first], SCHEMA), stop_words)
    assert sorted((r.archive_path, r.record_pos) for r in texts.collect()) == [("a", 1), ("b", 1)]
    plan = texts._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan[plan.index("MapInArrow") :].partition("Scan")[0]
