"""Every job that has a plain-SQL statement of its result is compared with it.

The SQL runs in DuckDB over the same Parquet tables, registered as views
under their table names; rows are compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from tests.conftest import ODD, SMALL
from textmill.plans import jobs
from textmill.plans import archives as A
from textmill.plans import documents as D
from textmill.plans import pages as P
from textmill.plans import records as R

CASES = {
    "stopword_density": (D.stopword_density, D.STOPWORD_DENSITY_SQL),
    "document_class_named": (D.document_class_named, D.DOCUMENT_CLASS_NAMED_SQL),
    "context_revision": (D.context_revision, D.CONTEXT_REVISION_SQL),
    "page_good_text": (D.page_good_text, D.PAGE_GOOD_TEXT_SQL),
    "alt_threshold_extract": (D.alt_threshold_extract, D.ALT_THRESHOLD_EXTRACT_SQL),
    "stopword_list_derivation": (D.stopword_list_derivation, D.STOPWORD_LIST_DERIVATION_SQL),
    "class_vs_quality": (D.class_vs_quality, D.CLASS_VS_QUALITY_SQL),
    "framed_extract_lines": (D.framed_extract_lines, D.FRAMED_EXTRACT_LINES_SQL),
    "framed_extract_read": (D.framed_extract_read, D.FRAMED_EXTRACT_READ_SQL),
    "trim_text": (D.trim_text, D.TRIM_TEXT_SQL),
    "document_text_features": (D.document_text_features, D.DOCUMENT_TEXT_FEATURES_SQL),
    "page_good_text_framed": (D.page_good_text_framed, D.PAGE_GOOD_TEXT_FRAMED_SQL),
    "stopword_hit_counts": (D.stopword_hit_counts, D.STOPWORD_HIT_COUNTS_SQL),
    "density_by_language": (D.density_by_language, D.DENSITY_BY_LANGUAGE_SQL),
    "archive_run_status": (A.archive_run_status, A.ARCHIVE_RUN_STATUS_SQL),
    "archives_to_fetch": (A.archives_to_fetch, A.ARCHIVES_TO_FETCH_SQL),
    "archive_output_names": (A.archive_output_names, A.ARCHIVE_OUTPUT_NAMES_SQL),
    "listing_lines": (A.listing_lines, A.LISTING_LINES_SQL),
    "listing_first_n": (A.listing_first_n, A.LISTING_FIRST_N_SQL),
    "listing_distinct_paths": (A.listing_distinct_paths, A.LISTING_DISTINCT_PATHS_SQL),
    "interrupted_downloads": (A.interrupted_downloads, A.INTERRUPTED_DOWNLOADS_SQL),
    "stale_extracts": (A.stale_extracts, A.STALE_EXTRACTS_SQL),
    "unread_listed_archives": (A.unread_listed_archives, A.UNREAD_LISTED_ARCHIVES_SQL),
    "archive_end_report": (jobs.archive_end_report, jobs.ARCHIVE_END_REPORT_SQL),
    "unlisted_record_archives": (A.unlisted_record_archives, A.UNLISTED_RECORD_ARCHIVES_SQL),
    "response_records": (R.response_records, R.RESPONSE_RECORDS_SQL),
    "utf8_responses": (R.utf8_responses, R.UTF8_RESPONSES_SQL),
    "http_body_split": (R.http_body_split, R.HTTP_BODY_SPLIT_SQL),
    "charset_sniff": (R.charset_sniff, R.CHARSET_SNIFF_SQL),
    "truncated_records": (R.truncated_records, R.TRUNCATED_RECORDS_SQL),
    "record_reject_report": (R.record_reject_report, R.RECORD_REJECT_REPORT_SQL),
    "reject_stage_by_archive": (R.reject_stage_by_archive, R.REJECT_STAGE_BY_ARCHIVE_SQL),
    "stop_word_sets": (R.stop_word_sets, R.STOP_WORD_SETS_SQL),
    "duplicate_record_removal": (R.duplicate_record_removal, R.DUPLICATE_RECORD_REMOVAL_SQL),
    "archive_record_summary": (R.archive_record_summary, R.ARCHIVE_RECORD_SUMMARY_SQL),
    "html_tokens": (P.html_tokens, P.HTML_TOKENS_SQL),
    "tag_balance_report": (P.tag_balance_report, P.TAG_BALANCE_REPORT_SQL),
}

FOLDERS = [d for d in (SMALL, ODD) if os.path.isdir(d)]


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == int(v) and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.9g}")
    return v


def _rows(records) -> list[str]:
    return sorted(repr(tuple(_value(v) for v in r)) for r in records)


@pytest.fixture(scope="module", params=FOLDERS, ids=os.path.basename)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def duck(folder):
    return _duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, duck, name):
    fn, sql = CASES[name]
    df = fn(spark, folder)
    got = df.collect()
    expected = duck.execute(sql)
    cols = [d[0] for d in expected.description]
    assert df.columns == cols
    assert _rows(got) == _rows(expected.fetchall())
