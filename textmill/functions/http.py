"""Column expressions for archive records and HTTP responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Record types whose body is an HTTP response the extraction reads.
RESPONSE_TYPES = ("response", "continuation")
HEADER_END = "\r\n\r\n"

# Validation stages, in the order they are tried; 'ok' passes all of them.
STAGE_TRUNCATED = "truncated"
STAGE_FROM_UTF8 = "from_utf8"
STAGE_NO_HEADER_END = "no_header_end"
STAGE_OK = "ok"


def is_response(warc_type: Column | str = "warc_type") -> Column:
    return F.col(warc_type).isin(*RESPONSE_TYPES) if isinstance(warc_type, str) else warc_type.isin(*RESPONSE_TYPES)


def payload_bytes(payload: str = "payload") -> Column:
    return F.octet_length(F.col(payload)).cast("long")


def is_truncated(payload: str = "payload", content_length: str = "content_length") -> Column:
    """The payload holds fewer bytes than the record header declared."""
    return payload_bytes(payload) < F.col(content_length)


def is_valid_utf8(payload: str = "payload") -> Column:
    """Whole payload is well-formed UTF-8 (no overlong forms, surrogates or
    values above U+10FFFF); the cast from binary keeps the bytes as they are."""
    return F.expr(f"is_valid_utf8(cast({payload} as string))")


def payload_text(payload: str = "payload") -> Column:
    """Payload bytes as text, with no charset decoding (valid UTF-8 only)."""
    return F.col(payload).cast("string")


def has_header_end(text: Column) -> Column:
    return F.instr(text, HEADER_END) > 0


def http_header(text: Column) -> Column:
    """Text before the first CR LF CR LF."""
    return F.split(text, HEADER_END, 2).getItem(0)


def http_body(text: Column) -> Column:
    """Text after the first CR LF CR LF (null when there is none)."""
    end = F.instr(text, HEADER_END)
    return F.when(end > 0, F.substring(text, end + len(HEADER_END), F.octet_length(text)))


def reject_stage(payload: str = "payload", content_length: str = "content_length") -> Column:
    """First validation stage a response record fails, else 'ok'."""
    return (
        F.when(is_truncated(payload, content_length), F.lit(STAGE_TRUNCATED))
        .when(~is_valid_utf8(payload), F.lit(STAGE_FROM_UTF8))
        .when(~has_header_end(payload_text(payload)), F.lit(STAGE_NO_HEADER_END))
        .otherwise(F.lit(STAGE_OK))
    )


# ASCII white space for the meta-tag patterns, and an optional quote.
_S = r"[\t\n\x0B\f\r ]"
_Q = r"['\"]?"
# The five meta-tag patterns a page may declare its charset with, tried in
# this order; group 1 is the charset.
CHARSET_PATTERNS = (
    rf"(?i)meta{_S}+http-equiv={_Q}content-type{_Q}{_S}+content={_Q}[^'\"]*charset=([^'\"]+)",
    rf"(?i)meta{_S}+content={_Q}[^'\"]*charset=([^'\"]+){_Q}{_S}+http-equiv={_Q}content-type{_Q}",
    rf"(?i)meta{_S}+http-equiv={_Q}charset{_Q}{_S}+content={_Q}([^'\"]+)",
    rf"(?i)meta{_S}+content={_Q}([^'\"]+){_Q}{_S}+http-equiv={_Q}charset{_Q}",
    rf"(?i)meta{_S}+charset={_Q}([^'\"]+)",
)


def sniff_charset(html: Column) -> Column:
    """Charset declared in meta tags: group of the first pattern that matches, else ''."""
    tries = [F.nullif(F.regexp_extract(html, rx, 1), F.lit("")) for rx in CHARSET_PATTERNS]
    return F.coalesce(*tries, F.lit(""))
