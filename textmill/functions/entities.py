"""HTML character references, decoded as the HTML standard does in text content.

Spark has no built-in for this, and the named-reference table has over two
thousand entries, so decoding runs in an Arrow-batched pandas UDF.  Only
values that contain ``&`` are shipped to Python; every other value passes
through on the JVM side untouched.
"""

from __future__ import annotations

import re
from html.entities import html5 as _NAMED  # the standard's named references

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_REF = re.compile(r"&(#[xX][0-9A-Fa-f]+;?|#[0-9]+;?|[A-Za-z][A-Za-z0-9]*;?)")

# Replacements the standard makes for numeric references to 0x80..0x9F
# (the Windows-1252 meaning of those bytes); others in that range stay.
_C1_REPLACEMENTS = {
    0x80: "€", 0x82: "‚", 0x83: "ƒ", 0x84: "„", 0x85: "…",
    0x86: "†", 0x87: "‡", 0x88: "ˆ", 0x89: "‰", 0x8A: "Š",
    0x8B: "‹", 0x8C: "Œ", 0x8E: "Ž", 0x91: "‘", 0x92: "’",
    0x93: "“", 0x94: "”", 0x95: "•", 0x96: "–", 0x97: "—",
    0x98: "˜", 0x99: "™", 0x9A: "š", 0x9B: "›", 0x9C: "œ",
    0x9E: "ž", 0x9F: "Ÿ",
}


def _numeric(num: int) -> str:
    if num == 0 or num > 0x10FFFF or 0xD800 <= num <= 0xDFFF:
        return "�"
    return _C1_REPLACEMENTS.get(num, chr(num))


def _replace(m: re.Match) -> str:
    ref = m.group(1)
    if ref[0] == "#":
        digits = ref[1:].rstrip(";")
        if digits[0] in "xX":
            return _numeric(int(digits[1:], 16))
        digits = digits.lstrip("0")
        return _numeric(int(digits or "0") if len(digits) <= 7 else 0x110000)
    if ref in _NAMED:
        return _NAMED[ref]
    # Longest legacy name (listed without ';') that prefixes the run.
    for end in range(len(ref) - 1, 1, -1):
        head = ref[:end]
        if head in _NAMED:
            return _NAMED[head] + ref[end:]
    return m.group(0)


def decode_references(text: str | None) -> str | None:
    """Decode every character reference in ``text``; unknown ones stay."""
    if text is None or "&" not in text:
        return text
    return _REF.sub(_replace, text)


@pandas_udf(StringType())
def _decode_batch(values: pd.Series) -> pd.Series:
    return values.map(decode_references, na_action="ignore")


def decode_html_references(c: Column | str) -> Column:
    """Column with all character references decoded (null stays null)."""
    c = F.col(c) if isinstance(c, str) else c
    with_amp = F.when(F.instr(c, "&") > 0, c)
    return F.coalesce(_decode_batch(with_amp), c)
