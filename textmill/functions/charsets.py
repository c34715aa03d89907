"""Decoding bytes the way browsers do, by the Encoding Standard (encoding.spec.whatwg.org).

A page declares its encoding by a label; many labels name one encoding, and
some a different one than their name says: ``iso-8859-1`` means windows-1252.
Malformed bytes become U+FFFD.
"""

from __future__ import annotations

import codecs
from functools import lru_cache
from itertools import chain

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of each encoding other than its own name, without those that ``encoding_labels`` adds by rule.
OTHER_LABELS = {
    "utf-8": "unicode-1-1-utf-8 unicode11utf8 unicode20utf8 utf8 x-unicode20utf8",
    "ibm866": "866 cp866 csibm866",
    "iso-8859-2": "csisolatin2 iso-ir-101 iso_8859-2:1987 l2 latin2",
    "iso-8859-3": "csisolatin3 iso-ir-109 iso_8859-3:1988 l3 latin3",
    "iso-8859-4": "csisolatin4 iso-ir-110 iso_8859-4:1988 l4 latin4",
    "iso-8859-5": "csisolatincyrillic cyrillic iso-ir-144 iso_8859-5:1988",
    "iso-8859-6": "arabic asmo-708 csiso88596e csiso88596i csisolatinarabic ecma-114 iso-8859-6-e iso-8859-6-i iso-ir-127 iso_8859-6:1987",
    "iso-8859-7": "csisolatingreek ecma-118 elot_928 greek greek8 iso-ir-126 iso_8859-7:1987 sun_eu_greek",
    "iso-8859-8": "csiso88598e csisolatinhebrew hebrew iso-8859-8-e iso-ir-138 iso_8859-8:1988 visual",
    "iso-8859-8-i": "csiso88598i logical",
    "iso-8859-10": "csisolatin6 iso-ir-157 l6 latin6",
    "iso-8859-15": "csisolatin9 iso_8859-15 l9",
    "koi8-r": "cskoi8r koi koi8 koi8_r",
    "koi8-u": "koi8-ru",
    "macintosh": "csmacintosh mac x-mac-roman",
    "windows-874": "dos-874 iso-8859-11 iso8859-11 iso885911 tis-620",
    "windows-1252": "ansi_x3.4-1968 ascii cp819 csisolatin1 ibm819 iso-8859-1 iso-ir-100 iso8859-1 iso88591 iso_8859-1 iso_8859-1:1987 l1 latin1 us-ascii",
    "windows-1254": "csisolatin5 iso-8859-9 iso-ir-148 iso8859-9 iso88599 iso_8859-9 iso_8859-9:1989 l5 latin5",
    "x-mac-cyrillic": "x-mac-ukrainian",
    "gbk": "chinese csgb2312 csiso58gb231280 gb2312 gb_2312 gb_2312-80 iso-ir-58 x-gbk",
    "gb18030": "",
    "big5": "big5-hkscs cn-big5 csbig5 x-x-big5",
    "euc-jp": "cseucpkdfmtjapanese x-euc-jp",
    "iso-2022-jp": "csiso2022jp",
    "shift_jis": "csshiftjis ms932 ms_kanji shift-jis sjis windows-31j x-sjis",
    "euc-kr": "cseuckr csksc56011987 iso-ir-149 korean ks_c_5601-1987 ks_c_5601-1989 ksc5601 ksc_5601 windows-949",
    "replacement": "csiso2022kr hz-gb-2312 iso-2022-cn iso-2022-cn-ext iso-2022-kr",
    "utf-16be": "unicodefffe",
    "utf-16le": "csunicode iso-10646-ucs-2 ucs-2 unicode unicodefeff utf-16",
    "x-user-defined": "",
}
# Python's codecs for encodings that it knows by another name, or whose decoder is that of another one.
CODECS = {
    "iso-8859-8-i": "iso-8859-8", "macintosh": "mac-roman", "windows-874": "cp874", "x-mac-cyrillic": "mac-cyrillic",
    "gbk": "gb18030", "big5": "big5hkscs", "shift_jis": "cp932", "euc-kr": "cp949", "utf-16be": "utf-16-be", "utf-16le": "utf-16-le",
}
MULTI_BYTE = frozenset("utf-8 gbk gb18030 big5 euc-jp iso-2022-jp shift_jis euc-kr utf-16be utf-16le".split())
# Bytes that the standard maps and Python's codec doesn't, or maps differently.
CHARACTERS = {"koi8-u": {0xAE: "ў", 0xBE: "Ў"}, "windows-1255": {0xCA: "ֺ"}}
BYTE_ORDER_MARKS = {b"\xef\xbb\xbf": "utf-8", b"\xfe\xff": "utf-16be", b"\xff\xfe": "utf-16le"}


def encoding_labels() -> dict[str, str]:
    """The encoding, in lower case, that each label names."""
    names = {label: name for name, others in OTHER_LABELS.items() for label in (name, *others.split())}
    for n in (2, 3, 4, 5, 6, 7, 8, 10, 13, 14, 15):
        spellings = [f"iso-8859-{n}", f"iso8859-{n}", f"iso8859{n}"] + [f"iso_8859-{n}"] * (n < 10)
        names |= dict.fromkeys(spellings, f"iso-8859-{n}")
    for n in range(1250, 1259):
        names |= dict.fromkeys((f"windows-{n}", f"cp{n}", f"x-cp{n}"), f"windows-{n}")
    return names | {"iso-8859-16": "iso-8859-16"}


def encoding_name(label: Column) -> Column:
    """The encoding that a label names, null if it names none; case and blanks around it don't matter."""
    names = F.create_map(*map(F.lit, chain(*encoding_labels().items())))
    return F.try_element_at(names, F.lower(F.regexp_replace(label, r"^[\t\n\f\r ]+|[\t\n\f\r ]+$", "")))


@lru_cache(maxsize=None)
def byte_table(encoding: str) -> str:
    """The character of each of the 256 bytes in a single-byte encoding."""
    if encoding == "x-user-defined":
        return "".join(map(chr, [*range(0x80), *range(0xF780, 0xF800)]))
    decode = codecs.getdecoder(CODECS.get(encoding, encoding))

    def character(byte: int) -> str:
        found = CHARACTERS.get(encoding, {}).get(byte) or decode(bytes([byte]), "replace")[0]
        # Control characters stand for themselves also where the code page leaves a gap.
        return chr(byte) if found == "�" and byte < 0xA0 else found

    return "".join(map(character, range(256)))


def decode(data: bytes, encoding: str) -> str:
    """``data`` in one of the standard's encodings; a byte-order mark at its start overrules that and is dropped."""
    for mark, marked in BYTE_ORDER_MARKS.items():
        if data.startswith(mark):
            data, encoding = data[len(mark):], marked
            break
    if encoding == "replacement":
        return "�" if data else ""
    if encoding in MULTI_BYTE:
        return data.decode(CODECS.get(encoding, encoding), "replace")
    return codecs.charmap_decode(data, "strict", byte_table(encoding))[0]


def decoded(data: Column, encoding: Column) -> Column:
    """Bytes decoded as the encoding in another column."""

    def texts(data: pd.Series, encoding: pd.Series) -> pd.Series:
        return pd.Series([None if d is None or e is None else decode(d, e) for d, e in zip(data, encoding)], dtype=object)

    return F.pandas_udf(texts, "string")(data, encoding)
