"""Column expressions on text, all JVM-side built-ins.

Lengths are UTF-8 byte counts throughout (``octet_length``), because the
classifier's thresholds are defined on bytes.  "White space" is the Unicode
White_Space property, one separator per character; Java's ``\\s`` is
ASCII-only, so the class is spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: TAB..CR, SPACE, NEL, NO-BREAK SPACE,
# OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE/PARAGRAPH SEPARATOR,
# NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
WS_CLASS = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
WS = f"[{WS_CLASS}]"
WS_BUT_BLANK = f"[{WS_CLASS.replace(' ', '')}]"
# The same characters as a Python set, for checks on the driver.
WS_CHARS = frozenset(
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
)
WS_RUN = f"[{WS_CLASS}]+"
# The 32 ASCII punctuation characters, as a regex character-class body.
PUNCT_CLASS = r"!-/:-@\[-`{-~"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def byte_length(c: Column | str) -> Column:
    """UTF-8 byte length."""
    return F.octet_length(col_(c)).cast("long")


def pieces(c: Column | str) -> Column:
    """Split at every single white-space character, empty pieces kept."""
    # Splitting at one plain character takes no regular expression; most texts have blanks only.
    return F.split(col_(c), F.when(col_(c).rlike(WS_BUT_BLANK), F.lit(WS)).otherwise(F.lit(" ")), -1)


def piece_count(c: Column | str) -> Column:
    """Number of pieces = white-space characters + 1 (null stays null)."""
    return F.size(pieces(c)).cast("long")


def words(c: Column | str) -> Column:
    """Split at runs of white space, empty pieces dropped."""
    return F.filter(F.split(col_(c), WS_RUN, -1), lambda w: w != F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the text holds only white space (or nothing)."""
    return F.regexp_replace(col_(c), WS_RUN, "") == F.lit("")


def code_points_plus_two(c: Column | str) -> Column:
    """Word count as shipped: the text split on the empty string gives
    one piece per code point plus an empty piece at each end."""
    return (F.length(col_(c)) + F.lit(2)).cast("long")


def trim_left(c: Column | str) -> Column:
    return F.regexp_replace(col_(c), f"^{WS_RUN}", "")


def trim_right(c: Column | str) -> Column:
    return F.regexp_replace(col_(c), f"(?<![{WS_CLASS}]){WS_RUN}\\z", "")


def trim_both(c: Column | str) -> Column:
    return F.regexp_replace(col_(c), f"^{WS_RUN}|(?<![{WS_CLASS}]){WS_RUN}\\z", "")


def trim_both_punct(c: Column | str) -> Column:
    trimmed = f"[{WS_CLASS}{PUNCT_CLASS}]"
    return F.regexp_replace(col_(c), f"^{trimmed}+|(?<!{trimmed}){trimmed}+\\z", "")


def trim_text(c: Column | str, side: str = "b", punctuation: bool = False) -> Column:
    """Strip white space (and optionally ASCII punctuation) from one or both ends.

    ``side`` is ``'l'`` (left), ``'r'`` (right) or ``'b'`` (both).
    """
    cls = WS_CLASS + (PUNCT_CLASS if punctuation else "")
    run = f"[{cls}]+"
    if side == "l":
        rx = f"^{run}"
    elif side == "r":
        rx = f"{run}\\z"
    else:
        rx = f"^{run}|{run}\\z"
    return F.regexp_replace(col_(c), rx, "")


def framed_line(c: Column | str) -> Column:
    """``<byte length>\\t<text>\\n``: a reader takes exactly that many bytes."""
    c = col_(c)
    return F.concat(byte_length(c).cast("string"), F.lit("\t"), c, F.lit("\n"))


def strip_one_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return, nothing else."""
    return F.regexp_replace(col_(c), "\r\\z", "")


def file_name(path: Column | str) -> Column:
    """Part of a path after its last '/', the whole path if it has none."""
    return F.element_at(F.split(col_(path), "/", -1), -1)


def name_stem(name: Column | str) -> Column:
    """Part of a file name before its first '.', the whole name if it has none."""
    return F.split(col_(name), r"\.", 2).getItem(0)


def as_float32(c: Column) -> Column:
    return c.cast("float")
