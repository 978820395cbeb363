"""Blank tests on text.

A business id counts as blank when it is empty or made only of whitespace in
the JVM's sense (``Character.isWhitespace``). That set is wider than what
``trim`` removes: it holds tab, line breaks and the ideographic space, but not
the no-break spaces U+00A0, U+2007 and U+202F, which stay part of the key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters, as a Java regex class: tab, LF, VT, FF, CR,
# U+001C-U+001F, space, U+1680, U+2000-U+2006, U+2008-U+200A, U+2028, U+2029,
# U+205F and U+3000.
BLANK_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}"
    r"\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"
)


def is_blank(col: Column) -> Column:
    """True when ``col`` is null, empty or only whitespace."""
    return col.isNull() | col.rlike(r"\A" + BLANK_CLASS + r"*\z")


def strip_blank(col: Column) -> Column:
    """Remove leading and trailing whitespace (the blank set above)."""
    return F.regexp_replace(
        col, r"\A" + BLANK_CLASS + r"+|" + BLANK_CLASS + r"+\z", ""
    )
