"""Splitting a decoded log into lines, as the JVM's line reader does.

Lines end at CR LF, CR or LF. One terminator at the very end adds no line, an
empty log has no lines, and every other empty line counts:
``'a\\rb\\r\\n\\nc\\n\\n'`` gives ``['a', 'b', '', 'c', '']``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"


def split_lines(text: Column) -> Column:
    """array<string> of the lines of ``text``; null stays null."""
    without_last = F.regexp_replace(text, r"(?:\r\n|\r|\n)\z", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array().cast("array<string>"))
        .otherwise(F.split(without_last, LINE_BREAK, -1))
    )
