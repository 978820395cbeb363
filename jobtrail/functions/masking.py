"""Masking of log lines that echo Base64-encoded job arguments.

The launcher runs verbosely and prints the job's own arguments, a Base64 JSON
document, which starts with ``ey``. A line is replaced whole, first rule first:

1. it contains ``[ey`` (an argument list such as ``childArgs [eyJ...]``):
   four spaces then ``********<mask>**********``;
2. it starts with ``ey``: ``********<mask>**********``;
0. anything else is kept.

Tests are literal and case-sensitive with no trimming, so ``' eyJ'``, ``'EYJ'``
and ``'token=eyJ'`` are kept while ``'eye test'`` is masked. Masking is
idempotent: neither mask text matches a rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BRACKET_MARK = "[ey"
PREFIX_MARK = "ey"
PREFIX_MASK = "********<mask>**********"
BRACKET_MASK = "    " + PREFIX_MASK


def mask_rule(line: Column) -> Column:
    """1 for a bracketed argument echo, 2 for a line led by ``ey``, else 0."""
    return (
        F.when(line.contains(BRACKET_MARK), F.lit(1))
        .when(line.startswith(PREFIX_MARK), F.lit(2))
        .otherwise(F.lit(0))
    )


def mask_line(line: Column) -> Column:
    """The line with the first matching rule applied."""
    return (
        F.when(line.contains(BRACKET_MARK), F.lit(BRACKET_MASK))
        .when(line.startswith(PREFIX_MARK), F.lit(PREFIX_MASK))
        .otherwise(line)
    )


def mask_lines(lines: Column) -> Column:
    """Mask every element of an array of lines, keeping order."""
    return F.transform(lines, mask_line)
