"""Parsing of raw basket and user lines (``1 2 10`` style) as Column expressions.

A line is stripped of every character at or below U+0020 at both ends (space,
tab, CR and other control characters; Spark's ``trim`` only removes spaces).
It is well-formed when the rest is one or more tokens separated by single
spaces, each token an optional sign followed by ASCII digits whose value fits
a signed 32-bit integer.  Everything here stays inside Spark's JVM
expressions, so parsing runs in whole-stage code with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a line: U+0000 to U+0020 inclusive.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# Characters a well-formed stripped line may hold: ASCII digits, signs, spaces.
_LINE_CHARS = r"^[0-9 +-]+\z"


def strip_controls(line: Column) -> Column:
    """The line without leading and trailing characters at or below U+0020."""
    return F.regexp_replace(line, _EDGE_CONTROLS, "")


def _tokens(stripped: Column) -> Column:
    return F.split(stripped, " ", -1)


def token_count(line: Column) -> Column:
    """Fields of the stripped line split at every single space (empty ones count)."""
    return F.size(_tokens(strip_controls(line)))


def parse_int_tokens(stripped: Column) -> Column:
    """Tokens of a stripped line as INTs, element-wise; a token that is not a
    32-bit integer (empty between doubled spaces, ``1.0``, ``2147483648``, ...)
    gives NULL.  One vectorized array cast, no per-token lambda."""
    return _tokens(stripped).try_cast("array<int>")


def well_formed(stripped: Column, parsed: Column) -> Column:
    """True when the line holds only digits, signs and single spaces and every
    token parsed.  The character check rejects tabs and other characters the
    integer cast would trim or skip."""
    return stripped.rlike(_LINE_CHARS) & (F.size(F.array_compact(parsed)) == F.size(parsed))
