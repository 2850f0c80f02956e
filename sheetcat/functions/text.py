"""Column expressions for cleaning spreadsheet text and reading numbers written as text.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number written as text, after trimming, deleting spaces and turning commas into dots.
# Guarding with this pattern keeps Spark's own parser from accepting forms such as '1d', '0x1p3', 'nan' or 'inf'.
NUMERIC_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Java regular expressions with Unicode character classes, so that no-break and other Unicode spaces count.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ANY_SPACE = r"(?U)\s+"


def utrim(col: Column | str) -> Column:
    """Trim Unicode white space (tabs, no-break spaces, ...) from both ends; Spark's ``trim`` only strips ' '."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def squeeze_spaces(col: Column | str) -> Column:
    """Trim and turn every run of white space into one ordinary space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(utrim(c), _ANY_SPACE, " ")


def numeric_candidate(col: Column | str) -> Column:
    """Text as a number reader sees it: trimmed, all spaces deleted, commas turned into dots."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.regexp_replace(c, _ANY_SPACE, ""), ",", ".")


def is_numeric_text(col: Column | str) -> Column:
    """True when the text reads as a number once commas become dots and spaces go ('1 234,5' is 1234.5)."""
    return numeric_candidate(col).rlike(NUMERIC_PATTERN)


def numeric_text_value(col: Column | str) -> Column:
    """The number held by a numeric text, else null. Never throws under ANSI mode."""
    cand = numeric_candidate(col)
    return F.when(cand.rlike(NUMERIC_PATTERN), cand.try_cast("double"))
