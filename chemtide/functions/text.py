"""Text Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex white space: space, tab, newline, vertical tab, form feed, carriage return.
_EDGE_WS = r"^\s+|\s+$"


def trim_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only strips spaces)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def non_empty(col: Column) -> Column:
    """The value when it is a non-empty string, else null."""
    return F.when(col.isNotNull() & (col != ""), col)


def word_tokens(col: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters or digits, in order."""
    return F.regexp_extract_all(F.lower(col), F.lit(r"[\p{L}\p{Nd}]+"), 0)
