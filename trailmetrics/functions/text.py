"""Text helpers: blank handling, Java-like trimming and simple tokenizers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's String.trim removes every code point up to U+0020, tabs included,
# while Spark's trim removes only spaces.
_EDGE_WS = r"^[\x00-\x20]+|[\x00-\x20]+$"
# Python/Unicode-style stripping of white space at both ends.
_EDGE_UNICODE_WS = r"^\s+|\s+$"


def java_trim(col: Column) -> Column:
    return F.regexp_replace(col, _EDGE_WS, "")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(col, r"(?U)" + _EDGE_UNICODE_WS, "")


def has_text(col: Column) -> Column:
    """Whether a value has a character other than white space; NULL for NULL. The search ends at the first one."""
    return col.rlike(r"(?U)\S")


def blank_to_null(col: Column) -> Column:
    """NULL for absent, empty or all-white-space values; other values unchanged."""
    return F.when(has_text(col), col)


def is_blank(col: Column) -> Column:
    return F.coalesce(~has_text(col), F.lit(True))


def drop_trailing(col: Column, sep_regex: str) -> Column:
    """Remove a run of separators at the end of a line (Java's split drops those fields)."""
    return F.regexp_replace(col, f"(?:{sep_regex})+$", "")


def word_runs(col: Column, lower: bool = False) -> Column:
    """Maximal runs of Unicode letters or digits, as an array."""
    source = F.lower(col) if lower else col
    return F.regexp_extract_all(source, F.lit(r"([\p{L}\p{Nd}]+)"), 1)
