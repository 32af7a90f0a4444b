"""Feed cleaning: header names, sentinel cells and number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell values the feeds use for "no value"; matched exactly and case-sensitively.
SENTINELS = ("Not Available", "N/A", "")

# A number: optional sign, digits with an optional fraction (or a fraction
# alone), optional exponent, surrounding white space allowed.  Commas, NaN,
# infinities and suffixes such as ``5f`` are not numbers.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

_INF = float("inf")


def normalize_header(name: str) -> str:
    """Upper-case a feed header and turn each space or hyphen into ``_``."""
    return name.upper().replace(" ", "_").replace("-", "_")


def normalized_header_col(col: Column) -> Column:
    """Column form of :func:`normalize_header`, for keys found inside records."""
    return F.upper(F.regexp_replace(col, "[ -]", "_"))


def null_sentinels(col: Column) -> Column:
    """NULL for a sentinel cell, the text unchanged otherwise."""
    return F.when(col.isin(*SENTINELS), F.lit(None).cast("string")).otherwise(col)


def is_number(col: Column) -> Column:
    """True when the text is a number by :data:`NUMBER_PATTERN`."""
    return col.rlike(NUMBER_PATTERN)


def parse_number(col: Column) -> Column:
    """Parse text as a double; anything that is not a finite number gives NULL.

    The pattern guard runs first because Spark's own cast accepts ``NaN``,
    ``Infinity`` and a trailing ``f`` or ``d``.
    """
    value = F.when(is_number(col), col.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INF), value)
