"""Surrogate keys for new table rows.

A key only has to be unique and above every stored key, so new rows get
``offset + 1 + monotonically_increasing_id()``: one pass, no shuffle, no
step that sees all rows.  The id encodes the partition, so keys stay unique
even when a lost task is recomputed.  Because the ids depend on how rows are
partitioned, a table is written once with its keys and read back before any
other step joins on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_unique_keys(df: DataFrame, key: str, offset: int = 0) -> DataFrame:
    """Add ``key``: distinct longs greater than ``offset``."""
    return df.withColumn(key, (F.lit(offset + 1) + F.monotonically_increasing_id()).cast("long"))


def max_key(df: DataFrame, key: str) -> int:
    """Largest stored key, 0 for an empty table (a one-value aggregate)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
