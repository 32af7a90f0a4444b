"""Keep one row per key, chosen by an explicit column order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str], carry: list[str] = ()) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (each ascending, NULLs last).

    Expressed as ``min`` over a struct of (is-NULL flag, value) pairs, so the
    choice is an ordinary aggregate with a map-side partial step: a key that
    holds a large share of the rows is reduced before the shuffle instead of
    landing whole in one task.  ``carry`` columns ride along with the chosen
    row (they only break ties after ``order``).
    """
    # Exact repeats collapse first in a hash aggregate (string keys are fine
    # there), so the struct ``min`` (a sort-based aggregate) sees few rows.
    df = df.select(*keys, *order, *carry).distinct()
    parts = []
    for i, c in enumerate(order):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    for j, c in enumerate(carry):
        parts.append(F.col(c).alias(f"c{j}"))
    chosen = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_first"))
    return chosen.select(
        *keys,
        *[F.col(f"_first.v{i}").alias(c) for i, c in enumerate(order)],
        *[F.col(f"_first.c{j}").alias(c) for j, c in enumerate(carry)],
    )
