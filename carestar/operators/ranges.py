"""Ranges of positions: what a set of overlapping ranges leaves uncovered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def uncovered_ranges(ranges: DataFrame, sizes: DataFrame, keys: list[str]) -> DataFrame:
    """Longest stretches of the positions 0 to ``size`` - 1 that no range of a key covers.

    ``ranges`` has ``keys``, ``start`` and ``end`` (exclusive), in any order,
    overlapping or repeated; ``sizes`` has one row per key.  Returns ``keys``,
    ``start`` and ``length``.  Ranges are reduced to one per start, then a
    running maximum of their ends shows where the next one leaves a gap; a
    last, empty range at ``size`` closes the key.
    """
    longest = ranges.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    closing = sizes.select(*keys, F.col("size").alias("start"), F.col("size").alias("end"))
    before = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = longest.unionByName(closing).select(*keys, F.coalesce(F.max("end").over(before), F.lit(0)).alias("reached"), F.col("start").alias("next"))
    gaps = reached.join(sizes, keys).select(*keys, F.col("reached").alias("start"), (F.least("next", "size") - F.col("reached")).alias("length"))
    return gaps.where("length > 0")
