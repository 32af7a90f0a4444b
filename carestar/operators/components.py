"""Connected components of a graph that is much smaller than the data behind it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_connected(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id`` and ``group_id``, the smallest id that links (``a``, ``b``) lead to, for every id with a link.

    Each pass takes the smallest group among an id's neighbours and then that
    group's own group, so long chains shorten by half.  ``store`` writes a
    table and reads it back, which keeps plans short and survives lost executors.
    """
    both = store(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    groups = store(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("group_id")))
    while True:
        near = both.join(groups.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("group_id").alias("near"))
        up = groups.select(F.col("id").alias("near"), F.col("group_id").alias("top"))
        found = near.join(up, "near").select("id", F.least("near", "top").alias("found"))
        moved = store(groups.join(found, "id").select("id", F.col("group_id").alias("was"), F.least("group_id", "found").alias("group_id")))
        groups = moved.select("id", "group_id")
        if moved.where("was != group_id").isEmpty():
            return groups
