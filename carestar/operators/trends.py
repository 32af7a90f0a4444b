"""Trend, rank and top-n operators over aggregated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_row(value: Column, partition: list[str], order: list[str]) -> Column:
    """Value of the previous present row of the partition (gaps are not filled)."""
    return F.lag(value).over(Window.partitionBy(*partition).orderBy(*order))


def percent_rank_desc(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out`` = (r - 1) / (n - 1), r = 1 + rows with a higher ``col``.

    NULL counts highest and equal values share a rank; a lone row gets 0.
    Instead of one global window over every row, rows are counted per
    distinct value, a running total over the distinct values gives the
    number of higher rows, and the result is joined back.  Only the distinct
    values pass through the single ordered window.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_cnt"))
    higher = F.coalesce(
        F.sum("_cnt").over(Window.orderBy(F.col(col).desc_nulls_first())
                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("_cnt").over(Window.partitionBy())
    ranks = counts.select(
        F.col(col).alias("_v"),
        F.when(total > 1, higher / (total - 1)).otherwise(F.lit(0.0)).alias(out),
    )
    joined = df.join(ranks, df[col].eqNullSafe(ranks["_v"]))
    return joined.drop("_v")


def top_and_bottom(df: DataFrame, metric: str, n: int = 10, tie: str = "provider_id",
                   labels: tuple[str, str] = ("highest", "lowest")) -> DataFrame:
    """The ``n`` rows with the highest and the ``n`` with the lowest ``metric``.

    NULL metrics are skipped; ties break by ``tie`` ascending.  Each side is
    an ordered limit (a per-partition top-n followed by a merge of n rows per
    partition), and ``place`` counts from 1 within each side.
    """
    base = df.where(F.col(metric).isNotNull())
    hi = base.orderBy(F.col(metric).desc(), F.col(tie).asc()).limit(n).withColumn("extreme", F.lit(labels[0]))
    lo = base.orderBy(F.col(metric).asc(), F.col(tie).asc()).limit(n).withColumn("extreme", F.lit(labels[1]))
    sides = hi.unionByName(lo)
    direction = F.when(F.col("extreme") == labels[0], -F.col(metric)).otherwise(F.col(metric))
    w = Window.partitionBy("extreme").orderBy(direction, F.col(tie).asc())
    return sides.withColumn("place", F.row_number().over(w).cast("int"))


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by 1."""
    return year * 12 + month - 1


def spread_to_following_months(df: DataFrame, index_col: str, span: int, out: str) -> DataFrame:
    """Copy each row to the ``span`` anchor months it contributes to.

    A row of month ``i`` feeds the windows anchored at ``i``, ``i + 1`` ..
    ``i + span - 1``; aggregating by anchor then gives a window over calendar
    months (gaps count) without any self-join.
    """
    return df.withColumn(out, F.explode(F.sequence(F.col(index_col), F.col(index_col) + (span - 1))))
