"""Approximate variants of the scorecard rank and the distinct hospital count.

For very large hospital counts these replace exact global work with
bounded-size sketches: a quantile summary of the composite score and
HyperLogLog distinct counts.  Both are ordinary aggregates with partial,
map-side steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.plans.kpis import _scorecard_columns, readmission_view, scorecard_base
from carestar.plans.model import Star

QUANTILE_STEPS = 1000          # grid of 1001 quantiles: 0.001 apart
QUANTILE_ACCURACY = 100_000    # rank error at most n / accuracy
HOSPITAL_SKETCH = 14           # log2 of its registers: a standard error below 1 %


def approx_percent_rank_desc(df: DataFrame, col: str, out: str,
                             steps: int = QUANTILE_STEPS, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate (r - 1) / (n - 1) with r = 1 + rows having a higher ``col``.

    One aggregate returns the row count, the NULL count (NULL ranks highest)
    and a grid of quantiles of the non-NULL values; this fixed-size summary
    is the only thing brought to the driver.  A row's share of higher values
    is read off the grid, so the error is at most one grid step plus the
    sketch's rank error: about 0.001 with the defaults.
    """
    grid = [i / steps for i in range(steps + 1)]
    summary = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(col).isNull()).alias("nulls"),
        F.percentile_approx(col, grid, accuracy).alias("q"),
    ).first()
    n, nulls, quantiles = int(summary["n"]), int(summary["nulls"]), summary["q"] or []
    non_null = n - nulls
    if n <= 1:
        return df.withColumn(out, F.lit(0.0))
    qs = F.array(*[F.lit(float(v)) for v in quantiles]) if quantiles else F.array().cast("array<double>")
    # Grid points strictly above the value, as a share of the non-NULL rows.
    above = F.size(F.filter(qs, lambda q: q > F.col(col))) / F.lit(float(len(quantiles) or 1))
    higher = F.lit(float(nulls)) + above * F.lit(float(non_null))
    rank = F.when(F.col(col).isNull(), F.lit(0.0)).otherwise(higher / F.lit(float(n - 1)))
    return df.withColumn(out, F.least(F.greatest(rank, F.lit(0.0)), F.lit(1.0)))


def scorecard_percentile_approx(star: Star, low: float = 0.10, high: float = 0.90) -> DataFrame:
    """Scorecard deciles with an approximate percent rank of the composite score."""
    scored = _scorecard_columns(scorecard_base(star))
    ranked = approx_percent_rank_desc(scored, "composite_score", "score_percentile")
    return ranked.where((F.col("score_percentile") <= low) | (F.col("score_percentile") >= high))


def readmission_hospital_count_approx(star: Star) -> DataFrame:
    """The readmission view with the hospitals of a group counted by a HyperLogLog sketch.

    The sketch lists its first hospitals and takes up its registers only in
    groups with many, so the many small groups stay small.
    """
    return readmission_view(star, F.hll_sketch_estimate(F.hll_sketch_agg("hospital_key", HOSPITAL_SKETCH)))
