"""Profiles per region and measure category from monthly summaries that merge.

A summary holds a month's number of facts, a HyperLogLog sketch of its
hospitals and a quantile sketch of its scores: a few kilobytes, however many
facts there are.  Quarters and years are merged from stored months, so a new
month costs its own facts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.plans.model import Star

HOSPITAL_SKETCH = 14  # log2 of its registers: a standard error below 1 %
SCORE_SKETCH = 800    # entries per level: ranks within 0.5 %
LIMITS = {"score_p10": 0.1, "score_p50": 0.5, "score_p90": 0.9}


def monthly_summaries(star: Star) -> DataFrame:
    """One summary per region, category and calendar month with a fact."""
    facts = star.facts_with(hospital=True, date=True, diagnosis=True)
    return facts.groupBy("region", "category", F.trunc("full_date", "month").alias("month_start")).agg(
        F.count("*").alias("facts"), F.hll_sketch_agg("hospital_key", HOSPITAL_SKETCH).alias("hospitals"),
        F.kll_sketch_agg_double("score", SCORE_SKETCH).alias("scores"))


def region_period_profile(summaries: DataFrame) -> DataFrame:
    """Facts, distinct hospitals and score limits by month, quarter and year."""
    grains = F.explode(F.array(*(F.struct(F.lit(g).alias("grain"), F.trunc("month_start", g).alias("period_start")) for g in ("month", "quarter", "year"))))
    merged = summaries.select("region", "category", "facts", "hospitals", "scores", grains.alias("_p")).groupBy(
        "region", "category", F.col("_p.grain").alias("grain"), F.col("_p.period_start").alias("period_start")).agg(
        F.sum("facts").alias("facts"), F.hll_union_agg("hospitals").alias("hospitals"), F.kll_merge_agg_double("scores").alias("scores"))
    return merged.select("region", "category", "grain", "period_start", "facts", F.hll_sketch_estimate("hospitals").alias("hospitals"),
                         *(F.kll_sketch_get_quantile_double("scores", F.lit(share)).alias(name) for name, share in LIMITS.items()))
