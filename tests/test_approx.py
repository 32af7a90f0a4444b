"""Approximate variants against their exact counterparts, within the stated bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from carestar import queries
from carestar.plans.kpis import _scorecard_columns, scorecard_base
from carestar.operators.trends import percent_rank_desc


def test_scorecard_percentile_within_bounds(spark, medium):
    approx = {r["provider_id"]: r for r in queries.scorecard_percentile_approx(spark, medium).collect()}
    star = queries.star_of(spark, medium)
    exact = {r["provider_id"]: r for r in
             percent_rank_desc(_scorecard_columns(scorecard_base(star)), "composite_score", "p").collect()}
    for pid, row in approx.items():
        assert abs(row["score_percentile"] - exact[pid]["p"]) <= 0.01
        assert row["composite_score"] == exact[pid]["composite_score"]
    for pid, row in exact.items():
        if row["p"] <= 0.09 or row["p"] >= 0.91:
            assert pid in approx
        if 0.11 < row["p"] < 0.89:
            assert pid not in approx


def test_distinct_hospitals_within_bounds(spark, medium):
    keys = ["hospital_name", "state", "region", "year", "month_name", "quarter"]
    approx = queries.readmission_hospital_count_approx(spark, medium).alias("a")
    exact = queries.vw_readmission_rate(spark, medium).alias("e")
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys], "full")
    assert joined.where(F.col("a.hospital_count").isNull() | F.col("e.hospital_count").isNull()).count() == 0
    for r in joined.select(F.col("a.hospital_count").alias("a"), F.col("e.hospital_count").alias("e"),
                           F.col("a.total_cases").alias("ac"), F.col("e.total_cases").alias("ec")).collect():
        bound = 1 if r["e"] < 20 else 0.05 * r["e"]
        assert abs(r["a"] - r["e"]) <= bound and r["ac"] == r["ec"]
