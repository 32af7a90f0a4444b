"""KPI views and the five reports over the star.

Views are unrounded and unsorted.  Reports round for display with
:func:`round_half_up`, but every window (previous row, moving mean, rank)
reads the unrounded aggregate, except the scorecard, which ranks on the
rounded score it shows.  Windows always run on already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.rounding import round_half_up
from carestar.operators.trends import percent_rank_desc, previous_row
from carestar.plans.model import Star


# -------------------------------------------------------------------- views

def _per_hospital_group(facts: DataFrame, star: Star, hospital: list[str], detail: list[str], values: dict[str, Column]) -> DataFrame:
    """``values`` of the facts per distinct ``hospital`` attributes and ``detail``.

    Hospitals that agree in the attributes share the smallest of their keys.
    Facts are grouped by that number and the texts are added to the result, so
    that neither the aggregate's memory nor its shuffle holds them per group.
    """
    alike = Window.partitionBy(*hospital)
    members = star.dim_hospital.select("hospital_key", *hospital, F.min("hospital_key").over(alike).alias("_group"))
    grouped = facts.join(members.select("hospital_key", "_group"), "hospital_key").groupBy("_group", *detail).agg(
        *(value.alias(name) for name, value in values.items()))
    return grouped.join(members.where("hospital_key = _group").drop("hospital_key"), "_group").select(*hospital, *detail, *values)


def readmission_view(star: Star, hospital_count: Column) -> DataFrame:
    """Readmission facts per hospital name, state, region, year, month and quarter, with hospitals counted as given."""
    facts = star.facts_with(date=True, diagnosis=True).where(F.col("category") == "Readmission")
    return _per_hospital_group(facts, star, ["hospital_name", "state", "region"], ["year", "month_name", "quarter"], {
        "avg_readmission_rate": F.avg("readmission_rate"), "total_cases": F.sum("sample_size"), "hospital_count": hospital_count})


def vw_readmission_rate(star: Star) -> DataFrame:
    """Readmission facts per hospital name, state, region, year, month and quarter."""
    return readmission_view(star, F.count_distinct("hospital_key"))


def vw_avg_los(star: Star) -> DataFrame:
    """Mean length of stay per hospital name, state, type, measure, year and quarter."""
    facts = star.facts_with(date=True, diagnosis=True)
    return _per_hospital_group(facts, star, ["hospital_name", "state", "hospital_type"], ["measure_name", "year", "quarter"], {
        "avg_length_of_stay": F.avg("avg_los_days"), "total_cases": F.sum("sample_size")})


def vw_cauti_index(star: Star) -> DataFrame:
    """Infection facts: mean CAUTI index and patient days per name, state, region, year, month."""
    facts = star.facts_with(date=True, diagnosis=True).where(F.col("category") == "Infection")
    return _per_hospital_group(facts, star, ["hospital_name", "state", "region"], ["year", "month_name"], {
        "avg_cauti_index": F.avg("cauti_index"), "total_patient_days": F.sum("sample_size")})


def vw_encounter_volume(star: Star) -> DataFrame:
    """Encounters, cases and mean score per hospital name, state, region, type and month."""
    return _per_hospital_group(star.facts_with(date=True), star, ["hospital_name", "state", "region", "hospital_type"], ["year", "month", "month_name", "quarter"], {
        "total_encounters": F.sum("encounter_volume"), "total_cases": F.sum("sample_size"), "avg_quality_score": F.avg("score")})


VIEWS = {
    "vw_readmission_rate": vw_readmission_rate,
    "vw_avg_los": vw_avg_los,
    "vw_cauti_index": vw_cauti_index,
    "vw_encounter_volume": vw_encounter_volume,
}


# ------------------------------------------------------------------ reports

def readmission_yoy(star: Star) -> DataFrame:
    """Readmission rate by state and year against the state's previous present year."""
    per_year = (
        star.facts_with(hospital=True, date=True, diagnosis=True)
        .where(F.col("category") == "Readmission")
        .groupBy("state", "year")
        .agg(F.avg("readmission_rate").alias("m"), F.sum("sample_size").alias("total_cases"))
    )
    prev = previous_row(F.col("m"), ["state"], ["year"])
    return (
        per_year.withColumn("p", prev)
        .select(
            "state", "year",
            round_half_up(F.col("m"), 2).alias("avg_readmission_rate"),
            "total_cases",
            round_half_up(F.col("p"), 2).alias("prev_year_rate"),
            round_half_up(F.try_divide(F.col("m") - F.col("p"), F.col("p")) * 100, 2).alias("yoy_change_pct"),
        )
        .orderBy(F.col("state").asc_nulls_last(), "year")
    )


def los_top_measures(star: Star, top: int = 10) -> DataFrame:
    """The ``top`` measures with the longest mean stay within each hospital type.

    Ranked on the unrounded mean, NULL first, ties by measure name; the
    filter on the row number plans as a per-group limit.
    """
    grouped = (
        star.facts_with(hospital=True, diagnosis=True)
        .groupBy("hospital_type", "measure_name")
        .agg(F.avg("avg_los_days").alias("a"), F.sum("sample_size").alias("total_cases"))
    )
    w = Window.partitionBy("hospital_type").orderBy(
        F.col("a").desc_nulls_first(), F.col("measure_name").asc_nulls_last())
    return (
        grouped.withColumn("los_rank", F.row_number().over(w))
        .where(F.col("los_rank") <= top)
        .select("hospital_type", "measure_name", round_half_up(F.col("a"), 1).alias("avg_los"),
                "total_cases", F.col("los_rank").cast("int"))
        .orderBy(F.col("hospital_type").asc_nulls_last(), "los_rank")
    )


def cauti_rolling_rows(star: Star) -> DataFrame:
    """Monthly CAUTI index by state with a mean over this and the two previous present months."""
    monthly = (
        star.facts_with(hospital=True, date=True, diagnosis=True)
        .where(F.col("category") == "Infection")
        .groupBy("state", "year", "month", "month_name")
        .agg(F.avg("cauti_index").alias("c"))
    )
    w = Window.partitionBy("state").orderBy("year", "month").rowsBetween(-2, 0)
    return (
        monthly.select(
            "state", "year", "month", "month_name",
            round_half_up(F.col("c"), 3).alias("monthly_cauti"),
            round_half_up(F.avg("c").over(w), 3).alias("rolling_3m_avg"),
        )
        .orderBy(F.col("state").asc_nulls_last(), "year", "month")
    )


def hospital_totals(star: Star, columns: list[str], values: dict[str, Column]) -> DataFrame:
    """``values`` over all facts of each hospital that has any, beside the hospital's ``columns``.

    Facts are grouped by the hospital's key alone; its texts join the result.
    """
    totals = star.fact.groupBy("hospital_key").agg(*(value.alias(name) for name, value in values.items()))
    return totals.join(star.dim_hospital.select("hospital_key", *columns), "hospital_key").select(*columns, *values)


def scorecard_base(star: Star) -> DataFrame:
    """Per-hospital KPI means over all facts (joined to the hospital only)."""
    return hospital_totals(star, ["provider_id", "hospital_name", "state", "region"], {
        "mean_score": F.avg("score"), "total_encounters": F.sum("encounter_volume"), "mean_readmission": F.avg("readmission_rate"),
        "mean_los": F.avg("avg_los_days"), "mean_cauti": F.avg("cauti_index")})


def _scorecard_columns(base: DataFrame) -> DataFrame:
    return base.select(
        "provider_id", "hospital_name", "state", "region",
        round_half_up(F.col("mean_score"), 2).alias("composite_score"),
        "total_encounters",
        round_half_up(F.col("mean_readmission"), 2).alias("avg_readmission"),
        round_half_up(F.col("mean_los"), 1).alias("avg_los"),
        round_half_up(F.col("mean_cauti"), 3).alias("avg_cauti"),
    )


def hospital_scorecard(star: Star, low: float = 0.10, high: float = 0.90) -> DataFrame:
    """Hospitals in the top and bottom deciles of the rounded composite score."""
    scored = _scorecard_columns(scorecard_base(star))
    ranked = percent_rank_desc(scored, "composite_score", "score_percentile")
    return (
        ranked.where((F.col("score_percentile") <= low) | (F.col("score_percentile") >= high))
        .orderBy(F.col("composite_score").desc_nulls_first(), "provider_id")
    )


def volume_mom(star: Star) -> DataFrame:
    """Encounter volume by region and month against the region's previous present month."""
    monthly = (
        star.facts_with(hospital=True, date=True)
        .groupBy("region", "year", "month", "month_name")
        .agg(F.sum("encounter_volume").alias("total_encounters"))
    )
    prev = previous_row(F.col("total_encounters"), ["region"], ["year", "month"])
    t, p = F.col("total_encounters"), F.col("prev_month_encounters")
    return (
        monthly.withColumn("prev_month_encounters", prev)
        .select(
            "region", "year", "month", "month_name", "total_encounters", "prev_month_encounters",
            round_half_up(F.try_divide((t - p).cast("double"), p.cast("double")) * 100, 1).alias("mom_growth_pct"),
        )
        .orderBy(F.col("region").asc_nulls_last(), "year", "month")
    )


def fiscal_quarter_volume(star: Star) -> DataFrame:
    """Encounter volume and mean score per region, fiscal year and fiscal quarter."""
    return (
        star.facts_with(hospital=True, date=True)
        .groupBy("region", "fiscal_year", "fiscal_quarter")
        .agg(F.sum("encounter_volume").alias("total_encounters"), F.avg("score").alias("avg_quality_score"))
    )


def readmission_excess(star: Star) -> DataFrame:
    """Readmissions of each hospital and year against those expected at the national rates of its measures.

    Repeated facts count, and so do days outside the calendar.  Facts are
    reduced to one row per hospital, measure and year, from which both the
    national rates and the hospitals' sums follow.
    """
    facts = star.fact.where("readmission_rate is not null and sample_size > 0")
    year = F.floor(F.col("date_key") / 10_000).cast("int").alias("year")
    parts = facts.groupBy("provider_id", "measure_id", year).agg(
        F.sum("sample_size").alias("cases"), F.sum(F.col("readmission_rate") * F.col("sample_size")).alias("readmissions"))
    national = parts.groupBy("measure_id", "year").agg((F.sum("readmissions") / F.sum("cases")).alias("rate"))
    sums = parts.join(national, ["measure_id", "year"]).groupBy("provider_id", "year").agg(
        F.sum("cases").alias("cases"), F.sum("readmissions").alias("readmissions"), F.sum(F.col("cases") * F.col("rate")).alias("expected_readmissions"))
    return sums.withColumn("excess_ratio", F.try_divide("readmissions", "expected_readmissions"))
