"""Dashboard measures, page datasets and the region row filter.

The readmission measure is a mean of per-hospital-name means, so every name
counts once however many facts it has.  It cannot be rolled up from
monthly results; each measure is computed from per-name sums at its own grain.
Calendar windows (year to date, three calendar months) are built by copying
each monthly partial to the anchor months it feeds, then aggregating by
anchor: no self-joins and no per-row loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.rounding import round_half_up
from carestar.operators.trends import month_index, spread_to_following_months, top_and_bottom
from carestar.plans.kpis import hospital_totals, scorecard_base, vw_encounter_volume
from carestar.plans.model import Star


def _name_means(df: DataFrame, by: list[str]) -> DataFrame:
    """Per (by..., hospital_name): sum and count of non-NULL readmission rates."""
    return df.groupBy(*by, "hospital_name").agg(
        F.sum("readmission_rate").alias("_rs"), F.count("readmission_rate").alias("_rc"))


def _mean_of_means(name_sums: DataFrame, by: list[str], out: str, names_out: str | None = None) -> DataFrame:
    """Mean over names of each name's mean; names without a rate are skipped."""
    name_mean = F.when(F.col("_rc") > 0, F.col("_rs") / F.col("_rc"))
    aggs = [F.avg(name_mean).alias(out)]
    if names_out:
        aggs.append(F.count(name_mean).alias(names_out))
    return name_sums.groupBy(*by).agg(*aggs)


def readmission_mean_of_means(star: Star) -> DataFrame:
    """Dashboard readmission rate by state and year (every name counts once)."""
    facts = star.facts_with(hospital=True, date=True)
    sums = _name_means(facts, ["state", "year"])
    return _mean_of_means(sums, ["state", "year"], "avg_readmission_rate", "hospital_names")


def _calendar_months(star: Star) -> DataFrame:
    return star.dim_date.select("year", "month").distinct()


def readmission_ytd_change(star: Star, aligned: bool = False) -> DataFrame:
    """Year-to-date readmission measure per calendar month against a year earlier.

    ``prior_rate`` is the same month a year earlier, or with ``aligned`` the
    previous year's year to date.  The change is a fraction; a missing
    current value counts as 0 and a missing or zero prior gives NULL.
    """
    facts = star.facts_with(hospital=True, date=True)
    monthly = _name_means(facts, ["year", "month"])
    # Month m feeds the year-to-date windows ending in m .. December.
    ytd_parts = monthly.withColumn("anchor", F.explode(F.sequence(F.col("month"), F.lit(12))))
    ytd_sums = ytd_parts.groupBy("year", "anchor", "hospital_name").agg(
        F.sum("_rs").alias("_rs"), F.sum("_rc").alias("_rc"))
    ytd = _mean_of_means(ytd_sums, ["year", "anchor"], "ytd_rate").withColumnRenamed("anchor", "month")
    if aligned:
        prior = ytd.select((F.col("year") + 1).alias("year"), "month", F.col("ytd_rate").alias("prior_rate"))
    else:
        same_month = _mean_of_means(monthly, ["year", "month"], "prior_rate")
        prior = same_month.select((F.col("year") + 1).alias("year"), "month", "prior_rate")
    months = _calendar_months(star)
    out = months.join(ytd, ["year", "month"], "left").join(prior, ["year", "month"], "left")
    change = F.try_divide(F.coalesce(F.col("ytd_rate"), F.lit(0.0)) - F.col("prior_rate"), F.col("prior_rate"))
    return out.select("year", "month", "ytd_rate", "prior_rate", change.alias("ytd_change"))


def _three_month_windows(facts: DataFrame, star: Star, by: list[str]) -> DataFrame:
    """Per (by..., anchor month): CAUTI sums over the anchor and the two months before."""
    monthly = facts.groupBy(*by, "year", "month").agg(
        F.sum("cauti_index").alias("_s"), F.count("cauti_index").alias("_c"))
    monthly = monthly.withColumn("_i", month_index(F.col("year"), F.col("month")))
    spread = spread_to_following_months(monthly, "_i", 3, "_anchor")
    windows = spread.groupBy(*by, "_anchor").agg(
        F.sum("_s").alias("_s3"), F.sum("_c").alias("_c3"),
        F.sum(F.when(F.col("_anchor") == F.col("_i"), F.col("_s"))).alias("_s1"),
        F.sum(F.when(F.col("_anchor") == F.col("_i"), F.col("_c"))).alias("_c1"),
    )
    # Anchors must be calendar months; the inner join drops those past its end.
    months = _calendar_months(star).withColumn("_anchor", month_index(F.col("year"), F.col("month")))
    return windows.join(months, "_anchor")


def _ratio(s: str, c: str):
    return F.when(F.col(c) > 0, F.col(s) / F.col(c))


def cauti_rolling_calendar(star: Star) -> DataFrame:
    """Row-weighted mean CAUTI index over each calendar month and the two before, by state."""
    facts = star.facts_with(hospital=True, date=True)
    w = _three_month_windows(facts, star, ["state"])
    return w.select("state", "year", "month", _ratio("_s3", "_c3").alias("cauti_3m"))


def cauti_trend(star: Star) -> DataFrame:
    """Monthly CAUTI index over all hospitals and its three-calendar-month mean."""
    facts = star.facts_with(hospital=True, date=True)
    w = _three_month_windows(facts, star, [])
    return w.select("year", "month", _ratio("_s1", "_c1").alias("monthly_cauti"),
                    _ratio("_s3", "_c3").alias("cauti_3m"))


def executive_summary(star: Star) -> DataFrame:
    """Headline KPIs over all facts and per state (facts joined to hospitals only).

    Facts are reduced once to sums and counts per state and hospital name;
    both the means over names and those over facts follow from these.
    """
    means = {"avg_readmission_rate": "readmission_rate", "avg_los_days": "avg_los_days", "avg_cauti_index": "cauti_index"}
    parts = [f"{out}_{part}" for out in means for part in ("sum", "count")] + ["total_encounters"]
    names = star.facts_with(hospital=True).groupBy("state", "hospital_name").agg(
        *(f(column).alias(f"{out}_{part}") for out, column in means.items() for part, f in (("sum", F.sum), ("count", F.count))),
        F.sum("encounter_volume").alias("total_encounters"))
    # A name that occurs in several states counts once among all.
    names = names.groupingSets([["state", "hospital_name"], ["hospital_name"]], "state", "hospital_name").agg(
        F.when(F.grouping_id() == 0, "state").otherwise("all").alias("grain"), *(F.sum(p).alias(p) for p in parts))
    per_fact = [F.try_divide(F.sum(f"{out}_sum"), F.sum(f"{out}_count")).alias(out) for out in ("avg_los_days", "avg_cauti_index")]
    per_name = F.avg(F.try_divide("avg_readmission_rate_sum", "avg_readmission_rate_count")).alias("avg_readmission_rate")
    return names.groupBy("grain", "state").agg(per_name, *per_fact, F.sum("total_encounters").alias("total_encounters"))


def readmission_breakdown(star: Star) -> DataFrame:
    """The readmission measure by year, by state and per hospital name."""
    names = star.facts_with(hospital=True, date=True).groupingSets(
        [["year", "hospital_name"], ["state", "hospital_name"], ["hospital_name"]],
        "year", "state", "hospital_name",
    ).agg(F.grouping_id().alias("_g"), F.avg("readmission_rate").alias("_nm"))
    # grouping_id over (year, state, hospital_name): 2 = (year, name), 4 = (state, name), 6 = (name).
    grain = F.when(F.col("_g") == 2, "year").when(F.col("_g") == 4, "state").otherwise("hospital")
    name = F.when(F.col("_g") == 6, F.col("hospital_name"))
    return names.groupBy(grain.alias("grain"), "year", "state", name.alias("hospital_name")).agg(
        F.avg("_nm").alias("avg_readmission_rate"))


def cauti_extremes(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` hospitals with the highest and lowest mean CAUTI index."""
    per_hospital = hospital_totals(star, ["provider_id", "hospital_name", "state"], {"avg_cauti_index": F.avg("cauti_index")})
    ranked = top_and_bottom(per_hospital, "avg_cauti_index", n)
    return ranked.select("extreme", "place", "provider_id", "hospital_name", "state", "avg_cauti_index")


def volume_drilldown(star: Star) -> DataFrame:
    """Total encounters overall, per region, per state and per hospital (one rollup)."""
    facts = star.facts_with(hospital=True)
    rolled = facts.rollup("region", "state", "provider_id").agg(
        F.grouping_id().alias("_g"), F.sum("encounter_volume").alias("total_encounters"))
    grain = (F.when(F.col("_g") == 0, "hospital").when(F.col("_g") == 1, "state")
             .when(F.col("_g") == 3, "region").otherwise("all"))
    return rolled.select(grain.alias("grain"), "region", "state", "provider_id", "total_encounters")


def scorecard_points(star: Star) -> DataFrame:
    """Every hospital's mean stay against mean readmission, with score and volume."""
    return scorecard_base(star).select(
        "provider_id", "hospital_name", "state", "region",
        F.col("mean_los").alias("avg_los"), F.col("mean_readmission").alias("avg_readmission"),
        round_half_up(F.col("mean_score"), 2).alias("composite_score"), "total_encounters",
    )


def scorecard_extremes(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` hospitals with the highest and lowest rounded composite score."""
    points = scorecard_points(star)
    ranked = top_and_bottom(points, "composite_score", n)
    return ranked.select("extreme", "place", "provider_id", "hospital_name", "state", "region",
                         "composite_score", "total_encounters")


def granted_regions(grants: DataFrame) -> DataFrame:
    """Distinct (user_name, region) grants; repeated grants count once."""
    return grants.select("user_name", "region").distinct()


def region_filter(dim_hospital: DataFrame, grants: DataFrame) -> DataFrame:
    """Hospitals each user may see: those in a region granted to the user.

    Matching is exact (case and white space matter).  Users without grants
    see nothing.  This filters data for reporting; it is not access control.
    """
    return granted_regions(grants).join(dim_hospital.select("provider_id", "region"), "region").select(
        "user_name", "provider_id", "region")


def visible_to(df: DataFrame, grants: DataFrame, user=None) -> DataFrame:
    """Rows of ``df`` (which carries ``region``) that one user may see.

    ``user`` defaults to the session's current user; unknown users see
    nothing.  A semi-join, so rows are never repeated.
    """
    who = F.current_user() if user is None else F.lit(user)
    mine = granted_regions(grants).where(F.col("user_name") == who).select("region")
    return df.join(mine, "region", "left_semi")


def region_filtered_volume(star: Star, grants: DataFrame) -> DataFrame:
    """The volume view as each granted user sees it.

    Region is a grouping column of the view, so restricting the facts to a
    user's visible hospitals before aggregating gives exactly the view's rows
    whose region is granted.  The view is therefore aggregated once and then
    joined to the grants, which costs the number of groups per user instead
    of the number of facts per user.
    """
    view = vw_encounter_volume(star)
    return granted_regions(grants).join(view, "region").select(
        "user_name", "hospital_name", "state", "region", "hospital_type", "year", "month",
        "month_name", "quarter", "total_encounters", "total_cases", "avg_quality_score")
