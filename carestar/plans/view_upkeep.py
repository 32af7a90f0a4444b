"""KPI views kept as tables, with every change that a daily load made to them.

A day changes a view's group when it adds a fact to it, or when a hospital's
new name, state, region or type moves the hospital's stored facts from one
group to another.  Both are signed changes: a fact leaves its hospital's old
group and enters the new one.  Running totals of the changes give each group's
values after every day that touched it, so a backfill of years takes as many
Spark jobs as one day.

Sums behind the means are decimals, so facts that come and go leave no rounding
errors.  They hold 16 digits before the point; a larger value counts as missing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.plans.loads import HOSPITAL_UPDATED, hospital_sources
from carestar.plans.model import Star
from carestar.plans.refresh import current_star
from carestar.plans.warehouse import Warehouse


@dataclass(frozen=True)
class ViewGroups:
    """What a view groups by, and its values: ``mean`` or ``sum`` of a fact column, or the number of ``hospitals``."""

    hospital: tuple[str, ...]
    detail: tuple[str, ...]
    values: dict[str, tuple[str, str]]
    category: str | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        return self.hospital + self.detail


KEPT_VIEWS = {
    "vw_readmission_rate": ViewGroups(
        ("hospital_name", "state", "region"), ("year", "month_name", "quarter"),
        {"avg_readmission_rate": ("mean", "readmission_rate"), "total_cases": ("sum", "sample_size"), "hospital_count": ("hospitals", "")},
        "Readmission"),
    "vw_avg_los": ViewGroups(
        ("hospital_name", "state", "hospital_type"), ("measure_name", "year", "quarter"),
        {"avg_length_of_stay": ("mean", "avg_los_days"), "total_cases": ("sum", "sample_size")}),
    "vw_cauti_index": ViewGroups(
        ("hospital_name", "state", "region"), ("year", "month_name"),
        {"avg_cauti_index": ("mean", "cauti_index"), "total_patient_days": ("sum", "sample_size")},
        "Infection"),
    "vw_encounter_volume": ViewGroups(
        ("hospital_name", "state", "region", "hospital_type"), ("year", "month", "month_name", "quarter"),
        {"total_encounters": ("sum", "encounter_volume"), "total_cases": ("sum", "sample_size"), "avg_quality_score": ("mean", "score")}),
}

#: The hospital attributes and fact columns that some view groups by or sums.
GROUPED_BY = ("hospital_name", "state", "region", "hospital_type")
MEASURED = ("score", "sample_size", "readmission_rate", "avg_los_days", "cauti_index", "encounter_volume")

VERSIONS = T.StructType([T.StructField("provider_id", T.StringType()), T.StructField("run_ts", T.TimestampNTZType()),
                         *(T.StructField(c, T.StringType()) for c in HOSPITAL_UPDATED)])


def fact_moves(star: Star, versions: DataFrame) -> DataFrame:
    """Every fact with its hospital's attributes on the day it was loaded, and again on each later day that changed them.

    ``now`` and ``before`` hold the attributes after and before that day;
    ``is_new`` marks the day of the load.  ``versions`` has a hospital's
    attributes per run that delivered it.
    """
    now, of_hospital = F.struct(*GROUPED_BY), Window.partitionBy("provider_id").orderBy("run_ts")
    steps = versions.select("provider_id", F.to_date("run_ts").alias("run_date"), F.lag(now).over(of_hospital).alias("before"), now.alias("now"))
    changed = steps.where("before is null or not before <=> now").select("provider_id", F.struct("run_date", "now", "before", F.lit(False).alias("is_new")).alias("step"))
    histories = changed.groupBy("provider_id").agg(F.collect_list("step").alias("history"))

    facts = star.fact.select("provider_id", "date_key", "diagnosis_key", F.to_date("loaded_at").alias("loaded_on"), *MEASURED)
    joined = facts.join(histories, "provider_id", "left").withColumn("history", F.coalesce("history", F.array()))
    known = F.array_max(F.filter("history", lambda step: step["run_date"] <= F.col("loaded_on")))
    load = F.struct(F.col("loaded_on").alias("run_date"), known["now"].alias("now"), F.lit(None).cast(steps.schema["before"].dataType).alias("before"), F.lit(True).alias("is_new"))
    later = F.filter("history", lambda step: step["run_date"] > F.col("loaded_on"))
    return joined.select("provider_id", "date_key", "diagnosis_key", *MEASURED, F.inline(F.concat(F.array(load), later)))


def view_changes(star: Star, versions: DataFrame, view: ViewGroups, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The changes of one view (see ``changes_by``); ``save`` writes a table and reads it back."""
    return changes_by(save(fact_moves(star, versions)), star, view)


def changes_by(moves: DataFrame, star: Star, view: ViewGroups) -> DataFrame:
    """One row per day and group that the day touched: the group's ``facts`` and values after it.

    ``moves`` are those of ``fact_moves``.  A group that lost its last fact has
    ``facts`` 0 and NULL values.  ``latest`` marks the last row of each group.
    """
    rows = replace(star, fact=moves).facts_with(date=True, diagnosis=view.category is not None or "measure_name" in view.detail)
    if view.category:
        rows = rows.where(F.col("category") == view.category)

    def side(attributes: str, sign: int) -> Column:
        return F.struct(*(F.col(f"{attributes}.{c}").alias(c) for c in view.hospital), F.lit(sign).alias("sign"))

    stays = reduce(and_, (F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")) for c in view.hospital))
    sides = F.array_compact(F.array(side("now", 1), F.when(~F.col("is_new"), side("before", -1))))
    counts_hospitals = any(kind == "hospitals" for kind, _ in view.values.values())
    columns = {column for kind, column in view.values.values() if kind != "hospitals"}
    signed = rows.where(F.col("is_new") | ~stays).select("run_date", *view.detail, *sorted(columns), *["provider_id"] * counts_hospitals, F.inline(sides))

    totals = {"facts": F.sum("sign")}
    for name, (kind, column) in view.values.items():
        if kind != "hospitals":
            value = F.col(column).try_cast("decimal(28,12)") if kind == "mean" else F.col(column)
            totals |= {f"{name}_total": F.coalesce(F.sum(F.when(F.col("sign") > 0, value).otherwise(-value)), F.lit(0)),
                       f"{name}_count": F.sum(F.when(value.isNotNull(), F.col("sign")).otherwise(0))}
    # Dealt by the hospital's part of the group alone: a hospital's rows stay together, where its texts compress, and
    # nothing below is shuffled again.
    dealt, day = signed.repartition(*view.hospital), ["run_date", *view.keys]
    touched = dealt.groupBy(*day, *["provider_id"] * counts_hospitals).agg(*(c.alias(n) for n, c in totals.items()))
    summed = list(totals)
    if counts_hospitals:
        held = F.sum("facts").over(Window.partitionBy(*view.keys, "provider_id").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0))
        present = touched.withColumn("held", held).withColumn("hospitals", (F.col("held") > 0).cast("int") - (F.col("held") > F.col("facts")).cast("int"))
        summed.append("hospitals")
        touched = present.groupBy(*day).agg(*(F.sum(c).alias(c) for c in summed))
    in_order = Window.partitionBy(*view.keys).orderBy("run_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    after = touched.select(*day, *(F.sum(c).over(so_far).alias(c) for c in summed), F.lead("run_date").over(in_order).isNull().alias("latest"))

    def value_of(name: str, kind: str) -> Column:
        if kind == "hospitals":
            return F.when(F.col("facts") > 0, F.col("hospitals"))
        total, count = F.col(f"{name}_total"), F.col(f"{name}_count")
        return F.when(count > 0, total.cast("double") / count if kind == "mean" else total.cast("long"))

    return after.select(*day, "facts", *(value_of(n, kind).alias(n) for n, (kind, _) in view.values.items()), "latest")


def view_after(changes: DataFrame, view: ViewGroups, day: date | None = None) -> DataFrame:
    """The view as it was after ``day`` (by default after the last one): each group's latest row."""
    if day is not None:
        changes = changes.where(F.col("run_date") <= F.lit(day))
    latest = changes.groupBy(*view.keys).agg(F.max_by(F.struct("facts", *view.values), "run_date").alias("latest"))
    return latest.where("latest.facts > 0").select(*view.keys, *(f"latest.{c}" for c in view.values))


def keep_views(wh: Warehouse, hospital_runs: DataFrame) -> dict[str, DataFrame]:
    """After a load, bring the four stored views and their logs up to date; returns the logs.

    ``hospital_runs`` are the hospital rows of the load.  The views are in
    ``analytics`` under their names, the logs under ``NAME_changes``.  All
    follow from the stored facts and hospital versions, so running a day again
    changes nothing, and a run that stopped on the way is made good by the next.
    """
    delivered = hospital_sources(hospital_runs).select(*VERSIONS.fieldNames())
    known = wh.read("analytics", "hospital_versions", VERSIONS).join(delivered.select("provider_id", "run_ts"), ["provider_id", "run_ts"], "left_anti")
    versions = wh.replace("analytics", "hospital_versions", known.select(*VERSIONS.fieldNames()).unionByName(delivered))
    star, logs = current_star(wh), {}
    moves = wh.replace("staging", "fact_moves", fact_moves(star, versions))
    for name, view in KEPT_VIEWS.items():
        log = wh.replace("analytics", f"{name}_changes", changes_by(moves, star, view))
        wh.replace("analytics", name, log.where("latest and facts > 0").select(*view.keys, *view.values))
        logs[name] = log.drop("latest")
    return logs
