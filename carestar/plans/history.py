"""Hospital history: which attributes each hospital had when, and KPIs by them.

The hospital dimension holds only the latest attributes.  The history keeps a
period for every stretch of deliveries with the same ones; a hospital's periods
follow each other without gaps.  The first has no beginning and the last no end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.plans.loads import HOSPITAL_UPDATED, hospital_sources


def hospital_history(runs: DataFrame) -> DataFrame:
    """``provider_id``, the attributes that updates overwrite, ``valid_from`` and ``valid_to`` (exclusive)."""
    order = Window.partitionBy("provider_id").orderBy("run_ts")
    values = F.struct(*HOSPITAL_UPDATED)
    steps = hospital_sources(runs).select("provider_id", *HOSPITAL_UPDATED, "run_ts", F.lag(values).over(order).alias("_old"), values.alias("_new"))
    changes = steps.where("_old is null or not _old <=> _new")
    return changes.select("provider_id", *HOSPITAL_UPDATED, F.when(F.col("_old").isNotNull(), F.to_date("run_ts")).alias("valid_from"),
                          F.to_date(F.lead("run_ts").over(order)).alias("valid_to"))


def volume_by_past_region(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Facts and encounters per month and the region that their hospital had on the fact's day.

    ``moved_facts`` counts the facts whose hospital is in another region now.
    Facts are reduced to one row per hospital and day before they meet the
    hospital's periods.
    """
    daily = facts.groupBy("provider_id", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("day")).agg(
        F.count("*").alias("facts"), F.sum("encounter_volume").alias("encounters"))
    regions = history.select("provider_id", "region", "valid_from", "valid_to")
    latest = regions.where("valid_to is null").select("provider_id", F.col("region").alias("latest"))
    then = daily.join(regions, "provider_id").where("(valid_from is null or valid_from <= day) and (valid_to is null or day < valid_to)")
    return then.join(latest, "provider_id").groupBy("region", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.sum("facts").alias("facts"), F.sum("encounters").alias("total_encounters"),
        F.sum(F.when(F.col("region") != F.col("latest"), F.col("facts")).otherwise(0)).alias("moved_facts"))
