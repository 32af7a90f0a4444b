"""The star schema: calendar, hospital and measure dimensions, and the fact.

``build_star`` derives the whole star from the two raw feeds as one lazy plan
(the first load); the loads in :mod:`carestar.plans.loads` do the work.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import schemas
from carestar.functions.calendar import date_key_of
from carestar.plans import loads
from carestar.plans.warehouse import new_run_folder
from carestar.sources.feeds import clean_hospital_feed, clean_measure_feed

CALENDAR_START = date(2018, 1, 1)
CALENDAR_END = date(2026, 12, 31)


def build_dim_date(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` with calendar and fiscal parts.

    Weeks are ISO weeks, ``day_of_week`` counts Sunday as 1, the weekend is
    Saturday and Sunday, and the fiscal year starts on 1 October and is named
    for the calendar year it ends in.
    """
    days = (end - start).days + 1
    d = F.col("full_date")
    shifted = F.add_months(d, 3)
    return (
        spark.range(days)
        .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
        .select(
            date_key_of(d).alias("date_key"),
            d,
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            F.month(d).alias("month"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.weekofyear(d).alias("week"),
            F.dayofweek(d).alias("day_of_week"),
            F.date_format(d, "EEE").alias("day_name"),
            F.dayofweek(d).isin(1, 7).alias("is_weekend"),
            F.year(shifted).alias("fiscal_year"),
            F.quarter(shifted).alias("fiscal_quarter"),
        )
    )


def dim_hospital_first_load(spark: SparkSession, clean_hospitals: DataFrame, as_of: str = loads.AS_OF) -> DataFrame:
    """Hospital dimension from one snapshot of the cleaned hospital feed."""
    stored = loads.empty(spark, schemas.DIM_HOSPITAL)
    return loads.upsert_hospitals(stored, loads.tag_runs(clean_hospitals, as_of), key_offset=0).dimension


def dim_diagnosis_first_load(spark: SparkSession, clean_measures: DataFrame, as_of: str = loads.AS_OF) -> DataFrame:
    """Measure dimension from one snapshot of the cleaned measure feed."""
    stored = loads.empty(spark, schemas.DIM_DIAGNOSIS)
    return loads.insert_measures(stored, loads.tag_runs(clean_measures, as_of), key_offset=0).dimension


def fact_first_load(clean_measures: DataFrame, dim_hospital: DataFrame, dim_diagnosis: DataFrame,
                    as_of: str = loads.AS_OF, keep_lineage: bool = False) -> DataFrame:
    """Every scored, resolvable measure row of one snapshot becomes a fact.

    Repeats all load (there is nothing stored to guard against).  With
    ``keep_lineage`` the feed's ``fetched_at`` stays on each fact.
    """
    candidates = loads.fact_candidates(loads.tag_runs(clean_measures, as_of), dim_hospital, dim_diagnosis)
    facts = loads.with_fact_keys(candidates, 0)
    cols = schemas.FACT_COLUMNS + (["fetched_at"] if keep_lineage else [])
    return facts.select(*cols)


@dataclass
class Star:
    """The four star tables."""

    dim_date: DataFrame
    dim_hospital: DataFrame
    dim_diagnosis: DataFrame
    fact: DataFrame

    def facts_with(self, hospital: bool = False, date: bool = False, diagnosis: bool = False) -> DataFrame:
        """Facts inner-joined to the chosen dimensions on their keys.

        The choice matters: the date join drops facts outside the calendar.
        Dimensions are small relative to the fact; the planner broadcasts them
        when their measured size allows and shuffles otherwise.
        """
        df = self.fact
        if hospital:
            df = df.join(self.dim_hospital.drop("provider_id", "created_at", "updated_at"), "hospital_key")
        if date:
            df = df.join(self.dim_date, "date_key")
        if diagnosis:
            df = df.join(self.dim_diagnosis.drop("measure_id", "created_at"), "diagnosis_key")
        return df


def build_star(spark: SparkSession, hospital_raw: DataFrame, measure_raw: DataFrame,
               as_of: str = loads.AS_OF, folder: str | None = None) -> Star:
    """First load of the whole star from the two raw feeds.

    The two dimensions (one row per hospital or measure) are written first
    and read back, the way the load commits them before the fact reads their
    keys; the planner then sees their real size when it picks a join.  The
    fact is written next, keeping the feed's ``fetched_at`` for lineage
    audits.  Everything goes to ``folder`` (a fresh folder under the shared
    work root by default).
    """
    folder = folder or new_run_folder(spark, "star")
    hospitals = clean_hospital_feed(hospital_raw)
    measures = clean_measure_feed(measure_raw)
    dim_hospital_first_load(spark, hospitals, as_of).write.parquet(f"{folder}/dim_hospital")
    dim_dx = dim_diagnosis_first_load(spark, measures, as_of)
    dim_dx.write.parquet(f"{folder}/dim_diagnosis")
    dim_h = spark.read.parquet(f"{folder}/dim_hospital")
    dim_dx = spark.read.parquet(f"{folder}/dim_diagnosis")
    fact = fact_first_load(measures, dim_h, dim_dx, as_of, keep_lineage=True)
    fact.write.parquet(f"{folder}/fact_encounters")
    return read_star(spark, folder)


def read_star(spark: SparkSession, folder: str, keep_lineage: bool = False, calendar_end: date = CALENDAR_END) -> Star:
    """The star written by :func:`build_star` in ``folder``, with a calendar up to ``calendar_end``."""
    fact = spark.read.parquet(f"{folder}/fact_encounters")
    if not keep_lineage:
        fact = fact.drop("fetched_at")
    return Star(build_dim_date(spark, end=calendar_end), spark.read.parquet(f"{folder}/dim_hospital"),
                spark.read.parquet(f"{folder}/dim_diagnosis"), fact)
