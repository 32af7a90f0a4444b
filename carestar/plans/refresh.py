"""The daily refresh and the incremental star loads on a warehouse.

A refresh takes the raw rows of one or more delivery runs (a run is a fetch
day of either feed) and performs the pipeline's steps in order:
land the raw feeds, upsert hospitals, insert new measures, append guarded
facts, publish the KPI views and run the quality gate.  Each step commits a
table before the next reads it, so a refresh stopped after any step can be
started again with the same input: every step is idempotent for runs it has
already applied.

Many runs are applied as one batch with the set-based loads of
:mod:`carestar.plans.loads`, which give the same tables as applying the
runs one by one; per-run counts come from the stored tables.  A daily job
passes one day's rows; a backfill passes the history.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar import schemas
from carestar.plans import loads
from carestar.plans.kpis import VIEWS
from carestar.plans.model import CALENDAR_END, Star, build_dim_date
from carestar.plans.quality import GateThresholds, quality_gate
from carestar.plans.warehouse import Warehouse
from carestar.sources.feeds import clean_hospital_feed, clean_measure_feed

STEPS = ("land", "dim_hospital", "dim_diagnosis", "facts", "views", "gate")

RUN_REPORT = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("hospital_rows", T.LongType()),
    T.StructField("measure_rows", T.LongType()),
    T.StructField("hospitals_inserted", T.LongType()),
    T.StructField("hospitals_updated", T.LongType()),
    T.StructField("measures_inserted", T.LongType()),
    T.StructField("facts_appended", T.LongType()),
    T.StructField("gate_passed", T.BooleanType()),
])


@dataclass
class RefreshResult:
    """What a refresh did: per-run counts and the steps that committed."""

    runs: DataFrame | None = None
    appended: DataFrame | None = None
    candidates: DataFrame | None = None  # the resolved rows that the fact guard chose from
    steps_done: list[str] = field(default_factory=list)
    step_rows: dict[str, int] = field(default_factory=dict)


def land_raw_feeds(wh: Warehouse, hospital_raw: DataFrame, measure_raw: DataFrame) -> dict[str, DataFrame]:
    """Clean both feeds and replace the raw tables with them.

    Both feeds are checked for required columns before anything is written.
    """
    # Both are checked (clean_* raise on missing columns) before either is written.
    cleaned = {
        "hospital_general": clean_hospital_feed(hospital_raw),
        "complications_deaths": clean_measure_feed(measure_raw),
    }
    return {name: wh.replace("raw", name, df) for name, df in cleaned.items()}


def _per_run(df: DataFrame, ts: str, out: str) -> DataFrame:
    return df.groupBy(F.to_date(ts).alias("run_date")).agg(F.count(F.lit(1)).alias(out))


def load_dimensions_and_facts(wh: Warehouse, hospital_clean: DataFrame, measure_clean: DataFrame,
                              as_of: str | None = None, null_safe: bool = True,
                              stop_after: str | None = None, result: RefreshResult | None = None,
                              batch_label: str = "batch", count_steps: bool = False,
                              replay: bool = False) -> RefreshResult:
    """Upsert hospitals, insert measures, then append guarded facts.

    With ``as_of`` all rows form one snapshot run at that time; otherwise
    each fetch day is a run.  With ``count_steps`` the rows affected per step
    are counted (ids inserted or matched, ids inserted, facts appended).

    With ``replay`` scored rows that do not resolve wait in the quarantine and
    load with the batch that brings their hospital.
    """
    result = result or RefreshResult()
    h_runs = loads.tag_runs(hospital_clean, as_of)
    m_runs = loads.tag_runs(measure_clean, as_of)

    stored_h = wh.read("analytics", "dim_hospital", schemas.DIM_HOSPITAL)
    h_load = loads.upsert_hospitals(stored_h, h_runs)
    dim_h = wh.replace("analytics", "dim_hospital", h_load.dimension)
    result.steps_done.append("dim_hospital")
    if count_steps:
        result.step_rows["dim_hospital"] = h_load.source.select("provider_id").distinct().count()
    if stop_after == "dim_hospital":
        return result

    stored_d = wh.read("analytics", "dim_diagnosis", schemas.DIM_DIAGNOSIS)
    d_load = loads.insert_measures(stored_d, m_runs)
    dim_d = wh.replace("analytics", "dim_diagnosis", d_load.dimension)
    result.steps_done.append("dim_diagnosis")
    if count_steps:
        result.step_rows["dim_diagnosis"] = dim_d.count() - stored_d.count()
    if stop_after == "dim_diagnosis":
        return result

    if replay:
        m_runs = m_runs.unionByName(waiting_measures(wh, m_runs))
    # Written once, as the guard reads the resolved rows twice.
    candidates = wh.append("staging", "fact_candidates", loads.fact_candidates(m_runs, dim_h, dim_d, waited=replay), batch_label)
    stored_f = stored_facts_for(wh, candidates)
    new = loads.guard_new_facts(candidates, stored_f, null_safe=null_safe, single_run=as_of is not None)
    keyed = loads.with_fact_keys(new, wh.max_key("analytics", "fact_encounters", "encounter_key"))
    facts = keyed.select(*schemas.FACT_COLUMNS, F.col("run_ts").alias("delivered_at")) if replay else loads.fact_rows(keyed)
    appended = wh.append("analytics", "fact_encounters", fact_partitions(facts),
                         batch_label, partition_by=("period_year",)).drop("period_year")
    if replay:
        # Released only after their facts are stored: a stop in between repeats the guard, not the rows.
        wh.replace("quarantine", "waiting_measures", loads.unresolved_measures(m_runs, dim_h, dim_d))
    wh.record_max_key("fact_encounters", "encounter_key", appended)
    result.steps_done.append("facts")
    result.appended, result.candidates = appended, candidates
    if count_steps:
        result.step_rows["fact_encounters"] = appended.count()
    return result


def waiting_measures(wh: Warehouse, measure_runs: DataFrame) -> DataFrame:
    """Measure rows of earlier loads that still wait, except of the runs that this batch delivers again."""
    if not wh.has("quarantine", "waiting_measures"):
        return loads.empty(wh.spark, measure_runs.schema)
    waiting = wh.read("quarantine", "waiting_measures")
    return waiting.join(measure_runs.select("run_ts").distinct(), "run_ts", "left_anti").select(*measure_runs.columns)


def recovered_facts(wh: Warehouse) -> DataFrame:
    """Facts that waited for their hospital: ``delivered_on`` is when the row came, ``loaded_on`` when the hospital did."""
    schema = T.StructType([*schemas.FACT_ENCOUNTERS, T.StructField("delivered_at", T.TimestampNTZType())])
    facts = wh.read_appended("analytics", "fact_encounters", schema)
    return facts.where("delivered_at < loaded_at").select(
        "provider_id", "measure_id", "period_start", "score", "sample_size",
        F.to_date("delivered_at").alias("delivered_on"), F.to_date("loaded_at").alias("loaded_on"))


def fact_partitions(facts: DataFrame) -> DataFrame:
    """Add the storage partition of a fact: the year of its period start."""
    return facts.withColumn("period_year", F.year("period_start"))


def stored_facts_for(wh: Warehouse, candidates: DataFrame) -> DataFrame:
    """Stored facts that can share a guard key with a batch of resolved rows.

    A key includes the period start, so only the partitions of the batch's
    period years (and undated facts) can match; the rest of the history is
    never read.  The years come from the batch's period starts: a handful of
    values, found with one narrow aggregate.
    """
    years = [r[0] for r in candidates.select(F.year("period_start").alias("y")).distinct().collect() if r[0] is not None]
    scope = F.col("period_year").isNull()
    if years:
        scope = scope | F.col("period_year").isin(*years)
    return wh.read_appended("analytics", "fact_encounters", schemas.FACT_ENCOUNTERS, where=scope,
                            extra=("period_year",))


def create_tables(wh: Warehouse) -> None:
    """Create the namespaces and empty typed dimension tables if absent (idempotent).

    An existing table is never replaced or emptied; the fact table starts as
    an append table with no batches.
    """
    wh.create_namespaces()
    for name, schema in (("dim_hospital", schemas.DIM_HOSPITAL), ("dim_diagnosis", schemas.DIM_DIAGNOSIS)):
        if not wh.has("analytics", name):
            wh.replace("analytics", name, wh.read("analytics", name, schema))


def current_star(wh: Warehouse, calendar_end: date = CALENDAR_END) -> Star:
    """The star as stored: calendar up to ``calendar_end``, both dimensions and every committed fact batch."""
    spark = wh.spark
    return Star(
        build_dim_date(spark, end=calendar_end),
        wh.read("analytics", "dim_hospital", schemas.DIM_HOSPITAL),
        wh.read("analytics", "dim_diagnosis", schemas.DIM_DIAGNOSIS),
        wh.read_appended("analytics", "fact_encounters", schemas.FACT_ENCOUNTERS),
    )


def publish_views(star: Star, prefix: str = "") -> dict[str, DataFrame]:
    """Register (or replace) the four KPI views over ``star``; tables are not touched."""
    published = {}
    for name, view in VIEWS.items():
        df = view(star)
        df.createOrReplaceTempView(prefix + name)
        published[name] = df
    return published


def write_extracts(wh: Warehouse, star: Star) -> dict[str, DataFrame]:
    """Write the six dashboard datasets, each in place of its previous copy.

    ``wh.read("extracts", name)`` gives the newest complete copy, so a
    dashboard never sees half of one, and the datasets outlive the session.
    """
    datasets = {name: view(star) for name, view in VIEWS.items()}
    datasets |= {"dim_hospital": star.dim_hospital, "dim_date": star.dim_date}
    return {name: wh.replace("extracts", name, df) for name, df in datasets.items()}


def run_report(wh: Warehouse, landed_h: DataFrame, landed_m: DataFrame,
               thresholds: GateThresholds = GateThresholds()) -> DataFrame:
    """One row per landed run: rows landed, dimension and fact changes, and the gate.

    Every count comes from the stored tables, whose rows carry the time of the
    run that made them, so a restarted refresh reports what an uninterrupted
    one does.  The gate of a run looks at the tables as they were after it:
    running totals over one row per run date.
    """
    dim_h = wh.read("analytics", "dim_hospital", schemas.DIM_HOSPITAL)
    dim_d = wh.read("analytics", "dim_diagnosis", schemas.DIM_DIAGNOSIS)
    facts = wh.read_appended("analytics", "fact_encounters", schemas.FACT_ENCOUNTERS)
    delivered = landed_h.select(F.col("PROVIDER_ID").alias("provider_id"), F.to_date("FETCHED_AT").alias("run_date")).distinct()
    stored_before = delivered.join(dim_h.select("provider_id", "created_at"), "provider_id").where(
        F.to_date("created_at") < F.col("run_date"))
    report = _per_run(landed_h, "FETCHED_AT", "hospital_rows")
    for counts in (
        _per_run(landed_m, "FETCHED_AT", "measure_rows"),
        _per_run(dim_h, "created_at", "hospitals_inserted"),
        stored_before.groupBy("run_date").agg(F.count(F.lit(1)).alias("hospitals_updated")),
        _per_run(dim_d, "created_at", "measures_inserted"),
        facts.groupBy(F.to_date("loaded_at").alias("run_date")).agg(
            F.count(F.lit(1)).alias("facts_appended"), F.count_if(F.col("hospital_key").isNull()).alias("null_keys")),
    ):
        report = report.join(counts, "run_date", "full")
    upto = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    report = report.na.fill(0)
    passed = (
        (F.sum("hospitals_inserted").over(upto) >= thresholds.min_hospitals)
        & (F.sum("measures_inserted").over(upto) >= thresholds.min_measures)
        & (F.sum("facts_appended").over(upto) >= thresholds.min_facts)
        & (F.sum("null_keys").over(upto) == thresholds.max_null_hospital_keys)
    )
    return (report.withColumn("gate_passed", passed).where("hospital_rows + measure_rows > 0")
            .select(*RUN_REPORT.fieldNames()))


def daily_refresh(wh: Warehouse, hospital_raw: DataFrame, measure_raw: DataFrame, null_safe: bool = True,
                  thresholds: GateThresholds = GateThresholds(), stop_after: str | None = None,
                  batch_label: str = "refresh", raise_on_failure: bool = True) -> RefreshResult:
    """Run the refresh steps for the runs in the given raw rows.

    ``stop_after`` ends the refresh after that step (each step has committed
    by then), which is how an interrupted run is reproduced; calling again
    with the same rows resumes it.

    The gate checks the stored tables and keeps its report in ``ops``; a
    failed check then raises.  A backfill of many runs can pass
    ``raise_on_failure=False`` and read each run's outcome from the report.
    """
    result = RefreshResult()
    create_tables(wh)
    landed = land_raw_feeds(wh, hospital_raw, measure_raw)
    result.steps_done.append("land")
    if stop_after == "land":
        return result
    load_dimensions_and_facts(wh, landed["hospital_general"], landed["complications_deaths"],
                              null_safe=null_safe, stop_after=stop_after, result=result,
                              batch_label=batch_label)
    if stop_after in ("dim_hospital", "dim_diagnosis", "facts"):
        return result
    star = current_star(wh)
    publish_views(star)
    result.steps_done.append("views")
    if stop_after == "views":
        return result
    result.runs = run_report(wh, landed["hospital_general"], landed["complications_deaths"], thresholds)
    quality_gate(wh.spark, star, thresholds, raise_on_failure, keep_in=wh)
    result.steps_done.append("gate")
    return result
