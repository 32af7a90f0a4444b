"""Dimension and fact loads over a batch of delivery runs.

Each load takes the stored table and a batch of cleaned feed rows tagged with
``run_ts`` (the run's time: a fetch day's midnight, or the ``as_of`` of a
snapshot load), and returns the table as it is after applying the runs in
time order.  A daily job passes one run; a backfill or catch-up passes many.
Order-dependent outcomes are found by set operations, not by looping over runs:

- hospitals (type-1 upsert): per id, the attributes that only an insert sets
  come from its first run in the batch, the ones an update overwrites from
  its last run;
- measures (insert-only): per unseen id, its first run's name;
- facts (guarded append): a row loads when its (hospital, measure, period
  start) key is not stored yet and its run is the first run of the batch
  that delivers the key.

So one run and many runs share one code path, and a re-run is idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar import schemas
from carestar.functions.calendar import date_key_of, midnight_of, parse_mdy
from carestar.functions.classify import category_of, is_cauti, region_of
from carestar.functions.cleaning import parse_number
from carestar.operators.dedup import first_per_key
from carestar.operators.keys import max_key, with_unique_keys
from carestar.plans.warehouse import empty_frame

AS_OF = "2025-06-30 00:00:00"

# Hospital attributes in declared column order; the first row by these wins
# when one id arrives more than once in a run.
HOSPITAL_ORDER = [
    "hospital_name", "address", "city", "state", "zip_code", "county_name",
    "region", "hospital_type", "hospital_ownership",
]
# Attributes a type-1 update overwrites; the rest are set only on insert.
HOSPITAL_UPDATED = ["hospital_name", "state", "region", "hospital_type", "hospital_ownership"]


def ts_literal(value: str) -> Column:
    """Zone-free timestamp literal."""
    return F.lit(value).cast("timestamp_ntz")


def tag_runs(clean: DataFrame, as_of: str | None = None) -> DataFrame:
    """Tag cleaned feed rows with ``run_ts``.

    With ``as_of`` every row belongs to one snapshot run at that time;
    otherwise each row belongs to the run of its fetch day (midnight).
    """
    run = ts_literal(as_of) if as_of is not None else midnight_of(F.col("FETCHED_AT"))
    return clean.withColumn("run_ts", run)


def empty(spark: SparkSession, schema) -> DataFrame:
    """An empty frame of ``schema`` that the optimizer sees as empty.

    Joins and unions with it are then pruned from the plan, so a first load
    costs no more than a plain build.
    """
    return empty_frame(spark, schema)


# ---------------------------------------------------------------- hospitals

def hospital_sources(runs: DataFrame) -> DataFrame:
    """One source row per (provider_id, run): NULL ids dropped, region derived."""
    src = runs.where(F.col("PROVIDER_ID").isNotNull()).select(
        F.col("PROVIDER_ID").alias("provider_id"),
        F.col("HOSPITAL_NAME").alias("hospital_name"),
        F.col("ADDRESS").alias("address"),
        F.col("CITY").alias("city"),
        F.col("STATE").alias("state"),
        F.col("ZIP_CODE").alias("zip_code"),
        F.col("COUNTY_NAME").alias("county_name"),
        region_of(F.col("STATE")).alias("region"),
        F.col("HOSPITAL_TYPE").alias("hospital_type"),
        F.col("HOSPITAL_OWNERSHIP").alias("hospital_ownership"),
        "run_ts",
    )
    return first_per_key(src, ["provider_id", "run_ts"], HOSPITAL_ORDER)


def hospital_changes(runs: DataFrame) -> DataFrame:
    """Every updated attribute that a later run changed: ``provider_id``, ``changed_on``, ``attribute``, old and new value.

    NULL is a value like others; an id's first run changes nothing.
    """
    w = Window.partitionBy("provider_id").orderBy("run_ts")
    values = F.struct(*HOSPITAL_UPDATED)
    steps = (hospital_sources(runs).select("provider_id", "run_ts", values.alias("new"), F.lag(values).over(w).alias("old"))
             .where("old is not null"))
    pairs = F.array(*(F.struct(F.lit(c).alias("attribute"), F.col(f"old.{c}").alias("old_value"),
                               F.col(f"new.{c}").alias("new_value")) for c in HOSPITAL_UPDATED))
    return (steps.select("provider_id", F.to_date("run_ts").alias("changed_on"), F.inline(pairs))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


@dataclass
class HospitalLoad:
    dimension: DataFrame          # the dimension after all runs
    source: DataFrame             # per (provider_id, run_ts) source rows


def upsert_hospitals(stored: DataFrame, runs: DataFrame, key_offset: int | None = None) -> HospitalLoad:
    """Type-1 upsert of the hospital dimension by a batch of runs.

    Matched ids take name, state, region, type and ownership from their last
    run and ``updated_at`` becomes that run's time; key, address, city, ZIP,
    county, ``is_active`` and ``created_at`` never change.  A run older than
    the stored ``updated_at`` changes nothing.  New ids insert with a new key.  Ids absent from the batch are untouched.
    """
    source = hospital_sources(runs)
    attrs = F.struct(*HOSPITAL_ORDER)
    per_id = source.groupBy("provider_id").agg(
        F.min_by(attrs, "run_ts").alias("first"),
        F.max_by(attrs, "run_ts").alias("last"),
        F.min("run_ts").alias("first_ts"),
        F.max("run_ts").alias("last_ts"),
    )
    if key_offset is None:
        key_offset = max_key(stored, "hospital_key")

    matched = stored.alias("t").join(per_id.alias("s"), "provider_id", "left")
    present = F.coalesce(F.col("s.last_ts") >= F.col("t.updated_at"), F.col("s.last_ts").isNotNull())
    kept = matched.select(
        "t.hospital_key", "provider_id",
        *[F.when(present, F.col(f"s.last.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
          if c in HOSPITAL_UPDATED else F.col(f"t.{c}")
          for c in HOSPITAL_ORDER],
        "t.is_active", "t.created_at",
        F.when(present, F.col("s.last_ts")).otherwise(F.col("t.updated_at")).alias("updated_at"),
    )

    new_ids = per_id.join(stored.select("provider_id"), "provider_id", "left_anti")
    inserted = with_unique_keys(new_ids, "hospital_key", key_offset).select(
        "hospital_key", "provider_id",
        *[F.col(f"last.{c}" if c in HOSPITAL_UPDATED else f"first.{c}").alias(c) for c in HOSPITAL_ORDER],
        F.lit(True).alias("is_active"),
        F.col("first_ts").alias("created_at"),
        F.col("last_ts").alias("updated_at"),
    )
    dimension = kept.unionByName(inserted).select(*schemas.DIM_HOSPITAL.fieldNames())
    return HospitalLoad(dimension, source)


# ----------------------------------------------------------------- measures

@dataclass
class DiagnosisLoad:
    dimension: DataFrame
    inserted: DataFrame           # the new rows only


def measure_names_per_run(runs: DataFrame) -> DataFrame:
    """Per (measure_id, run): the first name by character code, NULLs last."""
    distinct_names = runs.where(F.col("MEASURE_ID").isNotNull()).select(
        F.col("MEASURE_ID").alias("measure_id"), "run_ts", F.col("MEASURE_NAME").alias("measure_name")
    ).distinct()
    # The hash-based distinct shrinks the feed to its few names per id before
    # the (sort-based) string minimum runs.
    return distinct_names.groupBy("measure_id", "run_ts").agg(F.min("measure_name").alias("measure_name"))


def insert_measures(stored: DataFrame, runs: DataFrame, key_offset: int | None = None) -> DiagnosisLoad:
    """Insert-only load: unseen ids are added with their first run's name.

    Stored measures keep name, category, key and ``created_at``, so a name is
    frozen at first sight.
    """
    per_run = measure_names_per_run(runs)
    first = per_run.groupBy("measure_id").agg(
        F.min_by("measure_name", "run_ts").alias("measure_name"),
        F.min("run_ts").alias("created_at"),
    )
    new_ids = first.join(stored.select("measure_id"), "measure_id", "left_anti")
    if key_offset is None:
        key_offset = max_key(stored, "diagnosis_key")
    inserted = with_unique_keys(new_ids, "diagnosis_key", key_offset).select(
        "diagnosis_key", "measure_id", "measure_name",
        category_of(F.col("measure_name")).alias("category"),
        F.lit(None).cast("string").alias("sub_category"),
        "created_at",
    )
    dimension = stored.select(*schemas.DIM_DIAGNOSIS.fieldNames()).unionByName(inserted)
    return DiagnosisLoad(dimension, inserted)


# -------------------------------------------------------------------- facts

def fact_candidates(runs: DataFrame, dim_hospital: DataFrame, dim_diagnosis: DataFrame,
                    waited: bool = False) -> DataFrame:
    """Scored measure rows resolved to keys, with the derived KPI columns.

    A row resolves when its provider and measure ids (exact text) are in the
    dimensions as they stood after its run: the dimension row was created at
    or before the row's run.  With ``waited`` a row that came before its
    hospital resolves too, and loads when the hospital does.  ``fetched_at``
    and ``run_ts`` are kept for the guards and audits and dropped on write.
    """
    los = parse_number(F.col("LOS_DAYS")) if "LOS_DAYS" in runs.columns else F.lit(None).cast("double")
    rows = runs.where(F.col("SCORE").isNotNull()).select(
        F.col("PROVIDER_ID").alias("provider_id"),
        F.col("MEASURE_ID").alias("measure_id"),
        F.col("SCORE").alias("score"),
        F.round(F.col("SAMPLE"), 0).try_cast("long").alias("sample_size"),
        los.alias("avg_los_days"),
        parse_mdy(F.col("START_DATE")).alias("period_start"),
        parse_mdy(F.col("END_DATE")).alias("period_end"),
        F.col("FETCHED_AT").alias("fetched_at"),
        "run_ts",
    )
    hosp = dim_hospital.select("provider_id", "hospital_key", F.col("created_at").alias("_h_created"))
    diag = dim_diagnosis.select(
        "measure_id", "diagnosis_key", "category",
        F.col("measure_name").alias("_dx_name"), F.col("created_at").alias("_d_created"))
    resolved = (
        rows.join(hosp, "provider_id").where(F.lit(waited) | (F.col("_h_created") <= F.col("run_ts")))
        .join(diag, "measure_id").where(F.col("_d_created") <= F.col("run_ts"))
    )
    return resolved.select(
        "hospital_key", "diagnosis_key", "provider_id", "measure_id",
        date_key_of(F.coalesce(F.col("period_start"), F.to_date("run_ts"))).alias("date_key"),
        "score", "sample_size",
        F.when(F.col("category") == "Readmission", F.col("score") / 100.0).alias("readmission_rate"),
        "avg_los_days",
        F.when(is_cauti(F.col("_dx_name")), F.col("score")).alias("cauti_index"),
        F.col("sample_size").alias("encounter_volume"),
        "period_start", "period_end",
        (F.greatest("run_ts", "_h_created") if waited else F.col("run_ts")).alias("loaded_at"),
        "fetched_at", "run_ts",
    )


def unresolved_measures(runs: DataFrame, dim_hospital: DataFrame, dim_diagnosis: DataFrame) -> DataFrame:
    """Scored measure rows whose hospital or measure is not in the dimensions, as they came."""
    hosp = dim_hospital.select(F.col("provider_id").alias("PROVIDER_ID"), F.lit(True).alias("_hospital"))
    diag = dim_diagnosis.select(F.col("measure_id").alias("MEASURE_ID"), F.lit(True).alias("_measure"))
    joined = runs.where(F.col("SCORE").isNotNull()).join(hosp, "PROVIDER_ID", "left").join(diag, "MEASURE_ID", "left")
    return joined.where("_hospital is null or _measure is null").select(*runs.columns)


def discarded_scores(candidates: DataFrame, facts: DataFrame) -> DataFrame:
    """Scores that the guard refused although their key holds no such score, beside the stored ones.

    ``candidates`` are the resolved rows of a load, ``facts`` the fact table
    after it.  Both are reduced together to one row per key and score, so a key
    with many rows or restatements costs no more than its scores.
    """
    key = ["provider_id", "measure_id", "period_start"]
    not_delivered = F.lit(None).cast("timestamp_ntz").alias("run_ts")
    rows = candidates.select(*key, "score", "run_ts").unionByName(facts.select(*key, "score", not_delivered))
    scores = rows.groupBy(*key, "score").agg(
        F.count("run_ts").alias("deliveries"), F.to_date(F.min("run_ts")).alias("first_delivered"), F.to_date(F.max("run_ts")).alias("last_delivered"),
        F.count_if(F.col("run_ts").isNull()).alias("facts"))
    of_key, stored = Window.partitionBy(*key), F.when(F.col("facts") > 0, F.col("score"))
    beside = scores.withColumns({"stored_facts": F.sum("facts").over(of_key), "lowest_stored": F.min(stored).over(of_key), "highest_stored": F.max(stored).over(of_key)})
    return beside.where("facts = 0 and stored_facts > 0").drop("facts")


GUARD_KEYS = ["hospital_key", "diagnosis_key", "period_start"]


def _keys_as(df: DataFrame, prefix: str, *extra: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in GUARD_KEYS + list(extra)])


def _key_match(left: DataFrame, lp: str, right: DataFrame, rp: str, null_safe: bool) -> Column:
    """Equality on the guard keys, found under prefixes ``lp`` and ``rp``."""
    ps_l, ps_r = left[lp + "period_start"], right[rp + "period_start"]
    ps = ps_l.eqNullSafe(ps_r) if null_safe else ps_l == ps_r
    return ((left[lp + "hospital_key"] == right[rp + "hospital_key"])
            & (left[lp + "diagnosis_key"] == right[rp + "diagnosis_key"]) & ps)


def guard_new_facts(candidates: DataFrame, stored: DataFrame, null_safe: bool = True,
                    single_run: bool = False) -> DataFrame:
    """Keep the candidates whose (hospital, measure, period start) is new.

    A key already stored is skipped.  Within the batch a key loads only from
    the first run that delivers it; rows repeated within that run all load.
    With ``null_safe`` an undated key matches an undated key; without it an
    undated row never counts as stored and loads on every run.

    Keys are reduced with aggregates (partial, map-side) before any join, so
    a key holding a large share of the rows is not gathered in one task;
    adaptive skew handling splits the remaining row-side join.
    """
    stored_keys = _keys_as(stored.select(*GUARD_KEYS).distinct(), "s_")
    if single_run:
        firsts = _keys_as(candidates.select(*GUARD_KEYS).distinct(), "f_")
    else:
        firsts = candidates.groupBy(*GUARD_KEYS).agg(F.min("run_ts").alias("run_ts"))
        firsts = _keys_as(firsts, "f_", "run_ts")
    firsts = firsts.join(stored_keys, _key_match(firsts, "f_", stored_keys, "s_", null_safe), "left_anti")
    cond = _key_match(candidates, "", firsts, "f_", True)
    if not single_run:
        first_run = candidates["run_ts"] == firsts["f_run_ts"]
        if not null_safe:
            # An undated row is never "already stored": every run loads it.
            first_run = candidates["period_start"].isNull() | first_run
        cond = cond & first_run
    return candidates.join(firsts, cond, "left_semi")


def with_fact_keys(facts: DataFrame, key_offset: int) -> DataFrame:
    """Key appended facts above every stored key (facts have no natural key)."""
    return with_unique_keys(facts, "encounter_key", key_offset)


def fact_rows(facts: DataFrame) -> DataFrame:
    """The stored fact columns, in declared order."""
    return facts.select(*schemas.FACT_COLUMNS)
