"""Named jobs over a folder of landed tables.

Each function takes a session and the folder holding the landed Parquet
tables (``hospital_general``, ``complications_deaths``, ``feed_pages``,
``region_grants``) and returns a DataFrame.  Jobs that write tables do so
in a fresh folder under the session's shared ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import schemas
from carestar.plans import approx, audits, dashboard, history, kpis, loads, profiles, quality, refresh, secured, twins, view_upkeep
from carestar.plans.model import (
    Star,
    build_star,
    read_star,
    dim_diagnosis_first_load as _dim_diagnosis_first_load,
    dim_hospital_first_load as _dim_hospital_first_load,
    fact_first_load as _fact_first_load,
)
from carestar.plans.warehouse import Warehouse, exists, new_run_folder, path_signature
from carestar.sources import pages as page_scan
from carestar.sources.feeds import clean_hospital_feed as _clean_hospitals
from carestar.sources.feeds import clean_measure_feed as _clean_measures
from carestar.sources.feeds import read_table


def _feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "hospital_general"), read_table(spark, folder, "complications_deaths")


# Star tables already loaded in this application, by input fingerprint.
_LOADED_STARS: dict[tuple, str] = {}


def _fingerprint(spark: SparkSession, folder: str) -> tuple:
    """Size and modification time of both feeds, so changed input reloads."""
    out = [spark.sparkContext.applicationId, folder]
    for name in ("hospital_general", "complications_deaths"):
        out.extend(path_signature(spark, f"{folder.rstrip('/')}/{name}.parquet"))
    return tuple(out)


def star_of(spark: SparkSession, folder: str, keep_lineage: bool = False) -> Star:
    """First-load star of the feeds in ``folder``, loaded once per application.

    The load writes the star under the shared work root; later reports in the
    same application read those tables, the way reports read a loaded
    warehouse, unless the feeds have changed since.
    """
    key = _fingerprint(spark, folder)
    stored = _LOADED_STARS.get(key)
    if stored is None or not exists(spark, f"{stored}/fact_encounters/_SUCCESS"):
        stored = new_run_folder(spark, "star")
        h, m = _feeds(spark, folder)
        build_star(spark, h, m, folder=stored)
        _LOADED_STARS[key] = stored
    return read_star(spark, stored, keep_lineage=keep_lineage)


# ------------------------------------------------------------- ingest jobs

def clean_hospital_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The hospital feed with normalized headers and sentinels made NULL."""
    return _clean_hospitals(read_table(spark, folder, "hospital_general"))


def clean_measure_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The measure feed cleaned, with SCORE and SAMPLE parsed as numbers."""
    return _clean_measures(read_table(spark, folder, "complications_deaths"))


def land_raw_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Clean both feeds, replace the raw tables and report rows and columns landed."""
    h, m = _feeds(spark, folder)
    wh = Warehouse(spark, new_run_folder(spark, "land-raw"))
    wh.create_namespaces()
    landed = refresh.land_raw_feeds(wh, h, m)
    parts = [df.agg(F.lit(name).alias("feed"), F.count(F.lit(1)).alias("row_count"),
                    F.lit(len(df.columns)).alias("column_count"))
             for name, df in landed.items()]
    return parts[0].unionByName(parts[1])


def _land_pages(spark: SparkSession, folder: str) -> tuple[Warehouse, DataFrame, DataFrame]:
    parsed = page_scan.parse_pages(read_table(spark, folder, "feed_pages"))
    wh = Warehouse(spark, new_run_folder(spark, "pages"))
    wh.create_namespaces()
    rows = wh.append("raw", "page_records", page_scan.page_records(parsed), "pages")
    quarantine = wh.append("quarantine", "feed_pages", page_scan.quarantined_pages(parsed), "pages")
    wh.append("ops", "page_rows", rows.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows_read")), "pages")
    return wh, rows, quarantine


def ingest_json_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every readable landed page, as cleaned raw feed rows.

    Unreadable or refused pages go to the quarantine table with a reason, and
    the rows read per dataset to ``ops/page_rows``.
    """
    _, rows, _ = _land_pages(spark, folder)
    return rows


def header_normalization(spark: SparkSession, folder: str) -> DataFrame:
    return audits.header_normalization(page_scan.parse_pages(read_table(spark, folder, "feed_pages")))


def page_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.page_coverage_audit(page_scan.parse_pages(read_table(spark, folder, "feed_pages")))


def pages_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Record ranges of every feed run that no usable page delivered."""
    return page_scan.missing_ranges(page_scan.parse_pages(read_table(spark, folder, "feed_pages")))


def sentinel_profile(spark: SparkSession, folder: str) -> DataFrame:
    h, m = _feeds(spark, folder)
    return audits.sentinel_profile({"hospital_general": h, "complications_deaths": m})


def score_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.score_parse_audit(read_table(spark, folder, "complications_deaths"))


def state_region_map(spark: SparkSession, folder: str) -> DataFrame:
    return audits.state_region_map(clean_hospital_feed(spark, folder))


# ------------------------------------------------------------ first loads

def _first_load_warehouse(spark: SparkSession, folder: str, label: str) -> tuple[Warehouse, DataFrame, DataFrame, DataFrame]:
    wh = Warehouse(spark, new_run_folder(spark, label))
    wh.create_namespaces()
    h, m = _feeds(spark, folder)
    hospitals, measures = _clean_hospitals(h), _clean_measures(m)
    dim_h = wh.replace("analytics", "dim_hospital", _dim_hospital_first_load(spark, hospitals))
    dim_d = wh.replace("analytics", "dim_diagnosis", _dim_diagnosis_first_load(spark, measures))
    return wh, dim_h, dim_d, measures


def dim_hospital_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the hospital dimension loaded from the whole feed."""
    wh = Warehouse(spark, new_run_folder(spark, "dim-hospital"))
    wh.create_namespaces()
    return wh.replace("analytics", "dim_hospital", _dim_hospital_first_load(spark, clean_hospital_feed(spark, folder)))


def dim_diagnosis_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the measure dimension loaded from the whole feed."""
    wh = Warehouse(spark, new_run_folder(spark, "dim-diagnosis"))
    wh.create_namespaces()
    return wh.replace("analytics", "dim_diagnosis", _dim_diagnosis_first_load(spark, clean_measure_feed(spark, folder)))


def fact_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write both dimensions, then append and return the first fact load."""
    wh, dim_h, dim_d, measures = _first_load_warehouse(spark, folder, "fact-first")
    facts = _fact_first_load(measures, dim_h, dim_d)
    return wh.append("analytics", "fact_encounters", facts, "first")


def unmatched_measure_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the quarantine of scored rows whose keys do not resolve."""
    h, m = _feeds(spark, folder)
    measures = _clean_measures(m)
    dim_h = _dim_hospital_first_load(spark, _clean_hospitals(h))
    dim_d = _dim_diagnosis_first_load(spark, measures)
    wh = Warehouse(spark, new_run_folder(spark, "unmatched"))
    wh.create_namespaces()
    return wh.append("quarantine", "unmatched_measure_rows",
                     audits.unmatched_measure_rows(measures, dim_h, dim_d), "first")


# ------------------------------------------------------------ incremental

def _incremental(spark: SparkSession, folder: str, null_safe: bool = True, replay: bool = False) -> tuple[Warehouse, refresh.RefreshResult]:
    """Land both feeds, then load every fetch day; the loads read the landed tables."""
    h, m = _feeds(spark, folder)
    wh = Warehouse(spark, new_run_folder(spark, "incremental"))
    refresh.create_tables(wh)
    landed = refresh.land_raw_feeds(wh, h, m)
    return wh, refresh.load_dimensions_and_facts(wh, landed["hospital_general"], landed["complications_deaths"],
                                                 null_safe=null_safe, replay=replay)


def dim_hospital_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital dimension after applying every daily delivery as a type-1 upsert."""
    h = read_table(spark, folder, "hospital_general")
    wh = Warehouse(spark, new_run_folder(spark, "hospital-upsert"))
    wh.create_namespaces()
    stored = wh.read("analytics", "dim_hospital", schemas.DIM_HOSPITAL)
    load = loads.upsert_hospitals(stored, loads.tag_runs(_clean_hospitals(h)))
    return wh.replace("analytics", "dim_hospital", load.dimension)


def dim_diagnosis_insert_only(spark: SparkSession, folder: str) -> DataFrame:
    """Measure dimension after adding each day's unseen measure ids."""
    m = read_table(spark, folder, "complications_deaths")
    wh = Warehouse(spark, new_run_folder(spark, "measure-insert"))
    wh.create_namespaces()
    stored = wh.read("analytics", "dim_diagnosis", schemas.DIM_DIAGNOSIS)
    load = loads.insert_measures(stored, loads.tag_runs(_clean_measures(m)))
    return wh.replace("analytics", "dim_diagnosis", load.dimension)


def fact_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table after loading every fetch day with the null-safe guard."""
    wh, _ = _incremental(spark, folder)
    return wh.read_appended("analytics", "fact_encounters", schemas.FACT_ENCOUNTERS)


def fact_incremental_strict_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table after one pass with the guard that never matches an undated fact."""
    wh, _ = _incremental(spark, folder, null_safe=False)
    return wh.read_appended("analytics", "fact_encounters", schemas.FACT_ENCOUNTERS)


def discarded_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores that the daily fact loads refused because their key was stored with others."""
    wh, load = _incremental(spark, folder)
    return loads.discarded_scores(load.candidates, wh.read_appended("analytics", "fact_encounters", schemas.FACT_ENCOUNTERS))


def late_hospital_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of measure rows that came before their hospital, loaded once it was delivered."""
    wh, _ = _incremental(spark, folder, replay=True)
    return refresh.recovered_facts(wh)


def transform_star(spark: SparkSession, folder: str) -> DataFrame:
    """One snapshot run of hospital upsert, measure insert and guarded fact append."""
    h, m = _feeds(spark, folder)
    wh = Warehouse(spark, new_run_folder(spark, "transform"))
    refresh.create_tables(wh)
    landed = refresh.land_raw_feeds(wh, h, m)
    result = refresh.load_dimensions_and_facts(wh, landed["hospital_general"], landed["complications_deaths"],
                                               as_of=loads.AS_OF, count_steps=True)
    rows = [(step, int(result.step_rows[step])) for step in ("dim_hospital", "dim_diagnosis", "fact_encounters")]
    return spark.createDataFrame(rows, "step string, rows_affected long")


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the refresh for every fetch day and report each run."""
    h, m = _feeds(spark, folder)
    wh = Warehouse(spark, new_run_folder(spark, "refresh"))
    return refresh.daily_refresh(wh, h, m, raise_on_failure=False).runs


def daily_refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt the refresh mid-history, restart it, and report the table sizes.

    The days before the middle fetch day are refreshed; the refresh of the
    remaining days stops after the measure dimension is written (before the
    facts); the refresh is then started again from that interrupted run.
    """
    h, m = _feeds(spark, folder)
    days = F.to_date("fetched_at")
    cut = m.select(F.percentile_approx(F.unix_date(days), 0.5).alias("d")).first()["d"]
    before = F.unix_date(days) < F.lit(cut)
    wh = Warehouse(spark, new_run_folder(spark, "restart"))
    refresh.daily_refresh(wh, h.where(before), m.where(before), batch_label="first", raise_on_failure=False)
    refresh.daily_refresh(wh, h.where(~before), m.where(~before), stop_after="dim_diagnosis", batch_label="second")
    refresh.daily_refresh(wh, h.where(~before), m.where(~before), batch_label="second-restart", raise_on_failure=False)
    star = refresh.current_star(wh)
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for name, df in (("dim_hospital", star.dim_hospital), ("dim_diagnosis", star.dim_diagnosis),
                              ("fact_encounters", star.fact))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ------------------------------------------------------------- KPI views

def vw_readmission_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.vw_readmission_rate(star_of(spark, folder))


def vw_avg_los(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.vw_avg_los(star_of(spark, folder))


def vw_cauti_index(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.vw_cauti_index(star_of(spark, folder))


def vw_encounter_volume(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.vw_encounter_volume(star_of(spark, folder))


def publish_kpi_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the four views over the first-load star and count their rows."""
    published = refresh.publish_views(star_of(spark, folder))
    parts = [spark.table(name).agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count"))
             for name in published]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six dashboard datasets and report each one's row count."""
    star = star_of(spark, folder)
    wh = Warehouse(spark, new_run_folder(spark, "extract"))
    wh.create_namespaces()
    parts = [written.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("row_count"))
             for name, written in refresh.write_extracts(wh, star).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def secured_dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """After the daily loads, write every user's dashboard datasets and count their rows."""
    wh, _ = _incremental(spark, folder)
    secured.refresh_secured(wh, refresh.current_star(wh), read_table(spark, folder, "region_grants"))
    return secured.secured_report(wh)


def kpi_view_changes(spark: SparkSession, folder: str) -> DataFrame:
    """After the daily loads, store the four KPI views and list every change of the volume view."""
    wh, _ = _incremental(spark, folder)
    return view_upkeep.keep_views(wh, loads.tag_runs(wh.read("raw", "hospital_general")))["vw_encounter_volume"]


# ---------------------------------------------------------------- reports

def readmission_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.readmission_yoy(star_of(spark, folder))


def los_top_measures(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.los_top_measures(star_of(spark, folder))


def cauti_rolling_rows(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.cauti_rolling_rows(star_of(spark, folder))


def hospital_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.hospital_scorecard(star_of(spark, folder))


def volume_mom(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.volume_mom(star_of(spark, folder))


def scorecard_percentile_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.scorecard_percentile_approx(star_of(spark, folder))


def readmission_hospital_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.readmission_hospital_count_approx(star_of(spark, folder))


# -------------------------------------------------------------- dashboard

def readmission_mean_of_means(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.readmission_mean_of_means(star_of(spark, folder))


def readmission_ytd_change(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.readmission_ytd_change(star_of(spark, folder))


def readmission_ytd_change_aligned(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.readmission_ytd_change(star_of(spark, folder), aligned=True)


def cauti_rolling_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.cauti_rolling_calendar(star_of(spark, folder))


def cauti_trend(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.cauti_trend(star_of(spark, folder))


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.executive_summary(star_of(spark, folder))


def readmission_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.readmission_breakdown(star_of(spark, folder))


def cauti_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.cauti_extremes(star_of(spark, folder))


def volume_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.volume_drilldown(star_of(spark, folder))


def scorecard_points(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.scorecard_points(star_of(spark, folder))


def scorecard_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.scorecard_extremes(star_of(spark, folder))


def region_filter(spark: SparkSession, folder: str) -> DataFrame:
    star = star_of(spark, folder)
    return dashboard.region_filter(star.dim_hospital, read_table(spark, folder, "region_grants"))


def region_filtered_volume(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.region_filtered_volume(star_of(spark, folder), read_table(spark, folder, "region_grants"))


# ----------------------------------------------------------------- checks

def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Gate report of the first-load star, stored first; raises if a check fails."""
    wh = Warehouse(spark, new_run_folder(spark, "gate"))
    return quality.quality_gate(spark, star_of(spark, folder), keep_in=wh)


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.constraint_audit(star_of(spark, folder))


def calendar_orphans(spark: SparkSession, folder: str) -> DataFrame:
    star = star_of(spark, folder)
    return audits.calendar_orphans(star.fact, star.dim_date)


def duplicate_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_fact_keys(star_of(spark, folder, keep_lineage=True).fact)


def measure_name_drift(spark: SparkSession, folder: str) -> DataFrame:
    return audits.measure_name_drift(clean_measure_feed(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_arrivals(clean_measure_feed(spark, folder))


def fiscal_quarter_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Encounter volume and mean score per region and fiscal quarter."""
    return kpis.fiscal_quarter_volume(star_of(spark, folder))


def hospital_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every hospital attribute that a later daily delivery overwrote, with old and new value."""
    return loads.hospital_changes(loads.tag_runs(_clean_hospitals(read_table(spark, folder, "hospital_general"))))


def readmission_excess(spark: SparkSession, folder: str) -> DataFrame:
    """Readmissions per hospital and year against those expected at national rates."""
    return kpis.readmission_excess(star_of(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count unusable pages, unmatched measure rows and unparsable numbers per reason and day."""
    pages = page_scan.parse_pages(read_table(spark, folder, "feed_pages"))
    return audits.quarantine_summary(pages, unmatched_measure_rows(spark, folder), read_table(spark, folder, "complications_deaths"))


def pages_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star from the landed pages alone and return its volume view.

    The records of both datasets replace the raw tables as one snapshot; the
    rows of every step go to ``ops/step_rows``.
    """
    wh, rows, _ = _land_pages(spark, folder)
    refresh.create_tables(wh)
    rows = rows.withColumn("FETCHED_AT", F.lit(None).cast("timestamp_ntz"))
    raw = {name: wh.replace("raw", name, rows.where(F.col("dataset") == name)) for name in ("hospital_general", "complications_deaths")}
    load = refresh.load_dimensions_and_facts(wh, raw["hospital_general"], raw["complications_deaths"], as_of=loads.AS_OF, count_steps=True)
    wh.append("ops", "step_rows", spark.createDataFrame(list(load.step_rows.items()), "step string, rows_affected long"), "pages")
    return refresh.publish_views(refresh.current_star(wh))["vw_encounter_volume"]


def region_period_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly summaries of the facts and merge them to quarters and years."""
    wh = Warehouse(spark, new_run_folder(spark, "profiles"))
    return profiles.region_period_profile(wh.replace("analytics", "monthly_summaries", profiles.monthly_summaries(star_of(spark, folder))))


def volume_by_past_region(spark: SparkSession, folder: str) -> DataFrame:
    """Store every hospital's history and report encounters by the region of the time."""
    wh, _ = _incremental(spark, folder)
    runs = loads.tag_runs(wh.read("raw", "hospital_general"))
    stored = wh.replace("analytics", "hospital_history", history.hospital_history(runs))
    return history.volume_by_past_region(wh.read_appended("analytics", "fact_encounters", schemas.FACT_ENCOUNTERS), stored)


def hospital_twins(spark: SparkSession, folder: str) -> DataFrame:
    """Hospitals of the arrival stream that are registered under several ids or spellings."""
    wh = Warehouse(spark, new_run_folder(spark, "twins"))
    runs = loads.tag_runs(_clean_hospitals(read_table(spark, folder, "hospital_arrivals").drop("arrival_id", "arrived_at")))
    stored = wh.replace("analytics", "dim_hospital", loads.upsert_hospitals(loads.empty(spark, schemas.DIM_HOSPITAL), runs, key_offset=0).dimension)
    return twins.hospital_twins(stored, lambda df: wh.replace("staging", "twins", df))
