"""Physical plans: JVM-side expressions, pruned scans, bounded broadcasts."""

from __future__ import annotations

from carestar import queries


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_jvm_side(spark, small):
    for name in ("readmission_yoy", "vw_encounter_volume", "cauti_rolling_calendar", "hospital_scorecard",
                 "executive_summary", "region_filtered_volume", "clean_measure_feed"):
        p = plan(getattr(queries, name)(spark, small))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, name


def test_feed_scan_reads_only_needed_columns(spark, small):
    df = queries.clean_measure_feed(spark, small).select("SCORE", "MEASURE_ID").where("SCORE > 10")
    p = plan(df)
    assert "ReadSchema: struct<measure_id:string,score:string>" in p


def test_category_filter_reaches_the_dimension_scan(spark, small):
    p = plan(queries.vw_readmission_rate(spark, small))
    assert "EqualTo(category,Readmission)" in p
    assert "ReadSchema: struct<diagnosis_key:bigint,category:string>" in p


def test_fact_guard_reads_only_the_batch_years(spark, small):
    from carestar.plans import refresh
    from carestar.plans.warehouse import Warehouse, new_run_folder
    h = spark.read.parquet(f"{small}/hospital_general.parquet")
    m = spark.read.parquet(f"{small}/complications_deaths.parquet")
    wh = Warehouse(spark, new_run_folder(spark, "test-prune"))
    refresh.create_tables(wh)
    landed = refresh.land_raw_feeds(wh, h, m)
    load = refresh.load_dimensions_and_facts(wh, landed["hospital_general"], landed["complications_deaths"])
    batch = load.candidates.where("year(period_start) = 2020")
    p = plan(refresh.stored_facts_for(wh, batch))
    assert "PartitionFilters: [(isnull(period_year" in p and "2020" in p


def test_dashboard_pages_scan_the_facts_once(spark, small):
    for name in ("executive_summary", "readmission_breakdown", "scorecard_points"):
        p = plan(getattr(queries, name)(spark, small))
        assert sum("readmission_rate:double" in line for line in p.splitlines() if "FileScan" in line) == 1, name


def test_views_group_facts_by_number_not_by_text(spark, small):
    for name in ("vw_readmission_rate", "vw_avg_los", "vw_cauti_index", "vw_encounter_volume", "readmission_hospital_count_approx"):
        p = plan(getattr(queries, name)(spark, small))
        assert "keys=[_group" in p and "keys=[hospital_name" not in p, name


def test_hospital_counts_take_registers_only_in_large_groups(spark, small):
    assert "approx_count_distinct" not in plan(queries.readmission_hospital_count_approx(spark, small))


def test_scorecards_group_facts_by_hospital_key(spark, small):
    for name in ("hospital_scorecard", "scorecard_points", "scorecard_extremes", "cauti_extremes"):
        p = plan(getattr(queries, name)(spark, small))
        assert "keys=[hospital_key" in p and "keys=[provider_id" not in p, name
