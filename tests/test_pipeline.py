"""The daily refresh, its restart, the transform run and view publishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carestar import schemas
from carestar.plans import kpis, loads, quality, refresh
from carestar.plans.warehouse import Warehouse, new_run_folder
from carestar.sources.feeds import MissingColumnsError, clean_hospital_feed, clean_measure_feed

KEYS = {"hospital_key", "diagnosis_key", "encounter_key"}


def feeds(spark, folder):
    return (spark.read.parquet(f"{folder}/hospital_general.parquet"),
            spark.read.parquet(f"{folder}/complications_deaths.parquet"))


def tables(wh):
    star = refresh.current_star(wh)
    out = {}
    for name, df in (("dim_hospital", star.dim_hospital), ("dim_diagnosis", star.dim_diagnosis),
                     ("fact_encounters", star.fact)):
        out[name] = sorted(tuple(str(v) for k, v in r.asDict().items() if k not in KEYS) for r in df.collect())
    return out


@pytest.mark.parametrize("stop_after", ["land", "dim_hospital", "dim_diagnosis", "facts", "views"])
def test_restart_reaches_uninterrupted_tables(spark, small, stop_after):
    h, m = feeds(spark, small)
    whole = Warehouse(spark, new_run_folder(spark, "test-refresh"))
    expected = refresh.daily_refresh(whole, h, m, raise_on_failure=False)

    cut = "2021-01-01"
    early, late = F.to_date("fetched_at") < F.lit(cut), F.to_date("fetched_at") >= F.lit(cut)
    wh = Warehouse(spark, new_run_folder(spark, "test-restart"))
    refresh.daily_refresh(wh, h.where(early), m.where(early), raise_on_failure=False)
    refresh.daily_refresh(wh, h.where(late), m.where(late), stop_after=stop_after)
    again = refresh.daily_refresh(wh, h.where(late), m.where(late), raise_on_failure=False)
    assert tables(wh) == tables(whole)
    assert sorted(again.runs.collect()) == sorted(r for r in expected.runs.collect() if str(r["run_date"]) >= cut)


def test_refresh_report_and_idempotent_rerun(spark, small):
    h, m = feeds(spark, small)
    wh = Warehouse(spark, new_run_folder(spark, "test-refresh"))
    runs = refresh.daily_refresh(wh, h, m, raise_on_failure=False).runs.collect()
    n_days = h.select(F.to_date("fetched_at")).union(m.select(F.to_date("fetched_at"))).distinct().count()
    assert len(runs) == n_days
    assert sum(r["measure_rows"] for r in runs) == m.count()
    assert sum(r["hospital_rows"] for r in runs) == h.count()
    n_facts = refresh.current_star(wh).fact.count()
    assert sum(r["facts_appended"] for r in runs) == n_facts
    assert sum(r["hospitals_inserted"] for r in runs) == refresh.current_star(wh).dim_hospital.count()
    gates = [r["gate_passed"] for r in sorted(runs, key=lambda r: r["run_date"])]
    assert gates == sorted(gates)  # once passed, the gate keeps passing as tables only grow
    before = tables(wh)
    refresh.daily_refresh(wh, h, m, raise_on_failure=False)
    assert tables(wh) == before


def test_transform_run_twice(spark, small):
    h, m = feeds(spark, small)
    wh = Warehouse(spark, new_run_folder(spark, "test-transform"))
    wh.create_namespaces()
    hc, mc = clean_hospital_feed(h), clean_measure_feed(m)
    first = refresh.load_dimensions_and_facts(wh, hc, mc, as_of=loads.AS_OF, count_steps=True).step_rows
    before = tables(wh)
    second = refresh.load_dimensions_and_facts(wh, hc, mc, as_of=loads.AS_OF, count_steps=True).step_rows
    ids = hc.where("PROVIDER_ID IS NOT NULL").select("PROVIDER_ID").distinct().count()
    assert first["dim_hospital"] == ids and first["fact_encounters"] > 0
    assert (second["dim_hospital"], second["dim_diagnosis"], second["fact_encounters"]) == (ids, 0, 0)
    assert tables(wh)["fact_encounters"] == before["fact_encounters"]


def test_publish_views_leaves_tables(spark, small):
    h, m = feeds(spark, small)
    wh = Warehouse(spark, new_run_folder(spark, "test-views"))
    refresh.daily_refresh(wh, h, m, stop_after="facts")
    before = tables(wh)
    refresh.publish_views(refresh.current_star(wh))
    refresh.publish_views(refresh.current_star(wh))
    assert spark.table("vw_encounter_volume").count() > 0
    assert tables(wh) == before


def test_landing_fails_before_writing(spark, small):
    h, m = feeds(spark, small)
    wh = Warehouse(spark, new_run_folder(spark, "test-land"))
    wh.create_namespaces()
    with pytest.raises(MissingColumnsError):
        refresh.land_raw_feeds(wh, h, m.drop("sample"))
    assert not wh.has("raw", "hospital_general")
    landed = refresh.land_raw_feeds(wh, h, m)
    again = refresh.land_raw_feeds(wh, h, m)
    assert again["complications_deaths"].count() == landed["complications_deaths"].count() == m.count()
    assert len(again["hospital_general"].columns) == 12
    assert wh.read("raw", "dim_missing", schemas.DIM_DATE).count() == 0


def test_failed_gate_fails_the_refresh_and_keeps_its_report(spark, small):
    h, m = feeds(spark, small)
    wh = Warehouse(spark, new_run_folder(spark, "test-gate"))
    with pytest.raises(quality.QualityGateError, match="fact_encounters row count") as failure:
        refresh.daily_refresh(wh, h, m, thresholds=quality.GateThresholds(min_hospitals=1, min_facts=10**9))
    stored = spark.read.parquet(*wh.batches("ops", "gate_reports")).collect()
    assert {tuple(r) for r in stored} == set(failure.value.results) and len(stored) == 4
    assert [r["check_name"] for r in stored if not r["passed"]] == ["fact_encounters row count"]


def test_extracts_replace_their_previous_copy(spark, small):
    h, m = feeds(spark, small)
    wh = Warehouse(spark, new_run_folder(spark, "test-extracts"))
    refresh.daily_refresh(wh, h.where("fetched_at < '2020-01-01'"), m.where("fetched_at < '2020-01-01'"), stop_after="facts")
    refresh.write_extracts(wh, refresh.current_star(wh))
    refresh.daily_refresh(wh, h, m, stop_after="facts")
    star = refresh.current_star(wh)
    assert len(refresh.write_extracts(wh, star)) == 6
    for name, wanted in (("dim_hospital", star.dim_hospital), ("vw_encounter_volume", kpis.vw_encounter_volume(star))):
        got = wh.read("extracts", name)
        assert got.count() == wanted.count() and got.exceptAll(wanted).isEmpty()
