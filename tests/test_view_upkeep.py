"""Stored KPI views against views computed anew after every day."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from carestar import queries, schemas
from carestar.plans import loads
from carestar.plans.kpis import VIEWS
from carestar.plans.model import Star
from carestar.plans.refresh import current_star, load_dimensions_and_facts
from carestar.plans.view_upkeep import KEPT_VIEWS, VERSIONS, keep_views, view_after, view_changes
from carestar.plans.warehouse import Warehouse, new_run_folder
from carestar.sources.feeds import clean_hospital_feed, clean_measure_feed
from compare import _close, _sort_key
from feeds import DAY1, hospital, hospital_feed, measure, measure_feed


def same(a, b) -> bool:
    assert a.columns == b.columns
    x, y = (sorted((tuple(r) for r in df.collect()), key=_sort_key) for df in (a, b))
    return len(x) == len(y) and all(_close(p, q) for r, s in zip(x, y) for p, q in zip(r, s))


def test_views_after_every_day_equal_a_full_computation(spark):
    day = lambda k: DAY1 + dt.timedelta(k)
    # Namesakes share groups; hospital 1 moves away, is renamed and comes back; 3 has no state.
    hospitals = {
        0: [hospital("1", "H", "NY"), hospital("2", "H", "NY"), hospital("3", None, None)],
        1: [hospital("1", "H", "TX")],
        2: [hospital("1", "H", "TX", hospital_ownership="Private"), hospital("2", "H", "NY", hospital_type=None)],
        3: [hospital("1", "H", "NY"), hospital("2", "H", "TX")],
        4: [],
    }
    score = lambda pid, mid, value, start, **kw: measure(pid, mid, {"R": "Readmission", "C": "CAUTI infection"}[mid], value, start, **kw)
    measures = {
        0: [score("1", "R", 0.1, "01/01/2020", los_days="2.5"), score("2", "R", 0.2, "01/05/2020", sample=None), score("3", "C", 7, "02/01/2020")],
        1: [score("1", "C", 0.3, "01/02/2020"), score("1", "R", 9, "01/01/2020"), score("2", "C", 4, "01/01/1999")],
        2: [],
        3: [score("1", "R", 0.7, "01/09/2020", los_days="1"), score("3", "C", 8, "unknown")],
        4: [score("2", "R", 5, "01/07/2020")],
    }
    wh = Warehouse(spark, new_run_folder(spark, "test-views"))
    rows_of = lambda feed, days: [r | {"fetched_at": day(k)} for k in days for r in feed[k]]
    clean_hospitals = lambda days: clean_hospital_feed(hospital_feed(spark, rows_of(hospitals, days)))
    for days in ([0, 1], [2, 3, 4]):
        load_dimensions_and_facts(wh, clean_hospitals(days), clean_measure_feed(measure_feed(spark, rows_of(measures, days))))
        logs = keep_views(wh, loads.tag_runs(clean_hospitals(days)))
    star = current_star(wh)
    keys = star.dim_hospital.select("provider_id", "hospital_key")
    for k in hospitals:
        then = loads.upsert_hospitals(loads.empty(spark, schemas.DIM_HOSPITAL), loads.tag_runs(clean_hospitals(range(k + 1))), key_offset=0).dimension
        facts = star.fact.where(F.to_date("loaded_at") <= F.lit(day(k).date()))
        as_it_was = Star(star.dim_date, then.drop("hospital_key").join(keys, "provider_id"), star.dim_diagnosis, facts)
        for name, view in KEPT_VIEWS.items():
            assert same(view_after(logs[name], view, day(k).date()), VIEWS[name](as_it_was)), (k, name)
    assert all(same(wh.read("analytics", name), VIEWS[name](star)) for name in KEPT_VIEWS)

    # January of the namesakes in New York: both, then hospital 2 alone until its type is gone, then hospital 1.
    january = [(r["run_date"].day, r["facts"], r["total_cases"], r["avg_quality_score"]) for r in logs["vw_encounter_volume"]
               .where("state = 'NY' and hospital_type is not null and year = 2020 and month = 1").orderBy("run_date").collect()]
    assert [r[:3] for r in january] == [(2, 2, 100), (3, 1, None), (4, 0, None), (5, 3, 300)]
    assert january[2][3] is None and abs(january[3][3] - 1.1 / 3) < 1e-12

    again = keep_views(wh, loads.tag_runs(clean_hospitals([3])))
    assert all(same(again[name], logs[name]) for name in KEPT_VIEWS)


def test_logs_of_a_whole_history_end_in_the_views(spark, medium):
    wh, hospitals = Warehouse(spark, new_run_folder(spark, "test-views")), queries.clean_hospital_feed(spark, medium)
    load_dimensions_and_facts(wh, hospitals, queries.clean_measure_feed(spark, medium))
    keep_views(wh, loads.tag_runs(hospitals))
    star = current_star(wh)
    for name in KEPT_VIEWS:
        assert same(wh.read("analytics", name), VIEWS[name](star)), name


def test_running_totals_are_not_shuffled_again_after_the_sums_per_day(spark, small):
    wh, star = Warehouse(spark, new_run_folder(spark, "test-views")), queries.star_of(spark, small)
    versions = loads.hospital_sources(loads.tag_runs(queries.clean_hospital_feed(spark, small))).select(*VERSIONS.fieldNames())
    for name, view in KEPT_VIEWS.items():
        changes = view_changes(star, versions, view, lambda df, name=name: wh.replace("staging", name, df))
        plan = changes._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning(" in plan and not re.search(r"Exchange hashpartitioning\([^)]*run_date", plan), name


def test_a_view_shuffles_its_facts_once(spark, small):
    wh, star = Warehouse(spark, new_run_folder(spark, "test-views")), queries.star_of(spark, small)
    versions = loads.hospital_sources(loads.tag_runs(queries.clean_hospital_feed(spark, small))).select(*VERSIONS.fieldNames())
    for name, view in KEPT_VIEWS.items():
        changes = view_changes(star, versions, view, lambda df, name=name: wh.replace("staging", name, df))
        plan = changes._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(") == 1, name
