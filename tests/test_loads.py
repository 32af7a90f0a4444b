"""Dimension upserts, insert-only measures and the guarded fact append."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carestar import schemas
from carestar.plans import loads
from carestar.plans.refresh import load_dimensions_and_facts, recovered_facts
from carestar.plans.warehouse import Warehouse, new_run_folder
from carestar.sources.feeds import clean_hospital_feed, clean_measure_feed
from feeds import DAY1, hospital, hospital_feed, measure, measure_feed

DAY2 = DAY1 + dt.timedelta(days=1)
DAY3 = DAY1 + dt.timedelta(days=2)


def warehouse(spark) -> Warehouse:
    wh = Warehouse(spark, new_run_folder(spark, "test-loads"))
    wh.create_namespaces()
    return wh


def load(wh, spark, hosp_rows, meas_rows, **kw):
    return load_dimensions_and_facts(
        wh, clean_hospital_feed(hospital_feed(spark, hosp_rows)),
        clean_measure_feed(measure_feed(spark, meas_rows)), **kw)


def dim(wh):
    return {r["provider_id"]: r for r in wh.read("analytics", "dim_hospital", schemas.DIM_HOSPITAL).collect()}


def facts(wh):
    return wh.read_appended("analytics", "fact_encounters", schemas.FACT_ENCOUNTERS).collect()


def test_upsert_overwrites_type1_columns_only(spark):
    wh = warehouse(spark)
    load(wh, spark, [hospital("0000000001", "Old", "NY", city="Albany")], [])
    before = dim(wh)["0000000001"]
    load(wh, spark, [hospital("0000000001", "New", "TX", city="Austin", fetched_at=DAY2)], [])
    after = dim(wh)["0000000001"]
    assert (after["hospital_name"], after["state"], after["region"]) == ("New", "TX", "South")
    assert after["updated_at"] == dt.datetime(2020, 1, 3)
    assert after["hospital_key"] == before["hospital_key"]
    assert after["city"] == "Albany" and after["created_at"] == before["created_at"]


def test_conflicting_source_keeps_first_by_columns(spark):
    wh = warehouse(spark)
    load(wh, spark, [hospital("7", "B"), hospital("7", "A"), hospital(None, "No id")], [])
    d = dim(wh)
    assert list(d) == ["7"] and d["7"]["hospital_name"] == "A"


def test_measure_names_freeze_at_first_sight(spark):
    wh = warehouse(spark)
    load(wh, spark, [], [measure("1", "M1", "Zeta rate", 1, "01/01/2020"),
                         measure("1", "M1", "Alpha rate", 1, "01/01/2020")])
    load(wh, spark, [], [measure("1", "M1", "Aaa renamed", 1, "01/01/2020", fetched_at=DAY2),
                         measure("1", "M2", "CAUTI rate", 1, "01/01/2020", fetched_at=DAY2)])
    rows = {r["measure_id"]: r for r in wh.read("analytics", "dim_diagnosis", schemas.DIM_DIAGNOSIS).collect()}
    assert rows["M1"]["measure_name"] == "Alpha rate"
    assert rows["M2"]["category"] == "Infection" and rows["M2"]["created_at"] == dt.datetime(2020, 1, 3)


def test_dropped_facts(spark):
    wh = warehouse(spark)
    load(wh, spark, [hospital("1", "H")], [
        measure("9", "M1", "Readmission", 10, "01/01/2020"),     # unknown provider
        measure("1", None, "Readmission", 10, "01/01/2020"),     # NULL measure id
        measure("1", "M1", "Readmission", None, "01/01/2020"),   # NULL score
        measure("1", "M1", "Readmission", "N/A", "01/01/2020"),  # sentinel score
    ])
    assert facts(wh) == []


def test_restated_fact_is_ignored_and_repeats_load(spark):
    wh = warehouse(spark)
    first = [measure("1", "M1", "Readmission", 10, "01/01/2020")] * 2
    load(wh, spark, [hospital("1", "H")], first)
    load(wh, spark, [], [measure("1", "M1", "Readmission", 99, "01/01/2020", fetched_at=DAY2)])
    got = facts(wh)
    assert [r["score"] for r in got] == [10.0, 10.0]


def test_undated_fact_guard(spark):
    rows = [measure("1", "M1", "Readmission", 10, "unknown")]
    wh = warehouse(spark)
    load(wh, spark, [hospital("1", "H")], rows, as_of=loads.AS_OF)
    load(wh, spark, [hospital("1", "H")], rows, as_of=loads.AS_OF)
    got = facts(wh)
    assert len(got) == 1 and got[0]["date_key"] == 20250630
    strict = warehouse(spark)
    load(strict, spark, [hospital("1", "H")], rows, as_of=loads.AS_OF, null_safe=False)
    load(strict, spark, [hospital("1", "H")], rows, as_of=loads.AS_OF, null_safe=False)
    assert len(facts(strict)) == 2


def test_fact_waits_for_its_hospital(spark):
    wh = warehouse(spark)
    load(wh, spark, [hospital("1", "H", fetched_at=DAY2)],
         [measure("1", "M1", "Readmission", 10, "01/01/2020", fetched_at=DAY1),
          measure("1", "M1", "Readmission", 11, "02/01/2020", fetched_at=DAY2)])
    got = facts(wh)
    assert [r["score"] for r in got] == [11.0]


def _strip(rows, drop):
    return sorted(tuple(v for k, v in r.asDict().items() if k not in drop) for r in rows)


def test_many_runs_equal_runs_one_by_one(spark, odd):
    """Applying several fetch days as one batch equals applying them in order."""
    h = spark.read.parquet(f"{odd}/hospital_general.parquet")
    m = spark.read.parquet(f"{odd}/complications_deaths.parquet")
    days = sorted({r[0] for r in h.select(F.to_date("fetched_at")).union(m.select(F.to_date("fetched_at")))
                   .distinct().collect()})[:6]
    in_days = F.to_date("fetched_at").isin(days)
    h, m = h.where(in_days), m.where(in_days)

    batch = warehouse(spark)
    load_dimensions_and_facts(batch, clean_hospital_feed(h), clean_measure_feed(m))
    one_by_one = warehouse(spark)
    for d in days:
        on_day = F.to_date("fetched_at") == F.lit(d)
        load_dimensions_and_facts(one_by_one, clean_hospital_feed(h.where(on_day)),
                                  clean_measure_feed(m.where(on_day)))

    keys = {"hospital_key", "diagnosis_key", "encounter_key"}
    for table, schema in (("dim_hospital", schemas.DIM_HOSPITAL), ("dim_diagnosis", schemas.DIM_DIAGNOSIS)):
        assert _strip(batch.read("analytics", table, schema).collect(), keys) == \
            _strip(one_by_one.read("analytics", table, schema).collect(), keys)
    fa = _strip(batch.read_appended("analytics", "fact_encounters", schemas.FACT_ENCOUNTERS).collect(), keys)
    fb = _strip(one_by_one.read_appended("analytics", "fact_encounters", schemas.FACT_ENCOUNTERS).collect(), keys)
    assert len(fa) > 0 and fa == fb


def test_rerun_adds_nothing(spark, small):
    h = spark.read.parquet(f"{small}/hospital_general.parquet")
    m = spark.read.parquet(f"{small}/complications_deaths.parquet")
    wh = warehouse(spark)
    load_dimensions_and_facts(wh, clean_hospital_feed(h), clean_measure_feed(m))
    n = len(facts(wh))
    dims = sorted(tuple(r) for r in wh.read("analytics", "dim_hospital", schemas.DIM_HOSPITAL).collect())
    again = load_dimensions_and_facts(wh, clean_hospital_feed(h), clean_measure_feed(m), count_steps=True)
    assert again.step_rows["fact_encounters"] == 0 and len(facts(wh)) == n
    assert sorted(tuple(r) for r in wh.read("analytics", "dim_hospital", schemas.DIM_HOSPITAL).collect()) == dims


def fact_content(wh):
    """Facts without generated keys and load times, and with their hospital's id."""
    return sorted(str([v for k, v in r.asDict().items() if not k.endswith("_key") and k != "loaded_at"] + [r["date_key"]]) for r in facts(wh))


def test_rows_wait_for_their_hospital(spark):
    days = [DAY1 + dt.timedelta(k) for k in range(5)]
    hospitals = [hospital("1", "Known", fetched_at=days[0]), hospital("2", "Late", fetched_at=days[3])]
    measures = [
        measure("2", "M1", "Readmission", 10, "01/01/2020", fetched_at=days[0]),
        measure("2", "M1", "Readmission", 11, "01/01/2020", fetched_at=days[0]),  # repeats within a day all load
        measure("2", "M1", "Readmission", 12, "01/01/2020", fetched_at=days[1]),  # restated
        measure("2", "M1", "Readmission", 13, "unknown", fetched_at=days[2]),
        measure("2", "M1", "Readmission", 14, "unknown", fetched_at=days[3]),
        measure("2", "M2", "CAUTI", 15, "01/01/2020", fetched_at=days[4]),
        measure("1", "M1", "Readmission", 16, "01/01/2020", fetched_at=days[1]),
        measure("3", "M1", "Readmission", 17, "01/01/2020", fetched_at=days[1]),  # never delivered
        measure("2", None, "Readmission", 18, "01/01/2020", fetched_at=days[1]),
    ]
    at_once, daily, known = warehouse(spark), warehouse(spark), warehouse(spark)
    load(at_once, spark, hospitals, measures, replay=True)
    for batch in (days[:1], days[1:3], days[1:3], days[3:]):  # one comes again
        load(daily, spark, [h for h in hospitals if h["fetched_at"] in batch], [m for m in measures if m["fetched_at"] in batch], replay=True)
    load(known, spark, [h | {"fetched_at": days[0]} for h in hospitals], measures)
    assert fact_content(at_once) == fact_content(daily) == fact_content(known)
    for wh in (at_once, daily):
        recovered = [(r["score"], (r["delivered_on"] - DAY1.date()).days, (r["loaded_on"] - DAY1.date()).days) for r in recovered_facts(wh).collect()]
        assert sorted(recovered) == [(10.0, 0, 3), (11.0, 0, 3), (13.0, 2, 3)]
        waiting = wh.read("quarantine", "waiting_measures").collect()
        assert sorted(r["SCORE"] for r in waiting) == [17.0, 18.0]


def test_discarded_scores_are_listed_beside_the_stored_ones(spark):
    wh = warehouse(spark)
    deliveries = [(DAY1, "12.50"), (DAY1, "13"), (DAY2, "12.5"), (DAY2, "9"), (DAY3, "9.0"), (DAY3, "9")]
    rows = [measure("1", "M1", "Readmission", score, "unknown", fetched_at=day) for day, score in deliveries]
    done = load(wh, spark, [hospital("1", "H")], rows)
    listed = lambda load: [tuple(r)[3:] for r in loads.discarded_scores(load.candidates, wh.read_appended("analytics", "fact_encounters", schemas.FACT_ENCOUNTERS)).collect()]
    assert listed(done) == [(9.0, 3, DAY2.date(), DAY3.date(), 2, 12.5, 13.0)]
    # The next day's load compares with what is stored.
    later = load(wh, spark, [], [measure("1", "M1", "Readmission", score, "unknown", fetched_at=DAY3 + dt.timedelta(1)) for score in ("13.0", "14")])
    assert listed(later) == [(14.0, 1, DAY3.date() + dt.timedelta(1), DAY3.date() + dt.timedelta(1), 2, 12.5, 13.0)]


def test_discarded_scores_meet_the_stored_ones_without_a_join(spark):
    wh = warehouse(spark)
    done = load(wh, spark, [hospital("1", "H")], [measure("1", "M1", "Readmission", "12", "01/01/2020", fetched_at=DAY1)])
    listed = loads.discarded_scores(done.candidates, wh.read_appended("analytics", "fact_encounters", schemas.FACT_ENCOUNTERS))
    assert "Join" not in listed._jdf.queryExecution().executedPlan().toString()
