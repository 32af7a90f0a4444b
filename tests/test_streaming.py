"""Streaming jobs: same output as the batch jobs, exactly once across a restart."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from carestar import schemas
from carestar.plans.refresh import load_dimensions_and_facts
from carestar.plans.warehouse import Warehouse, new_run_folder
from carestar.sources.feeds import clean_hospital_feed, clean_measure_feed
from carestar.streaming import dated, landing
from feeds import DAY1, hospital, hospital_feed, measure, measure_feed


def land(table, folder, years):
    for y in years:
        table.where(F.year("fetched_at") == y).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def halves(*tables):
    years = sorted({r[0] for t in tables for r in t.select(F.year("fetched_at")).distinct().collect()})
    return years[: len(years) // 2], years[len(years) // 2:]


def rows(df, drop=()):
    return sorted(tuple(str(v) for k, v in r.asDict().items() if k not in drop) for r in df.collect())


def test_measure_clean_stream_restart(spark, small):
    m = spark.read.parquet(f"{small}/complications_deaths.parquet")
    root = new_run_folder(spark, "test-stream")
    for part in halves(m):
        land(m, f"{root}/in", part)
        landing.run_to_end(landing.start_measure_clean(
            spark, f"{root}/in", f"{root}/out", f"{root}/ckpt", schemas.MEASURE_FEED_SCHEMA, 2))
    # A further run with nothing new adds nothing.
    landing.run_to_end(landing.start_measure_clean(
        spark, f"{root}/in", f"{root}/out", f"{root}/ckpt", schemas.MEASURE_FEED_SCHEMA, 2))
    assert rows(spark.read.parquet(f"{root}/out")) == rows(clean_measure_feed(m))


def test_dated_fact_stream_equals_batch(spark, small):
    h = spark.read.parquet(f"{small}/hospital_general.parquet")
    m = spark.read.parquet(f"{small}/complications_deaths.parquet")
    root = new_run_folder(spark, "test-dated")
    loader = dated.DatedLoader(Warehouse(spark, f"{root}/wh"), ("hospital_general", "complications_deaths"))
    ins = {"hospital_general": f"{root}/in/h", "complications_deaths": f"{root}/in/m"}
    for part in halves(h, m):
        land(h, ins["hospital_general"], part)
        land(m, ins["complications_deaths"], part)
        landing.run_to_end(dated.start_dated_load(loader, ins, f"{root}/ckpt", 3))
    loader.apply(end_of_input=True)
    loader.apply(end_of_input=True)

    batch = Warehouse(spark, new_run_folder(spark, "test-dated-batch"))
    batch.create_namespaces()
    load_dimensions_and_facts(batch, clean_hospital_feed(h), clean_measure_feed(m))
    keys = ("hospital_key", "diagnosis_key", "encounter_key")
    got = loader.wh.read_appended("analytics", "fact_encounters", schemas.FACT_ENCOUNTERS)
    want = batch.read_appended("analytics", "fact_encounters", schemas.FACT_ENCOUNTERS)
    assert rows(got, keys) == rows(want, keys)
    assert rows(loader.wh.read("analytics", "dim_hospital", schemas.DIM_HOSPITAL), keys) == \
        rows(batch.read("analytics", "dim_hospital", schemas.DIM_HOSPITAL), keys)

    # Monthly volume: every appended fact inside the calendar counted once.
    vol = loader.volume_monthly().agg(F.sum("facts"), F.sum("total_encounters")).first()
    inside = want.where((F.col("date_key") >= 20180101) & (F.col("date_key") <= 20261231))
    assert vol[0] == inside.count()
    assert vol[1] == inside.agg(F.sum("encounter_volume")).first()[0]


def test_region_stamp_is_as_of_the_fact_date(spark):
    day2 = DAY1 + dt.timedelta(days=1)
    root = new_run_folder(spark, "test-asof")
    loader = dated.DatedLoader(Warehouse(spark, f"{root}/wh"), ("hospital_general", "complications_deaths"))
    h = hospital_feed(spark, [hospital("1", "A", "NY"), hospital("1", "A", "TX", fetched_at=day2)])
    m = measure_feed(spark, [measure("1", "X", "Other", 1, "01/01/2020", sample="5"),
                             measure("1", "X", "Other", 1, "02/01/2020", sample="7", fetched_at=day2)])
    loader.stage("hospital_general", h, 0)
    loader.stage("complications_deaths", m, 0)
    loader.apply(end_of_input=True)
    got = {(r["region"], r["month"]): r["total_encounters"] for r in loader.volume_monthly().collect()}
    assert got == {("Northeast", 1): 5, ("South", 2): 7}


def test_page_stream_quarantine_equals_batch(spark, medium):
    from carestar.sources.pages import page_records, parse_pages, quarantined_pages
    pages = spark.read.parquet(f"{medium}/feed_pages.parquet")
    root = new_run_folder(spark, "test-pages")
    for part in halves(pages):
        land(pages, f"{root}/in", part)
        landing.run_to_end(landing.start_page_ingest(
            spark, f"{root}/in", f"{root}/records", f"{root}/quarantine", f"{root}/ckpt", 1))
    parsed = parse_pages(pages)
    assert rows(spark.read.parquet(f"{root}/quarantine")) == rows(quarantined_pages(parsed))
    assert rows(spark.read.parquet(f"{root}/records")) == rows(page_records(parsed))


def test_volume_survives_a_stop_after_the_facts(spark, monkeypatch):
    day2 = DAY1 + dt.timedelta(days=1)
    root = new_run_folder(spark, "test-stop")
    loader = dated.DatedLoader(Warehouse(spark, f"{root}/wh"), ("hospital_general", "complications_deaths"))
    h = hospital_feed(spark, [hospital("1", "A", "NY"), hospital("1", "A", "TX", fetched_at=day2)])
    m = measure_feed(spark, [measure("1", "X", "Other", 1, "01/01/2020", sample="5"),
                             measure("1", "X", "Other", 1, "02/01/2020", sample="7", fetched_at=day2)])
    loader.stage("hospital_general", h, 0)
    loader.stage("complications_deaths", m, 0)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(loader, "_append_volume", stop)
        with pytest.raises(RuntimeError):
            loader.apply(end_of_input=True)
    loader.apply(end_of_input=True)
    got = {(r["region"], r["month"]): (r["total_encounters"], r["facts"]) for r in loader.volume_monthly().collect()}
    assert got == {("Northeast", 1): (5, 1), ("South", 2): (7, 1)}

    # A new batch with a day that is already applied is late; the replayed first batch is not.
    loader.stage("hospital_general", h, 0)
    loader.stage("hospital_general", hospital_feed(spark, [hospital("2", "B")]), 1)
    late = loader.wh.read_appended("quarantine", "late_hospital_general", schemas.HOSPITAL_FEED_SCHEMA)
    assert [r["provider_id"] for r in late.collect()] == ["2"]
