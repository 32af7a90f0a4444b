"""Fiscal quarters, the calendar's end and the log of hospital changes."""

from __future__ import annotations

import datetime as dt

from carestar.plans import kpis, loads
from carestar.plans.model import build_star, build_dim_date, Star
from carestar.sources.feeds import clean_hospital_feed
from feeds import DAY1, hospital, hospital_feed, measure, measure_feed


def test_fiscal_quarters_and_calendar_end(spark):
    rows = [measure("1", "X", "Other", 2, "09/30/2020", sample="5"), measure("1", "X", "Other", 4, "10/01/2020", sample="7"),
            measure("1", "X", "Other", 6, "12/31/2020", sample=None), measure("1", "X", "Other", 1, "02/01/2027", sample="9")]
    star = build_star(spark, hospital_feed(spark, [hospital("1", "A", "NY")]), measure_feed(spark, rows))
    found = lambda s: {(r["region"], r["fiscal_year"], r["fiscal_quarter"]): (r["total_encounters"], r["avg_quality_score"])
                       for r in kpis.fiscal_quarter_volume(s).collect()}
    want = {("Northeast", 2020, 4): (5, 2.0), ("Northeast", 2021, 1): (7, 5.0)}
    assert found(star) == want
    longer = Star(build_dim_date(spark, end=dt.date(2027, 12, 31)), star.dim_hospital, star.dim_diagnosis, star.fact)
    assert found(longer) == want | {("Northeast", 2027, 2): (9, 1.0)}


def test_hospital_changes(spark):
    day = lambda n: DAY1 + dt.timedelta(days=n)
    rows = [hospital("1", "A", "NY"), hospital("1", "A", "NJ", fetched_at=day(1)), hospital("1", "B", "TX", fetched_at=day(2)),
            hospital("1", "B", "TX", fetched_at=day(2)), hospital("1", "B", "TX", hospital_type="N/A", fetched_at=day(3)), hospital("2", "C")]
    got = {tuple(r) for r in loads.hospital_changes(loads.tag_runs(clean_hospital_feed(hospital_feed(spark, rows)))).collect()}
    d = lambda n: day(n).date()
    assert got == {("1", d(1), "state", "NY", "NJ"), ("1", d(2), "state", "NJ", "TX"), ("1", d(2), "region", "Northeast", "South"),
                   ("1", d(2), "hospital_name", "A", "B"), ("1", d(3), "hospital_type", "Acute Care", None)}


def test_an_older_run_leaves_newer_hospital_rows(spark):
    from carestar import schemas

    def run(name, day):
        return loads.tag_runs(clean_hospital_feed(hospital_feed(spark, [hospital("1", name)])), f"2024-01-{day} 00:00:00")
    newer = loads.upsert_hospitals(loads.empty(spark, schemas.DIM_HOSPITAL), run("New name", "05")).dimension
    for day, name in (("02", "New name"), ("09", "Other name")):
        row = loads.upsert_hospitals(newer, run("Other name", day)).dimension.first()
        assert (row["hospital_name"], row["updated_at"].day) == (name, max(5, int(day)))
