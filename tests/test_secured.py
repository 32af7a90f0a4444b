"""Dashboard datasets per user against views over the user's own facts."""

from __future__ import annotations

import pytest
from carestar.plans import secured
from carestar.plans.kpis import VIEWS
from carestar.plans.model import Star
from carestar.plans.warehouse import Warehouse, new_run_folder
from carestar.queries import star_of

# Made-up grants: a repeated one, a region in lower case, a login with a trailing space.
GRANTS = [("ann", "South"), ("ann", "South"), ("ann", "West"), ("bob", "south"), ("bob ", "Midwest")]


def rows(df) -> list[str]:
    """Rows as texts, with the last bits of means left out."""
    return sorted(str([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.select(*sorted(df.columns)).collect())


def test_every_user_gets_own_datasets_and_a_refresh_replaces_them(spark, small):
    star = star_of(spark, small)
    wh = Warehouse(spark, new_run_folder(spark, "test-secured"))
    grants = spark.createDataFrame(GRANTS, "user_name string, region string")
    secured.refresh_secured(wh, star, grants)
    secured.refresh_secured(wh, star, grants)
    report = {(r["user_name"], r["dataset"]): r["row_count"] for r in secured.secured_report(wh).collect()}
    assert len(report) == 18
    again = Warehouse(spark.newSession(), wh.root)  # a later session reads what was written
    for user, regions in {"ann": ["South", "West"], "bob": [], "bob ": ["Midwest"]}.items():
        seen = star.dim_hospital.where(star.dim_hospital.region.isin(regions)) if regions else star.dim_hospital.limit(0)
        own = Star(star.dim_date, seen, star.dim_diagnosis, star.fact.join(seen.select("hospital_key"), "hospital_key", "left_semi"))
        for name, want in ({n: view(own) for n, view in VIEWS.items()} | {"dim_hospital": seen, "dim_date": star.dim_date}).items():
            got = rows(secured.read_secured(again, name, user))
            assert got == rows(want) and report[user, name] == len(got)


def test_one_user_alone(spark, small):
    star = star_of(spark, small)
    wh = Warehouse(spark, new_run_folder(spark, "test-secured"))
    me = spark.sql("select current_user()").first()[0]
    grants = spark.createDataFrame([*GRANTS, (me, "South")], "user_name string, region string")
    secured.refresh_secured(wh, star, grants)
    before = rows(secured.read_secured(wh, "dim_hospital", "ann"))
    moved = spark.createDataFrame([(me, "Midwest"), ("ann", "Midwest")], "user_name string, region string")
    secured.refresh_secured_for(wh, star, moved)
    assert {r["region"] for r in secured.read_secured(wh, "dim_hospital").collect()} == {"Midwest"}
    assert rows(secured.read_secured(wh, "dim_hospital", "ann")) == before
    assert secured.refresh_secured_for(wh, star, moved, "nobody").count() == 0
    with pytest.raises(PermissionError):
        secured.read_secured(wh, "dim_hospital", "nobody")
