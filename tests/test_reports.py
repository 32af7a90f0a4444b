"""Report and dashboard measures on small hand-made stars."""

from __future__ import annotations

import pytest

from carestar.plans import dashboard, kpis, quality
from carestar.plans.model import build_star
from feeds import hospital, hospital_feed, measure, measure_feed

READM = "30-day readmission rate"
CAUTI = "CAUTI rate, ICU"


def star(spark, hospitals, measures):
    return build_star(spark, hospital_feed(spark, hospitals), measure_feed(spark, measures))


def test_readmission_yoy(spark):
    rows = [measure("1", "R", READM, s, d) for s, d in
            ((14, "01/01/2019"), (16.8, "02/01/2019"), (16.4, "01/01/2020"), (0, "01/01/2022"), (10, "01/01/2023"))]
    out = kpis.readmission_yoy(star(spark, [hospital("1", "A")], rows)).collect()
    assert [r["avg_readmission_rate"] for r in out] == [0.15, 0.16, 0.0, 0.1]
    assert [r["prev_year_rate"] for r in out] == [None, 0.15, 0.16, 0.0]
    assert [r["yoy_change_pct"] for r in out] == [None, 6.49, -100.0, None]


def test_los_top_measures_all_null(spark):
    rows = [measure("1", f"M{i:02d}", f"Measure {i:02d}", 1, "01/01/2020") for i in range(12)]
    out = kpis.los_top_measures(star(spark, [hospital("1", "A")], rows)).collect()
    assert [r["measure_name"] for r in out] == [f"Measure {i:02d}" for i in range(10)]
    assert all(r["avg_los"] is None for r in out)
    assert [r["los_rank"] for r in out] == list(range(1, 11))


K3_ROWS = [("1", "01/01/2020"), ("3", "01/15/2020"), ("5", "02/01/2020"), ("x", "03/01/2020"), ("8", "06/01/2020")]


def k3_star(spark):
    rows = [measure("1", "C", CAUTI, s, d) for s, d in K3_ROWS[:3] + K3_ROWS[4:]]
    rows.append(measure("1", "I", "Surgical site infection", 4, "03/01/2020"))  # Infection, no CAUTI index
    return star(spark, [hospital("1", "A")], rows)


def test_cauti_rolling_rows(spark):
    out = kpis.cauti_rolling_rows(k3_star(spark)).collect()
    assert [r["monthly_cauti"] for r in out] == [2.0, 5.0, None, 8.0]
    assert [r["rolling_3m_avg"] for r in out] == [2.0, 3.5, 3.5, 6.5]


def test_cauti_rolling_calendar(spark):
    out = sorted(dashboard.cauti_rolling_calendar(k3_star(spark)).collect(), key=lambda r: r["month"])
    assert [(r["month"], r["cauti_3m"]) for r in out] == [
        (1, 2.0), (2, 3.0), (3, 3.0), (4, 5.0), (5, None), (6, 8.0), (7, 8.0), (8, 8.0)]


def test_hospital_scorecard_deciles(spark):
    hosps = [hospital(f"{i:02d}", f"H{i:02d}") for i in range(1, 12)]
    rows = [measure(f"{i:02d}", "X", "Other measure", i, "01/01/2020") for i in range(1, 12)]
    out = kpis.hospital_scorecard(star(spark, hosps, rows)).collect()
    assert [r["composite_score"] for r in out] == [11.0, 10.0, 2.0, 1.0]
    assert [r["score_percentile"] for r in out] == [0.0, 0.1, 0.9, 1.0]


def test_volume_mom(spark):
    rows = [measure("1", "X", "Other", 1, d, sample=s) for s, d in
            (("100", "12/01/2019"), ("150", "01/01/2020"), ("0", "04/01/2020"), ("30", "05/01/2020"))]
    out = kpis.volume_mom(star(spark, [hospital("1", "A")], rows)).collect()
    assert [r["mom_growth_pct"] for r in out] == [None, 50.0, -100.0, None]
    assert [r["prev_month_encounters"] for r in out] == [None, 100, 150, 0]


def test_mean_of_name_means(spark):
    rows = [measure("1", "R", READM, s, "01/01/2020") for s in (10, 20, 30)] + \
           [measure("2", "R", READM, 40, "01/01/2020")]
    s = star(spark, [hospital("1", "A"), hospital("2", "B")], rows)
    out = dashboard.readmission_mean_of_means(s).collect()
    assert len(out) == 1 and out[0]["avg_readmission_rate"] == pytest.approx(0.3)
    assert out[0]["hospital_names"] == 2


def test_ytd_change(spark):
    rows = [measure("1", "R", READM, s, d) for s, d in
            ((10, "01/01/2022"), (20, "02/01/2022"), (20, "01/01/2023"), (40, "02/01/2023"))]
    s = star(spark, [hospital("1", "A")], rows)
    plain = {(r["year"], r["month"]): r for r in dashboard.readmission_ytd_change(s).collect()}
    feb = plain[(2023, 2)]
    assert (feb["ytd_rate"], feb["prior_rate"]) == (pytest.approx(0.3), pytest.approx(0.2))
    assert feb["ytd_change"] == pytest.approx(0.5)
    aligned = {(r["year"], r["month"]): r for r in dashboard.readmission_ytd_change(s, aligned=True).collect()}
    assert aligned[(2023, 2)]["prior_rate"] == pytest.approx(0.15)
    assert aligned[(2023, 2)]["ytd_change"] == pytest.approx(1.0)
    assert aligned[(2023, 12)]["ytd_change"] == pytest.approx(1.0)
    assert len(plain) == 108


def test_extremes_and_drilldown(spark):
    hosps = [hospital(f"{i:02d}", f"H{i:02d}", "NY" if i % 2 else "TX") for i in range(1, 26)]
    rows = [measure(f"{i:02d}", "C", CAUTI, i, "01/01/2020", sample=str(i)) for i in range(1, 26)]
    s = star(spark, hosps, rows)
    ext = dashboard.cauti_extremes(s).collect()
    hi = [r["provider_id"] for r in sorted(ext, key=lambda r: r["place"]) if r["extreme"] == "highest"]
    lo = [r["provider_id"] for r in sorted(ext, key=lambda r: r["place"]) if r["extreme"] == "lowest"]
    assert hi == [f"{i:02d}" for i in range(25, 15, -1)] and lo == [f"{i:02d}" for i in range(1, 11)]
    drill = dashboard.volume_drilldown(s).collect()
    total = [r["total_encounters"] for r in drill if r["grain"] == "all"]
    regions = sum(r["total_encounters"] for r in drill if r["grain"] == "region")
    hospitals = sum(r["total_encounters"] for r in drill if r["grain"] == "hospital")
    assert total == [325] and regions == 325 and hospitals == 325


def test_quality_gate(spark):
    def gate(n):
        hosps = [hospital(f"{i:03d}", f"H{i}") for i in range(n)]
        rows = [measure(f"{i % n:03d}", f"M{i % 10}", f"Measure {i % 10}", 1, "01/01/2020") for i in range(500)]
        return quality.quality_gate(spark, star(spark, hosps, rows))
    with pytest.raises(quality.QualityGateError, match="dim_hospital row count"):
        gate(99)
    report = gate(100).collect()
    assert all(r["passed"] for r in report) and len(report) == 4


def test_region_filter(spark):
    from carestar.plans.dashboard import region_filter
    s = star(spark, [hospital("1", "A", "NY"), hospital("2", "B", "TX"), hospital("3", "C", "ca")], [])
    # Made-up grants: a lower-case region, a trailing-space login and a repeated grant.
    grants = spark.createDataFrame(
        [("ne", "Northeast"), ("ne", "Northeast"), ("w", "west"), ("coast ", "West"), ("coast", "South")],
        "user_name string, region string")
    got = sorted(tuple(r) for r in region_filter(s.dim_hospital, grants).collect())
    assert got == [("coast", "2", "South"), ("coast ", "3", "West"), ("ne", "1", "Northeast")]


def test_visible_to_one_user(spark):
    from carestar.plans.dashboard import visible_to
    s = star(spark, [hospital("1", "A", "NY"), hospital("2", "B", "TX")], [])
    # Made-up grants for the test.
    grants = spark.createDataFrame([("ne", "Northeast"), ("ne", "Northeast")], "user_name string, region string")
    assert [r["provider_id"] for r in visible_to(s.dim_hospital, grants, "ne").collect()] == ["1"]
    assert visible_to(s.dim_hospital, grants, "guest").count() == 0


def test_rename_map(spark):
    from carestar.sources.feeds import clean_hospital_feed
    from feeds import hospital_feed
    raw = hospital_feed(spark, [hospital("1", "A")]).withColumnRenamed("zip_code", "postal")
    cleaned = clean_hospital_feed(raw, renames={"postal": "zip_code"})
    assert "ZIP_CODE" in cleaned.columns
