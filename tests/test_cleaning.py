"""Header, sentinel, number, date and classification rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carestar.functions.calendar import parse_mdy
from carestar.functions.classify import category_of, region_of
from carestar.functions.cleaning import normalize_header, null_sentinels, parse_number
from carestar.functions.rounding import round_half_up
from carestar.plans.model import build_dim_date
from carestar.sources.feeds import MissingColumnsError, clean_feed, clean_measure_feed
from feeds import measure_feed


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_headers():
    assert normalize_header("Provider ID") == "PROVIDER_ID"
    assert normalize_header("zip-code") == "ZIP_CODE"
    assert normalize_header(" lead") == "_LEAD"


def test_header_collision_is_an_error(spark):
    df = spark.createDataFrame([("a", "b")], "`ZIP Code` string, `zip_code` string")
    with pytest.raises(ValueError):
        clean_feed(df)


def test_sentinels(spark):
    got = one_col(spark, ["Not Available", "N/A", "", "n/a", " N/A", "x"], null_sentinels)
    assert got == [None, None, None, "n/a", " N/A", "x"]


def test_numbers(spark):
    values = ["12.5", "1e3", "1,234", "5f", "NaN", " 12.5", "1e1", "Infinity", "-", "--", "n.a.", "12.0", "1e400"]
    got = one_col(spark, values, parse_number)
    assert got == [12.5, 1000.0, None, None, None, 12.5, 10.0, None, None, None, None, 12.0, None]


def test_dates(spark):
    got = one_col(spark, ["07/01/2020", "7/1/2020", "02/30/2020", "2020-07-01", "unknown", None], parse_mdy)
    d = dt.date(2020, 7, 1)
    assert got == [d, d, None, None, None, None]


def test_regions(spark):
    got = one_col(spark, ["NY", "OH", "DC", "CA", "PR", "ny", None], region_of)
    assert got == ["Northeast", "Midwest", "South", "West", "West", "West", "West"]


def test_categories(spark):
    names = ["30-day READMISSION", "Readmission with CAUTI", "Contact precautions audit", "CLABSI rate",
             "Stroke mortality", "Death after complication", "Hip complication", "Fall", None]
    got = one_col(spark, names, category_of)
    assert got == ["Readmission", "Readmission", "Infection", "Infection", "Mortality", "Mortality",
                   "Complication", "Other", "Other"]


def test_rounding(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-2.5,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_up(F.col("x"), 2)).collect()] == [1.01, 2.68, -2.5, None]


def test_samples_round_half_away(spark):
    df = spark.createDataFrame([(12.0,), (12.5,), (None,)], "s double")
    got = [r[0] for r in df.select(F.round("s", 0).try_cast("long")).collect()]
    assert got == [12, 13, None]


def test_missing_required_column(spark):
    raw = measure_feed(spark, [{"provider_id": "1"}]).drop("score")
    with pytest.raises(MissingColumnsError):
        clean_measure_feed(raw)


def test_calendar(spark):
    cal = build_dim_date(spark)
    assert cal.count() == 3287
    assert cal.where("is_weekend").count() == 938
    rows = {r["full_date"]: r for r in cal.collect()}
    assert sorted(rows)[2999] == dt.date(2026, 3, 19)
    sep, octo = rows[dt.date(2023, 9, 30)], rows[dt.date(2023, 10, 1)]
    assert (sep["fiscal_year"], sep["fiscal_quarter"]) == (2023, 4)
    assert (octo["fiscal_year"], octo["fiscal_quarter"]) == (2024, 1)
    sun = rows[dt.date(2021, 1, 3)]
    assert (sun["week"], sun["day_of_week"], sun["day_name"], sun["is_weekend"]) == (53, 1, "Sun", True)
    assert rows[dt.date(2021, 1, 3)]["date_key"] == 20210103
    assert rows[dt.date(2021, 1, 3)]["month_name"] == "January"
