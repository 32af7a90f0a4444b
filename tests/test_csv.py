"""CSV feed scan: exact round trip and the header check."""

from __future__ import annotations

import pytest

from carestar.plans.warehouse import new_run_folder
from carestar.sources import feeds
from carestar.sources.feeds import clean_measure_feed, read_measure_csv, write_measure_csv


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_round_trip_keeps_text(spark, odd):
    raw = spark.read.parquet(f"{odd}/complications_deaths.parquet")
    folder = f"{new_run_folder(spark, 'test-csv')}/feed"
    write_measure_csv(raw, folder)
    assert rows(clean_measure_feed(read_measure_csv(spark, folder))) == rows(clean_measure_feed(raw))


def test_missing_header_column_fails(spark, small):
    raw = spark.read.parquet(f"{small}/complications_deaths.parquet").drop("sample")
    folder = f"{new_run_folder(spark, 'test-csv')}/feed"
    raw.write.option("header", True).csv(folder)
    with pytest.raises(Exception):
        read_measure_csv(spark, folder).collect()


def test_large_feeds_are_written_as_many_files(spark, small, monkeypatch):
    monkeypatch.setattr(feeds, "CSV_FILE_ROWS", 1000)
    raw = spark.read.parquet(f"{small}/complications_deaths.parquet").coalesce(1)
    folder = f"{new_run_folder(spark, 'test-csv')}/feed"
    write_measure_csv(raw, folder)
    back = read_measure_csv(spark, folder)
    assert len(back.inputFiles()) == -(-raw.count() // 1000) > 1
    assert rows(clean_measure_feed(back)) == rows(clean_measure_feed(raw))
