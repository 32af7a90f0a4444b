"""Builders of small raw feeds for tests (every value as delivered text).

All hospitals, ids and scores built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carestar import schemas

DAY1 = dt.datetime(2020, 1, 2, 6, 0, 0)


def hospital_feed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw hospital feed; missing cells are NULL, fetched_at defaults to DAY1."""
    cols = schemas.HOSPITAL_FEED_COLUMNS
    data = [tuple(r.get(c, DAY1 if c == "fetched_at" else None) for c in cols) for r in rows]
    return spark.createDataFrame(data, schemas.HOSPITAL_FEED_SCHEMA)


def measure_feed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw measure feed; missing cells are NULL, fetched_at defaults to DAY1."""
    cols = schemas.MEASURE_FEED_COLUMNS
    data = [tuple(r.get(c, DAY1 if c == "fetched_at" else None) for c in cols) for r in rows]
    return spark.createDataFrame(data, schemas.MEASURE_FEED_SCHEMA)


def hospital(pid: str, name: str, state: str = "NY", **kw) -> dict:
    row = {"provider_id": pid, "hospital_name": name, "state": state, "city": f"City {pid}",
           "address": f"{pid} Main St", "zip_code": "10001", "county_name": "County",
           "hospital_type": "Acute Care", "hospital_ownership": "Public"}
    row.update(kw)
    return row


def measure(pid: str, mid: str, name: str, score, start: str, sample="100", **kw) -> dict:
    row = {"provider_id": pid, "measure_id": mid, "measure_name": name,
           "score": None if score is None else str(score), "sample": sample,
           "start_date": start, "end_date": start}
    row.update(kw)
    return row
