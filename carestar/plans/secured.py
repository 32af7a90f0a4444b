"""Dashboard datasets for every user, each restricted to the user's regions.

All users' rows of a dataset are written at once, each file sorted by user, as a new
version under ``extracts/secured``.  The log ``ops/secured_extracts`` commits a
version and says which users it holds; a user's datasets are those of the
newest version that names the user.  So a refresh replaces the copies of the
users it is run for and leaves those of others, and a dashboard never reads
half a refresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.classify import region_of
from carestar.plans.dashboard import granted_regions
from carestar.plans.kpis import VIEWS
from carestar.plans.model import Star
from carestar.plans.warehouse import Warehouse, list_children

TABLE = ("extracts", "secured")
LOG = ("ops", "secured_extracts")
LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("user_name", T.StringType()),
                           T.StructField("dataset", T.StringType()), T.StructField("row_count", T.LongType())])
SHARED = "dim_date"  # the same for everyone, so stored once


def refresh_secured(wh: Warehouse, star: Star, grants: DataFrame) -> DataFrame:
    """Write the six datasets for every user with a grant; rows per user and dataset, as logged."""
    return _write(wh, star, granted_regions(grants))


def refresh_secured_for(wh: Warehouse, star: Star, grants: DataFrame, user: str | None = None) -> DataFrame:
    """Write the six datasets for one user, by default the session's; none for a user without grants."""
    return _write(wh, star, granted_regions(grants).where(F.col("user_name") == _name(user)))


def read_secured(wh: Warehouse, dataset: str, user: str | None = None) -> DataFrame:
    """A dataset as one user, by default the session's, may see it.

    Raises ``PermissionError`` if none was written for the user.
    """
    newest = _log(wh).where(F.col("user_name") == _name(user)).agg(F.max("version")).first()[0]
    if newest is None:
        raise PermissionError("no datasets were written for this user")
    rows = wh.spark.read.parquet(f"{_version(wh, newest)}/{dataset}")
    return rows if dataset == SHARED else rows.where(F.col("user_name") == _name(user)).drop("user_name")


def secured_report(wh: Warehouse) -> DataFrame:
    """Rows per user and dataset in the newest copies: ``user_name``, ``dataset``, ``row_count``."""
    return _log(wh).groupBy("user_name", "dataset").agg(F.max_by("row_count", "version").alias("row_count"))


def _name(user: str | None) -> Column:
    return F.current_user() if user is None else F.lit(user)


def _log(wh: Warehouse) -> DataFrame:
    return wh.read_appended(*LOG, LOG_SCHEMA)


def _version(wh: Warehouse, number: int) -> str:
    return f"{wh.path(*TABLE)}/v={number:08d}"


def _write(wh: Warehouse, star: Star, granted: DataFrame) -> DataFrame:
    taken = [int(v[2:]) for v in list_children(wh.spark, wh.path(*TABLE)) if v.startswith("v=")]
    number = max(taken, default=0) + 1
    # A region is a set of states, so a view's group lies in one region and is seen whole or not at all.
    datasets = {name: view(star).withColumn("_region", region_of(F.col("state"))) for name, view in VIEWS.items()}
    datasets["dim_hospital"] = star.dim_hospital.withColumn("_region", F.col("region"))
    regions = granted.select("user_name", F.col("region").alias("_region"))
    users = granted.select("user_name").distinct()
    counts = []
    for name, rows in datasets.items():
        seen = rows.join(regions, "_region").drop("_region")
        target = f"{_version(wh, number)}/{name}"
        seen.sortWithinPartitions("user_name").write.parquet(target)
        per_user = wh.spark.read.parquet(target).groupBy("user_name").agg(F.count("*").alias("row_count"))
        counts.append(users.join(per_user, "user_name", "left").select("user_name", F.lit(name).alias("dataset"), F.coalesce("row_count", F.lit(0)).alias("row_count")))
    star.dim_date.write.parquet(f"{_version(wh, number)}/{SHARED}")
    counts.append(users.select("user_name", F.lit(SHARED).alias("dataset"), F.lit(star.dim_date.count()).cast("long").alias("row_count")))
    report = counts[0]
    for part in counts[1:]:
        report = report.unionByName(part)
    log = report.select(F.lit(number).cast("long").alias("version"), "user_name", "dataset", "row_count")
    return wh.append(*LOG, log, "refresh").drop("version")
