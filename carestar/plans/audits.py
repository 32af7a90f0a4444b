"""Audits of the raw feeds, the landed pages and the first load.

Each audit is a single aggregation pass (or a join plus one); they find
what the loads drop or hide: sentinel cells, unparseable numbers, pages
that cannot be read, unresolved rows, facts outside the calendar,
duplicated fact keys, measure-name drift and late deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.calendar import parse_mdy
from carestar.functions.classify import category_of, region_of
from carestar.functions.cleaning import SENTINELS, is_number, normalized_header_col
from carestar.plans import loads
from carestar.sources.pages import quarantined_pages, record_keys


def sentinel_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Cells equal to each sentinel, per feed and text column (one scan per feed)."""
    parts = []
    for feed, df in feeds.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        aggs = [F.count_if(F.col(c) == s).alias(f"{c}\u0001{i}")
                for c in text_cols for i, s in enumerate(SENTINELS)]
        counts = df.agg(*aggs)
        long = counts.unpivot([], [a for a in counts.columns], "_k", "cells")
        parts.append(long.select(
            F.lit(feed).alias("feed"),
            F.split(F.col("_k"), "\u0001").getItem(0).alias("column_name"),
            F.element_at(F.array(*[F.lit(s) for s in SENTINELS]),
                         F.split(F.col("_k"), "\u0001").getItem(1).cast("int") + 1).alias("sentinel"),
            F.col("cells").cast("long").alias("cells"),
        ).where(F.col("cells") > 0))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _is_junk(value: Column) -> Column:
    """Whether a cell of a numeric column is neither a sentinel nor a number."""
    return value.isNotNull() & ~value.isin(*SENTINELS) & ~is_number(value)


def score_parse_audit(measures_raw: DataFrame, columns: tuple[str, ...] = ("score", "sample")) -> DataFrame:
    """Raw texts of the numeric columns that are not sentinels and not numbers."""
    long = measures_raw.select(*columns).unpivot([], list(columns), "column_name", "raw_value")
    bad = long.where(_is_junk(F.col("raw_value")))
    return bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))


def header_normalization(parsed_pages: DataFrame) -> DataFrame:
    """Every record key seen in good pages, its normalized name and record count."""
    keys = record_keys(parsed_pages)
    return keys.groupBy("dataset", "raw_key").agg(F.count(F.lit(1)).alias("records")).select(
        "dataset", "raw_key", normalized_header_col(F.col("raw_key")).alias("normalized"), "records")


def page_coverage_audit(parsed_pages: DataFrame) -> DataFrame:
    """Pages landed, readable and refused, records delivered and total reported, per day."""
    good = F.col("reason").isNull()
    size = F.coalesce(F.size(F.col("_page.results")), F.lit(0))
    return parsed_pages.groupBy("dataset", F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(good).alias("good_pages"),
        F.coalesce(F.sum(F.when(good & F.col("_page.results").isNotNull(), size)), F.lit(0)).cast("long").alias("records"),
        F.max(F.when(good, F.col("_page.count").try_cast("long"))).alias("reported_count"),
        F.count_if(F.col("http_status") != 200).alias("refused_pages"),
    )


def state_region_map(clean_hospitals: DataFrame) -> DataFrame:
    """Each cleaned state value (NULL included), its region and distinct hospitals."""
    return clean_hospitals.groupBy(F.col("STATE").alias("state")).agg(
        F.count_distinct("PROVIDER_ID").alias("hospitals")).select(
        "state", region_of(F.col("state")).alias("region"), "hospitals")


def unmatched_measure_rows(clean_measures: DataFrame, dim_hospital: DataFrame, dim_diagnosis: DataFrame) -> DataFrame:
    """Scored rows the fact load drops because a key does not resolve, with the reason."""
    hosp = dim_hospital.select(F.col("provider_id").alias("_h"))
    diag = dim_diagnosis.select(F.col("measure_id").alias("_d"))
    scored = clean_measures.where(F.col("SCORE").isNotNull())
    joined = (scored.join(hosp, scored["PROVIDER_ID"] == hosp["_h"], "left")
              .join(diag, scored["MEASURE_ID"] == diag["_d"], "left"))
    reason = (F.when(F.col("PROVIDER_ID").isNull(), "null_provider")
              .when(F.col("_h").isNull(), "unknown_provider")
              .when(F.col("MEASURE_ID").isNull(), "null_measure")
              .when(F.col("_d").isNull(), "unknown_measure"))
    return joined.select(
        F.col("PROVIDER_ID").alias("provider_id"), F.col("MEASURE_ID").alias("measure_id"),
        F.col("START_DATE").alias("start_date"), F.col("FETCHED_AT").alias("fetched_at"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def calendar_orphans(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Date keys that facts carry but the calendar lacks."""
    orphans = fact.join(dim_date.select("date_key"), "date_key", "left_anti")
    return orphans.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_distinct("hospital_key").alias("hospitals"),
        F.sum("encounter_volume").alias("total_encounters"),
    )


def duplicate_fact_keys(fact_with_lineage: DataFrame) -> DataFrame:
    """Dated (provider, measure, period start) keys that hold several facts."""
    return (
        fact_with_lineage.where(F.col("period_start").isNotNull())
        .groupBy("provider_id", "measure_id", "period_start")
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.count_distinct("score").alias("distinct_scores"),
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
        )
        .where(F.col("facts") > 1)
    )


def measure_name_drift(clean_measures: DataFrame) -> DataFrame:
    """Names each measure id arrives under, and the name each dimension load keeps."""
    rows = clean_measures.where(F.col("MEASURE_ID").isNotNull())
    per_id = rows.groupBy(F.col("MEASURE_ID").alias("measure_id")).agg(
        F.count_distinct("MEASURE_NAME").alias("names"),
        F.count_if(F.col("MEASURE_NAME").isNull()).alias("rows_without_name"),
        F.min("MEASURE_NAME").alias("stored_name"),
    )
    per_run = loads.measure_names_per_run(loads.tag_runs(rows))
    first_seen = per_run.groupBy("measure_id").agg(F.min_by("measure_name", "run_ts").alias("first_seen_name"))
    return per_id.join(first_seen, "measure_id").select(
        "measure_id", "names", "rows_without_name", "stored_name", "first_seen_name",
        category_of(F.col("stored_name")).alias("category"))


def late_arrivals(clean_measures: DataFrame, late_after_days: int = 365) -> DataFrame:
    """Days from a period's end to its delivery, per measure."""
    end = parse_mdy(F.col("END_DATE"))
    rows = clean_measures.select(
        F.col("MEASURE_ID").alias("measure_id"),
        F.datediff(F.to_date("FETCHED_AT"), end).alias("lag_days"),
    ).where(F.col("lag_days").isNotNull())
    return rows.groupBy("measure_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("lag_days") > late_after_days).alias("late_rows"),
        F.count_if(F.col("lag_days") < 0).alias("early_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.avg("lag_days").alias("mean_lag_days"),
    )


def quarantine_summary(parsed_pages: DataFrame, unmatched: DataFrame, measures_raw: DataFrame) -> DataFrame:
    """What the loads set aside, counted per source, reason and fetch date.

    A row can count under two sources, or under both numbers that fail to parse.
    """
    refused = F.when(F.col("http_status") != 200, "refused").otherwise("unreadable")
    numbers = measures_raw.select("fetched_at", "score", "sample").unpivot(["fetched_at"], ["score", "sample"], "reason", "_value")
    parts = {
        "pages": quarantined_pages(parsed_pages).select("fetched_at", refused.alias("reason")),
        "unmatched_measures": unmatched.select("fetched_at", "reason"),
        "unparsed_numbers": numbers.where(_is_junk(F.col("_value"))).select("fetched_at", "reason"),
    }
    counts = [rows.groupBy(F.lit(source).alias("source"), "reason", F.to_date("fetched_at").alias("fetch_date")).agg(F.count("*").alias("quarantined"))
              for source, rows in parts.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
