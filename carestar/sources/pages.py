"""Scan of landed JSON feed pages.

A landed page is one HTTP response: ``{"count": N, "results": [record, ...]}``.
Bodies are parsed against a declared schema (records as text, each then as a
text map), so a page is one row until its ``results`` array is exploded; there
is no shuffle, and an element that is no record costs only itself.
Pages that were refused or cannot be parsed are routed to a quarantine with
a reason instead of failing the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar import schemas
from carestar.functions.cleaning import normalized_header_col, null_sentinels, parse_number
from carestar.operators.ranges import uncovered_ranges

# Records are parsed as text maps so that every key, in snake or display case, survives.
PAGE_BODY_SCHEMA = "count string, results array<string>"
RECORD_SCHEMA = "map<string,string>"

# A number of a JSON text (group 2) after anything else, whole strings included (group 1).
JSON_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def numbers_as_text(body: Column) -> Column:
    """A JSON text with its numbers in quotes, so that ``1.50`` is read as written."""
    return F.regexp_replace(body, JSON_NUMBER, '$1"$2"')


def is_json_object(text: Column) -> Column:
    """Whether a text is one JSON object and nothing else.

    In brackets it must be an array of one element, which rules out a cut
    body and stray text after the object.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.coalesce(alone & trimmed.startswith("{") & trimmed.endswith("}"), F.lit(False))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add the parsed envelope ``_page`` and a quarantine ``reason`` to each page.

    A page is good (``reason`` NULL) when its status is 200 and its body
    parses as a JSON object, whatever its ``results`` are: without an array
    of records it has no rows.
    """
    body = F.col("body")
    parsed = F.from_json(numbers_as_text(body), PAGE_BODY_SCHEMA)
    trimmed = F.trim(body)
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http_status_"), F.col("http_status").cast("string")))
        .when(body.isNull() | (trimmed == ""), F.lit("empty_body"))
        .when(~is_json_object(body),
              F.when(trimmed.startswith("{"), F.lit("malformed_json")).otherwise(F.lit("not_json_object")))
    )
    return pages.withColumn("_page", parsed).withColumn("reason", reason)


def good_pages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def quarantined_pages(parsed: DataFrame) -> DataFrame:
    """Pages that cannot be read, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "page_id", "dataset", "fetched_at", "http_status", "reason")


def _elements(parsed: DataFrame) -> DataFrame:
    """One row per element of the good pages; ``_rec`` is NULL if it is no record."""
    rows = good_pages(parsed).select("page_id", "dataset", F.explode("_page.results").alias("_text"))
    return rows.select("page_id", "dataset", F.from_json("_text", RECORD_SCHEMA).alias("_rec"))


def _record_value(name: str) -> Column:
    """Value of the first of ``_entries`` whose normalized key is ``name``."""
    return F.try_element_at(F.filter("_entries", lambda e: e["key"] == F.lit(name)), F.lit(1))["value"]


def page_records(parsed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One cleaned row per element of every good page's ``results``.

    Keys are normalized (``ZIP Code`` and ``zip_code`` both give ``ZIP_CODE``);
    a key a record lacks is NULL, as are all keys of an element that is no
    record, and unlisted keys are dropped.  Sentinels
    become NULL and ``SCORE``/``SAMPLE`` become doubles, as in the flat feeds.
    """
    columns = schemas.PAGE_RECORD_COLUMNS if columns is None else columns
    normalized = F.transform(F.map_entries("_rec"), lambda e: F.struct(
        normalized_header_col(e["key"]).alias("key"), e["value"].alias("value")))
    records = _elements(parsed).select("page_id", "dataset", normalized.alias("_entries"))
    out = [F.col("page_id"), F.col("dataset")]
    for name in columns:
        value = null_sentinels(_record_value(name))
        if name in ("SCORE", "SAMPLE"):
            value = parse_number(value)
        out.append(value.alias(name))
    return records.select(*out)


def record_keys(parsed: DataFrame) -> DataFrame:
    """One row per (page, record, raw key) of the good pages."""
    return _elements(parsed).select("page_id", "dataset", F.explode(F.map_keys("_rec")).alias("raw_key"))


def missing_ranges(parsed: DataFrame) -> DataFrame:
    """Record ranges that a feed run reported but no good page delivered, to request again.

    A run is a dataset's pages of one fetch day; its size is the largest
    ``count`` it reported.  A run that reported none gives one row from 0 on
    with ``missing_records`` NULL.
    """
    run = ["dataset", "fetch_date"]
    pages = parsed.select("dataset", F.to_date("fetched_at").alias("fetch_date"), F.col("page_offset").cast("long").alias("start"),
                          F.when(F.col("reason").isNull(), F.coalesce(F.size("_page.results"), F.lit(0))).alias("records"),
                          F.when(F.col("reason").isNull(), F.col("_page.count").try_cast("long")).alias("size"))
    sizes = pages.groupBy(*run).agg(F.max("size").alias("size"))
    covered = pages.where("records > 0").select(*run, "start", (F.col("start") + F.col("records")).alias("end"))
    gaps = uncovered_ranges(covered, sizes.where("size is not null"), run)
    unknown = sizes.where("size is null").select(*run, F.lit(0).cast("long").alias("start"), F.lit(None).cast("long").alias("length"))
    return gaps.unionByName(unknown).select(*run, F.col("start").alias("missing_offset"), F.col("length").alias("missing_records"))
