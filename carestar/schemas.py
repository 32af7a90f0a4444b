"""Declared schemas of the feeds and of the star tables, plus their rules.

Raw feeds are read as text so that leading zeros in ids and ZIP codes survive;
the model tables have fixed types.  The length limits and keys are the
declared constraints the audit checks (Parquet cannot enforce them).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the two flat feeds, in delivery order (all text but fetched_at).
HOSPITAL_FEED_COLUMNS = [
    "provider_id", "hospital_name", "address", "city", "state", "zip_code",
    "county_name", "phone_number", "hospital_type", "hospital_ownership",
    "emergency_services", "fetched_at",
]
MEASURE_FEED_COLUMNS = [
    "provider_id", "measure_id", "measure_name", "compared_to_national",
    "lower_estimate", "higher_estimate", "score", "sample", "footnote",
    "start_date", "end_date", "los_days", "fetched_at",
]

# Columns the dimension and fact loads read; a feed without them cannot load.
HOSPITAL_REQUIRED = [
    "PROVIDER_ID", "HOSPITAL_NAME", "ADDRESS", "CITY", "STATE", "ZIP_CODE",
    "COUNTY_NAME", "HOSPITAL_TYPE", "HOSPITAL_OWNERSHIP",
]
MEASURE_REQUIRED = [
    "PROVIDER_ID", "MEASURE_ID", "MEASURE_NAME", "SCORE", "SAMPLE",
    "START_DATE", "END_DATE",
]


def _text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([
        T.StructField(c, T.TimestampNTZType() if c == "fetched_at" else T.StringType(), True)
        for c in columns
    ])


HOSPITAL_FEED_SCHEMA = _text_schema(HOSPITAL_FEED_COLUMNS)
MEASURE_FEED_SCHEMA = _text_schema(MEASURE_FEED_COLUMNS)

# Keys that JSON feed records may carry, as normalized column names.
PAGE_RECORD_COLUMNS = [
    "PROVIDER_ID", "HOSPITAL_NAME", "ADDRESS", "CITY", "STATE", "ZIP_CODE",
    "COUNTY_NAME", "HOSPITAL_TYPE", "HOSPITAL_OWNERSHIP", "MEASURE_ID",
    "MEASURE_NAME", "SCORE", "SAMPLE", "START_DATE", "END_DATE", "FOOTNOTE",
]

# The documented wide raw table spanning both feeds.  No load writes or reads
# it (the two feeds land separately); it is declared for completeness.
HOSPITAL_QUALITY = T.StructType([
    T.StructField("provider_id", T.StringType()),
    T.StructField("hospital_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("county_name", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("hospital_type", T.StringType()),
    T.StructField("hospital_ownership", T.StringType()),
    T.StructField("measure_id", T.StringType()),
    T.StructField("measure_name", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("sample", T.LongType()),
    T.StructField("footnote", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

DIM_HOSPITAL = T.StructType([
    T.StructField("hospital_key", T.LongType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("hospital_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("county_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("hospital_type", T.StringType()),
    T.StructField("hospital_ownership", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

DIM_DIAGNOSIS = T.StructType([
    T.StructField("diagnosis_key", T.LongType()),
    T.StructField("measure_id", T.StringType()),
    T.StructField("measure_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("fiscal_quarter", T.IntegerType()),
])

FACT_ENCOUNTERS = T.StructType([
    T.StructField("encounter_key", T.LongType()),
    T.StructField("hospital_key", T.LongType()),
    T.StructField("diagnosis_key", T.LongType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("measure_id", T.StringType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("sample_size", T.LongType()),
    T.StructField("readmission_rate", T.DoubleType()),
    T.StructField("avg_los_days", T.DoubleType()),
    T.StructField("cauti_index", T.DoubleType()),
    T.StructField("encounter_volume", T.LongType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

FACT_COLUMNS = FACT_ENCOUNTERS.fieldNames()

# Declared maximum text lengths, in characters, per table and column.
MAX_LENGTHS = {
    "hospital_quality": {
        "provider_id": 10, "hospital_name": 200, "address": 200, "city": 100, "state": 2,
        "zip_code": 10, "county_name": 100, "phone_number": 20, "hospital_type": 100,
        "hospital_ownership": 100, "measure_id": 50, "measure_name": 300, "footnote": 500,
    },
    "dim_hospital": {
        "provider_id": 10, "hospital_name": 200, "address": 200, "city": 100,
        "state": 2, "zip_code": 10, "county_name": 100, "region": 50,
        "hospital_type": 100, "hospital_ownership": 100,
    },
    "dim_diagnosis": {
        "measure_id": 50, "measure_name": 300, "category": 100, "sub_category": 100,
    },
    "dim_date": {"month_name": 20, "day_name": 20},
}

PRIMARY_KEYS = {
    "dim_hospital": "hospital_key",
    "dim_diagnosis": "diagnosis_key",
    "dim_date": "date_key",
    "fact_encounters": "encounter_key",
}
NATURAL_KEYS = {
    "dim_hospital": "provider_id",
    "dim_diagnosis": "measure_id",
    "dim_date": "full_date",
}
FOREIGN_KEYS = {
    "hospital_key": "dim_hospital",
    "diagnosis_key": "dim_diagnosis",
    "date_key": "dim_date",
}
