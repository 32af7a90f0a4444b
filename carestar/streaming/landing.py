"""Continuous landing of feed deliveries with Structured Streaming.

Deliveries arrive as files in a landing folder.  The file source reads them
in arrival order with a declared schema; the cleaning is a stateless
projection, and the Parquet file sink with a checkpoint gives exactly-once
output across restarts (the sink's log lists only committed files, and a
restart resumes from the last committed offsets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carestar.sources.feeds import clean_measure_feed
from carestar.sources.pages import page_records, parse_pages, quarantined_pages

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def landed_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files of a landing folder, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def _to_parquet(df: DataFrame, out: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def start_measure_clean(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        schema: T.StructType, files_per_trigger: int = 1) -> StreamingQuery:
    """Clean measure deliveries into the raw table as they land."""
    stream = landed_stream(spark, landing, schema, files_per_trigger)
    return _to_parquet(clean_measure_feed(stream), out, checkpoint, "measure_clean")


def start_page_ingest(spark: SparkSession, landing: str, records_out: str, quarantine_out: str,
                      checkpoint: str, files_per_trigger: int = 1) -> list[StreamingQuery]:
    """Parse landed pages into raw records, routing unreadable pages to a quarantine.

    Records and quarantine are two queries over the same source, each with
    its own checkpoint, so each output is exactly-once on its own.
    """
    parsed = parse_pages(landed_stream(spark, landing, PAGE_SCHEMA, files_per_trigger))
    return [
        _to_parquet(page_records(parsed), records_out, f"{checkpoint}/records", "page_records"),
        _to_parquet(quarantined_pages(parsed), quarantine_out, f"{checkpoint}/quarantine", "page_quarantine"),
    ]


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for available-now queries to consume everything landed so far."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
