"""Streaming loads applied one complete fetch date range at a time.

Rows of the hospital and measure deliveries stream in; ``foreachBatch``
stages each micro-batch and then applies every fetch date that is complete
(a later date has arrived on every stream, or the input has ended) with the
same set-based loads as the batch pipeline.  Progress (the last applied
date) is an append-only log, and every apply step is idempotent for dates
it has already applied, so a replayed micro-batch or a restart from the
checkpoint neither loses nor repeats a date.

Alongside the facts, monthly encounter totals per region are kept as an
append-only log of increments, one per committed batch of facts.  Each apply
adds the totals of every batch that has none yet, also of one that an
interrupted apply left behind, stamped with each hospital's region as stored
right after that fact's date (an as-of lookup done with a window over the
hospital's rows).  Regions from before the range are kept until it is done.

Rows that first arrive when their fetch date is already applied go to the
quarantine (``late_`` and the feed's name) instead of the loads.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carestar import schemas
from carestar.plans import loads
from carestar.plans.model import CALENDAR_END, build_dim_date
from carestar.plans.refresh import land_raw_feeds, load_dimensions_and_facts
from carestar.plans.warehouse import Warehouse, empty_frame, exists, list_children
from carestar.sources.feeds import clean_hospital_feed

FEEDS = {
    "hospital_general": schemas.HOSPITAL_FEED_SCHEMA,
    "complications_deaths": schemas.MEASURE_FEED_SCHEMA,
}
PROGRESS = T.StructType([T.StructField("applied_upto", T.DateType())])
SEEN = T.StructType([T.StructField("feed", T.StringType()), T.StructField("day", T.DateType())])
REGIONS = T.StructType([T.StructField("provider_id", T.StringType()), T.StructField("region", T.StringType())])
INCREMENTS = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("total_encounters", T.LongType()),
    T.StructField("facts", T.LongType()),
])


class DatedLoader:
    """Stages streamed rows and applies complete fetch dates to a warehouse.

    ``feeds`` are the streams a date must be complete on; with only the
    hospital feed the loader maintains the hospital dimension, with both it
    maintains dimensions, facts and the monthly volume increments.
    """

    def __init__(self, wh: Warehouse, feeds: tuple[str, ...], calendar_end: dt.date = CALENDAR_END):
        self.calendar_end = calendar_end
        self.wh = wh
        self.spark = wh.spark
        self.feeds = feeds
        wh.create_namespaces()

    # ------------------------------------------------------------- staging

    def _staged_dirs(self, feed: str) -> list[str]:
        """One committed folder per micro-batch id (a replayed batch holds the same rows)."""
        base = self.wh.path("staging", feed)
        seen, out = set(), []
        for name in list_children(self.spark, base):
            batch = name.split("-")[0]
            if not name.startswith("batch=") or batch in seen or not exists(self.spark, f"{base}/{name}/_SUCCESS"):
                continue
            seen.add(batch)
            out.append(f"{base}/{name}")
        return out

    def staged(self, feed: str, after: dt.date | None, upto: dt.date) -> DataFrame:
        """Staged rows of fetch days in (after, upto]; other months' folders are not read."""
        dirs = self._staged_dirs(feed)
        if not dirs:
            return empty_frame(self.spark, FEEDS[feed])
        schema = T.StructType(list(FEEDS[feed].fields) + [T.StructField("fetch_month", T.DateType())])
        df = self.spark.read.schema(schema).option("basePath", self.wh.path("staging", feed)).parquet(*dirs)
        day = F.to_date("fetched_at")
        scope = (F.col("fetch_month") <= F.trunc(F.lit(upto), "month")) & (day <= F.lit(upto))
        if after is not None:
            scope = scope & (F.col("fetch_month") >= F.trunc(F.lit(after), "month")) & (day > F.lit(after))
        return df.where(scope).select(*FEEDS[feed].fieldNames())

    def stage(self, feed: str, rows: DataFrame, batch_id: int) -> None:
        """Stage a micro-batch by fetch month and log the latest day it holds.

        A replayed micro-batch has been staged before; of a new one, rows of
        days that are already applied are late.
        """
        done = self.applied_upto()
        known = self._labels("staging", feed)
        if done is not None and f"{batch_id:012d}" not in known:
            late = rows.where(F.to_date("fetched_at") <= F.lit(done))
            if f"{batch_id:012d}" not in self._labels("quarantine", f"late_{feed}") and not late.isEmpty():
                self.wh.append("quarantine", f"late_{feed}", late, f"{batch_id:012d}")
        target = f"{self.wh.path('staging', feed)}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        rows.withColumn("fetch_month", F.trunc(F.to_date("fetched_at"), "month")).write.mode("errorifexists") \
            .partitionBy("fetch_month").parquet(target)
        latest = rows.agg(F.max(F.to_date("fetched_at"))).first()[0]
        if latest is not None:
            seen = self.spark.createDataFrame([(feed, latest)], SEEN)
            self.wh.append("ops", "stream_seen", seen, f"{batch_id:012d}")

    def _labels(self, namespace: str, table: str) -> set[str]:
        """Labels of the committed batches of a table."""
        return {b.rsplit("/", 1)[1].removeprefix("batch=").rsplit("-", 1)[0] for b in self.wh.batches(namespace, table)}

    # ------------------------------------------------------------ progress

    def applied_upto(self) -> dt.date | None:
        log = self.wh.read_appended("ops", "stream_progress", PROGRESS)
        return log.agg(F.max("applied_upto")).first()[0]

    def complete_upto(self, end_of_input: bool) -> dt.date | None:
        """Latest date that is complete on every stream (from the small seen-day log)."""
        seen = self.wh.read_appended("ops", "stream_seen", SEEN)
        latest = {r["feed"]: r["day"] for r in seen.groupBy("feed").agg(F.max("day").alias("day")).collect()}
        if any(f not in latest for f in self.feeds):
            return None
        days = [latest[f] for f in self.feeds]
        if end_of_input:
            return max(days)
        return min(days) - dt.timedelta(days=1)

    # --------------------------------------------------------------- apply

    def apply(self, end_of_input: bool = False) -> None:
        """Apply every complete date after the last applied one."""
        upto = self.complete_upto(end_of_input)
        done = self.applied_upto()
        if upto is None or (done is not None and upto <= done):
            return

        label = f"upto-{upto.isoformat()}"
        staged_h = self.staged("hospital_general", done, upto)
        if "complications_deaths" in self.feeds:
            # Land the range once (cleaned), as the daily refresh does; the
            # loads then read the landed tables instead of re-cleaning.
            landed = land_raw_feeds(self.wh, staged_h, self.staged("complications_deaths", done, upto))
            hospitals, measures = landed["hospital_general"], landed["complications_deaths"]
            before = self._regions_before(done)
            load_dimensions_and_facts(self.wh, hospitals, measures, batch_label=label)
            self._add_missing_volume(before, hospitals)
        else:
            stored = self.wh.read("analytics", "dim_hospital", schemas.DIM_HOSPITAL)
            load = loads.upsert_hospitals(stored, loads.tag_runs(clean_hospital_feed(staged_h)))
            self.wh.replace("analytics", "dim_hospital", load.dimension)
        self.wh.append("ops", "stream_progress",
                       self.spark.createDataFrame([(upto,)], PROGRESS), label)

    def _regions_before(self, done: dt.date | None) -> DataFrame:
        """Each hospital's region as stored when the range after ``done`` was begun, also after a restart."""
        label = f"after-{done.isoformat() if done else 'start'}"
        if label not in self._labels("ops", "regions_before"):
            stored = self.wh.read("analytics", "dim_hospital", schemas.DIM_HOSPITAL)
            self.wh.append("ops", "regions_before", stored.select("provider_id", "region"), label)
        first = next(b for b in self.wh.batches("ops", "regions_before") if f"/batch={label}-" in b)
        return self.spark.read.schema(REGIONS).parquet(first)

    def _add_missing_volume(self, before: DataFrame, hospitals: DataFrame) -> None:
        """Add the totals of every committed batch of facts that has none yet."""
        counted = self._labels("ops", "volume_increments")
        for path in self.wh.batches("analytics", "fact_encounters"):
            name = path.rsplit("/", 1)[1].removeprefix("batch=")
            if name not in counted:
                facts = self.spark.read.schema(schemas.FACT_ENCOUNTERS).parquet(path)
                self._append_volume(before, hospitals, facts, name)

    def _append_volume(self, stored_h: DataFrame, hospitals: DataFrame, appended: DataFrame, label: str) -> None:
        """Add the monthly totals of a batch of facts, by as-of region."""
        calendar = build_dim_date(self.spark, end=self.calendar_end).select("date_key", "year", "month")
        per_run = (
            appended.join(calendar, "date_key")
            .groupBy("provider_id", F.col("loaded_at").alias("run_ts"), "year", "month")
            .agg(F.sum("encounter_volume").alias("total_encounters"), F.count(F.lit(1)).alias("facts"))
        )
        # Region as stored after each run: the latest source row at or before
        # the run, else the region stored before this range.
        sources = loads.hospital_sources(loads.tag_runs(hospitals)).select("provider_id", "run_ts", "region")
        before = stored_h.select("provider_id", F.lit(None).cast("timestamp_ntz").alias("run_ts"), "region")
        events = (
            before.withColumn("_kind", F.lit(0))
            .unionByName(sources.withColumn("_kind", F.lit(0)))
            .withColumn("total_encounters", F.lit(None).cast("long"))
            .withColumn("facts", F.lit(None).cast("long"))
            .withColumn("year", F.lit(None).cast("int"))
            .withColumn("month", F.lit(None).cast("int"))
            .unionByName(per_run.withColumn("region", F.lit(None).cast("string")).withColumn("_kind", F.lit(1)))
        )
        w = (Window.partitionBy("provider_id").orderBy(F.col("run_ts").asc_nulls_first(), "_kind")
             .rowsBetween(Window.unboundedPreceding, 0))
        stamped = events.withColumn("_region", F.last("region", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
        increments = stamped.groupBy(F.col("_region").alias("region"), "year", "month").agg(
            F.sum("total_encounters").alias("total_encounters"), F.sum("facts").alias("facts"))
        self.wh.append("ops", "volume_increments", increments.select(*INCREMENTS.fieldNames()), label)

    # -------------------------------------------------------------- stream

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body: stage this micro-batch, then apply complete dates."""
        for feed in self.feeds:
            rows = batch.where(F.col("_feed") == feed).select(*FEEDS[feed].fieldNames())
            self.stage(feed, rows, batch_id)
        self.apply(end_of_input=False)

    def volume_monthly(self) -> DataFrame:
        """Running totals per region and calendar month."""
        inc = self.wh.read_appended("ops", "volume_increments", INCREMENTS)
        return inc.groupBy("region", "year", "month").agg(
            F.sum("total_encounters").alias("total_encounters"), F.sum("facts").cast("long").alias("facts"))


def tagged_stream(spark: SparkSession, landing: dict[str, str], files_per_trigger: int = 1) -> DataFrame:
    """One stream over the landing folders of the given feeds, rows tagged by feed."""
    streams = []
    for feed, folder in landing.items():
        s = spark.readStream.schema(FEEDS[feed]).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)
        streams.append(s.withColumn("_feed", F.lit(feed)))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def start_dated_load(loader: DatedLoader, landing: dict[str, str], checkpoint: str,
                     files_per_trigger: int = 1) -> StreamingQuery:
    """Start the available-now stream that feeds ``loader``."""
    stream = tagged_stream(loader.spark, landing, files_per_trigger)
    return (
        stream.writeStream.foreachBatch(loader.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

