"""Rows that arrive on a stream after their fetch date was applied, set aside.

A fetch date is applied once every feed has delivered a row of a later date.
Feeds deliver in ``arrived_at`` order, so rows are judged as soon as all feeds
have moved past their arrival; the rest waits for the next micro-batch.  The
label of a feed's last batch of late rows says how far it is judged, so that
rows and progress are committed together.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carestar.plans.warehouse import Warehouse
from carestar.streaming.dated import FEEDS

ARRIVAL = [T.StructField("arrival_id", T.LongType()), T.StructField("arrived_at", T.TimestampNTZType())]
FIRSTS = T.StructType([T.StructField("feed", T.StringType()), T.StructField("fetch_date", T.DateType()),
                       T.StructField("first", T.TimestampNTZType()), T.StructField("last", T.TimestampNTZType())])
LABEL = "%Y%m%dT%H%M%S%f"


def arrival_schema(feed: str) -> T.StructType:
    return T.StructType([*ARRIVAL, *FEEDS[feed].fields])


class LateRows:
    """Judges the arrivals of all feeds and keeps the late ones in the quarantine (``late_arrivals_`` and the feed's name)."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        wh.create_namespaces()

    def _labels(self, namespace: str, table: str) -> set[str]:
        return {b.rsplit("/batch=", 1)[1].rsplit("-", 1)[0] for b in self.wh.batches(namespace, table)}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body; a replayed micro-batch is staged once."""
        label = f"{batch_id:012d}"
        for feed in FEEDS:
            if label not in self._labels("staging", f"arrivals_{feed}"):
                self.wh.append("staging", f"arrivals_{feed}", batch.where(F.col("_feed") == feed).select(*arrival_schema(feed).fieldNames()), label)
        if label not in self._labels("ops", "first_arrivals"):
            seen = batch.groupBy(F.col("_feed").alias("feed"), F.to_date("fetched_at").alias("fetch_date")).agg(
                F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
            self.wh.append("ops", "first_arrivals", seen, label)
        self.judge()

    def judge(self, end_of_input: bool = False) -> None:
        """Set aside the late ones of all rows that can be judged and have not been."""
        firsts = self.wh.read_appended("ops", "first_arrivals", FIRSTS)
        last = {r["feed"]: r["last"] for r in firsts.groupBy("feed").agg(F.max("last").alias("last")).collect()}
        if not last or (len(last) < len(FEEDS) and not end_of_input):
            return
        upto = max(last.values()) + dt.timedelta(microseconds=1) if end_of_input else min(last.values())
        # One row per feed and date: when the first row of a later date arrived.
        dates = firsts.select("fetch_date").distinct().withColumn("feed", F.explode(F.array(*map(F.lit, FEEDS))))
        later = Window.partitionBy("feed").orderBy(F.desc("fetch_date")).rowsBetween(Window.unboundedPreceding, -1)
        passed = (dates.join(firsts.groupBy("feed", "fetch_date").agg(F.min("first").alias("first")), ["feed", "fetch_date"], "left")
                  .withColumn("passed", F.min("first").over(later)))
        applied = passed.groupBy("fetch_date").agg(F.max("passed").alias("applied_at"), F.count("passed").alias("feeds")).where(F.col("feeds") == len(FEEDS))
        for feed in FEEDS:
            table = f"late_arrivals_{feed}"
            done = max((dt.datetime.strptime(x, LABEL) for x in self._labels("quarantine", table)), default=dt.datetime.min.replace(year=1000))
            if upto > done:
                rows = self.wh.read_appended("staging", f"arrivals_{feed}", arrival_schema(feed))
                rows = rows.where((F.col("arrived_at") >= F.lit(done).cast("timestamp_ntz")) & (F.col("arrived_at") < F.lit(upto).cast("timestamp_ntz")))
                late = rows.withColumn("fetch_date", F.to_date("fetched_at")).join(applied, "fetch_date").where("arrived_at > applied_at")
                self.wh.append("quarantine", table, late.select(*rows.columns), upto.strftime(LABEL))

    def counts(self) -> DataFrame:
        """Late rows per feed and fetch date."""
        late = [self.wh.read_appended("quarantine", f"late_arrivals_{f}", arrival_schema(f)).select(F.lit(f).alias("feed"), F.to_date("fetched_at").alias("fetch_date"))
                for f in FEEDS]
        return reduce(DataFrame.unionByName, late).groupBy("feed", "fetch_date").agg(F.count("*").alias("late_rows"))


def start_late_rows(late: LateRows, landing: dict[str, str], checkpoint: str, files_per_trigger: int = 1) -> StreamingQuery:
    """Start the available-now stream over the landing folders of all feeds."""
    read = lambda feed: late.wh.spark.readStream.schema(arrival_schema(feed)).option("maxFilesPerTrigger", files_per_trigger).parquet(landing[feed])
    stream = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (read(f).withColumn("_feed", F.lit(f)) for f in FEEDS))
    return stream.writeStream.foreachBatch(late.process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
