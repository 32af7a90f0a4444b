"""Late rows of a stream against a brute-force count, across a restart."""

import time
from collections import Counter

from pyspark.sql import functions as F

from carestar.plans.warehouse import Warehouse, new_run_folder
from carestar.streaming.landing import run_to_end
from carestar.streaming.late import LateRows, start_late_rows


def test_late_rows_equal_brute_force(spark, small):
    tables = {"hospital_general": spark.read.parquet(f"{small}/hospital_arrivals.parquet"),
              "complications_deaths": spark.read.parquet(f"{small}/measure_arrivals.parquet")}
    root = new_run_folder(spark, "test-late")
    late = LateRows(Warehouse(spark, f"{root}/wh"))
    for months in ((1, 2, 3), (4, 5, 6, 7, 8, 9, 10, 11, 12)):
        for feed, table in tables.items():
            table.where(F.month("arrived_at").isin(*months)).coalesce(1).write.mode("append").parquet(f"{root}/in/{feed}")
            time.sleep(0.05)
        run_to_end(start_late_rows(late, {f: f"{root}/in/{f}" for f in tables}, f"{root}/checkpoint"))
    late.judge(end_of_input=True)
    late.judge(end_of_input=True)

    rows = {f: [(r[0].date(), r[1]) for r in t.select("fetched_at", "arrived_at").collect()] for f, t in tables.items()}
    want = Counter((f, day) for f, own in rows.items() for day, at in own
                   if all(any(d > day and a < at for d, a in other) for other in rows.values()))
    assert want and {(r["feed"], r["fetch_date"]): r["late_rows"] for r in late.counts().collect()} == want
