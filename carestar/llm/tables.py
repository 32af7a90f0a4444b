"""Intermediate tables on shared storage, and Arrow batches by rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from carestar.plans.warehouse import new_run_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder of the shared work root and read it back.

    The result has no lineage: later reads survive lost executors and do not
    compute ``df`` again.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(name: str) -> Column:
    """A text column with NULL read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def texts_of_sample(docs: DataFrame, known: DataFrame, rows: int, id_col: str, text_col: str) -> list[Row]:
    """``text`` and ``label`` of at most ``rows`` documents, the ones whose ids hash lowest.

    ``known`` has the id column and ``label``.  The sample is drawn from it
    before any text is read, so only the texts of the sample reach the driver.
    """
    chosen = known.orderBy(F.xxhash64(id_col), "label").limit(rows)
    texts = docs.select(F.col(id_col), text_or_empty(text_col).alias("text"))
    # The broadcast side has at most ``rows`` ids.
    return texts.join(F.broadcast(chosen), id_col).limit(rows).orderBy(F.xxhash64(id_col), "text").select("text", "label").collect()
