"""Tables as Parquet folders under one warehouse root, with atomic commits.

Two table kinds cover the pipeline:

- snapshot tables (raw feeds, dimensions) are replaced by writing a new
  version folder ``v=NNNNNNNN``; readers take the newest version that has
  Spark's ``_SUCCESS`` marker, so a write either commits or leaves nothing
  visible, and a replace never overwrites the files a query is reading;
- append tables (facts, quarantines, run logs) get one new folder per
  batch, ``batch=LABEL-ID``, committed the same way.

Paths may be on any Hadoop file system (local, HDFS, object stores).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NAMESPACES = ("raw", "analytics", "quarantine", "ops", "extracts", "staging")


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    """An empty frame of ``schema`` that the optimizer prunes away."""
    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return spark.range(1).select(*cols).where(F.lit(False))


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def path_signature(spark: SparkSession, path: str) -> tuple[int, int]:
    """(total bytes, latest modification time) of a file or folder."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return (-1, -1)
    summary = fs.getContentSummary(p)
    latest = max(int(s.getModificationTime()) for s in [fs.getFileStatus(p)] + list(fs.listStatus(p)))
    return (int(summary.getLength()), latest)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def shared_work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the session's ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh folder of its own
    (and the setting is then filled in), so cluster jobs always write to the
    shared location the cluster names.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="carestar-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared work root."""
    return f"{shared_work_root(spark)}/carestar/{label}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """The raw, analytics, quarantine, ops and extracts namespaces under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, namespace: str, table: str) -> str:
        return f"{self.root}/{namespace}/{table}"

    def create_namespaces(self) -> None:
        """Create the namespace folders if absent (idempotent)."""
        for ns in NAMESPACES:
            mkdirs(self.spark, f"{self.root}/{ns}")

    # ------------------------------------------------------------ snapshots

    def _versions(self, namespace: str, table: str) -> list[str]:
        base = self.path(namespace, table)
        return [v for v in list_children(self.spark, base)
                if v.startswith("v=") and exists(self.spark, f"{base}/{v}/_SUCCESS")]

    def has(self, namespace: str, table: str) -> bool:
        return bool(self._versions(namespace, table))

    def read(self, namespace: str, table: str, schema=None) -> DataFrame:
        """Newest committed version, or an empty frame of ``schema`` if none."""
        versions = self._versions(namespace, table)
        if not versions:
            if schema is None:
                raise FileNotFoundError(self.path(namespace, table))
            return empty_frame(self.spark, schema)
        return self.spark.read.parquet(f"{self.path(namespace, table)}/{versions[-1]}")

    def replace(self, namespace: str, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return it read back."""
        base = self.path(namespace, table)
        taken = [v for v in list_children(self.spark, base) if v.startswith("v=")]
        number = int(taken[-1][2:]) + 1 if taken else 1
        target = f"{base}/v={number:08d}"
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)

    # -------------------------------------------------------------- appends

    def batches(self, namespace: str, table: str) -> list[str]:
        """Committed batch folders of an append table."""
        base = self.path(namespace, table)
        return [f"{base}/{b}" for b in list_children(self.spark, base)
                if b.startswith("batch=") and exists(self.spark, f"{base}/{b}/_SUCCESS")]

    def read_appended(self, namespace: str, table: str, schema, where=None, extra: tuple[str, ...] = ()) -> DataFrame:
        """Union of every committed batch, or an empty frame of ``schema``.

        Batches are partitions (``batch=...``) of the table folder, possibly
        partitioned further (facts by ``period_year``); ``where`` on such a
        column prunes whole folders before any file is read.  ``extra`` keeps
        partition columns in the result.
        """
        batches = self.batches(namespace, table)
        cols = list(schema.fieldNames()) + list(extra)
        if not batches:
            out = empty_frame(self.spark, schema)
            for c in extra:
                out = out.withColumn(c, F.lit(None).cast("int"))
            return out.select(*cols)
        read_schema = T.StructType(list(schema.fields) + [T.StructField(c, T.IntegerType()) for c in extra])
        df = self.spark.read.schema(read_schema).option("basePath", self.path(namespace, table)).parquet(*batches)
        if where is not None:
            df = df.where(where)
        return df.select(*cols)

    def append(self, namespace: str, table: str, df: DataFrame, batch: str,
               partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Commit ``df`` as a new batch folder labelled ``batch`` and read it back.

        Every call writes a new folder; an interrupted earlier try stays
        invisible (no ``_SUCCESS``), and callers guard against re-adding rows.
        """
        base = self.path(namespace, table)
        target = f"{base}/batch={batch}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.schema(df.schema).option("basePath", base).parquet(target).select(*df.columns)

    # ----------------------------------------------------------- key marks

    def record_max_key(self, table: str, key: str, appended: DataFrame) -> None:
        """Log the largest key of a committed batch (one small aggregate)."""
        mark = appended.agg(F.lit(table).alias("table_name"), F.max(key).alias("max_key"))
        self.append("ops", "key_marks", mark, table)

    def max_key(self, namespace: str, table: str, key: str) -> int:
        """Largest key stored in an append table, without scanning the table.

        The key-mark log answers it; a batch committed after the last mark
        (an interrupted run) is scanned on its own.
        """
        marks_dir = self.path("ops", "key_marks")
        marks = self.batches("ops", "key_marks")
        best = 0
        if marks:
            df = self.spark.read.option("basePath", marks_dir).parquet(*marks).where(F.col("table_name") == table)
            best = int(df.agg(F.max("max_key")).first()[0] or 0)
        last_mark = max((self._commit_time(m) for m in marks), default=-1)
        late = [b for b in self.batches(namespace, table) if self._commit_time(b) > last_mark]
        if late:
            v = self.spark.read.option("basePath", self.path(namespace, table)).parquet(*late).agg(F.max(key)).first()[0]
            best = max(best, int(v or 0))
        return best

    def _commit_time(self, folder: str) -> int:
        fs, p = _fs(self.spark, f"{folder}/_SUCCESS")
        return int(fs.getFileStatus(p).getModificationTime())
