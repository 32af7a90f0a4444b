"""Data-quality gate and constraint audit of the star.

The gate compares a few counts with thresholds and raises at the first
failure; the audit counts violations of the declared keys, uniqueness,
not-null, foreign-key and length rules and never fails.  Both are computed
with aggregates; only their handful of result rows reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar import schemas
from carestar.plans.model import Star
from carestar.plans.warehouse import Warehouse

GATE_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("observed", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("threshold", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


class QualityGateError(AssertionError):
    """A data-quality check failed; ``results`` has all checks as (name, observed, op, threshold, passed)."""

    def __init__(self, message: str, results: list[tuple]):
        super().__init__(message)
        self.results = results


@dataclass
class GateThresholds:
    min_hospitals: int = 100
    min_measures: int = 10
    min_facts: int = 500
    max_null_hospital_keys: int = 0


def gate_counts(dim_hospital: DataFrame, dim_diagnosis: DataFrame, fact: DataFrame) -> dict[str, int]:
    """The four observed counts (the fact is scanned once for two of them)."""
    h = dim_hospital.agg(F.lit("hospitals").alias("k"), F.count(F.lit(1)).alias("n"))
    d = dim_diagnosis.agg(F.lit("measures").alias("k"), F.count(F.lit(1)).alias("n"))
    f = fact.agg(F.count(F.lit(1)).alias("facts"),
                 F.count_if(F.col("hospital_key").isNull()).alias("null_hospital_keys"))
    f = f.unpivot([], ["facts", "null_hospital_keys"], "k", "n")
    rows = h.unionByName(d).unionByName(f).collect()
    return {r["k"]: int(r["n"]) for r in rows}


def evaluate_gate(counts: dict[str, int], t: GateThresholds = GateThresholds()) -> list[tuple]:
    """The four checks in order as (check_name, observed, op, threshold, passed)."""
    checks = [
        ("dim_hospital row count", counts["hospitals"], ">=", t.min_hospitals),
        ("dim_diagnosis row count", counts["measures"], ">=", t.min_measures),
        ("fact_encounters row count", counts["facts"], ">=", t.min_facts),
        ("Null hospital_key check", counts["null_hospital_keys"], "==", t.max_null_hospital_keys),
    ]
    return [(name, int(obs), op, int(thr), bool(obs >= thr if op == ">=" else obs == thr))
            for name, obs, op, thr in checks]


def quality_gate(spark: SparkSession, star: Star, thresholds: GateThresholds = GateThresholds(),
                 raise_on_failure: bool = True, keep_in: Warehouse | None = None) -> DataFrame:
    """Run the gate: report all four checks, then raise naming the first failure.

    With ``keep_in`` the report is stored there, in ``ops/gate_reports``,
    before a failure is raised; the error carries it too.
    """
    row = gate_counts(star.dim_hospital, star.dim_diagnosis, star.fact)
    results = evaluate_gate(row, thresholds)
    report = spark.createDataFrame(results, GATE_SCHEMA)
    if keep_in is not None:
        report = keep_in.append("ops", "gate_reports", report.coalesce(1), "gate")
    failed = [r for r in results if not r[4]]
    if failed and raise_on_failure:
        name, observed = failed[0][0], failed[0][1]
        raise QualityGateError(f"data-quality check failed: {name} - got {observed}", results)
    return report


def _audit_row(table: str, rule: str, column: str, violations) -> DataFrame:
    return violations.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"), F.col("v").cast("long").alias("violations"))


def _key_violations(df: DataFrame, col: str, include_nulls: bool) -> DataFrame:
    """Rows whose value occurs more than once (and, for keys, NULL rows)."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(F.col(col).isNull(), F.col("_n") if include_nulls else F.lit(0)).when(
        F.col("_n") > 1, F.col("_n")).otherwise(F.lit(0))
    return counts.agg(F.coalesce(F.sum(bad), F.lit(0)).alias("v"))


def constraint_audit(star: Star) -> DataFrame:
    """Violations per (table, rule, column), zeros included."""
    tables = {
        "dim_hospital": star.dim_hospital,
        "dim_diagnosis": star.dim_diagnosis,
        "dim_date": star.dim_date,
        "fact_encounters": star.fact,
    }
    parts = []
    for table, key in schemas.PRIMARY_KEYS.items():
        parts.append(_audit_row(table, "primary_key", key, _key_violations(tables[table], key, True)))
    for table, col in schemas.NATURAL_KEYS.items():
        df = tables[table]
        parts.append(_audit_row(table, "unique", col, _key_violations(df.where(F.col(col).isNotNull()), col, False)))
        parts.append(_audit_row(table, "not_null", col, df.agg(F.count_if(F.col(col).isNull()).alias("v"))))
    for fk, dim in schemas.FOREIGN_KEYS.items():
        key = schemas.PRIMARY_KEYS[dim]
        refs = tables[dim].select(F.col(key).alias(fk)).distinct()
        orphans = star.fact.where(F.col(fk).isNotNull()).join(refs, fk, "left_anti")
        parts.append(_audit_row("fact_encounters", "foreign_key", fk, orphans.agg(F.count(F.lit(1)).alias("v"))))
    for table, limits in schemas.MAX_LENGTHS.items():
        if table not in tables:
            continue
        df = tables[table]
        counts = df.agg(*[F.count_if(F.length(c) > n).alias(c) for c, n in limits.items()])
        parts.append(counts.unpivot([], list(limits), "column_name", "v").select(
            F.lit(table).alias("table_name"), F.lit("max_length").alias("rule"), "column_name",
            F.col("v").cast("long").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
