"""Feed scans and the cleaning projection applied to every raw feed.

Cleaning is one narrow projection (no shuffle): headers are normalized,
sentinel cells become NULL and ``SCORE``/``SAMPLE`` become doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar import schemas
from carestar.functions.cleaning import normalize_header, null_sentinels, parse_number

NUMERIC_COLUMNS = ("SCORE", "SAMPLE")


# A quoted line break can stand anywhere, so one task reads a CSV file whole.
CSV_FILE_ROWS = 250_000


class MissingColumnsError(ValueError):
    """A feed lacks columns that the loads read."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def clean_feed(df: DataFrame, numeric: tuple[str, ...] = NUMERIC_COLUMNS,
               renames: dict[str, str] | None = None) -> DataFrame:
    """Normalize headers, NULL the sentinels and parse the numeric columns.

    One output row per input row.  Text is otherwise untouched: no trimming
    and no case change.  ``renames`` maps a delivered header to the name the
    loads expect (applied before normalization), for feeds whose columns are
    spelled differently.  Two headers that normalize to the same name are an
    error rather than a silent overwrite.
    """
    renames = renames or {}
    names = [normalize_header(renames.get(c, c)) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"headers collide after normalization: {dupes}")
    cols = []
    for field, name in zip(df.schema.fields, names):
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            col = null_sentinels(col)
            if name in numeric:
                col = parse_number(col)
        cols.append(col.alias(name))
    return df.select(*cols)


def require_columns(df: DataFrame, required: list[str], feed: str) -> DataFrame:
    """Fail early when a cleaned feed lacks a column the loads read."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{feed} is missing required columns {missing}")
    return df


def clean_hospital_feed(raw: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Cleaned hospital feed, checked for the columns the dimension load reads."""
    return require_columns(clean_feed(raw, renames=renames), schemas.HOSPITAL_REQUIRED, "hospital_general")


def clean_measure_feed(raw: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Cleaned measure feed, checked for the columns the fact load reads."""
    return require_columns(clean_feed(raw, renames=renames), schemas.MEASURE_REQUIRED, "complications_deaths")


def read_measure_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read every CSV file of a landed measure-feed folder with a declared schema.

    Each file has one header line; with ``enforceSchema`` off Spark checks that
    header against the declared columns, so a file that lacks a column fails
    the read instead of shifting values into the wrong fields.
    """
    return (
        spark.read.schema(schemas.MEASURE_FEED_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .csv(folder)
    )


def write_measure_csv(df: DataFrame, folder: str) -> None:
    """Write a measure feed as CSV files with a header, quoting where needed.

    Spark's CSV writer trims cell edges by default; that is switched off so
    that text (measure names with extra spaces) survives the round trip.  Files
    hold at most ``CSV_FILE_ROWS`` rows, so that reading them stays parallel.
    """
    (
        df.write.mode("errorifexists")
        .option("maxRecordsPerFile", CSV_FILE_ROWS)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(folder)
    )
