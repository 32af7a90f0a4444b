"""Date parsing and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit-year with one- or two-digit month and day.
MDY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"


def parse_mdy(col: Column) -> Column:
    """Parse ``MM/DD/YYYY`` text (unpadded parts allowed) to a date.

    Impossible dates such as ``02/30/2021`` and any other form, ISO included,
    give NULL.
    """
    return F.when(col.rlike(MDY_PATTERN), F.try_to_date(col, "M/d/yyyy"))


def date_key_of(col: Column) -> Column:
    """Integer ``yyyymmdd`` key of a date."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def midnight_of(col: Column) -> Column:
    """Zone-free timestamp at the start of the calendar day of ``col``."""
    return F.to_date(col).cast("timestamp_ntz")
