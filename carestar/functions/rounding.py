"""Display rounding that does not depend on binary floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, places: int) -> Column:
    """Round to 10 decimal places, then to ``places``, halves away from zero.

    Going through a decimal first makes ``1.005`` round to ``1.01`` the way
    a reader expects, instead of depending on its binary expansion.
    """
    return F.round(col.try_cast("decimal(28,10)"), places).cast("double")
