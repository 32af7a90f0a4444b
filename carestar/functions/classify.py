"""State-to-region mapping and keyword classification of measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Census regions by two-letter state code; any other value (NULL, lower case,
# territories) falls to "West".
REGIONS = {
    "Northeast": ["CT", "MA", "ME", "NH", "NJ", "NY", "PA", "RI", "VT"],
    "Midwest": ["IA", "IL", "IN", "KS", "MI", "MN", "MO", "ND", "NE", "OH", "SD", "WI"],
    "South": ["AL", "AR", "DC", "DE", "FL", "GA", "KY", "LA", "MD", "MS", "NC", "OK",
              "SC", "TN", "TX", "VA", "WV"],
}
DEFAULT_REGION = "West"

# Measure categories in priority order, as substrings of the lower-cased name;
# the first match wins and anything else (a NULL name too) is "Other".
CATEGORY_RULES = [
    ("Readmission", ["readmission"]),
    ("Infection", ["infection", "cauti", "clabsi"]),
    ("Mortality", ["mortality", "death"]),
    ("Complication", ["complication"]),
]
DEFAULT_CATEGORY = "Other"

# Substring of the lower-cased measure name that marks a CAUTI measure.
CAUTI_KEYWORD = "cauti"


def region_of(state: Column, regions: dict[str, list[str]] | None = None) -> Column:
    """Region for a state code; exact, case-sensitive match."""
    regions = REGIONS if regions is None else regions
    expr = None
    for region, states in regions.items():
        cond = state.isin(*states)
        expr = F.when(cond, region) if expr is None else expr.when(cond, region)
    return expr.otherwise(DEFAULT_REGION)


def category_of(measure_name: Column) -> Column:
    """Keyword category of a measure name (first matching rule wins)."""
    lowered = F.lower(measure_name)
    expr = None
    for category, words in CATEGORY_RULES:
        cond = None
        for w in words:
            c = lowered.contains(w)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return F.coalesce(expr, F.lit(DEFAULT_CATEGORY))


def is_cauti(measure_name: Column) -> Column:
    """True when the lower-cased measure name mentions CAUTI."""
    return F.coalesce(F.lower(measure_name).contains(CAUTI_KEYWORD), F.lit(False))
