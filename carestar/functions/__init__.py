"""Column expressions used by the loads and reports (all JVM-side built-ins)."""

from carestar.functions.cleaning import (
    NUMBER_PATTERN,
    SENTINELS,
    is_number,
    normalize_header,
    normalized_header_col,
    null_sentinels,
    parse_number,
)
from carestar.functions.calendar import date_key_of, midnight_of, parse_mdy
from carestar.functions.classify import CATEGORY_RULES, REGIONS, category_of, region_of
from carestar.functions.rounding import round_half_up

__all__ = [
    "CATEGORY_RULES", "NUMBER_PATTERN", "REGIONS", "SENTINELS", "category_of",
    "date_key_of", "is_number", "midnight_of", "normalize_header",
    "normalized_header_col", "null_sentinels", "parse_mdy", "parse_number",
    "region_of", "round_half_up",
]
