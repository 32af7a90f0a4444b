"""Hospitals registered under several ids or spellings.

Two names are at most two edits apart only if both turn into one text by losing
up to two characters.  Each name is therefore looked up under all texts that it
can turn into; names that share one are compared.  That finds every pair
without comparing all hospitals of a city.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.operators.components import smallest_connected

MOST_EDITS = 2


def _plain(name: str) -> Column:
    """A text as it is compared: lower case, single spaces, none outside; NULL if blank."""
    text = F.regexp_replace(F.regexp_replace(F.lower(name), r"\s+", " "), "^ | $", "")
    return F.when(text != "", text)


def _shortened(text: Column) -> Column:
    """Hashes of the text and of what is left of it without one or two of its characters."""
    size = F.char_length(text)
    drop = lambda t, at: F.concat(F.substring(t, F.lit(1), at - 1), F.substring(t, at + 1, F.char_length(text)))
    # Dropping at size + 1 drops nothing, so this covers none, one and two.
    twice = F.transform(F.sequence(F.lit(1), size + 1), lambda i: F.transform(F.sequence(i, size + 1), lambda j: F.xxhash64(drop(drop(text, j), i))))
    return F.array_distinct(F.flatten(twice))


def hospital_twins(dim_hospital: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every hospital that others of its city and state resemble, with the group they form.

    City and state must be equal and names within two edits, all without regard
    to case and spacing; links carry over.  A hospital without a name, city or
    state has no twin.
    """
    known = dim_hospital.select("provider_id", "hospital_name", "city", "state", _plain("hospital_name").alias("_name"), _plain("city").alias("_city"), _plain("state").alias("_state"))
    known = store(known.where("_name is not null and _city is not null and _state is not null"))
    # Equal names are one spelling, named by its smallest id.
    spellings = store(known.groupBy("_name", "_city", "_state").agg(F.min("provider_id").alias("id")))
    several = spellings.groupBy("_city", "_state").agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    keys = spellings.join(several, ["_city", "_state"]).select("id", "_name", F.explode(_shortened(F.col("_name"))).alias("_left"), "_city", "_state")
    keys = store(keys)
    other = keys.select(F.col("id").alias("other"), F.col("_name").alias("_other_name"), "_left", "_city", "_state")
    close = F.levenshtein("_name", "_other_name", MOST_EDITS) >= 0
    links = keys.join(other, ["_left", "_city", "_state"]).where((F.col("id") < F.col("other")) & close).select(F.col("id").alias("a"), F.col("other").alias("b")).distinct()
    groups = smallest_connected(store(links), store)
    placed = (known.join(spellings, ["_name", "_city", "_state"]).join(groups, "id", "left")
              .select("provider_id", F.coalesce("group_id", "id").alias("group_id"), "hospital_name", "city", "state"))
    sizes = placed.groupBy("group_id").agg(F.count("*").alias("ids")).where("ids > 1")
    return placed.join(sizes, "group_id").select("provider_id", "group_id", "ids", "hospital_name", "city", "state")
