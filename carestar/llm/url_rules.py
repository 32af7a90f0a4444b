"""Verdicts on URLs from allow and block rules, by hashed host and path expressions.

A rule names a host and a path; it fits that host, all its subdomains and all
paths that start with its own.  Every URL is expanded into the expressions
that could fit (suffixes of its host with prefixes of its path, of the sizes
that rules have), these meet the rules on a short hash, and full digests
settle the matches.  The longest fitting rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT_HASH_HEX = 8  # hexadecimal digits of the digest that are joined on


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row: id, ``host``, ``path``, the deciding ``rule`` or NULL, and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  The longest rule that
    fits wins, counted over host and path; at the same length the longer host,
    then ``block``.  A URL that no rule fits gets the verdict ``otherwise``.
    A NULL URL, or one without ``://``, has an empty host and path and fits no
    rule.  Repeated rows each get their row; other columns are not read.
    """
    digest = lambda host, path: F.sha2(F.concat(host, F.lit("\n"), path).cast("binary"), 256)
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    listed = (rules.select("host", "path", "verdict", digest(F.col("host"), F.col("path")).alias("digest"))
              .select(F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_length"), "digest",
                      F.substring("digest", 1, SHORT_HASH_HEX).alias("short")))
    # Prefixes and suffixes are needed only at the sizes that rules have: few, and none larger than the largest rule.
    lengths = [r[0] for r in rules.select(F.length("path")).where("path is not null").distinct().collect()]
    depths = [r[0] for r in rules.where("host is not null").select(F.size(F.split("host", r"\."))).distinct().collect()]

    suffixes = F.array_compact(F.array(*(F.when(F.col("labels") >= n, F.substring_index("host", ".", -n)) for n in depths),
                                       F.lit(None).cast("string")))
    targets = urls.where("host != ''").select("host", "path").distinct().withColumn("labels", F.size(F.split("host", r"\.")))
    prefixes = F.array_compact(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths),
                                       F.lit(None).cast("string")))
    expressions = (targets.select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
                   .select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
                   .select("host", "path", digest(F.col("suffix"), F.col("prefix")).alias("full"))
                   .withColumn("short", F.substring("full", 1, SHORT_HASH_HEX)))
    rank = F.struct(F.length("rule"), "host_length", F.col("verdict") == "block")
    best = (expressions.join(listed, "short").where(F.col("full") == F.col("digest"))
            .groupBy("host", "path").agg(F.max(F.struct(rank.alias("rank"), "rule", "verdict")).alias("best")))
    return (urls.join(best, ["host", "path"], "left")
            .select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
