"""Benchmark items inside documents: MinHash containment search by item size.

An item of thirty words fills a hundredth of a long document, so comparing
signatures of both sides finds nothing.  Containment needs a sample of the
short side only: each item keeps its few smallest shingle hashes, and a
document that holds most of the item holds nearly all of them.  Items are
grouped by size, doubling from class to class; the largest hash that a class
keeps is its cut-off, and document shingles above it are never looked up for
that class, the longer its items the fewer.  Documents that hold a kept
shingle are candidates, and all shingles of the item are then counted in them.
An item of fewer than five words is one run of all its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.tables import saved, text_or_empty

WORDS_PER_SHINGLE = 5
KEPT_HASHES = 6
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
# Scripts that are written without spaces between words; all lie above U+0E00, which is quick to test first.
UNSPACED = r"([\x{0E00}-\x{3FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]])"


def words_of(text: Column) -> Column:
    """Lower-case words: runs of letters and digits, and single characters of scripts without spaces."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), UNSPACED, " $1 "), BETWEEN_WORDS), "")


def shingle_hashes(words: str, size: int = WORDS_PER_SHINGLE) -> Column:
    """Hash of every run of ``size`` words, in text order; empty if there are fewer."""
    starts = F.sequence(F.lit(0), F.size(words) - size)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(F.col(words), i + k) for k in range(size))))
    return F.when(F.size(words) >= size, hashes).otherwise(F.array().cast("array<bigint>"))


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold at least ``threshold`` of an item's distinct five-word shingles.

    Returns the document's id, ``item_id``, ``containment`` (0 to 1) and
    ``shared`` shingles, one row per document id and item; rows that share an
    id are one document.  Whole texts are searched.  An item of fewer than
    five words is found where all its words follow one another.  Texts without
    words, NULL ones too, match nothing on either side; an empty table on
    either side gives no rows.
    """
    known = items.select(F.col(item_id_col).alias("item_id"), words_of(text_or_empty(item_text_col)).alias("words"))
    short = range(1, WORDS_PER_SHINGLE)
    runs = F.coalesce(*(F.when(F.size("words") == n, shingle_hashes("words", n)) for n in short), shingle_hashes("words"))
    known = known.where(F.size("words") > 0).select("item_id", F.size("words").alias("length"), F.array_distinct(runs).alias("shingles"))
    # Short items have a class for each number of words, below 0.
    known = saved(known.withColumn("size_class", F.when(F.col("length") < WORDS_PER_SHINGLE, -F.col("length"))
                                   .otherwise(F.floor(F.log2(F.size("shingles")))).cast("int"))
                  .withColumn("sample", F.slice(F.array_sort("shingles"), 1, KEPT_HASHES)), "item-shingles")
    # One row per doubling of the item size, so at most about thirty, and four of short items.
    cuts = known.groupBy("size_class").agg(F.max(F.element_at("sample", -1)).alias("cut")).collect()
    samples = known.select("item_id", "size_class", F.explode("sample").alias("hash"))

    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    lengths = [WORDS_PER_SHINGLE, *(n for n in short if any(r["size_class"] == -n for r in cuts))]

    def shingled(some: DataFrame) -> DataFrame:
        runs = F.concat(*(shingle_hashes("words", n) for n in lengths))
        return some.select("id", words_of(F.col("text")).alias("words")).select("id", runs.alias("shingles"))

    highest = max((r["cut"] for r in cuts), default=None)
    low = shingled(texts).select("id", F.explode(F.filter("shingles", lambda h: h <= F.lit(highest).cast("long"))).alias("hash"))
    looked_up = F.array_compact(F.array(*(F.when(F.col("hash") <= r["cut"], r["size_class"]) for r in cuts),
                                        F.lit(None).cast("int")))
    hits = low.select("id", "hash", F.explode(looked_up).alias("size_class")).join(samples, ["size_class", "hash"])
    candidates = saved(hits.select("id", "item_id").distinct(), "leak-candidates")

    wanted = candidates.select(F.col("id").alias("wanted")).distinct()
    again = shingled(texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi"))
    found = (again.join(candidates.withColumnRenamed("id", "wanted"), F.col("id").eqNullSafe(F.col("wanted")))
             .join(known.select("item_id", F.col("shingles").alias("item")), "item_id")
             .select("id", "item_id", F.size(F.array_intersect("item", "shingles")).alias("shared"), F.size("item").alias("size")))
    return (found.where(F.col("shared") >= threshold * F.col("size"))
            .groupBy("id", "item_id").agg(F.max("shared").alias("shared"), F.max("size").alias("size"))
            .select(F.col("id").alias(id_col), "item_id", (F.col("shared") / F.col("size")).alias("containment"), "shared"))
