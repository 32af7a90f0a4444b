"""Exact copies of texts, found by two passes over a Bloom filter.

The first pass sets cells of a filter of fixed size and keeps the cells that
were set more than once.  The second pass looks every text up: a text with a
cell that was set once has no copy and passes straight through; only the
others are shuffled by their full digest and compared.  The filter's size
does not depend on the data, so sending it to every task is safe; a corpus
that fills it only shuffles more rows, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.tables import saved, text_or_empty

WHITE_SPACE = r"[\x20\x09-\x0D]+"
FILTER_BITS = 1 << 27  # 16 MB sent to each executor at most


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its white space, in lower-case hexadecimal."""
    return F.sha2(F.regexp_replace(text, WHITE_SPACE, "").cast("binary"), 256)


def _cells(digest: str, bits: int) -> list[Column]:
    """The cells of a digest, one for each of the filter's two hash functions, counted from 1."""
    return [F.pmod(F.xxhash64(F.lit(k), F.col(digest)), F.lit(bits)) + 1 for k in range(2)]


def repeated_cells(digests: DataFrame, digest: str, bits: int = FILTER_BITS) -> DataFrame:
    """The filter: bit maps (``bucket``, ``bits``) of the cells that were set more than once."""
    cells = digests.select(F.explode(F.array(*_cells(digest, bits))).alias("cell"))
    often = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    return (often.groupBy(F.bitmap_bucket_number("cell").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")))


def with_repeated(rows: DataFrame, cells: DataFrame, digest: str, bits: int = FILTER_BITS) -> DataFrame:
    """Add ``_repeated``: false only if no other row has this digest."""
    out = rows
    for k, cell in enumerate(_cells(digest, bits)):
        held = F.broadcast(cells.select(F.col("bucket").alias(f"_bucket{k}"), F.col("bits").alias(f"_bits{k}")))
        at = F.bitmap_bit_position(cell)
        byte = F.conv(F.hex(F.substring(f"_bits{k}", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        out = (out.join(held, F.bitmap_bucket_number(cell) == F.col(f"_bucket{k}"), "left")
               .withColumn(f"_set{k}", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)))
               .drop(f"_bucket{k}", f"_bits{k}"))
    return out.withColumn("_repeated", F.col("_set0") & F.col("_set1")).drop("_set0", "_set1")


class Copies:
    """Groups of equal texts in a table of documents.

    Texts are equal when they are identical without white space; NULL counts
    as empty.  Of each group the row with the most characters stays, then the
    one with the smallest id (a NULL id before all others).  Rows that repeat
    both id and text are one document: ``marks`` gives them the same marks,
    ``without_copies`` keeps one of them.
    """

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS):
        self._docs, self._id, self._text, self._bits = docs, id_col, text_col, filter_bits
        text = text_or_empty(text_col)
        self._prints = saved(docs.select(F.col(id_col).alias("id"), F.char_length(text).alias("chars"),
                                         text_digest(text).alias("digest")), "text-digests")
        self._cells = saved(repeated_cells(self._prints, "digest", filter_bits), "text-filter")
        repeated = with_repeated(self._prints, self._cells, "digest", filter_bits).where("_repeated")
        self._groups = saved(
            repeated.groupBy("digest").agg(F.count("*").alias("group_size"),
                                           F.min(F.struct(-F.col("chars"), F.col("id"))).alias("first"))
            .select("digest", "group_size", F.col("first.id").alias("keep_id"), (-F.col("first.col1")).alias("keep_chars")),
            "text-groups")

    def marks(self) -> DataFrame:
        """Per row: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the text without white space."""
        rows = with_repeated(self._prints, self._cells, "digest", self._bits)
        alone = rows.where(~F.col("_repeated")).select(
            "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
        copies = rows.where("_repeated").join(self._groups, "digest").select(
            "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
        return alone.unionByName(copies).withColumnsRenamed({"id": self._id, "digest": "text_sha256"})

    def without_copies(self) -> DataFrame:
        """The documents, all columns, with one row of each group of equal texts."""
        rows = self._docs.withColumn("_digest", text_digest(text_or_empty(self._text)))
        rows = with_repeated(rows, self._cells, "_digest", self._bits)
        alone = rows.where(~F.col("_repeated")).select(*self._docs.columns)
        groups = self._groups.select(F.col("digest").alias("_digest"), F.col("keep_id").alias("_keep_id"),
                                     F.col("keep_chars").alias("_keep_chars"))
        stays = (rows["_digest"] == groups["_digest"]) & rows[self._id].eqNullSafe(groups["_keep_id"]) & (
            F.char_length(text_or_empty(self._text)) == groups["_keep_chars"])
        kept = rows.where("_repeated").drop("_repeated").join(groups, stays).drop(groups["_digest"])
        return alone.unionByName(kept.dropDuplicates(["_digest"]).select(*self._docs.columns))
