"""Near copies of documents by order MinHash, verified by banded alignment.

A text is its five-word shingles in order, each labelled with how often it
came before, so that no two are equal.  A sketch picks the few labelled
shingles that a hash function puts lowest and keeps them in text order: texts
share it when they hold the same passages in the same order.  Texts with a
common sketch are candidates.  Candidates are aligned: matching shingles
count if they follow one another in both texts and lie within the band of
shifts that the wanted similarity allows.

Texts with the same words are one text throughout.  In a bucket of up to
``SMALL_BUCKET`` texts all are compared.  In larger ones each text is compared
with the bucket's hubs, the texts that meet most others over all sketches (the
original of a family of copies is one).  What links do not join then mostly
shares a passage that many texts hold.  These texts meet again by their rarest
shingles: of ``n``, the ``n - ceil(0.8 n) + 1`` rarest are enough, as two texts
of similarity 0.8 must share one of them.  So no link is lost, and texts with
nothing but a common passage in common do not meet.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.benchmark_leaks import words_of
from carestar.llm.tables import saved, text_or_empty

WORDS_PER_SHINGLE = 5
SKETCHES, SHINGLES_PER_SKETCH = 16, 4  # at similarity 0.8, 2 pairs in 10,000 share no sketch
SMALL_BUCKET = 16
ROWS_AT_ONCE = 500
HUBS = 2
ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
HALF = np.uint64(32)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> HALF)) * ODD[3]
    x = (x ^ (x >> HALF)) * ODD[4]
    return x ^ (x >> HALF)


def labelled_shingles(words: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the shingles of each text, in text order, all different within a text.

    ``words`` holds the word hashes of all texts, text k from ``ends[k]`` to
    ``ends[k + 1]``.  A text of fewer than five words is one shingle.
    """
    words = np.r_[words.view(np.uint64), np.zeros(WORDS_PER_SHINGLE, np.uint64)]
    size = len(words) - WORDS_PER_SHINGLE
    runs = _mix(sum(words[k:k + size] * ODD[k] for k in range(WORDS_PER_SHINGLE)))
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        if b - a < WORDS_PER_SHINGLE:
            yield _mix(np.array([words[a:b] @ ODD[:b - a]])) if b > a else runs[:0]
            continue
        out = runs[a:b - WORDS_PER_SHINGLE + 1]
        order = np.argsort(out, kind="stable")
        ranked = out[order]
        again = np.flatnonzero(ranked[1:] == ranked[:-1]) + 1
        if len(again):
            before = np.zeros(len(out), np.int64)
            before[again] = 1
            seen = np.cumsum(before)  # repeats so far, less those of earlier shingles
            seen -= np.maximum.accumulate(np.where(before == 0, seen, 0))
            out = out.copy()
            out[order[again]] = _mix(ranked[again] + seen[again].astype(np.uint64) * ODD[0])
        yield out


def order_sketches(shingles: np.ndarray, sketches: int, size: int) -> np.ndarray:
    """One hash per sketch of the ``size`` lowest shingles under its hash function, in text order."""
    seeds = _mix(np.arange(1, sketches + 1, dtype=np.uint64) * ODD[0])
    out, at_once = [], max(1, (1 << 20) // len(shingles))
    for k in range(0, sketches, at_once):
        some = seeds[k:k + at_once, None]
        if len(shingles) > size:
            lowest = np.argpartition((shingles ^ some) * ODD[1], size - 1, axis=1)[:, :size]
            lowest.sort(axis=1)
            picked = shingles[lowest]
        else:
            picked = np.broadcast_to(shingles, (len(some), len(shingles)))
        key = np.zeros(len(some), np.uint64)
        for column in picked.T:
            key = _mix(key * ODD[2] + column)
        out.append(key)
    return np.concatenate(out).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Shingles that align over all shingles of two texts; 0 if that is below ``threshold`` for sure."""
    total = len(a) + len(b)
    needed = threshold * total / (1 + threshold)
    if min(len(a), len(b)) < needed - 1e-9:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = total - 2 * needed
    near = np.abs(i - j) <= band + 1e-9
    i, j = i[near], j[near]
    if len(i) < needed - 1e-9:
        return 0.0
    j = j[np.argsort(i)]
    length = len(j)
    if length > 1 and (np.diff(j) < 0).any():  # longest run of matches in the same order
        ends: list[int] = []
        for x in j.tolist():
            k = bisect_left(ends, x)
            ends[k:k + 1] = [x]
        length = len(ends)
    return length / (total - length)


def _word_hashes(text_col: str) -> Column:
    return F.transform(words_of(text_or_empty(text_col)), lambda w: F.xxhash64(w))


def _words_id(words: Column) -> Column:
    """Identity of a text's words; NULL if it has none."""
    return F.when(F.size(words) > 0, F.xxhash64(F.size(words), words, F.hash(words)))


def _hashed_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: id, word hashes, and ``text``, the identity of its words."""
    rows = docs.select(F.col(id_col).alias("id"), _word_hashes(text_col).alias("words"))
    return rows.select("id", "words", _words_id(F.col("words")).alias("text"))


def _by_text(rows: DataFrame, column: str, schema: str, what: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Replace the word hashes in ``words`` by what a function makes of the text's shingles."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, len(b), ROWS_AT_ONCE)):
            words = batch.column("words")
            flat = words.flatten().to_numpy()
            ends = np.r_[0, np.cumsum(words.value_lengths().to_numpy())]
            out = [what(x) if len(x) else None for x in labelled_shingles(flat, ends)]
            others = [c for c in batch.schema.names if c != "words"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(out, pa.list_(pa.int64()))],
                                             [*others, column])

    return rows.mapInArrow(made, schema)


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs of texts (``a``, ``b``) whose shingles align well enough."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            kept = [aligned_similarity(left[k].values.to_numpy(), right[k].values.to_numpy(), threshold) >= threshold
                    for k in range(len(batch))]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    joined = (pairs.join(texts.select(F.col("text").alias("a"), F.col("shingles").alias("left")), "a")
              .join(texts.select(F.col("text").alias("b"), F.col("shingles").alias("right")), "b"))
    return joined.select("a", "b", "left", "right").mapInArrow(align, "a long, b long")


def _unsettled(members: DataFrame, parts: DataFrame | None) -> DataFrame:
    """The buckets whose texts links don't join yet: ``bucket``, ``text``, ``part`` (its component so far) and ``size``."""
    if parts is None:
        members = members.select("bucket", "text", F.col("text").alias("part"))
    else:
        members = (members.join(parts.withColumnRenamed("vertex", "text"), "text", "left")
                   .select("bucket", "text", F.coalesce("root", "text").alias("part")))
    sizes = (members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("part").alias("low"), F.max("part").alias("high"))
             .where("low < high").select("bucket", "size"))
    return saved(members.join(saved(sizes, "near-buckets"), "bucket"), "near-members")


def _long_enough(a: str, b: str, threshold: float) -> Column:
    """Whether two numbers of shingles are close enough for the texts to be linked."""
    return F.least(a, b) >= threshold * F.greatest(a, b) - 1e-9


def _candidates(held: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs to compare, and the rows of large buckets that are left for later."""
    small = held.where(F.col("size") <= SMALL_BUCKET)
    side = lambda name: small.select("bucket", F.col("text").alias(name), F.col("part").alias(f"{name}_part"))
    outright = side("a").join(side("b"), "bucket").where("a < b and a_part != b_part")
    large = held.where(F.col("size") > SMALL_BUCKET).drop("size")
    met = held.where(F.col("size") > SMALL_BUCKET).groupBy("text").agg(F.sum("size").alias("met"))
    # Few texts apart from a large component settle the bucket once they have met it.
    alike = large.groupBy("bucket", "part").agg(F.count("*").alias("alike"))
    # Spark keeps the first few rows of each bucket before it shuffles them.
    first = Window.partitionBy("bucket").orderBy("alike", F.desc("met"), "text")
    chosen = saved(large.join(met, "text").join(alike, ["bucket", "part"]).withColumn("place", F.row_number().over(first))
                   .where(F.col("place") <= HUBS).select("bucket", F.col("text").alias("hub"), F.col("part").alias("hub_part")), "near-hubs")
    starred = large.join(chosen, "bucket").where("part != hub_part")
    pairs = outright.select("a", "b").unionByName(starred.select(F.least("hub", "text").alias("a"), F.greatest("hub", "text").alias("b")))
    rest = large.join(chosen.select("bucket", F.col("hub").alias("text")), ["bucket", "text"], "left_anti").select("bucket", "text")
    return pairs.distinct(), rest


def _rarest_in_common(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs of texts (``a``, ``b``) of different components that can reach ``threshold``.

    ``texts`` has ``text``, ``part`` and ``shingles``.  Shingles that one text
    alone holds come first in the order of rarity and can't be shared, so they
    only use up places.
    """
    held = saved(texts.select("text", "part", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")), "held-shingles")
    often = held.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    of_text = Window.partitionBy("text")
    alone = F.col("n") - F.count("*").over(of_text)
    ranked = held.join(often, "shingle").withColumns({"rank": F.row_number().over(of_text.orderBy("texts", "shingle")), "after": alone})
    ranked = ranked.withColumn("after", F.col("n") - F.col("after") - F.col("rank"))  # shingles that follow in the order of rarity
    keys = saved(ranked.where(F.col("after") >= F.ceil(threshold * F.col("n") - 1e-9) - 1).select("shingle", "text", "part", "n", "after"), "rarest-shingles")
    side = lambda name: keys.select("shingle", *(F.col(c).alias(f"{name}_{c}") for c in ("text", "part", "n", "after")))
    needed = threshold / (1 + threshold) * (F.col("a_n") + F.col("b_n")) - 1e-9
    # Two texts share no more than their first common shingle and what either has after it.
    after = F.least("a_after", "b_after")
    met = side("a").join(side("b"), "shingle").where("a_text < b_text and a_part != b_part").where(1 + after >= needed)
    # The rows of a pair are its first common shingles, so what it shares besides comes after the last of them.
    pairs = met.groupBy(F.col("a_text").alias("a"), F.col("b_text").alias("b"), "a_n", "b_n").agg(F.count("*").alias("shared"), F.min(after).alias("after"))
    return pairs.where(F.col("shared") + F.col("after") >= needed).select("a", "b")


def connected(edges: DataFrame) -> DataFrame:
    """Smallest vertex of each connected component: ``vertex``, ``root``, for the vertices of ``edges`` (``a``, ``b``)."""
    both = saved(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    roots = saved(both.groupBy(F.col("a").alias("vertex")).agg(F.least(F.min("b"), F.col("vertex")).alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("vertex", "b"), "b").groupBy(F.col("a").alias("vertex")).agg(F.min("root").alias("near"))
        moved = roots.join(near, "vertex").select("vertex", F.col("root").alias("was"), F.least("root", "near").alias("root"))
        # Also take the root's own root, which halves long chains.
        up = roots.select(F.col("vertex").alias("root"), F.col("root").alias("top"))
        moved = saved(moved.join(up, "root").select("vertex", "was", F.least("root", "top").alias("root")), "roots")
        roots = moved.select("vertex", "root")
        if moved.where("was != root").isEmpty():
            return roots


def near_copies(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class of near copies of every row: id, ``class_id`` (its smallest id), ``class_size``, ``kept`` and ``words_id``.

    Two texts are linked if at least ``threshold`` of their five-word shingles
    align; links make classes.  Case and punctuation don't count; texts of
    fewer than five words match only the same words.  A text without words
    (NULL, empty) is a class of its own.  ``kept`` marks the row that names its
    class, ``words_id`` tells texts with different words apart, for tables whose
    ids repeat.  A NULL id names a class only if all its ids are NULL.  An empty
    table gives no rows.
    """
    words = _hashed_words(docs, id_col, text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = saved(_by_text(words.withColumn("length", F.greatest(F.size("words") - WORDS_PER_SHINGLE + 1, F.lit(1))), "sketches",
                          f"id {kind}, text long, length int, sketches array<long>",
                          lambda x: order_sketches(x, SKETCHES, SHINGLES_PER_SKETCH)), "sketches")
    texts = saved(rows.where("text is not null").groupBy("text").agg(
        F.first("sketches").alias("sketches"), F.first("length").alias("length"), F.min("id").alias("first_id"), F.count("*").alias("copies")), "near-texts")

    def shingles_of(some: DataFrame) -> DataFrame:
        """``shingles`` of ``some`` texts, once for each."""
        wanted = saved(some.distinct(), "wanted-texts")  # its size is then known, and small ones spare the words a shuffle
        once = words.join(wanted, "text", "left_semi").select("text", "words").dropDuplicates(["text"])
        return saved(_by_text(once, "shingles", "text long, shingles array<long>", lambda x: x.view(np.int64)), "near-shingles")

    def linked(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
        return saved(_verified(pairs, shingles, threshold), "near-links")

    buckets = (texts.select("text", F.posexplode("sketches").alias("k", "sketch"))
               .select(F.xxhash64("k", "sketch").alias("bucket"), "text"))
    pairs, rest = _candidates(_unsettled(buckets, None))
    lengths = texts.select("text", "length")
    pairs = (pairs.join(lengths.select(F.col("text").alias("a"), F.col("length").alias("a_n")), "a")
             .join(lengths.select(F.col("text").alias("b"), F.col("length").alias("b_n")), "b"))
    pairs = saved(pairs.where(_long_enough("a_n", "b_n", threshold)).select("a", "b"), "near-pairs")
    links = linked(pairs, shingles_of(pairs.select(F.explode(F.array("a", "b")).alias("text"))))
    parts = connected(links)
    left = saved(_unsettled(rest, parts).select("text", "part").distinct(), "near-left")
    if not left.isEmpty():
        shingles = shingles_of(left.select("text"))
        pairs = saved(_rarest_in_common(left.join(shingles, "text"), threshold).join(pairs, ["a", "b"], "left_anti"), "near-pairs")
        parts = connected(links.unionByName(linked(pairs, shingles)))
    classes = (texts.select("text", F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "text").alias("first"), "copies")
               .join(parts.withColumnRenamed("vertex", "text"), "text", "left").withColumn("root", F.coalesce("root", "text")))
    merged = saved(classes.groupBy("root").agg(F.min("first").alias("first"), F.sum("copies").alias("class_size")), "near-classes")
    named = saved(classes.select("text", "root").join(merged, "root").select(
        "text", F.col("first.first_id").alias("class_id"), "class_size", (F.col("first.text") == F.col("text")).alias("kept")), "near-named")
    kept = F.col("kept") & F.col("id").eqNullSafe(F.col("class_id"))
    alone = rows.where("text is null").select("id", F.col("id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("kept"), "text")
    return (rows.join(named, "text").select("id", "class_id", "class_size", kept.alias("kept"), "text").unionByName(alone)
            .withColumnRenamed("id", id_col).withColumnRenamed("text", "words_id"))


def without_near_copies(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class of near copies, with all columns of ``docs``.

    The one with the smallest id stays, a NULL id only if there is no other.
    Rows are told apart by id and words, so ids may repeat or be NULL; rows
    that repeat both stay together.
    """
    dropped = saved(near_copies(docs, threshold, id_col, text_col).where("not kept").select(F.col(id_col).alias("_id"), F.col("words_id").alias("_words_id")).distinct(), "near-dropped")
    same_id = docs[id_col].eqNullSafe(dropped["_id"])
    # Only rows with the id of a dropped one need a look at their words.
    looked_up = docs.join(dropped.select("_id").distinct(), same_id, "left_semi").withColumn("_own_words_id", _words_id(_word_hashes(text_col)))
    left = looked_up.join(dropped, looked_up[id_col].eqNullSafe(dropped["_id"]) & (F.col("_own_words_id") == F.col("_words_id")), "left_anti")
    return docs.join(dropped, same_id, "left_anti").unionByName(left.select(*docs.columns))
