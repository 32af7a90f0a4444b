"""Prefix trie of conversations, some of which continue the head of another.

A conversation's prefix has a fingerprint: the product of its turns in a
monoid, where a turn is the map ``x -> x * BASE + turn`` modulo a prime and the
empty prefix is 0.  Products join, so the prefixes of a conversation that
continues another one's head follow from that head's product and its own turns'
products; its text is never put together.

Equal prefixes make a node.  Fingerprints only gather them: a node's rows must
also agree on the fingerprint of the prefix one turn shorter and on the digest
of the stored turn that they refer to.  If two different prefixes ever share a
fingerprint, the trie is built again with another base.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.in_order import folded, running
from carestar.llm.tables import saved, text_or_empty

PRIME = (1 << 61) - 1


def join_products(first: tuple[int, int, int], then: tuple[int, int, int]) -> tuple[int, int, int]:
    """Number of turns, power of the base and product of two runs of turns, one after the other."""
    return first[0] + then[0], first[1] * then[1] % PRIME, (first[2] * then[1] + then[2]) % PRIME


def turns_of(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, the turn's digest ``said`` and its ``chars``; NULL role or text is empty."""
    role, text = text_or_empty("role"), text_or_empty("text")
    # The length of the role keeps role and text apart.
    said = F.unhex(F.sha2(F.concat_ws(":", F.char_length(role).cast("string"), role, text).cast("binary"), 256))
    return conversations.where("conv_id is not null").select("conv_id", "turn", said.alias("said"), F.char_length(text).cast("long").alias("chars"))


def fingerprinted(turns: DataFrame, heads: DataFrame, base: int) -> DataFrame:
    """One row per conversation and prefix with a turn: ``conv_id``, ``depth``, ``node``, ``above``, ``said``, ``chars``.

    ``node`` is the prefix's fingerprint, ``above`` that of the prefix one turn shorter.
    """
    mark = F.pmod(F.xxhash64("said"), F.lit(PRIME))
    rows = turns.select("*", mark.alias("mark"), F.lit(1).cast("long").alias("n"), F.lit(base).cast("long").alias("power"), mark.alias("product"))
    own = saved(running(rows, "conv_id", ["turn", "said"], ["n", "power", "product"], join_products)
                .select("conv_id", "said", "chars", "mark", "n", "product"), "turn-products")

    sources = own.select(F.col("conv_id").alias("base_id"), "said", "chars", "mark", "n", "product")
    borrowed = saved(heads.join(sources, "base_id").where("n <= head")
                     .select("conv_id", F.col("n").alias("depth"), "product", "mark", "said", "chars"), "borrowed-turns")
    joints = (heads.select("conv_id", "head")
              .join(borrowed.groupBy("conv_id").agg(F.max("depth").alias("shared"), F.max_by("product", "depth").alias("left")), "conv_id", "left")
              .join(own.join(heads.select("conv_id", "head"), "conv_id").where("n = head").select("conv_id", F.col("product").alias("cut")), "conv_id", "left"))
    joints = saved(joints.na.fill(0, ["shared", "left", "cut"]), "joints")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        under = pow(base, -1, PRIME)
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("product", "mark", "steps", "left", "cut"))
            # Turns after the cut: their own product, moved from behind ``cut`` to behind ``left``.
            nodes = [(p + (left - cut) * pow(base, steps, PRIME)) % PRIME if left != cut else p for p, _, steps, left, cut in zip(*columns, strict=True)]
            above = [(node - mark) * under % PRIME for node, mark in zip(nodes, batch.column("mark").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("depth"), pa.array(nodes, pa.int64()), pa.array(above, pa.int64()),
                                              batch.column("said"), batch.column("chars")], ["conv_id", "depth", "node", "above", "said", "chars"])

    zero = F.lit(0).cast("long")
    after = (own.join(joints, "conv_id", "left").where("head is null or n > head")
             .select("conv_id", (F.col("n") - F.coalesce("head", zero) + F.coalesce("shared", zero)).alias("depth"), "product", "mark", "said", "chars",
                     (F.col("n") - F.coalesce("head", zero)).alias("steps"), F.coalesce("left", zero).alias("left"), F.coalesce("cut", zero).alias("cut")))
    before = borrowed.select("*", zero.alias("steps"), zero.alias("left"), zero.alias("cut"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return saved(after.unionByName(before).mapInArrow(joined, f"conv_id {kind}, depth long, node long, above long, said binary, chars long"), "prefixes")


class PrefixTrie:
    """The trie of all conversations in a table of turns (``conv_id``, ``turn``, ``role``, ``text``).

    ``heads`` (``conv_id``, ``base_id``, ``head``; no conversation twice) names
    conversations that begin with the first ``head`` turns of ``base_id`` (all
    if it has fewer, none if it is not in the table) in place of their own
    first ``head``.  Turns are ordered by ``turn``, NULL first, then by digest.
    NULL role or text is empty; rows without a conversation id are left out;
    repeated rows are turns like others.  An empty table has no nodes.
    """

    def __init__(self, conversations: DataFrame, heads: DataFrame):
        turns = turns_of(conversations)
        heads = heads.select("conv_id", "base_id", F.col("head").cast("long").alias("head"))
        for attempt in count(1):
            base = int.from_bytes(hashlib.sha256(str(attempt).encode()).digest()[:7])
            self.prefixes = fingerprinted(turns, heads, base)
            self._grouped = saved(self.prefixes.groupBy("depth", "node", "above", "said").agg(
                F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("chars").alias("chars")), "prefix-groups")
            if self._grouped.groupBy("depth", "node").count().where("count > 1").isEmpty():
                break
        self._conversations = saved(turns.groupBy("conv_id").agg(F.count("*").alias("turns")), "trie-conversations")

    def nodes(self) -> DataFrame:
        """One row per distinct prefix, the empty one included.

        ``depth`` and ``node`` (fingerprint) name it; ``conv_id`` is the
        smallest of its ``n_convs`` conversations, ``parent_conv_id`` that of
        the prefix one turn shorter.  ``n_leaves`` counts the childless nodes
        of its subtree; ``saved_chars`` are the characters that its subtree's
        turns would take again if each conversation were stored in full.
        """
        children = self._grouped.groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("node")).agg(F.count("*").alias("n_children"))
        groups = self._grouped.drop("said").join(children, ["depth", "node"], "left").na.fill(0, ["n_children"])
        spare = ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars")
        groups = groups.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_chars": spare})
        # The smallest conversation owns a node, so it owns the lower end of its path: what a
        # subtree holds is what its conversations own, less what the owner has above the node.
        groups = groups.withColumns({"own_leaves": F.col("n_leaves"), "own_saved": F.col("saved_chars")})
        owned = saved(running(groups, "conv_id", ["depth"], ["n_leaves", "saved_chars"], lambda a, b: (a[0] + b[0], a[1] + b[1])), "owned-nodes")
        totals = saved(owned.groupBy("conv_id").agg(F.max("n_leaves").alias("leaves"), F.max("saved_chars").alias("chars")), "owned-totals")
        below = self.prefixes.select("conv_id", "depth", "node").join(totals, "conv_id").groupBy("depth", "node").agg(
            F.sum("leaves").alias("leaves"), F.sum("chars").alias("all_chars"))
        parents = self._grouped.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
        inner = (owned.join(below, ["depth", "node"]).join(parents, ["depth", "above"], "left")
                 .select("depth", "node", "conv_id", "parent_conv_id", "n_convs", "n_children",
                         (F.col("leaves") - F.col("n_leaves") + F.col("own_leaves")).alias("n_leaves"),
                         (F.col("all_chars") - F.col("saved_chars") + F.col("own_saved")).alias("saved_chars")))
        # The empty prefix holds every conversation; its row is made of totals.
        everyone = self._conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).first()
        if not everyone["n_convs"]:
            return inner
        all_owned = totals.agg(F.sum("leaves").alias("leaves"), F.sum("chars").alias("chars")).first()
        first = self._grouped.where("depth = 1").count()
        root = self._conversations.sparkSession.createDataFrame(
            [(0, 0, everyone["conv_id"], None, everyone["n_convs"], first, all_owned["leaves"] or 1, all_owned["chars"] or 0)], inner.schema)
        parent = F.when(F.col("depth") > 1, F.col("parent_conv_id")).otherwise(F.lit(everyone["conv_id"]))
        return inner.withColumn("parent_conv_id", parent).unionByName(root)

    def ends(self) -> DataFrame:
        """The node (``depth``, ``node``) that each conversation ends at, by ``conv_id``."""
        last = self.prefixes.groupBy("conv_id").agg(F.max_by(F.struct("depth", "node"), "depth").alias("last"))
        return self._conversations.select("conv_id").join(last, "conv_id", "left").select(
            "conv_id", F.coalesce("last.depth", F.lit(0)).alias("depth"), F.coalesce("last.node", F.lit(0)).alias("node"))


def joined_digest(texts: Iterator[str], separator: str) -> tuple[str]:
    """SHA-256 of texts joined by a separator, in lower-case hexadecimal."""
    digest = hashlib.sha256()
    for k, text in enumerate(texts):
        digest.update((separator + text if k else text).encode())
    return (digest.hexdigest(),)


def node_report(trie: PrefixTrie) -> DataFrame:
    """The nodes of a trie, with a digest of the ids that end there in place of their fingerprint."""
    ends = trie.ends().withColumn("id", F.col("conv_id").cast("string"))
    digests = saved(folded(ends, ["depth", "node"], ["conv_id"], "id", lambda ids: joined_digest(ids, ","), "ends_sha256 string"), "end-digests")
    nobody = F.lit(hashlib.sha256().hexdigest())
    return trie.nodes().join(digests, ["depth", "node"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
