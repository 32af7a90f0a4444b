"""Repairs the structure of conversations at least cost, with an audit of every edit.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  A turn can be faulty: blank, a duplicate of
an earlier one, or truncated (it doesn't end a sentence); its first fault in
this order counts.  Edits, by the letters of the audit:

==  ======================================  ====
K   keep the turn                            0
R   give it the role user or assistant       3
D   delete it; the only way for blank and    4
    duplicate turns
I   insert an empty user's or assistant's    3
    turn
==  ======================================  ====

A truncated turn that isn't deleted costs 3 more.  Of the cheapest repairs the
one whose audit comes first in ASCII order is taken.

The search goes turn by turn and keeps the best audit for each state that a
conversation can be in.  Audits share their beginnings: each is a chain of
edits, linked to the one before and to one far back, so that any depth is
reached in a logarithmic number of steps.  A rolling hash in each link finds
where two equally cheap audits part, and equal hashes are checked by the links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.in_order import folded, running
from carestar.llm.prefix_trie import joined_digest
from carestar.llm.tables import saved, text_or_empty

PRIME, BASE = (1 << 61) - 1, 1_000_003
WHITE_SPACE = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
# States: nothing yet, after the system's turn, after a user's, after an assistant's.
FOLLOWS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
SOUND = (0, 3)
LEGAL = {"su", "ua", "au"}
AUDIT = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"
ROWS_AT_ONCE = 10_000


class Edit:
    """The last edit of an audit, linked to those before it."""

    __slots__ = ("before", "depth", "far", "hash", "letter")

    def __init__(self, before: Edit | None, letter: str):
        self.before, self.letter = before, letter
        if before is None:
            self.depth, self.hash, self.far = 0, 0, self
        else:
            self.depth = before.depth + 1
            self.hash = (before.hash * BASE + ord(letter)) % PRIME
            far = before.far
            self.far = far.far if before.depth - far.depth == far.depth - far.far.depth else before

    def at(self, depth: int) -> Edit:
        edit = self
        while edit.depth > depth:
            edit = edit.far if edit.far.depth >= depth else edit.before
        return edit

    def letters(self) -> str:
        out, edit = [], self
        while edit.before is not None:
            out.append(edit.letter)
            edit = edit.before
        return "".join(reversed(out))


def same(one: Edit, other: Edit) -> bool:
    """Whether two audits of the same length are equal."""
    if one.hash != other.hash:
        return False
    while one is not other:  # equal audits soon meet in a shared link
        if one.letter != other.letter:
            return False
        one, other = one.before, other.before
    return True


def comes_first(one: Edit, other: Edit) -> bool:
    """Whether an audit is before another in ASCII order."""
    depth = min(one.depth, other.depth)
    a, b = one.at(depth), other.at(depth)
    if same(a, b):
        return one.depth < other.depth
    while not same(a.before, b.before):
        a, b = (a.before, b.before) if same(a.far, b.far) else (a.far, b.far)
    return a.letter < b.letter


def cheapest_audit(turns: Iterator[str]) -> tuple[int, int, int, int, int, str]:
    """Counts of blank, duplicate, truncated turns and illegal neighbours, then cost and audit.

    A turn is two letters: the first of its role (``x`` for others than s, u
    and a), then ``b``, ``d``, ``t`` for its fault or ``k`` for none.
    """
    counts, illegal, previous = dict.fromkeys("bdtk", 0), 0, None
    best: dict[int, tuple[int, Edit]] = {}

    def offer(into: dict[int, tuple[int, Edit]], state: int, cost: int, before: Edit, letter: str) -> bool:
        known = into.get(state)
        if known and known[0] < cost:
            return False
        edit = Edit(before, letter)
        if known and known[0] == cost and not comes_first(edit, known[1]):
            return False
        into[state] = cost, edit
        return True

    def insert() -> None:
        """Reach further states by inserted turns, the cheapest first."""
        waiting = set(best)
        while waiting:
            state = min(waiting, key=lambda s: best[s][0])
            waiting.remove(state)
            for role in "ua":
                after = FOLLOWS[role].get(state)
                if after is not None and offer(best, after, best[state][0] + INSERT, best[state][1], "I"):
                    waiting.add(after)

    best[0] = 0, Edit(None, "")
    insert()
    for role, fault in turns:
        counts[fault] += 1
        illegal += previous is not None and previous + role not in LEGAL
        previous, last, best = role, best, {}
        for state, (cost, edit) in last.items():
            offer(best, state, cost + DELETE, edit, "D")
            if fault in "tk":
                more = TRUNCATED if fault == "t" else 0
                if (after := FOLLOWS.get(role, {}).get(state)) is not None:
                    offer(best, after, cost + more, edit, "K")
                offer(best, 3 if state == 2 else 2, cost + REROLE + more, edit, "R")
        insert()
    cost, edit = best[SOUND[0]] if SOUND[0] in best else best[SOUND[1]]
    for state in SOUND:
        if state in best and (best[state][0] < cost or best[state][0] == cost and comes_first(best[state][1], edit)):
            cost, edit = best[state]
    return counts["b"], counts["d"], counts["t"], illegal, cost, edit.letters()


def edited_turns(audits: DataFrame) -> DataFrame:
    """Turns that an audit leaves: ``conv_id``, ``place``, ``n`` (the turn's former place, NULL if inserted) and ``new_role``."""
    def edits(conv: object, audit: str) -> Iterator[tuple]:
        n, place, size = 0, 0, len(audit) - audit.count("D")
        for letter in audit:
            n += letter != "I"
            if letter != "D":
                # Users and assistants take turns to the end, so the number of turns tells whose turn it is.
                role = ("user", "assistant")[(place + size) % 2]
                place += 1
                yield conv, place, None if letter == "I" else n, None if letter == "K" else role

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = (edit for conv, audit in zip(batch.column("conv_id").to_pylist(), batch.column("audit"), strict=True) for edit in edits(conv, audit.as_py()))
            kinds = (batch.schema.field("conv_id").type, pa.int64(), pa.int64(), pa.string())
            while some := list(islice(made, ROWS_AT_ONCE)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), kinds, strict=True)], ["conv_id", "place", "n", "new_role"])

    return audits.select("conv_id", "audit").mapInArrow(rows, f"conv_id {audits.schema['conv_id'].dataType.simpleString()}, place long, n long, new_role string")


class Repair:
    """Repairs of all conversations in a table of turns (``conv_id``, ``turn``, ``role``, ``text``).

    ``audits`` has one row per conversation with a turn: ``conv_id``, the turns
    that are ``blank``, ``duplicate`` and ``truncated``, the ``illegal``
    neighbours (roles whose first letters aren't su, ua or au), ``cost`` and
    ``audit``.  Turns are ordered by ``turn``, NULL first, then by role and the
    digest of their text, so repeated rows follow each other.  NULL role or
    text is empty; rows without a conversation id are left out; an empty table
    has no audits.  A task holds the edits of one conversation at a time, some
    hundred bytes a turn, and never its texts.
    """

    def __init__(self, conversations: DataFrame):
        role, text = text_or_empty("role"), text_or_empty("text")
        said = F.unhex(F.sha2(F.concat_ws(":", F.char_length(role).cast("string"), role, text).cast("binary"), 256))
        self._texts = conversations.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"), said.alias("said"))
        end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
        fault = F.when(end == "", "b").when(~end.isin(".", "!", "?"), "t").otherwise("k")
        turns = self._texts.select("conv_id", "turn", "role", "said", fault.alias("fault"), F.lit(1).cast("long").alias("n"))
        self._turns = saved(running(turns, "conv_id", ["turn", "role", "said"], ["n"], lambda a, b: (a[0] + b[0],)), "numbered-turns")
        firsts = self._turns.groupBy("conv_id", "said").agg(F.min("n").alias("n")).select("conv_id", "n", F.lit(True).alias("first"))
        initial = F.left("role", F.lit(1))
        initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
        fault = F.when(F.col("first").isNull() & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))
        letters = self._turns.join(firsts, ["conv_id", "n"], "left").select("conv_id", "n", F.concat(initial, fault).alias("letters"))
        self.audits = saved(folded(letters, ["conv_id"], ["n"], "letters", cheapest_audit, AUDIT), "audits")

    def turns(self) -> DataFrame:
        """The repaired conversations: ``conv_id``, ``place`` (from 1), ``role`` and ``text``."""
        edits = saved(edited_turns(self.audits), "edited-turns")
        kept = (edits.where("n is not null").join(self._turns.select("conv_id", "n", "role", "said"), ["conv_id", "n"])
                .select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), "said"))
        # Of equal turns only the first is kept, so a kept turn has one text.
        texts = self._texts.select("conv_id", "said", "text").dropDuplicates(["conv_id", "said"])
        inserted = edits.where("n is null").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
        return kept.join(texts, ["conv_id", "said"]).select("conv_id", "place", "role", "text").unionByName(inserted)

    def gaps(self) -> DataFrame:
        """Turn numbers that a conversation skips (``gaps``) by ``conv_id``; NULL turns don't count."""
        missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
        return self._turns.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"))


def repair_report(repair: Repair, conversations: DataFrame) -> DataFrame:
    """One row per id of ``conversations`` with its audit and a digest of its repaired turns.

    A conversation without turns has zeros, an empty audit and the digest of the empty text.
    """
    lines = repair.turns().select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = folded(lines, ["conv_id"], ["place"], "line", lambda texts: joined_digest(texts, "\n"), "repaired_sha256 string")
    ids = conversations.select("conv_id").where("conv_id is not null").distinct()
    out = ids.join(repair.gaps(), "conv_id", "left").join(repair.audits, "conv_id", "left").join(digests, "conv_id", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (out.na.fill(0, numbers).na.fill({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
            .select("conv_id", *numbers, "audit", "repaired_sha256"))
