"""The prefix trie against one built from whole conversations, on made-up chat turns."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from carestar.llm import prefix_trie
from carestar.llm.prefix_trie import PrefixTrie, node_report

SCHEMA = "conv_id long, turn long, role string, text string, node string, n long"


def expected(rows, heads):
    """Nodes by brute force: every conversation rebuilt, every prefix a key."""
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    said = {c: [(r, t) for _, r, t in sorted(ts, key=lambda x: x[0])] for c, ts in turns.items()}
    members, ends = defaultdict(set), defaultdict(list)
    for conv in said:
        base, head = heads.get(conv, (None, 0))
        path = said.get(base, [])[:head] + said[conv][head:]
        for d in range(len(path) + 1):
            members[tuple(path[:d])].add(conv)
        ends[tuple(path)].append(conv)
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = lambda p: sum(len(q) == len(p) + 1 and q[:len(p)] == p for q in members)
        out.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children(path),
                    sum(not children(p) for p in below), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                    hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()))
    return sorted(out, key=repr)


def found(spark, rows, heads):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)  # two columns with names used inside
    spliced = spark.createDataFrame([(c, b, h) for c, (b, h) in heads.items()], "conv_id long, base_id long, head int")
    return sorted((tuple(r) for r in node_report(PrefixTrie(turns, spliced)).collect()), key=repr)


def test_equals_brute_force(spark):
    dice, rows, heads = random.Random(5), [], {}
    for conv in range(60):
        for turn in range(dice.randrange(1, 7)):
            rows.append((conv, turn, ("user", "assistant")[turn % 2], dice.choice(["é", "bb", "ccc"])))
        if conv % 3:
            heads[conv] = (dice.choice([conv - conv % 10, 1000]), dice.randrange(6))
    rows += [(100, t, "user", f"turn {t % 7}") for t in range(300)]  # one long conversation
    assert found(spark, rows, heads) == expected(rows, heads)


def test_odd_rows(spark):
    rows = [(1, None, None, "a"), (1, 0, "user", None), (2, None, "", "a"), (2, 0, "user", ""), (3, 5, "user", "x" * 100_000), (4, 1, "ab", "c"), (5, 1, "a", "bc"),
            (6, 0, "user", "q"), (6, 0, "user", "q")]
    heads = {3: (99, 4)}  # nothing is left of conversation 3
    assert found(spark, rows, heads) == expected(rows, heads)
    assert found(spark, [(None, 1, "user", "x")], {}) == []


def test_prefixes_that_share_a_fingerprint_are_told_apart(spark, monkeypatch):
    real, tried = prefix_trie.fingerprinted, []

    def alike_at_first(turns, heads, base):
        tried.append(base)
        prefixes = real(turns, heads, base)
        return prefixes.withColumn("node", F.lit(7).cast("long")) if len(tried) == 1 else prefixes

    monkeypatch.setattr(prefix_trie, "fingerprinted", alike_at_first)
    rows = [(1, 0, "user", "a"), (1, 1, "user", "c"), (2, 0, "user", "b"), (2, 1, "user", "c")]
    assert found(spark, rows, {}) == expected(rows, {})
    assert len(set(tried)) == 2
