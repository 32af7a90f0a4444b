"""Fingerprints against trees built in plain Python, on made-up texts."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from carestar.llm.fingerprints import PIECE, changed_paragraphs, likeness, with_fingerprints


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def root(text: str) -> str:
    sections, now = [], []
    for line in text.split("\n"):
        now.append(sha(line))
        if not line or now[-1][0] in "01":
            sections.append(now)
            now = []
    return sha("".join(sha("".join(s)) for s in [*sections, now] if s))


def made_texts(n: int) -> list[str]:
    dice = random.Random(8)
    line = lambda: " ".join(dice.choice(["Ab", "cd.", "é!", "語", "fgh", "x" * 90]) + str(dice.randrange(99)) for _ in range(dice.randrange(1, 30)))
    return ["\n".join(line() for _ in range(dice.randrange(1, 40))) for _ in range(n)]


def test_roots_and_likeness_equal_plain_trees(spark):
    texts = [*made_texts(20), "", None, "\n", "\n\n", "a", "a\n", "...", "word " * 50_000, "\U0001f600" * 1000]
    pairs = [(k, a, b, "kept") for k, (a, b) in enumerate((a, b) for a in texts for b in (a, texts[0], (a or "")[:len(a or "") * 2 // 3] + "Other text. " * 5))]
    docs = spark.createDataFrame(pairs, "id long, text string, other string, digest string")
    rows = with_fingerprints(docs, {"text": "one", "other": "two"}).withColumn("near", likeness(F.col("one"), F.col("two"))).collect()
    pieces = lambda t: {p for line in (t or "").split("\n") for p in re.findall(PIECE, line)}
    for r in rows:
        assert r["digest"] == "kept"
        assert r["one"][:64] == root(r["text"] or "") and r["two"][:64] == root(r["other"] or "")
        assert (r["one"] == r["two"]) == ((r["text"] or "") == (r["other"] or ""))
        a, b = pieces(r["text"]), pieces(r["other"])
        want = 1.0 if (r["text"] or "") == (r["other"] or "") else 2 * len(a & b) / max(1, len(a) + len(b))
        assert abs(r["near"] - want) < 1e-12


def test_edits_are_located(spark):
    rows, dice = [], random.Random(2)
    for k, text in enumerate(made_texts(30)):
        lines = text.split("\n")
        changed = sorted(dice.sample(range(len(lines)), min(len(lines), k % 4)))
        rows.append((text, "\n".join(f"new {k} {i}" if i in changed else line for i, line in enumerate(lines)), [i + 1 for i in changed]))
    docs = with_fingerprints(spark.createDataFrame(rows, "text string, other string, changed array<int>"), {"text": "one", "other": "two"})
    for r in docs.select("changed", changed_paragraphs(F.col("one"), F.col("two")).alias("found")).collect():
        assert r["found"] == r["changed"]


def test_no_documents(spark):
    assert with_fingerprints(spark.createDataFrame([], "text string"), {"text": "one"}).collect() == []
