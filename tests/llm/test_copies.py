"""Exact copies, near copies and benchmark leaks on small made-up texts."""

import hashlib
import random

import pytest

from carestar.llm import near_copies as near
from carestar.llm.benchmark_leaks import find_leaks
from carestar.llm.exact_copies import Copies
from carestar.llm.near_copies import near_copies, without_near_copies

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def prose(seed: int, n: int) -> list[str]:
    dice = random.Random(seed)
    return [dice.choice(WORDS) for _ in range(n)]


@pytest.mark.parametrize("bits", [1 << 27, 64])
def test_exact_copies(spark, bits):
    rows = [(1, "a b"), (2, "ab"), (3, "a  b\n"), (4, "a  b\t"), (5, None), (6, " "), (7, "x"), (8, "é"), (None, "q"), (9, "q"), (10, "y"), (10, "y")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, digest string")
    copies = Copies(docs, filter_bits=bits)
    marks = {(r["doc_id"], r["text_sha256"]): (r["keep_id"], r["group_size"], r["kept"]) for r in copies.marks().collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert marks == {
        (1, sha("ab")): (3, 4, False), (2, sha("ab")): (3, 4, False), (3, sha("ab")): (3, 4, True), (4, sha("ab")): (3, 4, False),
        (5, sha("")): (6, 2, False), (6, sha("")): (6, 2, True), (7, sha("x")): (7, 1, True), (8, sha("é")): (8, 1, True),
        (None, sha("q")): (None, 2, True), (9, sha("q")): (None, 2, False), (10, sha("y")): (10, 2, True)}
    kept = copies.without_copies()
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 3, 6, 7, 8, 10]


def test_near_copies_equal_brute_force(spark):
    texts, dice = {}, random.Random(3)
    for family in range(12):
        base = prose(family, 120)
        for _ in range(8):
            words = list(base)
            for _ in range(dice.choice([0, 1, 2, 4, 9])):
                words[dice.randrange(len(words))] = dice.choice(WORDS)
            texts[len(texts)] = " ".join(words)
    texts |= {200: None, 201: "", 202: "one two", 203: "One, two!", 204: " ".join(prose(1, 120)[60:] + prose(1, 120)[:60])}
    shingles = {}
    for i, t in texts.items():
        words = (t or "").lower().replace(",", "").replace("!", "").split()
        shingles[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            x, y = shingles[a], shingles[b]
            if a < b and x and y and len(x & y) >= 0.8 * len(x | y) and {a, b}.isdisjoint({204}):
                old, new = sorted((root[a], root[b]), reverse=True)
                root = {i: new if r == old else r for i, r in root.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_copies(docs).collect()}
    assert got == root  # 204 holds the passages of another text in another order and stays apart


def test_many_revisions_joined_by_one_link_equal_brute_force(spark):
    texts = {}
    for family in range(6):
        first = prose(50 + family, 300)
        second = [f"new{family}x{k}" for k in range(50)] + first[50:]
        for base in (first, second):
            for k in range(40):  # revisions with a word changed, all close to their base
                texts[len(texts)] = base[:60 + 5 * k] + [f"edit{len(texts)}"] * (k > 0) + base[60 + 5 * k + (k > 0):]
        # One more of each base; only these two are close to each other.
        texts[len(texts)] = [*first[:280], f"both{family}", *first[281:]]
        texts[len(texts)] = [*second[:29], *first[29:280], f"both{family}", *first[281:]]
    shingles = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in texts.items()}
    root = {i: i for i in texts}
    for a, x in shingles.items():
        for b, y in shingles.items():
            if a < b and root[a] != root[b] and len(x & y) >= 0.8 * len(x | y):
                old, new = sorted((root[a], root[b]), reverse=True)
                root = {i: new if r == old else r for i, r in root.items()}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_copies(docs).collect()} == root


def test_a_large_family_is_one_class(spark):
    base, dice, rows = prose(99, 150), random.Random(4), []
    for i in range(120):
        words = list(base)
        for _ in range(i % 3):
            words[dice.randrange(len(words))] = f"new{i}"
        rows.append((i, " ".join(words)))
    assert {r["class_id"] for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {0}


def test_revisions_and_a_shared_passage_equal_brute_force(spark, monkeypatch):
    """Revisions of one text, and others that share most of a passage with them but are no copies."""
    dice, passage, texts = random.Random(12), prose(70, 120), {}
    for i in range(500):
        words = [*passage, *prose(71, 60)]
        for _ in range(i % 4):
            words[dice.randrange(len(words))] = f"new{i}"
        texts[len(texts)] = words
    for i in range(300):
        texts[len(texts)] = [*passage, *prose(1000 + i // 2, 70)] + [f"end{i}"] * (i % 2)
    compared = []
    monkeypatch.setattr(near, "_verified", lambda pairs, *a, real=near._verified: compared.append(pairs.count()) or real(pairs, *a))
    shingles = {i: frozenset(tuple(w[k:k + 5]) for k in range(len(w) - 4)) for i, w in texts.items()}
    root = {i: i for i in texts}
    for a, x in shingles.items():
        for b, y in shingles.items():
            if a < b and root[a] != root[b] and len(x & y) >= 0.8 * len(x | y):
                old, new = sorted((root[a], root[b]), reverse=True)
                root = {i: new if r == old else r for i, r in root.items()}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_copies(docs).collect()} == root
    assert sum(compared) < 25 * len(texts)  # all pairs would be 400 for each text


def test_rows_with_repeated_or_missing_ids_lose_no_text(spark):
    text, long = prose(1, 60), " ".join(prose(5, 200_000))
    near_text = " ".join([*text[:30], "new", *text[31:]])
    rows = [(1, " ".join(text)), (2, near_text), (2, "a text of its own, under a repeated id"), (None, near_text), (None, "another one, without an id"),
            (3, None), (3, ""), (4, long), (5, long + " end")]
    docs = spark.createDataFrame([(i, t, True) for i, t in rows], "doc_id long, text string, kept boolean")
    left = without_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in left.collect()))) == sorted(map(str, (rows[k] for k in (0, 2, 4, 5, 6, 7))))


def test_leaks(spark):
    item, other = " ".join(prose(1, 30)), " ".join(prose(2, 12))
    items = spark.createDataFrame([(1, item), (2, other), (3, "too short"), (4, None)], "item_id long, text string")
    nearly = item.split()
    nearly[15] = "changed"
    half = item.split()[:15]
    rows = [(1, " ".join(prose(5, 3000)) + f" {item.upper()}! " + " ".join(prose(6, 50))), (2, " ".join(nearly)), (3, " ".join(half)),
            (4, " ".join(prose(7, 500))), (5, None), (6, "too short"), (None, f"{other} {item}"), (8, other), (8, other)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, item_id int")
    got = {(r["doc_id"], r["item_id"]): round(r["containment"], 2) for r in find_leaks(docs, items).collect()}
    assert got == {(1, 1): 1.0, (2, 1): 0.81, (None, 1): 1.0, (None, 2): 1.0, (8, 2): 1.0, (6, 3): 1.0}
    assert find_leaks(docs, items.limit(0)).isEmpty() and find_leaks(docs.limit(0), items).isEmpty()


def test_short_and_unspaced_items_equal_brute_force(spark):
    items = ["Why?", "two words", "one two three four", "\u4eca\u5929\u5929\u6c14\u5f88\u597d\u5427", "\u732b", "?!", "", "a b a b a b a b"]
    texts = ["He asked why.", "words two", "Two, words", "zero one two three four five", "one two three", "\u6211\u8bf4\u4eca\u5929\u5929\u6c14\u5f88\u597d\u5427\uff01",
             "\u4eca\u5929\u5f88\u597d", "\u9ed1\u732b\u767d\u732b", "whys", "", None, "b a b a b a"]

    def words(text):
        spaced = "".join(f" {c} " if "\u4e00" <= c <= "\u9fff" else c if c.isalnum() else " " for c in (text or "").lower())
        return spaced.split()

    def runs(text, n):
        w = words(text)
        return {tuple(w[k:k + n]) for k in range(len(w) - n + 1)}

    want = set()
    for i, item in enumerate(items):
        n = min(5, len(words(item)))
        mine = runs(item, n) if n else set()
        want |= {(d, i) for d, text in enumerate(texts) if mine and len(mine & runs(text, n)) >= 0.8 * len(mine)}
    assert {i for _, i in want} == {0, 1, 2, 3, 4, 7}
    got = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                     spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want and len(got) == len(want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies(none).isEmpty() and Copies(none).marks().isEmpty() and Copies(none).without_copies().isEmpty()
