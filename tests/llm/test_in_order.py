"""Running totals and folds of keys that lie in one task, span several or fill them all."""

import random
from itertools import groupby

import pytest

from carestar.llm import in_order
from carestar.llm.in_order import folded, running


@pytest.fixture
def many_tasks(spark):
    """Keep small shuffles in all their tasks."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield spark
    spark.conf.set(name, before)


def keyed(n: int) -> list[tuple[int, int, int]]:
    """Key, place and value of ``n`` rows, two thirds of them under one key."""
    dice = random.Random(n)
    return [(dice.choice([3, 3, 3, 3, *range(6)]), k, dice.randrange(9)) for k in range(n)]


@pytest.mark.parametrize("n", [0, 1, 20, 3000])
def test_running(many_tasks, n):
    rows = keyed(n)
    # Digits put one behind the other: the order of the rows shows in the total.
    join = lambda a, b: (a[0] + b[0], a[1] * b[2] % 10**9 + b[1], a[2] * b[2] % 10**9)
    table = many_tasks.createDataFrame([(k, at, 1, v, 10) for k, at, v in rows], "key long, at long, n long, digits long, power long")
    got = {(r["key"], r["at"]): (r["n"], r["digits"] % 10**9) for r in running(table, "key", ["at"], ["n", "digits", "power"], join).collect()}
    want = {}
    for key, group in groupby(sorted(rows), lambda r: r[0]):
        count = digits = 0
        for _, at, v in group:
            count, digits = count + 1, (digits * 10 + v) % 10**9
            want[key, at] = count, digits
    assert got == want


@pytest.mark.parametrize("block", [1 << 20, 5])
def test_folded(many_tasks, monkeypatch, block):
    monkeypatch.setattr(in_order, "BLOCK_CHARS", block)
    rows = keyed(3000)
    table = many_tasks.createDataFrame([(k, f"{k}", at, str(v)) for k, at, v in rows], "key long, name string, at long, value string")
    got = folded(table, ["key", "name"], ["at"], "value", lambda texts: ("".join(texts),), "joined string").collect()
    want = {(k, str(k), "".join(str(v) for _, _, v in group)) for k, group in groupby(sorted(rows), lambda r: r[0])}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
