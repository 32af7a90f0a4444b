"""Conversation repairs against all repairs tried out, on made-up chat turns."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

import pytest

from carestar.llm import conversation_repair
from carestar.llm.conversation_repair import Repair, cheapest_audit, repair_report

NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def tried_out(turns: list[str]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair, the first in ASCII order of several, found backwards."""
    @cache
    def rest(k: int, state: int, inserted: int = 0) -> tuple[int, str]:
        found = [(0, "")] if k == len(turns) and state in (0, 3) else []
        if inserted < 2:
            found += [(c + 3, "I" + a) for (s, r), t in NEXT.items() if s == state and r != "s" for c, a in [rest(k, t, inserted + 1)]]
        if k < len(turns):
            role, fault = turns[k]
            steps = [(4, "D", state)]
            if fault in "tk":
                more = 3 * (fault == "t")
                steps += [(more, "K", NEXT[state, role])] if (state, role) in NEXT else []
                steps += [(3 + more, "R", t) for (s, r), t in NEXT.items() if s == state and r != "s"]
            found += [(cost + c, letter + a) for cost, letter, t in steps for c, a in [rest(k + 1, t)]]
        return min(found, default=(10**9, ""))

    for k in range(len(turns), 0, -1):  # from the end, which keeps the recursion shallow
        for state in range(4):
            rest(k, state)
    return rest(0, 0)


def expected(rows: list[tuple]) -> set[tuple]:
    convs, out = defaultdict(list), set()
    for conv, turn, role, text in rows:
        convs[conv].append((turn is not None, turn or 0, role or "", hashlib.sha256(f"{len(role or '')}:{role or ''}:{text or ''}".encode()).digest(), text or "", turn))
    for conv, turns in convs.items():
        turns.sort()
        symbols, seen = [], set()
        for _, _, role, _, text, _ in turns:
            last = re.sub(r"[\x20\x09-\x0D]+$", "", text)[-1:]
            fault = "b" if not last else "d" if (role, text) in seen else "k" if last in ".!?" else "t"
            seen.add((role, text))
            symbols.append((role[:1] if role[:1] in ("s", "u", "a") else "x") + fault)
        cost, audit = tried_out(symbols)
        lines, k, left = [], 0, len(audit) - audit.count("D")
        for letter in audit:
            if letter != "D":
                now = ("user", "assistant")[(len(lines) + left) % 2]
                lines.append(f"{turns[k][2] if letter == 'K' else now}:{'' if letter == 'I' else turns[k][4]}")
            k += letter != "I"
        numbers = {t[5] for t in turns} - {None}
        count = lambda fault: sum(s[1] == fault for s in symbols)
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(symbols, symbols[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        out.add((conv, gaps, count("b"), count("d"), count("t"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("base", [1_000_003, 0])  # with 0 the hash of an audit is its last letter
def test_audits_equal_all_tried_out(monkeypatch, base):
    monkeypatch.setattr(conversation_repair, "BASE", base)
    dice = random.Random(4)
    for _ in range(3000):
        turns = [dice.choice("suuuaaax") + dice.choice("bdtkkkk") for _ in range(dice.randrange(14))]
        assert cheapest_audit(iter(turns))[4:] == tried_out(turns)


def test_reports_equal_brute_force(spark):
    dice, rows = random.Random(6), []
    for conv in range(80):
        for turn in range(dice.randrange(1, 9)):
            rows.append((conv, dice.choice([turn, turn, turn, None, 40]), dice.choice(["user", "assistant", "system", None, "tool", ""]),
                         dice.choice(["One.", "Two!", "cut", " \t", None, " ", "é?\n", f"{turn}."])))
    rows += [(100, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(400)] + [(101, 1, "user", "long " * 300_000)]
    table = spark.createDataFrame([(*r, 5, "x") for r in rows], "conv_id long, turn long, role string, text string, n long, said string")
    also = spark.createDataFrame([(c,) for c in (*{r[0] for r in rows}, 7000, None)], "conv_id long")
    got = {tuple(r) for r in repair_report(Repair(table), also).collect()}
    nothing = (7000, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == expected(rows) | {nothing}


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(Repair(none), none).collect() == []
