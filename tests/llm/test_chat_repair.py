"""Repairs against a search over all edits; digests of the mended turns."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import groupby, product

import pytest

from shoplens.llm import chat_repair

COLUMNS = "conv_id long, turn long, role string, text string, edit string"
GOOD = re.compile(r"(s?(ua)+)?")


def _search(letters, limit=2):
    """Cheapest edits, ties by their letters, trying every edit of every turn and up to ``limit`` insertions at a place."""
    best = None
    choices = []
    for letter in letters:
        kind, role = divmod(chat_repair.LETTERS.index(letter), 4)
        own = [(2, "D", "")]
        if kind < 2:
            own += [(5 * kind, "K", "suao"[role])] + [(1 + 5 * kind, "R", r) for r in "ua"]
        choices.append(own)
    fills = [""] + ["".join(p) for n in range(1, limit + 1) for p in product("ua", repeat=n)]
    for picked in product(*choices):
        for gaps in product(fills, repeat=len(letters) + 1):
            roles = gaps[0] + "".join(p[2] + gap for p, gap in zip(picked, gaps[1:]))
            if GOOD.fullmatch(roles):
                audit = "I" * len(gaps[0]) + "".join(p[1] + "I" * len(gap) for p, gap in zip(picked, gaps[1:]))
                best = min(best or (999, ""), (sum(p[0] for p in picked) + 5 * audit.count("I"), audit))
    return best


@pytest.mark.parametrize("size", [0, 1, 2, 3])
def test_edits_are_the_cheapest(size):
    rng = random.Random(size)
    every = ["".join(s) for s in product("suaoSUA0", repeat=size)]
    plain = chat_repair.Solver([])
    for letters in rng.sample(every, min(len(every), 60)):
        assert plain.solve(letters) == _search(letters)


def test_rules_change_nothing():
    rng = random.Random(1)
    rules, symbols = [], list("suaoSUAO04")
    for k in range(40):
        rules.append((chr(0xE000 + k), rng.choice(symbols), rng.choice(symbols)))
        symbols.append(rules[-1][0])
    plain, shared = chat_repair.Solver([]), chat_repair.Solver(rules)
    for _ in range(300):
        letters = "".join(rng.choices("suaoSUAO04", k=rng.randint(0, 60)))
        assert shared.solve(letters) == plain.solve(letters)
    assert chat_repair.Solver([]).solve("ua" * 5000) == (0, "KK" * 5000)


def _turns():
    """Made-up conversations with every fault, nulls, ties and repeated rows."""
    rng = random.Random(9)
    texts = ["Yes.", "No!", "What?\n", "cut off", " ", "", None, "é."]
    rows = []
    for conv_id in [*range(60), None]:
        for turn in range(rng.randint(1, 9)):
            rows.append((conv_id, rng.choice([turn, turn, turn * 2, None]), rng.choice(["user", "assistant", "assistant", "system", "tool", "", None]), rng.choice(texts) if turn % 2 else f"{turn}.", "x"))
    return rows + rows[:9]


def _reports(rows):
    """Faults by plain Python, one conversation after the other."""
    out = {}
    order = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", __import__("hashlib").md5((r[3] or "").encode()).hexdigest())
    for conv_id, turns in groupby(sorted(rows, key=order), lambda r: r[0]):
        turns = [(r[1], r[2] or "", r[3] or "") for r in turns]
        seen, letters, faults = set(), "", [0, 0, 0, 0]
        for _, role, text in turns:
            words = re.sub(r"[\x20\x09-\x0D]", "", text)
            fault = 2 if not words else 3 if (role, text) in seen else 1 if words[-1] not in ".!?" else 0
            seen.add((role, text))
            faults[fault] += 1
            letters += chat_repair.LETTERS[fault * 4 + ("sua".index(role[0]) if role[:1] in ("s", "u", "a") else 3)]
        numbers = [t for t, _, _ in turns if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit = chat_repair.Solver([]).solve(letters)
        lines, rest, last = [], iter(turns), ""
        for edit in audit:
            due = "assistant" if last == "u" else "user"
            role, text = (due, "") if edit == "I" else next(rest)[1:]
            if edit != "D":
                role = role if edit == "K" else due
                lines.append(f"{role}:{text}")
                last = role[0]
        out[conv_id] = (gaps, faults[2], faults[3], faults[1], illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())
    return out


def test_reports_equal_plain_python(spark, monkeypatch):
    rows = _turns()
    monkeypatch.setattr(chat_repair, "PART", 3)
    turns = spark.createDataFrame(rows, COLUMNS)
    assert {r[0]: tuple(r)[1:] for r in chat_repair.repair_report(turns).collect()} == _reports(rows)
    roles = {}
    for r in sorted(chat_repair.repair_conversations(turns).collect(), key=lambda r: r.turn):
        roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
        assert len(roles[r.conv_id]) == r.turn + 1
    assert roles and all(GOOD.fullmatch(found) for found in roles.values())


def test_no_turns_no_repairs(spark):
    assert chat_repair.repair_report(spark.createDataFrame([], COLUMNS)).count() == 0
