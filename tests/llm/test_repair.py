"""Conversation repair against all possible edits."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from basketry.llm import repair

ROWS = "conv_id long, turn long, role string, text string, edit string"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(rows, most_insertions=2):
    """Least (cost, edits) over every way to edit rows of (role initial, fault)."""
    best = None

    def go(at, last, cost, edits, inserted):
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(rows) and last in ("", "a"):
            best = min(best or (cost, edits), (cost, edits))
        if inserted < most_insertions:
            for new in "ua":
                if (last, new) in AFTER:
                    go(at, new, cost + 5, edits + "I", inserted + 1)
        if at < len(rows):
            role, fault = rows[at]
            go(at + 1, last, cost + 2, edits + "D", inserted)
            if fault in (repair.SOUND, repair.TRUNCATED):
                more = 5 * (fault == repair.TRUNCATED)
                for new, edit, extra in ((role, "K", 0), ("u", "R", 1), ("a", "R", 1)):
                    if (last, new) in AFTER:
                        go(at + 1, new, cost + extra + more, edits + edit, inserted)

    go(0, "", 0, "", 0)
    return best


@pytest.mark.parametrize("look_every", [1, 2, 3, 64])
def test_cheapest_edits_equal_full_search(look_every):
    rng = random.Random(look_every)
    for _ in range(400):
        rows = [(rng.choice("suauax "), rng.choice([0, 0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(7))]
        one = repair.Repair(look_every)
        turns = [t for i, (role, fault) in enumerate(rows) for t in one.add(i, role, "text", fault)]
        cost, rest = one.finish()
        turns += rest
        assert (cost, "".join(t[0] for t in turns)) == cheapest(rows)
        assert re.fullmatch("(s?(ua)+)?", "".join(t[2][:1] for t in turns if t[0] != "D"))


def test_long_conversation_holds_few_rows():
    rng, one, most = random.Random(3), repair.Repair(), 0
    for i in range(20_000):
        one.add(i, rng.choice(("user", "assistant")), "text", repair.SOUND)
        most = max(most, len(one.rows))
    assert most < 1000


def expected_reports(rows):
    """Reports by plain rules, with the full search for the edits."""
    out, by_conversation = {}, defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        by_conversation[conv_id].append((turn is not None, turn or 0, role or " ", " " if text is None else text))
    for conv_id, group in by_conversation.items():
        faults, seen, illegal, turns = [], set(), 0, set()
        group.sort()
        for i, (has_turn, turn, role, text) in enumerate(group):
            end = text.rstrip(" \t\n\v\f\r")[-1:]
            faults.append(1 if not end else 2 if (role, text) in seen else 3 if end not in ".!?" else 0)
            seen.add((role, text))
            turns |= {turn} if has_turn else set()
            illegal += i > 0 and group[i - 1][2][:1] + role[:1] not in ("su", "ua", "au")
        cost, audit = cheapest([(g[2][:1], f) for g, f in zip(group, faults)])
        lines, left = [], list(group)
        for edit in audit:
            _, _, role, text = (None, None, "", "") if edit == "I" else left.pop(0)
            if edit in "IR":
                role = "assistant" if lines and lines[-1][0] == "u" else "user"
            if edit != "D":
                lines.append(f"{role}:{text}")
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        out[conv_id] = (gaps, faults.count(1), faults.count(2), faults.count(3), illegal, cost, audit,
                        sha256("\n".join(lines).encode()).hexdigest())
    return out


def test_reports_and_turns(spark):
    # Made-up turns with every kind of fault, null values and a clashing column.
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Is it? ", "It breaks o", "", " \n", None, "Long. " * 3000]
    rows = [(conv, rng.choice([None, 0, 1, 2, 3, 9]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
             rng.choice(texts), "clash") for conv in [None, *range(60)] for _ in range(rng.randrange(1, 7))]
    table = spark.createDataFrame(rows, ROWS)
    expected = expected_reports(rows)
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_reports(table).collect()}
    assert got == expected

    lines, audits = defaultdict(list), defaultdict(list)
    for r in repair.repair_turns(table).collect():
        audits[r.conv_id].append(r.edit)
        if r.place is not None:
            assert r.place == len(lines[r.conv_id])
            lines[r.conv_id].append(f"{r.role}:{r.text}")
    for conv_id, report in expected.items():
        assert "".join(audits[conv_id]) == report[6]
        assert sha256("\n".join(lines[conv_id]).encode()).hexdigest() == report[7]


def test_empty_table(spark):
    empty = spark.createDataFrame([], ROWS)
    assert repair.repair_reports(empty).count() == repair.repair_turns(empty).count() == 0
