"""Repair of the role order of damaged conversations.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  Rows are parsed by that grammar with a
graph-structured stack: every row may be kept, deleted or given another role,
and turns may be inserted, each at a cost.  Stacks with the same top are merged
into the cheapest, ties going to the smallest string of edits, so a few stacks
stand for all possible repairs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import md5, sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# talk = nothing | pairs | system pairs;  pairs = pair | pairs pair;  pair = user assistant.
# Parser states: what stands on top of the stack.
START, SYSTEM, USER, PAIRS = range(4)
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (PAIRS, "u"): USER}

REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
ROLES = {"u": "user", "a": "assistant"}

WHITE_SPACE = " \t\n\v\f\r"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


class Stack(NamedTuple):
    """A stack by its top: cost and edits so far, state, and the stack below,
    which other tops may share."""

    cost: int
    audit: str
    state: int
    below: Stack | None


def _push(tops: dict[int, Stack], stack: Stack | None) -> bool:
    """Merge a stack with the one that has the same top; true if it is better."""
    if stack is None or ((other := tops.get(stack.state)) and other[:2] <= stack[:2]):
        return False
    tops[stack.state] = stack
    return True


def _shifted(top: Stack, symbol: str, cost: int, edit: str) -> Stack | None:
    """The stack after one more turn, a complete pair reduced."""
    state, below = SHIFT.get((top.state, symbol)), top
    if top.state == USER and symbol == "a":
        below = top.below
        if below.state == PAIRS:
            below = below.below
        state = PAIRS
    return None if state is None else Stack(top.cost + cost, top.audit + edit, state, below)


def _with_insertions(tops: dict[int, Stack]) -> dict[int, Stack]:
    waiting = list(tops.values())
    for top in waiting:
        for symbol in ROLES:
            longer = _shifted(top, symbol, INSERT, "I")
            if _push(tops, longer):
                waiting.append(longer)
    return tops


class Repair:
    """Finds the cheapest edits of one conversation, row by row.

    ``add`` and ``finish`` return the turns that are settled: those whose edits
    all stacks agree on.  Only rows that are still open are held.
    """

    def __init__(self, look_every: int = 64):
        # A stack's audit starts with the number of its history: (history before, edits).
        self.histories: list[tuple | None] = [None]
        self.tops = {START: Stack(0, chr(0), START, None)}
        self.rows: list[tuple[int | None, str, str]] = []
        self.look_every, self.until_look, self.last = look_every, look_every, ""

    def add(self, turn: int | None, role: str, text: str, fault: int) -> list[tuple[str, int | None, str, str]]:
        tops: dict[int, Stack] = {}
        more = UNFINISHED if fault == TRUNCATED else 0
        for top in _with_insertions(self.tops).values():
            _push(tops, top._replace(cost=top.cost + DELETE, audit=top.audit + "D"))
            if fault in (SOUND, TRUNCATED):
                _push(tops, _shifted(top, role[:1], more, "K"))
                for symbol in ROLES:
                    _push(tops, _shifted(top, symbol, REROLE + more, "R"))
        # Whatever may follow the first two states may follow pairs, but for one system turn.
        if pairs := tops.get(PAIRS):
            for state, extra in ((START, DELETE), (SYSTEM, 0)):
                if state in tops and tops[state].cost > pairs.cost + extra:
                    del tops[state]
        self.tops = tops
        self.rows.append((turn, role, text))
        self.until_look -= 1
        return [] if self.until_look else self._look()

    def _look(self) -> list[tuple[str, int | None, str, str]]:
        """Settle what all stacks agree on and shorten their audits.

        After a row no audit is the beginning of another, so their order stays
        whatever follows, and a number can stand for each.
        """
        self.until_look = self.look_every
        audits = sorted(top.audit for top in self.tops.values())
        agreed = os.path.commonprefix(audits)
        edits = self._edits(agreed) if agreed else ""
        self.histories = [(None, a[len(agreed):]) if agreed else (self.histories[ord(a[0])], a[1:]) for a in audits]
        self.tops = {state: top._replace(audit=chr(audits.index(top.audit))) for state, top in self.tops.items()}
        return self._settle(edits)

    def _edits(self, audit: str) -> str:
        parts, history = [audit[1:]], self.histories[ord(audit[0])]
        while history:
            history, edits = history
            parts.append(edits)
        return "".join(reversed(parts))

    def finish(self) -> tuple[int, list[tuple[str, int | None, str, str]]]:
        """Cost of the whole repair and the remaining turns."""
        tops = _with_insertions(self.tops)
        best = min(tops[state] for state in (START, PAIRS) if state in tops)
        return best.cost, self._settle(self._edits(best.audit))

    def _settle(self, edits: str) -> list[tuple[str, int | None, str, str]]:
        """Apply edits to the rows held first: (edit, turn, role, text) each.
        A new or changed role is the one that the turn before it asks for."""
        out, used = [], 0
        for edit in edits:
            turn, role, text = (None, "", "") if edit == "I" else self.rows[used]
            used += edit != "I"
            if edit in "IR":
                role = ROLES["a" if self.last == "u" else "u"]
            if edit != "D":
                self.last = role[:1]
            out.append((edit, turn, role, text))
        del self.rows[:used]
        return out


def _faults(text: Column) -> Column:
    """Blank and truncated texts; duplicates show only beside other rows."""
    end = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    return F.when(end == "", BLANK).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)


def _ordered(conversations: DataFrame) -> DataFrame:
    """Rows of each conversation side by side, by turn, then role and text."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return (conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                 role.alias("role"), text.alias("text"), _faults(text).alias("fault"))
            .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, int | None, int | None, str, str, int]]:
    """Rows with a mark at each conversation's first and with duplicates found."""
    current, seen = object(), set()
    for batch in batches:
        for conv_id, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if first := conv_id != current:
                current, seen = conv_id, set()
            content = md5(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass")).digest()
            if fault != BLANK and content in seen:
                fault = DUPLICATE
            seen.add(content)
            yield first, conv_id, turn, role, text, fault


def repair_turns(conversations: DataFrame) -> DataFrame:
    """The repaired conversations, turn by turn.

    Takes rows (conv_id, turn, role, text) and returns conv_id, place (from
    0), edit (K kept, R new role, I inserted, D deleted), turn, role and text;
    deleted rows have no place.  Null roles and texts count as blank, rows
    without a turn come first, and repeated rows are duplicates.  A task reads
    a conversation in order and holds only its undecided rows and a digest of
    each different turn.
    """
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair, current, place, out = None, None, 0, []

        def put(turns: list[tuple[str, int | None, str, str]]) -> None:
            nonlocal place
            for edit, turn, role, text in turns:
                out.append({"conv_id": current, "place": None if edit == "D" else place, "edit": edit, "turn": turn,
                            "role": role, "text": text})
                place += edit != "D"

        for first, conv_id, turn, role, text, fault in _numbered(batches):
            if first:
                if repair:
                    put(repair.finish()[1])
                repair, current, place = Repair(), conv_id, 0
            put(repair.add(turn, role, text, fault))
            if len(out) >= 1000:
                yield pa.RecordBatch.from_pylist(out, schema=layout)
                out.clear()
        if repair:
            put(repair.finish()[1])
        yield pa.RecordBatch.from_pylist(out, schema=layout)

    layout = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                        ("role", pa.string()), ("text", pa.string())])
    return _ordered(conversations).mapInArrow(repaired, "conv_id long, place long, edit string, turn long, role string, text string")


class _Report:
    """Faults, edits and digest of one conversation while its rows pass."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.faults, self.illegal, self.role = conv_id, [0] * 4, 0, None
        self.low = self.high = self.turn = None
        self.turns, self.audit, self.digest, self.empty = 0, [], sha256(), True
        self.repair = Repair()

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        self.faults[fault] += 1
        self.illegal += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
        self.role = role[:1]
        if turn is not None:
            self.turns += turn != self.turn
            self.low, self.high, self.turn = turn if self.low is None else self.low, turn, turn
        self._take(self.repair.add(turn, role, text, fault))

    def _take(self, turns: list[tuple[str, int | None, str, str]]) -> None:
        for edit, _, role, text in turns:
            self.audit.append(edit)
            if edit != "D":
                self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
                self.empty = False

    def row(self) -> dict[str, object]:
        cost, turns = self.repair.finish()
        self._take(turns)
        return {"conv_id": self.conv_id, "gaps": self.high - self.low + 1 - self.turns if self.turns else 0,
                "blank": self.faults[BLANK], "duplicate": self.faults[DUPLICATE], "truncated": self.faults[TRUNCATED],
                "illegal": self.illegal, "cost": cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def repair_reports(conversations: DataFrame) -> DataFrame:
    """One row per conversation on what was wrong and what the repair did.

    gaps: turn numbers missing between the first and the last; blank,
    duplicate and truncated: rows with that fault; illegal: neighbours whose
    roles can't follow each other; cost and audit: the edits of
    ``repair_turns``; repaired_sha256: digest of its turns as ``role:text``
    lines.  Odd rows are treated as in ``repair_turns``; an empty table gives
    an empty one.
    """
    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, out = None, []
        for first, conv_id, *row in _numbered(batches):
            if first:
                if report:
                    out.append(report.row())
                report = _Report(conv_id)
            report.add(*row)
            if len(out) >= 1000:
                yield pa.RecordBatch.from_pylist(out, schema=layout)
                out = []
        if report:
            out.append(report.row())
        yield pa.RecordBatch.from_pylist(out, schema=layout)

    layout = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                        for name, kind in (field.split() for field in REPORT.split(", "))])
    return _ordered(conversations).mapInArrow(reported, REPORT)
