"""Byte-pair merges for many words at once.

A tokenizers file lists the merges of its vocabulary in order.  Here the words
of a batch are rows of one table of symbols, and every step applies to each
row the earliest merge that it still allows, the leftmost one if it occurs
twice.  That is the order in which the tokenizers library merges.
"""

from __future__ import annotations

import json

import numpy as np

NEVER = np.int32(1 << 30)
EMPTY = np.uint32(0xFFFFFFFF)
LONGEST = 48


def gathered(values: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``firsts``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(firsts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class ByteMerges:
    """The merges of a byte-level tokenizers file with up to 65,536 ids."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocabulary, end = model["vocab"], model.get("end_of_word_suffix") or ""
        # Byte-level vocabularies write printable bytes as they are, the others from U+0100 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        letters = [chr(b if b in printable else next(others)) for b in range(256)]
        self.symbols = np.array([vocabulary[c] for c in letters], np.uint32)
        self.last_symbols = np.array([vocabulary[c + end] for c in letters], np.uint32)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        keys = np.array([vocabulary[a] << 16 | vocabulary[b] for a, b in merges], np.uint32)
        self.slots = np.full(1 << (4 * len(keys)).bit_length(), EMPTY)
        self.ranks = np.full(len(self.slots), NEVER, np.int32)
        waiting = np.arange(len(keys))
        at = self._slot(keys)
        while len(waiting):  # keys that find their slot taken move on by one
            free = self.slots[at[waiting]] == EMPTY
            self.slots[at[waiting[free]]] = keys[waiting[free]]
            waiting = waiting[self.slots[at[waiting]] != keys[waiting]]
            at[waiting] = (at[waiting] + 1) & (len(self.slots) - 1)
        self.ranks[at] = np.arange(len(keys), dtype=np.int32)
        self.made = np.array([vocabulary[a + b] for a, b in merges], np.uint32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint32(2654435769)) >> np.uint32(33 - len(self.slots).bit_length())).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair of symbols among the merges, or ``NEVER``."""
        keys = left << np.uint32(16) | right
        at = self._slot(keys)
        found = self.slots[at]
        lost = np.nonzero((found != keys) & (found != EMPTY))
        while len(lost[0]):
            at[lost] = (at[lost] + 1) & (len(self.slots) - 1)
            found = self.slots[at[lost]]
            lost = tuple(axis[(found != keys[lost]) & (found != EMPTY)] for axis in lost)
        return self.ranks[at]

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words ``data[starts[i]:starts[i + 1]]`` one after another,
        and their number for each word.  Words hold at most ``LONGEST`` bytes."""
        sizes = np.diff(starts)
        symbols = self.symbols[data]
        symbols[starts[1:] - 1] = self.last_symbols[data[starts[1:] - 1]]
        counts = np.zeros(len(sizes), np.int64)
        out = np.zeros(len(data), np.uint32)
        low = 0
        for high in (4, 8, 12, 16, 24, 32, LONGEST):
            rows = np.flatnonzero((sizes > low) & (sizes <= high))
            low = high
            for first in range(0, len(rows), 20_000):
                self._merge(symbols, starts, sizes, rows[first:first + 20_000], high, out, counts)
        return gathered(out, starts[:-1], counts), counts

    def _merge(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, rows: np.ndarray, width: int,
               out: np.ndarray, counts: np.ndarray) -> None:
        """Merge words of up to ``width`` symbols and write them to ``out``."""
        column = np.arange(width)
        inside = column < sizes[rows][:, None]
        table = np.where(inside, symbols[np.minimum(starts[rows][:, None] + column, len(symbols) - 1)], 0)
        ranks = np.where(inside[:, 1:], self.rank(table[:, :-1], table[:, 1:]), NEVER)
        left = sizes[rows].astype(np.int64)
        while len(rows):
            at = ranks.argmin(1) if width > 1 else np.zeros(len(rows), np.int64)
            line = np.arange(len(rows))
            best = ranks[line, at]
            done = best == NEVER
            if done.any():
                ended = rows[done]
                counts[ended] = left[done]
                kept = column < left[done][:, None]
                out[(starts[ended][:, None] + column)[kept]] = table[done][kept]
                going = ~done
                rows, table, ranks, left, at, best = (x[going] for x in (rows, table, ranks, left, at, best))
                line = line[:len(rows)]
            # The new symbol stands at the left place, and what follows moves up by one.
            table[line, at] = self.made[best]
            moved = column[:-1] + (column[:-1] > at[:, None])
            table[:, :-1] = np.take_along_axis(table, moved, 1)
            ranks[:, :-1] = np.take_along_axis(ranks, moved[:, :-1], 1)
            ranks[:, -1] = NEVER
            left -= 1
            for place in (at - 1, at):
                fits = (place >= 0) & (place + 1 < left)
                here, there = line[fits], place[fits]
                ranks[here, there] = self.rank(table[here, there], table[here, there + 1])
            ends = at + 1 >= left
            ranks[line[ends], np.minimum(at[ends], width - 2)] = NEVER
