"""Hashed text features and a sparse linear model.

Texts are cut into tokens: runs of letters and digits, and runs of other
visible characters.  All tokens of about a megabyte of text are hashed at once
from running sums of a polynomial over its bytes, so the hash of any stretch,
such as a word's first letters, costs two look-ups.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def _classes() -> np.ndarray:
    """Of each byte: 0 white space or control, 1 letter, digit or part of a
    longer character, 2 any other sign."""
    kind = np.full(256, 2, np.uint8)
    kind[:33] = 0
    for c in range(256):
        if c >= 128 or chr(c).isalnum():
            kind[c] = 1
    return kind


class Tokens:
    """The tokens of some texts (UTF-8), hashed, with the number of the text
    each belongs to."""

    def __init__(self, texts: list[bytes], fold_case: bool):
        joined = b"\n".join(texts) + b"\n"
        data = np.frombuffer(joined.lower() if fold_case else joined, np.uint8)
        if fold_case:  # also the capitals of Latin-1, which UTF-8 writes as C3 80 to C3 9E
            data = data.copy()
            capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] < 0x9F)) + 1
            data[capital] += 32
        kind = _classes()[data]
        edge = np.flatnonzero(np.concatenate(([True], kind[1:] != kind[:-1])))
        ends = np.concatenate((edge[1:], [len(data)]))
        inked = kind[edge] > 0
        self.starts, self.ends = edge[inked], ends[inked]
        text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        self.text = np.searchsorted(text_ends, self.starts, "right")
        powers = np.full(len(data), BASE, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)))
        inverse = np.full(len(data), pow(BASE, -1, 1 << 64), np.uint64)
        inverse[0] = 1
        self.inverse = np.cumprod(inverse)[self.starts]
        self.hashes = self.hash_to(self.ends)

    def hash_to(self, ends: np.ndarray) -> np.ndarray:
        """Hash of the stretch from each token's start to ``ends``."""
        return mixed((self.sums[ends] - self.sums[self.starts]) * self.inverse)

    def prefixes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Texts and hashes of the first ``size`` bytes of longer tokens."""
        longer = self.ends - self.starts > size
        return self.text[longer], self.hash_to(np.minimum(self.starts + size, self.ends))[longer] + np.uint64(size)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their upper bits depend on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_of(word: str) -> int:
    """The hash ``Tokens`` gives a single lower-case word."""
    return int(Tokens([word.encode()], True).hashes[0])


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, size: int, epochs: int = 3,
               alpha: float = 0.3, beta: float = 1.0, l1: float = 0.5, l2: float = 1.0,
               seed: int = 7) -> tuple[np.ndarray, float]:
    """Logistic regression by follow-the-regularised-leader updates.

    ``rows`` hold distinct feature numbers below ``size`` and their values;
    ``targets`` are labels or probabilities.  Returns weights and the bias.
    """
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1 * (at < size), 0,
                        -(z[at] - np.sign(z[at]) * l1 * (at < size)) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, value = np.append(rows[i][0], size), np.append(rows[i][1], 1.0)
            w = weights(at)
            gradient = (sigmoid(w @ value) - targets[i]) * value
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / alpha * w
            n[at] += squared
    every = weights(np.arange(size + 1))
    return every[:size].astype(np.float32), float(every[size])


def sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
