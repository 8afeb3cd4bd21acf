"""Reproducible random draws keyed by row content.

``rand(seed)`` depends on how rows are partitioned, so a rerun on another
cluster would draw differently.  Every draw here is a 64-bit xxhash of the
seed, a purpose tag and the row key: the same row gets the same draw on any
partitioning, and each decision (its tag) is independent of the others.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_53 = float(1 << 53)


def _cols(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def draw_bits(seed: int, tag: str, *keys) -> Column:
    """A 64-bit hash of (seed, tag, keys) as a signed BIGINT."""
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *_cols(keys))


def uniform(seed: int, tag: str, *keys) -> Column:
    """A DOUBLE uniform in [0, 1) from the top 53 bits of the keyed hash."""
    return F.shiftrightunsigned(draw_bits(seed, tag, *keys), 11).cast("double") / F.lit(TWO_53)


def below(n, seed: int, tag: str, *keys) -> Column:
    """An integer uniform in [0, n) (n a literal or a column)."""
    bound = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(F.shiftrightunsigned(draw_bits(seed, tag, *keys), 1), bound.cast("long"))


def chance(p: float, seed: int, tag: str, *keys) -> Column:
    """True with probability p."""
    return uniform(seed, tag, *keys) < F.lit(float(p))


# Up to this many values are compared one after another; longer lists are looked up.
COMPARED = 200


def weighted_choice(values: list, weights: list[float], u: Column) -> Column:
    """The value that falls to u in [0, 1), each by its share of all weights.

    ``values`` and ``weights`` are lists that fit into a plan; values with zero
    weight are never chosen.  Every draw from a long list takes the same few
    steps, whatever its length.
    """
    pairs = [(v, float(w)) for v, w in zip(values, weights) if w and w > 0]
    total = sum(w for _, w in pairs)
    if len(pairs) > COMPARED:
        return _looked_up(pairs, total, u)
    expr = None
    acc = 0.0
    for v, w in pairs[:-1]:
        acc += w / total
        expr = F.when(u < F.lit(acc), F.lit(v)) if expr is None else expr.when(u < F.lit(acc), F.lit(v))
    last = F.lit(pairs[-1][0])
    return last if expr is None else expr.otherwise(last)


def _looked_up(pairs: list[tuple], total: float, u: Column) -> Column:
    """Walker's alias method: n slots of equal size, each shared by at most two
    values, so u names a slot and its place inside the slot names the value."""
    n = len(pairs)
    share = [w * n / total for _, w in pairs]
    slots = [[v, 1.0, v] for v, _ in pairs]
    small, large = ([i for i in range(n) if (share[i] < 1) == low] for low in (True, False))
    while small and large:
        i, j = small.pop(), large[-1]
        slots[i][1:] = share[i], pairs[j][0]
        share[j] -= 1 - share[i]
        if share[j] < 1:
            small.append(large.pop())
    kind = {str: "string", int: "int", float: "double"}[type(pairs[0][0])]
    # One text that Spark parses while it plans, instead of a plan node for each value.
    table = F.from_json(F.lit(json.dumps([dict(zip("vpo", slot)) for slot in slots])), f"array<struct<v:{kind},p:double,o:{kind}>>")
    slot = F.get(table, F.floor(u * n).cast("int"))
    return F.when(u * n - F.floor(u * n) < slot["p"], slot["v"]).otherwise(slot["o"])
