"""Merkle manifests against trees built in one piece."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from basketry.llm import merkle

LEAVES = "group string, key long, leaf string, changed string, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and for each leaf the (is left, digest) pairs beside its way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            if i ^ 1 < len(nodes):
                ways[leaf].append((bool(i & 1), nodes[i ^ 1]))
            else:
                ways[leaf].append(None)
            at[leaf] = i >> 1
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


def folded(node, way):
    for step in way:
        node = digest(node) if step is None else digest(step[1], node) if step[0] else digest(node, step[1])
    return node


def expected_manifest(rows):
    groups = {}
    for group, key, leaf, changed, _ in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, leaf, changed))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: r[:3])
        trees[name] = tree([r[2] for r in groups[name]])
    root, upper = tree([trees[name][0] for name in names])
    out = []
    for name, above in zip(names, upper):
        subroot, ways = trees[name]
        for (has_key, key, leaf, changed), way in zip(groups[name], ways):
            end = folded(leaf if changed is None else changed, way + above)
            proof = digest(*(step[1] for step in way + above if step))
            out.append((key if has_key else None, leaf, subroot, root, proof, end, end == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("bits", [1, 2, 11])
def test_manifest_equals_one_tree(spark, bits):
    rng = random.Random(bits)
    rows = []
    for group, size in ((None, 1), ("", 3), ("de", 37), ("é", 8), ("en", 64), ("z", 2)):
        for key in range(size):
            leaf = digest(str(group), str(key))
            changed = rng.choice([None, None, leaf, digest("changed", leaf)])
            rows.append((group, None if key == 5 else key * 3, leaf, changed, "clash"))
    got = merkle.merkle_manifest(spark, spark.createDataFrame(rows, LEAVES), bits)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected_manifest(rows)


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [("en", 1, digest("same"), None, "x")] * 3
    got = merkle.merkle_manifest(spark, spark.createDataFrame(rows, LEAVES)).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected_manifest(rows)


def test_empty_table(spark):
    assert merkle.merkle_manifest(spark, spark.createDataFrame([], LEAVES)).count() == 0


def test_leaf_digest_tells_values_apart(spark):
    rows = [(1, None, "é" * 50_000), (1, "", "x"), (None, "-", "1:x"), (11, None, "")]
    got = spark.createDataFrame(rows, "id long, name string, text string").select(
        "*", merkle.leaf_digest("id", "name", F.col("text")).alias("leaf")).collect()
    for r in got:
        parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.id, r.name, r.text)]
        assert r.leaf == digest(*parts)
    assert len({r.leaf for r in got}) == len(rows)
