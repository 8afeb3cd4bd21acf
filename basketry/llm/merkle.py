"""Merkle manifest of a table, with a version of the tree for every change.

Leaves are grouped, and each group's tree ends in a subroot; the subroots form
a tree of their own.  Trees are cut into aligned blocks of consecutive nodes.
A task builds the nodes above one block, and the blocks' top nodes are the
leaves of the next, much smaller table.  A changed leaf makes a new version
of its tree: only its ancestors are copied, everything else is shared.  The
copies inside the leaf's block are made with the block; the version goes on
through the upper blocks along the way stored for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import stored

BLOCK_BITS = 11
RESULT = ("key long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values: ``-`` for a null one, else its UTF-8 byte
    count, a colon and the value as text."""
    def field(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def joined(*nodes: str) -> str:
    """The node above the given ones."""
    return sha256("".join(nodes).encode()).hexdigest()


class Block:
    """Consecutive nodes of a tree and the nodes above them."""

    def __init__(self, nodes: list[str], height: int):
        self.levels = [nodes]
        for _ in range(height):
            below = self.levels[-1]
            self.levels.append([joined(*below[i:i + 2]) for i in range(0, len(below), 2)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def way(self, at: int) -> list[str]:
        """The nodes beside the way up from a node: L or R for the side and the
        digest, or an empty string where there is none."""
        steps = []
        for level in self.levels[:-1]:
            beside = at ^ 1
            steps.append(("L" if at & 1 else "R") + level[beside] if beside < len(level) else "")
            at >>= 1
        return steps


def copied_ancestors(node: str, way: list[str]) -> list[str]:
    """The ancestors that a version copies for a changed node, lowest first."""
    copies = []
    for step in way:
        node = joined(step[1:], node) if step[:1] == "L" else joined(node, step[1:])
        copies.append(node)
    return copies


def _height(nodes: int, bits: int) -> int:
    """Levels above a block of a tree with so many nodes."""
    return min((nodes - 1).bit_length(), bits)


def _ranked(spark: SparkSession, nodes: DataFrame, order: list[str]) -> DataFrame:
    """Number the nodes of each ``tree`` by ``order``: adds ``at`` (from 0) and
    ``n``, the tree's number of nodes.  No task sees more than its range."""
    placed = stored(spark, nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")),
                    "sorted-nodes")
    sizes = placed.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("size"), F.min("place").alias("first"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("tree", "part", "first", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"),
                         F.sum("size").over(whole).alias("n"))
    return (placed.join(sizes, ["tree", "part"])
            .withColumn("at", F.col("earlier") + F.col("place") - F.col("first"))
            .drop("part", "place", "first", "earlier"))


def _blocks(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[str, int, int, dict[str, list]]]:
    """Blocks (tree, number, nodes in the tree, columns) of rows sorted by tree and ``at``."""
    held: dict[str, list] = {}
    current = None
    for batch in batches:
        columns = batch.to_pydict()
        places = [(tree, at >> bits, n) for tree, at, n in zip(columns["tree"], columns["at"], columns["n"])]
        start = 0
        while start < len(places):
            end = start + 1
            if places[-1] == places[start]:
                end = len(places)
            else:
                while places[end] == places[start]:
                    end += 1
            if places[start] != current:
                if held:
                    yield *current, held
                current, held = places[start], {name: [] for name in columns}
            for name, values in columns.items():
                held[name] += values[start:end]
            start = end
    if held:
        yield *current, held


def _by_block(nodes: DataFrame, bits: int) -> DataFrame:
    return (nodes.withColumn("block", F.shiftright("at", bits)).repartition("tree", "block")
            .sortWithinPartitions("tree", "at").drop("block"))


def _ways(spark: SparkSession, nodes: DataFrame, bits: int) -> DataFrame:
    """For nodes (tree, at, n, digest) their tree's root and the way to it:
    tree, at, root, way."""
    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, number, n, rows in _blocks(batches, bits):
            block = Block(rows["digest"], _height(n, bits))
            size = len(rows["at"])
            yield pa.record_batch({
                "tree": pa.array([tree] * size, pa.string()), "at": pa.array(rows["at"], pa.int64()),
                "block": pa.array([number] * size, pa.int64()), "n": pa.array([-(-n >> bits)] * size, pa.int64()),
                "root": pa.array([block.top] * size, pa.string()),
                "way": pa.array([block.way(i) for i in range(size)], pa.list_(pa.string()))})

    grown = stored(spark, _by_block(nodes.select("tree", "at", "n", "digest"), bits)
                   .mapInArrow(climb, "tree string, at long, block long, n long, root string, way array<string>"), "tree-blocks")
    if grown.where("n > 1").isEmpty():
        return grown.select("tree", "at", "root", "way")
    tops = grown.where(F.col("at") == F.shiftleft("block", bits)).select(
        "tree", F.col("block").alias("at"), "n", F.col("root").alias("digest"))
    above = _ways(spark, tops, bits).select("tree", F.col("at").alias("block"), F.col("root").alias("top"), F.col("way").alias("rest"))
    return grown.join(above, ["tree", "block"]).select("tree", "at", F.col("top").alias("root"), F.concat("way", "rest").alias("way"))


def merkle_manifest(spark: SparkSession, leaves: DataFrame, bits: int = BLOCK_BITS) -> DataFrame:
    """Proof of every leaf, and the root that its changed version leads to.

    ``leaves`` holds group, key, leaf and changed (digests from
    ``leaf_digest``; a null ``changed`` is the leaf itself).  Leaves of a group
    are ordered by key (null first), then digest; groups by name (null first).
    Repeated rows are leaves of their own; an empty table gives an empty one.
    Blocks hold ``2 ** bits`` nodes.

    Returns key, leaf, subroot, root, proof_sha256 (digest of the nodes beside
    the way to the root), folded_root (the root of the changed version) and
    verified (whether that is the root).
    """
    named = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("")).alias("tree"),
        F.col("key").cast("long").alias("key"), "leaf", F.nullif("changed", "leaf").alias("changed"))
    # Digests are stored first, so that sorting them never reads the texts again.
    ranked = _ranked(spark, stored(spark, named, "leaves"), ["key", "leaf"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, number, n, rows in _blocks(batches, bits):
            yield pa.RecordBatch.from_pylist([{
                "tree": tree, "at": number, "n": -(-n >> bits), "digest": Block(rows["leaf"], _height(n, bits)).top,
                "height": _height(n, bits), "keys": rows["key"], "leaves": rows["leaf"], "changes": rows["changed"]}], schema=layout)

    layout = pa.schema([("tree", pa.string()), ("at", pa.int64()), ("n", pa.int64()), ("digest", pa.string()), ("height", pa.int32()),
                        ("keys", pa.list_(pa.int64())), ("leaves", pa.list_(pa.string())), ("changes", pa.list_(pa.string()))])
    blocks = stored(spark, _by_block(ranked, bits).mapInArrow(
        build, "tree string, at long, n long, digest string, height int, keys array<long>, leaves array<string>, "
               "changes array<string>"), "leaf-blocks")
    lower = stored(spark, _ways(spark, blocks, bits), "block-ways")
    subroots = lower.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("digest"))
    groups = stored(spark, _ranked(spark, subroots, ["group"]), "groups")
    upper = _ways(spark, groups, bits).join(groups.select("at", "group"), "at").select(
        F.col("group").alias("tree"), F.col("root").alias("top"), F.col("way").alias("rest"))
    ways = lower.join(upper, "tree").select("tree", "at", F.col("root").alias("subroot"), F.col("top").alias("root"),
                                            F.concat("way", "rest").alias("way"))

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                block = Block(row["leaves"], row["height"])
                beside = "".join(step[1:] for step in row["way"])
                proofs, roots = [], []
                for place, changed in enumerate(row["changes"]):
                    inside = block.way(place)
                    proofs.append(joined(*(step[1:] for step in inside), beside))
                    if changed is None:
                        roots.append(row["root"])
                    else:
                        top = copied_ancestors(changed, inside)[-1] if inside else changed
                        roots.append(copied_ancestors(top, row["way"])[-1] if row["way"] else top)
                size = len(proofs)
                yield pa.record_batch({
                    "key": pa.array(row["keys"], pa.int64()), "leaf": pa.array(row["leaves"], pa.string()),
                    "subroot": pa.array([row["subroot"]] * size, pa.string()), "root": pa.array([row["root"]] * size, pa.string()),
                    "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string()),
                    "verified": pa.array([root == row["root"] for root in roots], pa.bool_())})

    return (blocks.select("tree", "at", "height", "keys", "leaves", "changes").join(ways, ["tree", "at"])
            .select("subroot", "root", "way", "height", "keys", "leaves", "changes").mapInArrow(prove, RESULT))
