"""Shards of near-equal size: longest processing time first, by groups."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import stored, table


def longest_first(weights: list[tuple[object, int]], shards: int) -> dict[object, int]:
    """Give each weighted item, heaviest first, to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, weight in sorted(weights, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + weight, shard))
    return placed


def balanced_shards(spark: SparkSession, docs: DataFrame, shards: int = 40,
                    overhead: int = 16, grain: int = 500) -> DataFrame:
    """Assign documents (doc_id, text) to ``shards`` shards of near-equal bytes.

    Documents with equal texts form a group that stays in one shard; a null
    text counts as an empty one.  A document's size is its UTF-8 length plus
    ``overhead``.  Groups heavier than 1/(shards * grain) of all bytes (fewer
    than shards * grain can exist) are scheduled one by one.  Lighter groups
    are first bundled by a hash of their text into shards * grain bundles.
    The driver so schedules a bounded number of weights at any input size,
    and loads differ by about one bundle, unless one group alone exceeds its
    shard's share.

    Returns doc_id, size, text_crc32, shard and slot: the row's place in its
    shard, gapless from 0.  Repeated rows each get a slot.  An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(spark, docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("text_key")), "shard-rows")

    bundles = shards * grain
    bundle = F.pmod(F.xxhash64("text_key"), F.lit(bundles)).cast("int")
    groups = stored(spark, rows.groupBy("text_key").agg(F.sum("size").alias("weight")), "shard-groups")
    total, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    heavy = F.col("weight") * F.lit(bundles) > F.lit(total)
    single = groups.where(heavy).collect()
    bundled = groups.where(~heavy).groupBy(bundle.alias("bundle")).agg(F.sum("weight").alias("weight")).collect()
    placed = longest_first(
        [((0, bytes(r.text_key)), r.weight) for r in single]
        + [((1, r.bundle), r.weight) for r in bundled], shards)
    by_text = spark.createDataFrame(
        [(bytearray(key), shard) for (kind, key), shard in placed.items() if kind == 0],
        "text_key binary, own_shard int")
    by_bundle = spark.createDataFrame(
        [(key, shard) for (kind, key), shard in placed.items() if kind == 1],
        "bundle int, bundle_shard int")

    # Both lookups hold at most shards * grain rows.
    assigned = (rows.withColumn("bundle", bundle)
                .join(F.broadcast(by_text), "text_key", "left")
                .join(F.broadcast(by_bundle), "bundle", "left")
                .select("doc_id", "size", "text_crc32",
                        F.coalesce("own_shard", "bundle_shard").alias("shard")))
    return with_slots(assigned, n_rows)


def with_slots(assigned: DataFrame, n_rows: int) -> DataFrame:
    """Number each shard's rows from 0 without gathering a shard in one task.

    A shard's rows fall into about sqrt(n_rows) parts by a hash of their id,
    are numbered within the part and moved up by the rows of earlier parts.
    """
    parts = int(n_rows ** 0.5) + 1
    split = assigned.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    counts = split.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (split.withColumn("place", F.row_number().over(inside) - 1)
            .join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first") + F.col("place")).cast("long").alias("slot")))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, copies together."""
    placed = balanced_shards(spark, table(spark, sf_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
