"""Unique ids and dense row numbers without a single-partition step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import checkpoint_root

# Ids are 10 characters of A-Z0-9: numbers below 36^10.
ID_SPACE = 36 ** 10
# Multiplier of the id bijection; coprime with 36, so index -> index * M mod 36^10
# is a permutation of the id space.
ID_MULTIPLIER = 2259630184894283


def id_from_index(index: Column, seed: int, key_offset: int = 0, prefix: str = "") -> Column:
    """A 10-character A-Z0-9 id that is different for every distinct index.

    (index + key_offset) * M + seed_shift mod 36^10 is a bijection of the id
    space, computed in DECIMAL so that no product overflows.
    """
    shift = (int(seed) * 7919) % ID_SPACE
    n = (index.cast("decimal(38,0)") + F.lit(int(key_offset))) * F.lit(ID_MULTIPLIER) + F.lit(shift)
    num = F.pmod(n, F.lit(ID_SPACE).cast("decimal(38,0)")).cast("long")
    text = F.lpad(F.conv(num.cast("string"), 10, 36), 10, "0")
    return F.concat(F.lit(prefix), text) if prefix else text


def dense_index(df: DataFrame, order: list, name: str = "row_index") -> DataFrame:
    """Add a 0-based row number by ``order`` (which must break every tie
    between different rows), computed without gathering rows in one task.

    The rows are range-sorted, each sorted partition numbers its rows, and
    the running offsets of the (few) partition sizes are added.  The sorted
    frame is checkpointed first, so the sizes and the numbering read the same
    partitions even if a task is retried.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_pos", F.monotonically_increasing_id())
                   .checkpoint())
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                             F.min("_pos").alias("_first"))
    from pyspark.sql import Window

    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (sorted_rows.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first"))
            .drop("_part", "_pos", "_first", "_offset"))
