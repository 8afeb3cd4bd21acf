"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import written


def rows_before(frame: DataFrame, column: str) -> DataFrame:
    """For each distinct value of a column its rows and those with a smaller one.

    Rows are counted per value first.  The counts are range-partitioned, each
    partition adds up its own, and the totals of the partitions before it
    (one row each) are added.  Returns the column, ``n`` and ``before``.
    """
    counts = frame.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    placed = written(counts.repartitionByRange(column).withColumn("_part", F.spark_partition_id()), "value-counts")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.sum("n").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(offsets, "_part").select(
        column, "n", (F.col("_offset") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias("before"))


def scored_by_rank(frame: DataFrame, column: str, scores: int = 5) -> Column:
    """A score from 1 to ``scores`` for each row: 1 + floor(scores * w / n), where
    w of all n rows have a smaller value.

    Scores rise with the value, so the smallest value of each score (at most
    ``scores`` rows) is all that a row needs to find its own.
    """
    total = frame.count()
    cuts = (rows_before(frame, column)
            .withColumn("_score", F.expr(f"1 + (before * {scores}) div {max(total, 1)}"))
            .groupBy("_score").agg(F.min(column).alias("_least")).orderBy("_score").collect())
    found = F.lit(1)
    for cut in cuts:
        found = F.when(F.col(column) >= F.lit(cut["_least"]), F.lit(int(cut["_score"]))).otherwise(found)
    return found.cast("int")
