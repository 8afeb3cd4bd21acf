"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import stored


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest node id reachable from every node of ``edges`` (a, b).

    Alternates large-star and small-star steps: each links a node's
    neighbours to the smallest of them, so the number of edges never grows
    and long chains shrink geometrically.  Every round is written to shared
    storage.  Returns (node, component); an empty table gives an empty one.
    """
    current = stored(spark, edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                     .where("hi <> lo").distinct(), "links")
    before = None
    while True:
        # Large star: neighbours above a node move to its smallest neighbour.
        both = current.union(current.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("least"))
        large = (current.select(F.col("hi").alias("next"), F.col("lo").alias("hi"))
                 .join(least, "hi")
                 .select(F.col("next").alias("hi"), F.least("hi", "least").alias("lo")).distinct())
        large = stored(spark, large, "links")
        # Small star: neighbours below a node move to the smallest of them.
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = (large.join(least, "hi")
                 .select(F.explode(F.array(
                     F.struct(F.col("hi"), F.col("least").alias("lo")),
                     F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("e"))
                 .select("e.*").where("hi <> lo").distinct())
        current = stored(spark, small, "links")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(current.select(F.col("lo"), F.col("lo"))).distinct())
