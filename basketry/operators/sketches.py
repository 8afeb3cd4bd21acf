"""Approximate summaries in bounded memory, for line tables too large to
count exactly per group.

* frequent items: ``approx_top_k`` (a frequent-items sketch; each task keeps
  at most ``max_tracked`` counters and sketches merge across tasks);
* distinct counts: HyperLogLog sketches (``hll_sketch_agg``), which count
  exactly while a group holds a few hundred values and within about 1.6%
  beyond, and merge in the partial aggregate;
* quantiles: ``percentile_approx``, whose answers are values of the group.

Each summary is one aggregation pass with map-side partial sketches, so a hot
key (the checkout bag on a tenth of all lines) costs one sketch per task.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.analytics import email_domain, load_tables, order_values_by_label
from basketry.sources.raw import read_delivered

# Counters each frequent-items sketch keeps; the count error is at most
# about 3.5 / MAX_TRACKED of the rows summarised.
MAX_TRACKED = 10_000
# log2 of the HyperLogLog register count: exact to a few hundred values,
# about 1.6% relative error beyond.
HLL_LG_K = 12


def approx_email_domain_share(customers: DataFrame, k: int = 25) -> DataFrame:
    """Approximate k most common email domains, with their share of non-NULL emails."""
    summary = (customers.where(F.col("email").isNotNull())
               .agg(F.count(F.lit(1)).alias("total"),
                    F.call_function("approx_top_k", email_domain(), F.lit(k), F.lit(MAX_TRACKED)).alias("top")))
    return (summary.select("total", F.explode("top").alias("t"))
            .select(F.col("t.item").alias("email_domain"),
                    F.col("t.count").cast("double").alias("approx_count"),
                    (F.col("t.count") * 100.0 / F.col("total")).alias("approx_percentage"))
            .orderBy(F.desc("approx_count"), F.asc("email_domain")))


def approx_top_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all line rows, in one pass.

    At most 1/share products can reach the threshold.  That many items are
    taken from the sketch, which tracks ten times as many, so none is lost.
    """
    candidates = ceil(1 / share)
    tracked = max(MAX_TRACKED, 10 * candidates)
    summary = lines.agg(F.count(F.lit(1)).alias("total"),
                        F.call_function("approx_top_k", F.col("product"), F.lit(candidates), F.lit(tracked)).alias("top"))
    return (summary.select("total", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.col("total") * share)
            .select(F.col("t.item").alias("product"), F.col("t.count").cast("double").alias("approx_lines"))
            .orderBy(F.desc("approx_lines"), F.asc("product")))


def approx_product_reach(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product: approximate distinct orders and distinct buying customers."""
    buyers = orders.select("order_id", "customer_id").distinct()
    return (
        lines.select("product", "order_id").join(buyers, "order_id", "left")
        .groupBy("product")
        .agg(F.hll_sketch_agg("order_id", HLL_LG_K).alias("orders_sketch"),
             F.hll_sketch_agg("customer_id", HLL_LG_K).alias("customers_sketch"))
        .select("product",
                F.hll_sketch_estimate("orders_sketch").cast("double").alias("approx_orders"),
                F.coalesce(F.hll_sketch_estimate("customers_sketch"), F.lit(0)).cast("double")
                .alias("approx_customers"))
    )


def approx_order_value_quantiles(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                                 accuracy: int = 10_000) -> DataFrame:
    """Per raw country label: exact order count and approximate p50, p90, p99
    of the order values of the country order-value report."""
    values = order_values_by_label(customers, orders, lines)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (values.groupBy("country")
            .agg(F.count(F.lit(1)).cast("bigint").alias("order_count"), q.alias("q"))
            .select("country", "order_count",
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99"))
            .orderBy(F.desc("order_count"), F.asc("country")))


def approx_email_domain_share_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_email_domain_share(read_delivered(spark, root, "customers"))


def approx_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_products(read_delivered(spark, root, "order_lines"))


def approx_product_reach_job(spark: SparkSession, root: str) -> DataFrame:
    _, o, t = load_tables(spark, root)
    return approx_product_reach(o, t)


def approx_order_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_order_value_quantiles(*load_tables(spark, root))
