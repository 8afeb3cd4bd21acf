"""Products bought together, and what to offer next."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.money import round_half_up
from basketry.session import written
from basketry.sources.raw import read_delivered


def basket_affinity(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Pairs of products bought in one order, with support and lift.

    A basket is an order with a line of positive quantity, and holds the
    products of such lines once each.  Products on fewer lines than
    ``min_support`` of all baskets can't be in that many baskets, so they are
    removed before baskets are gathered.  At most (lines per basket) /
    ``min_support`` products are left, however many baskets there are: few
    enough to broadcast, and they bound a basket's pairs and the whole result.
    Until then they are told by their place in name order, which takes less
    memory than names.
    """
    sold = lines.where("quantity > 0").select("order_id", "product")
    baskets = sold.select(F.count_distinct("order_id")).scalar()
    common = (sold.where("product is not null").groupBy("product").agg(F.count(F.lit(1)).alias("lines"))
              .where(F.col("lines") / baskets >= min_support)
              .select("product", F.row_number().over(Window.orderBy("product")).alias("place")))
    together = (sold.join(F.broadcast(common), "product")
                .groupBy("order_id").agg(F.array_sort(F.collect_set("place")).alias("places")))
    frequent = (together.select(F.explode("places").alias("place")).groupBy("place").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") / baskets >= min_support).join(common, "place"))
    partners = F.transform("places", lambda a, i: F.transform(
        F.slice("places", i + 2, F.size("places")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = (together.where(F.size("places") > 1).select(F.inline(F.flatten(partners)))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets")))
    a = frequent.select(F.col("place").alias("a"), F.col("product").alias("product_a"), F.col("n").alias("n_a"))
    b = frequent.select(F.col("place").alias("b"), F.col("product").alias("product_b"), F.col("n").alias("n_b"))
    support = F.col("baskets") / baskets
    return pairs.join(a, "a").join(b, "b").select(
        "product_a", "product_b", "baskets", support.alias("support"),
        (support / (F.col("n_a") / baskets * (F.col("n_b") / baskets))).alias("lift"))


BASKET_AFFINITY_SQL = """
WITH held AS (SELECT DISTINCT order_id, product FROM order_lines WHERE quantity > 0),
     total AS (SELECT count(DISTINCT order_id) AS n FROM held),
     share AS (SELECT product, count(*) / (SELECT n FROM total) AS support FROM held GROUP BY product),
     pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets
               FROM held a JOIN held b ON a.order_id = b.order_id AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, baskets::BIGINT AS baskets, baskets / (SELECT n FROM total) AS support,
       baskets / (SELECT n FROM total) / (a.support * b.support) AS lift
FROM pairs JOIN share a ON a.product = product_a JOIN share b ON b.product = product_b
WHERE a.support >= 0.01 AND b.support >= 0.01
"""


def basket_affinity_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_affinity(read_delivered(spark, root, "order_lines"))


# Products up to which the lifts of all pairs are sent to every task as one matrix (32 MB).
MATRIX_PRODUCTS = 2000


def _best_by_matrix(bought: DataFrame, pairs: list, names: list[str], k: int) -> DataFrame:
    """The ``k`` best candidates of each customer, scored a block of customers at a time.

    ``bought`` has products as places in ``names``.  A block's purchases, as
    rows of zeros and ones, times the matrix of lifts give all its scores.
    Scores are rounded as ``round_half_up`` does: to nine decimals, then half
    up to six.
    """
    place = {name: i for i, name in enumerate(names)}
    lifts = np.zeros((len(names), len(names)))
    for a, b, lift in pairs:
        lifts[place[a], place[b]] = lifts[place[b], place[a]] = lift

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(names, pa.string())
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                products = batch.column("products")
                held = np.zeros((batch.num_rows, len(names)))
                held[pc.list_parent_indices(products).to_numpy(), products.flatten().to_numpy()] = 1
                scores = held @ lifts
                micros = (np.floor(scores * 1e9 + 0.5).astype(np.int64) + 500) // 1000
                # One number orders by score, then by name; -1 is no candidate.
                order = np.where((scores > 0) & (held == 0), micros * len(names) + np.arange(len(names))[::-1], -1)
                top = np.argsort(-order, axis=1)[:, :k]
                customer, rank = np.nonzero(np.take_along_axis(order, top, 1) >= 0)
                chosen = top[customer, rank]
                yield pa.RecordBatch.from_arrays([
                    batch.column("customer_id").take(pa.array(customer)), pa.array((rank + 1).astype(np.int32)),
                    known.take(pa.array(chosen)), pa.array(micros[customer, chosen] / 1e6)],
                    ["customer_id", "rank", "product", "score"])

    return bought.mapInArrow(best, "customer_id string, rank int, product string, score double")


def _best_by_join(bought: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """The same for any number of products: each purchase joined with its pairs."""
    partners = pairs.select(F.col("product_a").alias("product"), F.col("product_b").alias("candidate"), "lift").union(
        pairs.select("product_b", "product_a", "lift"))
    scores = (bought.select("customer_id", "products", F.explode("products").alias("product")).join(partners, "product")
              .where(~F.array_contains("products", F.col("candidate")))
              .groupBy("customer_id", "candidate").agg(round_half_up(F.sum("lift"), 6).alias("score")))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "candidate")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "customer_id", "rank", F.col("candidate").alias("product"), "score")


def recommend_products(orders: DataFrame, lines: DataFrame, k: int = 5, min_support: float = 0.01) -> DataFrame:
    """The ``k`` products that each customer has not bought and that go best
    with what the customer has bought.

    A candidate's score is the sum of its lift with the customer's products,
    over the pairs of ``basket_affinity``; ties go to the smaller name.
    Customers are grouped once, with their distinct products, of which only
    those in a pair matter.  Pairs are usually few, as ``min_support`` bounds
    them, and then go to every task; products are then told by number, which
    takes less memory than names.
    """
    pairs = written(basket_affinity(lines, min_support).select("product_a", "product_b", "lift"), "product-pairs")
    products = pairs.select(F.col("product_a").alias("product")).union(pairs.select("product_b")).distinct()
    names = sorted(r.product for r in products.limit(MATRIX_PRODUCTS + 1).collect())
    sold = lines.where("quantity > 0").select("order_id", "product")
    buyers = orders.select("order_id", "customer_id").distinct()
    if len(names) > MATRIX_PRODUCTS:
        bought = (sold.join(products, "product", "left_semi").join(buyers, "order_id")
                  .groupBy("customer_id").agg(F.collect_set("product").alias("products")))
        return _best_by_join(bought, pairs, k)
    places = lines.sparkSession.createDataFrame(list(enumerate(names)), "place int, product string")
    bought = (sold.join(F.broadcast(places), "product").select("order_id", "place").join(buyers, "order_id")
              .groupBy("customer_id").agg(F.collect_set("place").alias("products")))
    return _best_by_matrix(bought, pairs.collect(), names, k)


RECOMMEND_PRODUCTS_SQL = f"""
WITH pairs AS ({BASKET_AFFINITY_SQL}),
     partners AS (SELECT product_a AS product, product_b AS candidate, lift FROM pairs
                  UNION ALL SELECT product_b, product_a, lift FROM pairs),
     bought AS (SELECT DISTINCT customer_id, product FROM order_lines JOIN shop_orders USING (order_id) WHERE quantity > 0),
     scores AS (SELECT customer_id, candidate AS product, round(CAST(sum(lift) AS DECIMAL(38,9)), 6)::DOUBLE AS score
                FROM bought JOIN partners USING (product) GROUP BY ALL),
     ranked AS (SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product)::INT AS rank, product, score
                FROM scores ANTI JOIN bought USING (customer_id, product))
SELECT * FROM ranked WHERE rank <= 5
"""


def recommend_products_job(spark: SparkSession, root: str) -> DataFrame:
    return recommend_products(read_delivered(spark, root, "shop_orders"), read_delivered(spark, root, "order_lines"))
