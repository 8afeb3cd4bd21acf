"""Buyers: segments, repeat purchases and use of the sales channels.

Copies of a line (same batch and position) count once, and so do repeated
order rows.  Lines are added up per order before they meet customers, and
each customer's orders are combined before the shuffle, so a customer with a
large part of all orders costs no task more than the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.dates import strict_iso_date
from basketry.functions.money import round_half_up
from basketry.functions.ranks import scored_by_rank
from basketry.session import written
from basketry.sources.raw import read_delivered

CHANNELS = {1: "ecommerce", 2: "pos"}
WITHIN_DAYS = (30, 90, 365)


def order_amounts(lines: DataFrame) -> DataFrame:
    """order_id and ``amount``: the total of an order's lines, copies counted once."""
    return (lines.select("order_id", "batch_id", "line_no", "total_amount").dropDuplicates(["batch_id", "line_no"])
            .groupBy("order_id").agg(F.sum("total_amount").alias("amount")))


# ---------------------------------------------------------------------------
# customer_segments


def customer_segments(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Recency, frequency and value of every buyer, each scored from 1 to 5.

    Purchases are orders with lines and a real date.  A score is 1 + floor(5 *
    w / n), where w of the n buyers do strictly worse; equal values get equal
    scores.  The ranks are exact and no task sorts all buyers.
    """
    purchases = (orders.select("customer_id", "order_id", strict_iso_date("date").alias("day")).where("day is not null")
                 .groupBy("customer_id", "order_id").agg(F.max("day").alias("day")))
    buyers = written(purchases.join(order_amounts(lines), "order_id").groupBy("customer_id").agg(
        F.max("day").alias("last_day"), F.count(F.lit(1)).alias("frequency"),
        round_half_up(F.coalesce(F.sum("amount"), F.lit(0.0))).alias("monetary")), "buyers")
    latest = buyers.select(F.max("last_day")).scalar()
    return buyers.select(
        "customer_id", F.date_diff(latest, F.col("last_day")).alias("recency_days"), "frequency", "monetary",
        scored_by_rank(buyers, "last_day").alias("recency_score"), scored_by_rank(buyers, "frequency").alias("frequency_score"),
        scored_by_rank(buyers, "monetary").alias("monetary_score"))


CUSTOMER_SEGMENTS_SQL = """
WITH purchases AS (
  SELECT customer_id, order_id, max(TRY_CAST(date AS DATE)) AS day FROM shop_orders
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL GROUP BY ALL),
amounts AS (
  SELECT order_id, sum(total_amount) AS amount
  FROM (SELECT DISTINCT batch_id, line_no, order_id, total_amount FROM order_lines) GROUP BY order_id),
buyers AS (
  SELECT customer_id, max(day) AS last_day, count(*) AS frequency,
         round(CAST(sum(amount) AS DECIMAL(38,9)), 2)::DOUBLE AS monetary
  FROM purchases JOIN amounts USING (order_id) GROUP BY customer_id)
SELECT customer_id, (max(last_day) OVER () - last_day)::INT AS recency_days, frequency::BIGINT AS frequency, monetary,
       (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS monetary_score
FROM buyers
"""


# ---------------------------------------------------------------------------
# repeat_purchase_rate


def repeat_purchase_rate(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of buyers with a second order within 30, 90 and 365 days of their
    first, per sign-up channel.

    An order is dated by its earliest real day for that customer.  Only the two
    earliest orders of a customer matter, and they are picked before the
    shuffle.  A customer whose records name several channels counts in each.
    """
    dated = (orders.select("customer_id", "order_id", strict_iso_date("date").alias("day")).where("day is not null")
             .groupBy("customer_id", "order_id").agg(F.min("day").alias("day")))
    earliest = Window.partitionBy("customer_id").orderBy("day", "order_id")
    gaps = (dated.withColumn("place", F.row_number().over(earliest)).where("place <= 2")
            .groupBy("customer_id").agg(F.when(F.count(F.lit(1)) == 2, F.date_diff(F.max("day"), F.min("day"))).alias("gap")))
    return (customers.select("customer_id", "source_id").distinct().join(gaps, "customer_id")
            .groupBy("source_id").agg(F.count(F.lit(1)).alias("customers"),
                                      *((F.count_if(F.col("gap") <= days) / F.count(F.lit(1))).alias(f"rate_{days}") for days in WITHIN_DAYS)))


REPEAT_PURCHASE_RATE_SQL = """
WITH dated AS (
  SELECT customer_id, order_id, min(TRY_CAST(date AS DATE)) AS day FROM shop_orders
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL GROUP BY ALL),
firsts AS (SELECT customer_id, min(day) AS first_day FROM dated GROUP BY customer_id),
buyers AS (
  SELECT customer_id, count(*) FILTER (day <= first_day + 30) > 1 AS r30, count(*) FILTER (day <= first_day + 90) > 1 AS r90,
         count(*) FILTER (day <= first_day + 365) > 1 AS r365
  FROM dated JOIN firsts USING (customer_id) GROUP BY customer_id)
SELECT source_id, count(*)::BIGINT AS customers, avg(r30::INT) AS rate_30, avg(r90::INT) AS rate_90, avg(r365::INT) AS rate_365
FROM (SELECT DISTINCT customer_id, source_id FROM customers) JOIN buyers USING (customer_id) GROUP BY source_id
"""


# ---------------------------------------------------------------------------
# channel_switching


def channel_switching(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers with orders on both sales channels, and how their revenue
    divides between the two.

    An order whose rows name both channels, or several customers, counts for
    each.  Shares are NULL when the two revenues add up to 0.
    """
    used = orders.where(F.col("source_id").isin(*CHANNELS)).select("customer_id", "source_id", "order_id").distinct()
    amounts = order_amounts(lines)
    per_customer = used.join(amounts, "order_id", "left").groupBy("customer_id").agg(
        F.min("source_id").alias("lowest"), F.max("source_id").alias("highest"),
        *(round_half_up(F.coalesce(F.sum(F.when(F.col("source_id") == code, F.col("amount"))), F.lit(0.0))).alias(f"{name}_revenue")
          for code, name in CHANNELS.items()))
    both = F.col("ecommerce_revenue") + F.col("pos_revenue")
    return per_customer.where("lowest < highest").select(
        "customer_id", "ecommerce_revenue", "pos_revenue",
        *(F.try_divide(F.col(f"{name}_revenue"), both).alias(f"{name}_share") for name in CHANNELS.values()))


CHANNEL_SWITCHING_SQL = """
WITH amounts AS (
  SELECT order_id, sum(total_amount) AS amount
  FROM (SELECT DISTINCT batch_id, line_no, order_id, total_amount FROM order_lines) GROUP BY order_id),
revenue AS (
  SELECT customer_id,
         round(CAST(coalesce(sum(amount) FILTER (source_id = 1), 0) AS DECIMAL(38,9)), 2)::DOUBLE AS ecommerce_revenue,
         round(CAST(coalesce(sum(amount) FILTER (source_id = 2), 0) AS DECIMAL(38,9)), 2)::DOUBLE AS pos_revenue
  FROM (SELECT DISTINCT customer_id, source_id, order_id FROM shop_orders WHERE source_id IN (1, 2)) LEFT JOIN amounts USING (order_id)
  GROUP BY customer_id HAVING count(DISTINCT source_id) = 2)
SELECT *, ecommerce_revenue / nullif(ecommerce_revenue + pos_revenue, 0) AS ecommerce_share,
       pos_revenue / nullif(ecommerce_revenue + pos_revenue, 0) AS pos_share
FROM revenue
"""


def customer_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_segments(read_delivered(spark, root, "shop_orders"), read_delivered(spark, root, "order_lines"))


def repeat_purchase_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_purchase_rate(read_delivered(spark, root, "customers"), read_delivered(spark, root, "shop_orders"))


def channel_switching_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_switching(read_delivered(spark, root, "shop_orders"), read_delivered(spark, root, "order_lines"))
