"""Repairs of delivered orders and lines whose right value is certain."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import strict_iso_date
from basketry.functions.money import DECIMAL_10_2_MAX, round_half_up
from basketry.operators.countries import fold
from basketry.session import fresh_folder
from basketry.sources.raw import read_delivered, read_lookup


class RepairedDeliveries(NamedTuple):
    """The stored tables, and every repair with its old and new value."""

    orders: DataFrame
    lines: DataFrame
    repairs: DataFrame


def _iso_text(date: Column) -> Column:
    """The yyyy-MM-dd text of a real dd/MM/yyyy day, else NULL."""
    day_first = F.when(date.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(date, "dd/MM/yyyy"))
    return F.when(strict_iso_date(date).isNull(), F.date_format(day_first, "yyyy-MM-dd"))


def judge_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``orders`` with ``new_customer_id`` and ``new_date``, NULL where nothing is repaired.

    Only ids with surrounding spaces meet the customers, so a customer with a
    large part of all orders is not shuffled.
    """
    ids = customers.select("customer_id").distinct()
    padded = F.coalesce(F.col("customer_id") != F.trim("customer_id"), F.lit(False))
    typed = orders.where(padded).select("customer_id").distinct()
    trimmed = (typed.join(ids, "customer_id", "left_anti").withColumn("new_customer_id", F.trim("customer_id"))
               .join(ids.withColumnRenamed("customer_id", "new_customer_id"), "new_customer_id", "left_semi"))
    judged = orders.where(~padded).withColumn("new_customer_id", F.lit(None).cast("string")).unionByName(
        orders.where(padded).join(trimmed, "customer_id", "left"))
    return judged.withColumn("new_date", _iso_text(F.col("date")))


def judge_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """``lines`` with ``new_unit_price`` and ``new_product``, NULL where nothing is repaired.

    A name whose folded form belongs to one catalog name can only be that one.
    """
    names = (catalog.groupBy(fold(F.col("product")).alias("form"))
             .agg(F.min("product").alias("name"), F.max("product").alias("last")).where("name = last").drop("last"))
    price = round_half_up(F.try_divide(F.col("total_amount"), F.col("quantity").cast("double")))
    return (lines.withColumn("form", fold(F.col("product"))).join(names, "form", "left")
            .withColumn("new_product", F.when(F.col("name") != F.col("product"), F.col("name")))
            .withColumn("new_unit_price", F.when(F.col("unit_price").isNull() & (F.abs(price) <= DECIMAL_10_2_MAX), price))
            .drop("form", "name"))


def _listed(judged: DataFrame, table: str, column: str, line_no: Column, new: Column) -> DataFrame:
    return judged.where(F.col(f"new_{column}").isNotNull()).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "order_id", "batch_id",
        line_no.cast("int").alias("line_no"), F.col(column).cast("string").alias("old_value"), new.alias("new_value"))


def repair_order_deliveries(orders: DataFrame, lines: DataFrame, customers: DataFrame, catalog: DataFrame,
                            out: str) -> RepairedDeliveries:
    """Mend what loads reject or reports split, and list every repair once.

    * a customer id that only matches without its surrounding spaces;
    * an order date written dd/MM/yyyy;
    * a missing unit price, from the line's total and quantity;
    * a product name that differs from one catalog name in case or spaces.

    All rows, repeats included, and all other values are stored unchanged
    under ``out``/orders and ``out``/lines.  Repairing the result again finds
    nothing.
    """
    spark = orders.sparkSession
    judged_orders, judged_lines = judge_orders(orders, customers), judge_lines(lines, catalog)

    def store(judged: DataFrame, original: DataFrame, name: str) -> DataFrame:
        path = f"{out.rstrip('/')}/{name}"
        judged.select(*(F.coalesce(f"new_{c}", c).alias(c) if f"new_{c}" in judged.columns else c
                        for c in original.columns)).write.parquet(path)
        return spark.read.schema(original.schema).parquet(path)

    none = F.lit(None)
    repairs = (
        _listed(judged_orders, "shop_orders", "customer_id", none, F.col("new_customer_id"))
        .union(_listed(judged_orders, "shop_orders", "date", none, F.col("new_date")))
        .union(_listed(judged_lines, "order_lines", "unit_price", F.col("line_no"),
                       F.col("new_unit_price").cast("decimal(10,2)").cast("string")))
        .union(_listed(judged_lines, "order_lines", "product", F.col("line_no"), F.col("new_product")))).distinct()
    return RepairedDeliveries(store(judged_orders, orders, "orders"), store(judged_lines, lines, "lines"), repairs)


REPAIR_ORDER_DELIVERIES_SQL = """
WITH day_first AS (
  SELECT *, strftime(try_strptime(date, '%d/%m/%Y'), '%Y-%m-%d') AS day FROM shop_orders
  WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')),
names AS (SELECT lower(trim(product)) AS form, min(product) AS name FROM product_catalog GROUP BY 1 HAVING count(DISTINCT product) = 1),
prices AS (
  SELECT *, round(CAST(total_amount / quantity AS DECIMAL(38,9)), 2) AS price FROM order_lines WHERE unit_price IS NULL AND quantity <> 0)
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, order_id, batch_id, NULL::INT AS line_no,
       customer_id AS old_value, trim(customer_id) AS new_value
FROM shop_orders WHERE customer_id NOT IN (SELECT customer_id FROM customers) AND trim(customer_id) IN (SELECT customer_id FROM customers)
UNION SELECT 'shop_orders', 'date', order_id, batch_id, NULL, date, day FROM day_first WHERE day IS NOT NULL
UNION SELECT 'order_lines', 'unit_price', order_id, batch_id, line_no, NULL, CAST(price AS DECIMAL(12,2))::VARCHAR
FROM prices WHERE abs(price) <= 99999999.99
UNION SELECT 'order_lines', 'product', order_id, batch_id, line_no, product, name
FROM order_lines JOIN names ON form = lower(trim(product)) WHERE product <> name
"""


def repair_order_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """The list of repairs of all delivered orders and lines."""
    orders, lines, customers = (read_delivered(spark, root, name) for name in ("shop_orders", "order_lines", "customers"))
    return repair_order_deliveries(orders, lines, customers, read_lookup(spark, root, "product_catalog"),
                                   fresh_folder(spark, "repaired")).repairs
