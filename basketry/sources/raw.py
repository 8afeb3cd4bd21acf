"""Delivered tables: the rows as the load and report jobs receive them.

Each table is one Parquet dataset named after the table under a root folder.
Schemas are given explicitly, so no job pays for (or depends on) inference,
and a projection reads only the columns it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("surname", T.StringType()),
    T.StructField("date_of_birth", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("mobile_phone_number", T.StringType()),
    T.StructField("source_id", T.IntegerType()),
    T.StructField("batch_id", T.IntegerType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("source_id", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("batch_id", T.IntegerType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
])

CUSTOMER_TRUTH = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("true_country", T.StringType()),
    T.StructField("duplicate_of", T.StringType()),
    T.StructField("match_type", T.StringType()),
])

COUNTRY_PROFILES = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("iso_code", T.StringType()),
    T.StructField("native_name", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("calling_code", T.StringType()),
    T.StructField("gdp_weight", T.DoubleType()),
    T.StructField("price_factor", T.DoubleType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("category_weight", T.IntegerType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
])

EMAIL_DOMAINS = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("scope", T.StringType()),
])

NAME_LEXICON = T.StructType([
    T.StructField("locale", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "customers": CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "customer_truth": CUSTOMER_TRUTH,
    "country_profiles": COUNTRY_PROFILES,
    "product_catalog": PRODUCT_CATALOG,
    "email_domains": EMAIL_DOMAINS,
    "name_lexicon": NAME_LEXICON,
}

# Lookup tables hold a few dozen to a few thousand rows.  Jobs join them without
# a hint, so Spark broadcasts them only while their files are small.
LOOKUPS = ("country_profiles", "product_catalog", "email_domains", "name_lexicon")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_delivered(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one delivered table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes under a path, from file-system metadata (no Spark job)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return 0
    return int(fs.getContentSummary(hpath).getLength())


def read_lookup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the lookup tables."""
    if name not in LOOKUPS:
        raise ValueError(f"{name} is not a lookup table")
    return read_delivered(spark, root, name)
