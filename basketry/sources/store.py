"""Stored tables: customers, orders and transactions with fixed schemas.

A stored table is a folder of Parquet files.  It exists with its schema even
before the first load: opening a missing or empty folder gives an empty
DataFrame of that schema.  Spark's Parquet tables do not enforce keys or
NOT NULL, so the load jobs check those rules before they append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry.sources.raw import stored_bytes

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("surname", T.StringType()),
    T.StructField("date_of_birth", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("mobile_phone_number", T.StringType()),
    T.StructField("source_id", T.IntegerType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("source_id", T.IntegerType()),
    T.StructField("date", T.DateType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("total_amount", T.DecimalType(10, 2)),
])

STORED = {"customers": CUSTOMERS, "orders": ORDERS, "transactions": TRANSACTIONS}

# Declared key and required columns of each stored table.
PRIMARY_KEY = {"customers": "customer_id", "orders": "order_id", "transactions": "transaction_id"}
REQUIRED = {
    "customers": ["customer_id", "name", "surname", "source_id"],
    "orders": ["order_id", "customer_id", "source_id", "date"],
    "transactions": ["transaction_id", "order_id", "product", "quantity", "unit_price", "total_amount"],
}
# Longest id text the stored VARCHAR columns accept.
ID_LENGTH = {"customers": 10, "orders": 15}


def path_has_data(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one byte of files."""
    return stored_bytes(spark, path) > 0


def open_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema, no inference.

    Columns outside the schema are not returned.  A missing or empty folder
    gives zero rows of the same schema.
    """
    schema = STORED[name]
    if not path_has_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
