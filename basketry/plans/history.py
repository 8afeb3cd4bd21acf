"""History of customer records over load batches."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.session import fresh_folder
from basketry.sources.raw import read_delivered

RECORD = ["country", "name", "surname", "date_of_birth", "email", "mobile_phone_number", "source_id"]
HISTORY = ["customer_id", *RECORD, "version", "from_batch", "until_batch"]


class CustomerHistory(NamedTuple):
    """The stored versions, and the delivered rows that contradict each other."""

    versions: DataFrame
    set_aside: DataFrame


def customer_versions(records: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Versions from one record per customer and batch (customer_id, batch_id,
    ``record``), continuing the ``known`` history if given.

    A version lasts until a batch brings a different record.  Of a known
    history only the current versions meet the new records.  A customer has at
    most one row per batch here, however often it was delivered.
    """
    events = records.select("customer_id", "batch_id", "record", F.lit(None).cast("int").alias("version"))
    if known is not None:
        events = events.union(known.where("until_batch is null").select(
            "customer_id", "from_batch", F.struct(*RECORD), "version"))
    by_batch = Window.partitionBy("customer_id").orderBy("batch_id")
    starts = (events.withColumn("place", F.row_number().over(by_batch)).withColumn("before", F.lag("record").over(by_batch))
              .where((F.col("place") == 1) | ~F.col("record").eqNullSafe(F.col("before"))))
    first = F.coalesce(F.first("version").over(by_batch), F.lit(1))
    versions = starts.select(
        "customer_id", "record.*", (first + F.row_number().over(by_batch) - 1).alias("version"),
        F.col("batch_id").alias("from_batch"), F.lead("batch_id").over(by_batch).alias("until_batch")).select(*HISTORY)
    return versions if known is None else versions.union(known.where("until_batch is not null").select(*HISTORY))


def customer_history(delivered: DataFrame, out: str, known: DataFrame | None = None) -> CustomerHistory:
    """Store which details of every customer held from which batch to which.

    Repeats of a record in one batch count once.  If a batch holds different
    records for one id, all its rows with that id go to ``out``/set_aside and
    change nothing.  ``until_batch`` is NULL for the version that holds now.

    Give the stored history as ``known`` to add later batches to it; the new
    history, written to another folder, equals one built from all batches at once.
    """
    spark = delivered.sparkSession
    versions_path, aside_path = f"{out.rstrip('/')}/versions", f"{out.rstrip('/')}/set_aside"
    distinct = delivered.select("customer_id", "batch_id", *RECORD).distinct()
    per_batch = distinct.groupBy("customer_id", "batch_id").agg(
        F.count(F.lit(1)).alias("records"), F.first(F.struct(*RECORD)).alias("record"))
    customer_versions(per_batch.where("records = 1"), known).write.parquet(versions_path)
    unclear = per_batch.where("records > 1").select("customer_id", "batch_id")
    delivered.join(unclear, ["customer_id", "batch_id"], "left_semi").select(delivered.columns).write.parquet(aside_path)
    return CustomerHistory(spark.read.parquet(versions_path), spark.read.schema(delivered.schema).parquet(aside_path))


CUSTOMER_HISTORY_SQL = """
WITH records AS (SELECT DISTINCT * FROM customers),
clear AS (SELECT * FROM records QUALIFY count(*) OVER (PARTITION BY customer_id, batch_id) = 1),
starts AS (
  SELECT *, row(country, name, surname, date_of_birth, email, mobile_phone_number, source_id) AS record FROM clear
  WINDOW w AS (PARTITION BY customer_id ORDER BY batch_id)
  QUALIFY lag(batch_id) OVER w IS NULL OR record IS DISTINCT FROM lag(record) OVER w)
SELECT customer_id, country, name, surname, date_of_birth, email, mobile_phone_number, source_id,
       (row_number() OVER w)::INT AS version, batch_id AS from_batch, lead(batch_id) OVER w AS until_batch
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY batch_id)
"""


def customer_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored history of all delivered customer records."""
    return customer_history(read_delivered(spark, root, "customers"), fresh_folder(spark, "customer-history")).versions
