"""Structured Streaming jobs over delivered load batches.

Each delivered table arrives as files in a landing folder (one Parquet
dataset partitioned by ``batch_id``); the file source reads new files in
arrival order.  The jobs run with ``trigger(availableNow=True)``: every start
processes what has landed since the last committed micro-batch and stops, so
a scheduler can start them after each delivery, and a start after a crash
resumes from the checkpoint.

Every micro-batch keeps what arrived.  An order may arrive after its lines (or
90 days late) and nothing may be dropped for lateness, so all arrivals are kept.
A join step joins the new rows of each table with all rows of the other, and the
earlier rows with the other's new ones; each pair comes up once.

A join step reads all earlier arrivals, so one per micro-batch would cost the
square of their number.  Micro-batches therefore wait until there are ``GROWTH``
times as many as at the last step, or until the start has caught up.  The results
are current after every start, at a cost that follows the arrivals.

Folders are named by a micro-batch id, for a step the first it takes in, and are
overwritten when the work is repeated, so nothing is counted twice.  The arrivals
are kept as Parquet tables and not in a state store: the joins are ordinary batch
joins, whose number of tasks follows the data, and reports keep sums per order,
not lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.dates import strict_iso_date
from basketry.functions.money import ratio
from basketry.operators.analytics import NO_COUNTRY, summarise_order_values
from basketry.sources.raw import CUSTOMERS, ORDER_LINES, SHOP_ORDERS

CUSTOMER_COLUMNS = ["customer_id", "country", "name", "surname", "date_of_birth",
                    "email", "mobile_phone_number", "source_id"]

# A join step is due when there are this many times the micro-batches of the last one.
GROWTH = 4


def batch_stream(spark: SparkSession, landing: str, schema: T.StructType,
                 files_per_trigger: int = 1) -> DataFrame:
    """A stream over a landing folder partitioned by batch_id."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def _kept(spark: SparkSession, path: str, schema: T.StructType, micro_batch: int) -> tuple[DataFrame, DataFrame]:
    """The rows of micro-batches before this one and those from it on."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("mb", T.LongType())])).parquet(path)
    return rows.where(F.col("mb") < micro_batch).drop("mb"), rows.where(F.col("mb") >= micro_batch).drop("mb")


def _keep(rows: DataFrame, path: str, micro_batch: int) -> tuple[DataFrame, DataFrame]:
    """Write a micro-batch's rows to ``path/mb=<id>`` and read as ``_kept`` does."""
    rows.write.mode("overwrite").parquet(f"{path}/mb={micro_batch:012d}")
    return _kept(rows.sparkSession, path, rows.schema, micro_batch)


def _last_micro_batch(spark: SparkSession, folder: str) -> int:
    """The highest id among the folders ``mb=<id>`` of a folder, -1 if there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return max((int(name[3:]) for name in names if name.startswith("mb=")), default=-1)


def _mark_joined(spark: SparkSession, folder: str, micro_batch: int) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/mb={micro_batch:012d}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def _join_arrivals(spark: SparkSession, streams: dict[str, DataFrame], work: str,
                   step: Callable[[dict[str, tuple[DataFrame, DataFrame]], int], None]) -> None:
    """Read some streams together and call ``step(arrived, first)`` whenever a
    join step is due, with each stream's earlier and new rows by its name.
    ``first`` is the first micro-batch of the new rows.

    A step that ended is marked under ``work/joined``; one that was interrupted
    is repeated from the same first micro-batch.  The step's frames belong to the
    caller's session, which plans adaptively; Spark switches that off in the
    session of a stream.
    """
    arrived, joined = f"{work}/arrived", f"{work}/joined"
    tagged = [frame.select(F.lit(name).alias("table"), F.struct(*frame.columns).alias(name))
              for name, frame in streams.items()]

    def join(first: int, last: int) -> None:
        found = {}
        for name, frame in streams.items():
            schema = T.StructType([T.StructField(name, frame.schema), T.StructField("table", T.StringType())])
            found[name] = tuple(rows.where(F.col("table") == name).select(f"{name}.*")
                                for rows in _kept(spark, arrived, schema, first))
        step(found, first)
        _mark_joined(spark, joined, last)

    def write(df: DataFrame, micro_batch: int) -> None:
        df.write.mode("overwrite").partitionBy("table").parquet(f"{arrived}/mb={micro_batch:012d}")
        first = _last_micro_batch(spark, joined) + 1
        if micro_batch >= first and micro_batch + 1 >= GROWTH * first:
            join(first, micro_batch)

    query = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
             .writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    first, last = _last_micro_batch(spark, joined) + 1, _last_micro_batch(spark, arrived)
    if last >= first:
        join(first, last)


def _new_pairs(a: tuple[DataFrame, DataFrame], b: tuple[DataFrame, DataFrame], key: str) -> DataFrame:
    """The joined rows of two tables, (earlier, new) each, with a new row on at least one side.

    All sides grow with the arrivals, so none is broadcast: that would pass it through Spark's driver.
    """
    return (a[1].hint("merge").join(b[0].unionByName(b[1]), key)
            .unionByName(a[0].hint("merge").join(b[1], key)))


def _order_sums(lines: DataFrame) -> DataFrame:
    """Lines, known amounts and their sum per order."""
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.count("total_amount").alias("n_amounts"),
                                         F.sum("total_amount").alias("amount"))


def _read_partials(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    from basketry.sources.raw import stored_bytes

    if stored_bytes(spark, path) == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


# ---------------------------------------------------------------------------
# stream_drop_resent_customers


FIRST_ARRIVAL = T.StructType(list(CUSTOMERS.fields[:8]) + [T.StructField("first_batch_id", T.IntegerType())])


def stream_drop_resent_customers(spark: SparkSession, customers_landing: str, work: str,
                                 files_per_trigger: int = 1000) -> DataFrame:
    """Pass each distinct customer record (8 columns, NULLs equal) once.

    A join step emits its new records that came in no earlier one.  Batches land
    in ascending order, so the emitted batch is the record's first.  Returns
    the records emitted so far with ``first_batch_id``.
    """
    records = f"{work}/records"
    same = reduce(lambda a, b: a & b, [F.col(f"new.{c}").eqNullSafe(F.col(f"earlier.{c}")) for c in CUSTOMER_COLUMNS])

    def step(arrived: dict[str, tuple[DataFrame, DataFrame]], micro_batch: int) -> None:
        earlier, new = arrived["customers"]
        first = new.groupBy(*CUSTOMER_COLUMNS).agg(F.min("batch_id").alias("first_batch_id"))
        (first.alias("new").join(earlier.alias("earlier"), same, "left_anti")
         .write.mode("overwrite").parquet(f"{records}/mb={micro_batch:012d}"))

    customers = batch_stream(spark, customers_landing, CUSTOMERS, files_per_trigger)
    _join_arrivals(spark, {"customers": customers}, work, step)
    return _read_partials(spark, records, FIRST_ARRIVAL)


# ---------------------------------------------------------------------------
# stream_line_load_with_late_orders


ENRICHED_LINE = T.StructType([
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("date", T.StringType()),
])


def stream_line_load_with_late_orders(spark: SparkSession, orders_landing: str, lines_landing: str,
                                      work: str, files_per_trigger: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Enrich streaming lines with their order's customer and date.

    A line whose order has not arrived is held and emitted when the order
    lands; an order delivered twice enriches its lines twice.  Earlier lines
    are looked up only for new orders that some of them name.  Returns (enriched lines, per-batch count of lines still without
    an order).  The second is counted from the landed files once the stream
    has caught up, and every run writes its own count under
    ``work/lines_without_order``.
    """
    orders = (batch_stream(spark, orders_landing, SHOP_ORDERS, files_per_trigger)
              .select("order_id", "customer_id", "date"))
    lines = (batch_stream(spark, lines_landing, ORDER_LINES, files_per_trigger)
             .select("batch_id", "line_no", "order_id", "product", "total_amount"))
    enriched = f"{work}/enriched"

    def step(arrived: dict[str, tuple[DataFrame, DataFrame]], micro_batch: int) -> None:
        earlier, new = arrived["lines"]
        known, came = arrived["orders"]
        named, _ = _keep(new.select("order_id").distinct(), f"{work}/named_orders", micro_batch)
        _, late = _keep(came.join(named, "order_id", "left_semi"), f"{work}/late_orders", micro_batch)
        pairs = new.join(known.unionByName(came), "order_id").unionByName(earlier.join(late, "order_id"))
        pairs.select(*ENRICHED_LINE.fieldNames()).write.mode("overwrite").parquet(f"{enriched}/mb={micro_batch:012d}")

    _join_arrivals(spark, {"orders": orders, "lines": lines}, work, step)
    landed_orders = spark.read.schema(SHOP_ORDERS).parquet(orders_landing).select("order_id")
    unmatched = (spark.read.schema(ORDER_LINES).parquet(lines_landing)
                 .join(landed_orders, "order_id", "left_anti")
                 .groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines_without_order")))
    side = f"{work}/lines_without_order/run-{uuid.uuid4().hex[:12]}"
    unmatched.write.parquet(side)
    return (_read_partials(spark, enriched, ENRICHED_LINE),
            spark.read.schema(unmatched.schema).parquet(side))


# ---------------------------------------------------------------------------
# stream_monthly_sales

MONTH_PARTIAL = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("n_amounts", T.LongType()),
    T.StructField("amount", T.DoubleType()),
])


def monthly_from_partials(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("year", "month")
            .agg(F.sum("n").cast("bigint").alias("transaction_count"),
                 F.sum("amount").cast("double").alias("total_revenue"), F.sum("n_amounts").alias("n_amounts"))
            .withColumn("avg_transaction_amount", ratio(F.col("total_revenue"), F.col("n_amounts")))
            .drop("n_amounts")
            .orderBy("year", "month"))


def stream_monthly_sales(spark: SparkSession, orders_landing: str, lines_landing: str, work: str,
                         files_per_trigger: int = 1000) -> DataFrame:
    """Monthly line counts and revenue kept current as orders and lines land.

    New lines are summed per order.  Each (order row, line) pair is added to its
    month's partial once, in the join step that brought the later of the two.  Orders with a date that is not a real yyyy-MM-dd day join but are
    left out of the months.
    """
    orders = (batch_stream(spark, orders_landing, SHOP_ORDERS, files_per_trigger)
              .select("order_id", strict_iso_date("date").alias("day")))
    lines = batch_stream(spark, lines_landing, ORDER_LINES, files_per_trigger).select("order_id", "total_amount")
    partials = f"{work}/partials"

    def step(arrived: dict[str, tuple[DataFrame, DataFrame]], micro_batch: int) -> None:
        days = tuple(rows.where(F.col("day").isNotNull()) for rows in arrived["orders"])
        sums = _keep(_order_sums(arrived["lines"][1]), f"{work}/order_sums", micro_batch)
        (_new_pairs(sums, days, "order_id")
         .groupBy(F.year("day").alias("year"), F.month("day").alias("month"))
         .agg(F.sum("n").alias("n"), F.sum("n_amounts").alias("n_amounts"), F.sum("amount").alias("amount"))
         .write.mode("overwrite").parquet(f"{partials}/mb={micro_batch:012d}"))

    _join_arrivals(spark, {"orders": orders, "lines": lines}, work, step)
    return monthly_from_partials(_read_partials(spark, partials, MONTH_PARTIAL))


# ---------------------------------------------------------------------------
# stream_country_order_value

ORDER_PARTIAL = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("amount", T.DoubleType()),
])


def country_report_from_partials(partials: DataFrame) -> DataFrame:
    per_order = (partials.groupBy("order_id", "country")
                 .agg(F.sum("n_lines").alias("n_lines"), F.sum("amount").alias("amount")))
    return (summarise_order_values(per_order)
            .orderBy(F.desc("total_orders"), F.desc("mean_value"), F.asc("country"))
            .drop("mean_value"))


def stream_country_order_value(spark: SparkSession, customers_landing: str, orders_landing: str,
                               lines_landing: str, work: str, files_per_trigger: int = 1000) -> DataFrame:
    """The country order-value report kept current as all three tables stream in.

    Orders join customers on customer_id, and the placed orders join the sums
    of their lines on order_id, in any arrival order; every (customer row,
    order row, line) triple is added to the partials of its (order, country)
    group once.
    """
    customers = (batch_stream(spark, customers_landing, CUSTOMERS, files_per_trigger)
                 .select("customer_id", F.coalesce("country", F.lit(NO_COUNTRY)).alias("country")))
    orders = batch_stream(spark, orders_landing, SHOP_ORDERS, files_per_trigger).select("order_id", "customer_id")
    lines = batch_stream(spark, lines_landing, ORDER_LINES, files_per_trigger).select("order_id", "total_amount")
    partials = f"{work}/partials"

    def step(arrived: dict[str, tuple[DataFrame, DataFrame]], micro_batch: int) -> None:
        placed = _keep(_new_pairs(arrived["orders"], arrived["customers"], "customer_id").select("order_id", "country"),
                       f"{work}/placed_orders", micro_batch)
        sums = _keep(_order_sums(arrived["lines"][1]), f"{work}/order_sums", micro_batch)
        (_new_pairs(sums, placed, "order_id").select("order_id", "country", F.col("n").alias("n_lines"), "amount")
         .write.mode("overwrite").parquet(f"{partials}/mb={micro_batch:012d}"))

    _join_arrivals(spark, {"customers": customers, "orders": orders, "lines": lines}, work, step)
    return country_report_from_partials(_read_partials(spark, partials, ORDER_PARTIAL))
