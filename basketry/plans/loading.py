"""Batch loads into the stored customers, orders and transactions tables.

Delivered rows arrive in numbered batches.  A batch is accepted whole or
rejected whole; accepted rows are appended to the stored table, and an order
line gets a ``transaction_id`` continuing one sequence over accepted batches.

How the work is split:

* Everything row-level is one distributed pass: per batch, the rule counts,
  ids repeated inside the batch, ids already stored, missing parents.  What
  reaches the driver is one row per batch plus the pairs of batches that
  share a key -- at most (batches^2)/2 rows, independent of table size.
* The driver walks batches in order over that small table: a batch is
  accepted if it is clean and shares no key with an earlier accepted batch.
* Accepted rows are written once: one job puts them into the table, partitioned
  by batch, and then the outcomes are appended to a log in a few groups of
  batches.  Readers only see batches in the log, so a stop between the data
  write and the log write shows nothing half-written, and a rerun rewrites those
  batches (dynamic partition overwrite) and continues after the last committed
  batch.

Store layout under ``store``::

    <table>/data/load_batch=<b>/...   accepted rows of batch b
    <table>/log/run-<id>/...          outcome rows of the batches of one run
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.dates import strict_iso_date
from basketry.functions.money import fits_decimal_10_2, round_half_up
from basketry.session import checkpoint_root, fresh_folder, written
from basketry.sources.raw import read_delivered
from basketry.sources.store import CUSTOMERS, ORDERS, TRANSACTIONS, path_has_data

LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("rows", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("batch_orders", T.LongType()),
    T.StructField("matched", T.LongType()),
    T.StructField("first_transaction_id", T.LongType()),
    T.StructField("stored_total", T.LongType()),
])

STORED_SCHEMA = {"customers": CUSTOMERS, "orders": ORDERS, "transactions": TRANSACTIONS}


def _any(conds: Iterable[Column]) -> Column:
    out = None
    for c in conds:
        out = c if out is None else (out | c)
    return out


# ---------------------------------------------------------------------------
# store access


def _nothing(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that the optimizer knows to be empty, so joins with it vanish."""
    return spark.createDataFrame([], schema).limit(0)


def data_path(store: str, table: str) -> str:
    return f"{store.rstrip('/')}/{table}/data"


def log_path(store: str, table: str) -> str:
    return f"{store.rstrip('/')}/{table}/log"


def read_log(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Outcome rows of every committed batch of a table (empty before the first)."""
    path = log_path(store, table)
    if not path_has_data(spark, path):
        return _nothing(spark, LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(f"{path}/*")


def read_stored(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The stored table: rows of committed, accepted batches, with its fixed schema."""
    schema = STORED_SCHEMA[table]
    log = read_log(spark, store, table)
    path = data_path(store, table)
    if not path_has_data(spark, path):
        return _nothing(spark, schema)
    committed = log.where("accepted").select(F.col("batch_id").alias("load_batch"))
    full = T.StructType(list(schema.fields) + [T.StructField("load_batch", T.IntegerType())])
    rows = spark.read.schema(full).option("basePath", path).parquet(path)
    return rows.join(committed, "load_batch", "left_semi").select(*schema.fieldNames())


@dataclass
class BatchFacts:
    batch_id: int
    rows: int
    clean: bool
    batch_orders: int | None = None
    matched: int | None = None


def _decide(facts: list[BatchFacts], shared: list[tuple[int, int]], start_total: int,
            start_id: int | None = None) -> list[dict]:
    """Walk batches in order: accept a clean batch that shares no key with an
    earlier accepted one.  Returns the outcome rows, with running totals."""
    earlier: dict[int, set[int]] = {}
    for a, b in shared:
        earlier.setdefault(b, set()).add(a)
    accepted: set[int] = set()
    total = start_total
    next_id = start_id
    out = []
    for f in sorted(facts, key=lambda x: x.batch_id):
        ok = f.clean and not (earlier.get(f.batch_id, set()) & accepted)
        first = None
        if ok:
            accepted.add(f.batch_id)
            total += f.rows
            if next_id is not None:
                first = next_id
                next_id += f.rows
        out.append({"batch_id": f.batch_id, "rows": f.rows, "accepted": ok,
                    "batch_orders": f.batch_orders, "matched": f.matched,
                    "first_transaction_id": first, "stored_total": total})
    return out


def _repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Per key value that comes in several rows, and batch: key, batch_id and ``n`` rows.

    One count per key finds them.  The few they usually are go through the
    checks for repeats in and between batches; all other rows are left out there.
    """
    repeated = written(rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                       .where("n > 1").select(key), "repeated-keys")
    return written(rows.select(key, "batch_id").join(repeated, key, "left_semi")
                   .groupBy(key, "batch_id").agg(F.count(F.lit(1)).alias("n")), "repeats")


def _shared_key_pairs(rows: DataFrame, key: str) -> list[tuple[int, int]]:
    """Pairs (a, b), a < b, of batches that carry a common key value.

    Each key contributes the pairs among the batches it occurs in (at most
    the number of batches squared); duplicates collapse in a partial
    aggregate before the shuffle, so only distinct batch pairs travel.
    """
    per_key = rows.select(key, "batch_id").distinct()
    a, b = per_key.alias("a"), per_key.alias("b")
    pairs = (a.join(b, (F.col(f"a.{key}") == F.col(f"b.{key}"))
                    & (F.col("a.batch_id") < F.col("b.batch_id")))
             .select(F.col("a.batch_id").alias("a"), F.col("b.batch_id").alias("b"))
             .distinct())
    return [(r.a, r.b) for r in pairs.collect()]


def _of_batches(rows: DataFrame, ids: list[int]) -> DataFrame:
    """The rows of some batches; the range of their numbers reaches the scan.

    The ids go in as an Arrow table, whose size Spark knows when it picks the join.
    """
    chosen = rows.sparkSession.createDataFrame(pa.table({"batch_id": pa.array(ids, pa.int32())}))
    if ids:
        rows = rows.where(F.col("batch_id").between(min(ids), max(ids)))
    return rows.join(chosen, "batch_id", "left_semi")


def _by_batch(rows: DataFrame) -> DataFrame:
    """Rows gathered by batch, a large batch split over several tasks, so that
    tasks write neither many small files nor a whole hot batch."""
    return rows.hint("rebalance", "load_batch")


def _commit(spark: SparkSession, store: str, table: str, rows: DataFrame | None,
            outcomes: list[dict]) -> None:
    """Write the accepted rows (one job, partitioned by batch), then the log."""
    if rows is not None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_batch").parquet(data_path(store, table)))
    if outcomes:
        log = spark.createDataFrame([tuple(o[f.name] for f in LOG_SCHEMA) for o in outcomes], LOG_SCHEMA)
        log.coalesce(1).write.mode("errorifexists").parquet(
            f"{log_path(store, table)}/run-{uuid.uuid4().hex[:12]}")


def _commit_groups(spark: SparkSession, store: str, table: str, outcomes: list[dict],
                   rows_of: Callable[[list[dict]], DataFrame], commits: int) -> None:
    """Write the accepted rows, then commit the decided batches in ``commits``
    groups of consecutive batches.

    The rows go straight into the table, where they stay hidden until their
    group is in the log.  They are thus moved and stored once for any number of groups.
    """
    size = max(1, -(-len(outcomes) // commits))
    accepted = [o for o in outcomes if o["accepted"]]
    if accepted:
        _commit(spark, store, table, rows_of(accepted), [])
    for start in range(0, len(outcomes), size):
        _commit(spark, store, table, None, outcomes[start:start + size])


def _pending(spark: SparkSession, store: str, table: str, delivered: DataFrame,
             stop_after: int | None) -> tuple[DataFrame, int, int]:
    """Delivered rows of batches not yet committed, the stored total and the
    next transaction id."""
    log = read_log(spark, store, table)
    pending = delivered.join(log.select("batch_id"), "batch_id", "left_anti")
    if stop_after is not None:
        pending = pending.where(F.col("batch_id") <= stop_after)
    total = log.agg(F.max("stored_total")).first()[0] or 0
    return pending, total, total + 1


# ---------------------------------------------------------------------------
# customers


def load_customer_batches(spark: SparkSession, delivered: DataFrame, store: str,
                          stop_after: int | None = None, commits: int = 3) -> DataFrame:
    """Append customer batches in batch order, rejecting any batch with a NULL
    id, name, surname or source_id, an id over 10 characters, an id twice in
    the batch, or an id already stored by an accepted batch.

    Returns one row per committed batch: batch_id, rows, accepted, stored_total.
    ``stop_after`` ends the run after that batch (a planned stop); a later run
    continues with the next batch.  Batches are committed in ``commits`` groups.
    """
    pending, total, _ = _pending(spark, store, "customers", delivered, stop_after)
    bad_row = _any([F.col(c).isNull() for c in ("customer_id", "name", "surname", "source_id")]
                   + [F.length("customer_id") > 10])
    per_batch = pending.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(bad_row).alias("bad"))
    repeats = _repeated_keys(pending, "customer_id")
    twice = repeats.where("n > 1").select("batch_id").distinct()
    stored_ids = read_stored(spark, store, "customers").select("customer_id")
    clash = pending.join(stored_ids, "customer_id", "left_semi").select("batch_id").distinct()
    blocked = twice.unionByName(clash).distinct().withColumn("blocked", F.lit(True))
    facts = [BatchFacts(r.batch_id, r.rows, r.bad == 0 and not r.blocked)
             for r in per_batch.join(blocked, "batch_id", "left").collect()]
    clean_batches = [f.batch_id for f in facts if f.clean]
    shared = _shared_key_pairs(_of_batches(repeats, clean_batches), "customer_id")
    outcomes = _decide(facts, shared, total)

    def rows_of(accepted: list[dict]) -> DataFrame:
        return _by_batch(_of_batches(pending, [o["batch_id"] for o in accepted])
                         .select(*CUSTOMERS.fieldNames(), F.col("batch_id").alias("load_batch")))

    _commit_groups(spark, store, "customers", outcomes, rows_of, commits)
    return customer_report(spark, store)


def customer_report(spark: SparkSession, store: str) -> DataFrame:
    return (read_log(spark, store, "customers")
            .select("batch_id", "rows", "accepted", "stored_total").orderBy("batch_id"))


# ---------------------------------------------------------------------------
# orders


def load_order_batches(spark: SparkSession, delivered: DataFrame, store: str,
                       stop_after: int | None = None, commits: int = 3) -> DataFrame:
    """Append order batches, converting dates, rejecting any batch with a NULL
    required value, an order_id over 15 characters, a date that is not a real
    yyyy-MM-dd day, an order_id twice in the batch or already stored, or a
    customer_id not among the stored customers.

    Returns per committed batch: batch_id, rows, accepted, matched_customers
    (stored customers whose id occurs in the batch) and stored_total.
    """
    pending, total, _ = _pending(spark, store, "orders", delivered, stop_after)
    customers = read_stored(spark, store, "customers").select("customer_id").distinct()
    bad_row = _any([F.col(c).isNull() for c in ("order_id", "customer_id", "source_id", "date")]
                   + [F.length("order_id") > 15, strict_iso_date("date").isNull()])
    per_batch = pending.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(bad_row).alias("bad"))
    repeats = _repeated_keys(pending, "order_id")
    twice = repeats.where("n > 1").select("batch_id").distinct()
    stored_ids = read_stored(spark, store, "orders").select("order_id")
    clash = pending.join(stored_ids, "order_id", "left_semi").select("batch_id").distinct()
    refs = pending.where(F.col("customer_id").isNotNull()).select("batch_id", "customer_id").distinct()
    orphan = refs.join(customers, "customer_id", "left_anti").select("batch_id").distinct()
    matched = (refs.join(customers, "customer_id", "left_semi")
               .groupBy("batch_id").agg(F.count(F.lit(1)).alias("matched")))
    blocked = twice.unionByName(clash).unionByName(orphan).distinct().withColumn("blocked", F.lit(True))
    facts = [BatchFacts(r.batch_id, r.rows, r.bad == 0 and not r.blocked, matched=r.matched or 0)
             for r in per_batch.join(blocked, "batch_id", "left").join(matched, "batch_id", "left").collect()]
    clean_batches = [f.batch_id for f in facts if f.clean]
    shared = _shared_key_pairs(_of_batches(repeats, clean_batches), "order_id")
    outcomes = _decide(facts, shared, total)

    def rows_of(accepted: list[dict]) -> DataFrame:
        return _by_batch(_of_batches(pending, [o["batch_id"] for o in accepted])
                         .select("order_id", "customer_id", "source_id",
                                 strict_iso_date("date").alias("date"), F.col("batch_id").alias("load_batch")))

    _commit_groups(spark, store, "orders", outcomes, rows_of, commits)
    return order_report(spark, store)


def order_report(spark: SparkSession, store: str) -> DataFrame:
    return (read_log(spark, store, "orders")
            .select("batch_id", "rows", "accepted", F.col("matched").alias("matched_customers"),
                    "stored_total").orderBy("batch_id"))


# ---------------------------------------------------------------------------
# order lines


def number_lines(rows: DataFrame, offsets: DataFrame, bucket_size: int = 1 << 18) -> DataFrame:
    """Give each row ``transaction_id`` = its batch's first id plus its rank by
    line_no within the batch (copies of one line get consecutive ids).

    No task holds a whole batch: rows are counted per (batch, line_no bucket),
    the running offsets of those counts come from a window over the small
    count table, and ranks are taken inside one bucket.  Copies of a line are
    counted once and expanded afterwards.  The rows are shuffled once, by bucket,
    for both the counting and the ranks.  A bucket stays in one task, so the
    result can be written by batch as it is, in at most one file per bucket.
    """
    cols = [c for c in rows.columns if c not in ("batch_id", "line_no")]
    placed = rows.withColumn("bucket", F.floor(F.col("line_no") / bucket_size))
    grouped = (placed.repartition("batch_id", "bucket")
               .groupBy("batch_id", "bucket", "line_no", *cols).agg(F.count(F.lit(1)).alias("copies")))
    per_bucket = placed.groupBy("batch_id", "bucket").agg(F.count(F.lit(1)).alias("in_bucket"))
    before = Window.partitionBy("batch_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_start = per_bucket.withColumn(
        "bucket_start", F.coalesce(F.sum("in_bucket").over(before), F.lit(0))).drop("in_bucket")
    within = (Window.partitionBy("batch_id", "bucket")
              .orderBy("line_no", *cols).rowsBetween(Window.unboundedPreceding, -1))
    ranked = (grouped.join(bucket_start, ["batch_id", "bucket"])
              .join(offsets, "batch_id")
              .withColumn("first", F.col("first_transaction_id") + F.col("bucket_start")
                          + F.coalesce(F.sum("copies").over(within), F.lit(0))))
    return (ranked.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
            .withColumn("transaction_id", F.col("first") + F.col("k"))
            .drop("k", "first", "copies", "bucket", "bucket_start", "first_transaction_id"))


def load_line_batches(spark: SparkSession, delivered: DataFrame, store: str,
                      stop_after: int | None = None, commits: int = 3) -> DataFrame:
    """Append order-line batches with one transaction-id sequence, prices as
    DECIMAL(10,2), rejecting any batch with a NULL required value, a price
    that does not fit DECIMAL(10,2) after rounding half up, or an order_id
    not among the stored orders.

    Returns per committed batch: batch_id, rows, accepted, batch_orders,
    matched_orders, first_transaction_id (NULL if rejected), stored_total.
    Up to five of the missing order ids of each rejected batch are written
    beside the table; ``read_missing_orders`` returns them.
    """
    pending, total, next_id = _pending(spark, store, "transactions", delivered, stop_after)
    orders = read_stored(spark, store, "orders").select("order_id").distinct()
    bad_row = _any([F.col(c).isNull() for c in ("order_id", "product", "quantity", "unit_price",
                                                 "total_amount")]
                   + [~fits_decimal_10_2(F.col("unit_price")), ~fits_decimal_10_2(F.col("total_amount"))])
    per_batch = pending.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(bad_row).alias("bad"))
    refs = pending.where(F.col("order_id").isNotNull()).select("batch_id", "order_id").distinct()
    looked_up = written(refs.join(orders.withColumn("stored", F.lit(1)), "order_id", "left"), "line-orders")
    ref_counts = (looked_up.groupBy("batch_id")
                  .agg(F.count(F.lit(1)).alias("batch_orders"),
                       F.count("stored").alias("matched")))
    facts = [BatchFacts(r.batch_id, r.rows,
                        r.bad == 0 and (r.batch_orders or 0) == (r.matched or 0),
                        batch_orders=r.batch_orders or 0, matched=r.matched or 0)
             for r in per_batch.join(ref_counts, "batch_id", "left").collect()]
    outcomes = _decide(facts, [], total, start_id=next_id)

    def rows_of(accepted: list[dict]) -> DataFrame:
        offsets = spark.createDataFrame(pa.table({
            "batch_id": pa.array([o["batch_id"] for o in accepted], pa.int32()),
            "first_transaction_id": pa.array([o["first_transaction_id"] for o in accepted], pa.int64())}))
        numbered = number_lines(
            _of_batches(pending, [o["batch_id"] for o in accepted])
            .select("batch_id", "line_no", "order_id", "product", "quantity",
                    round_half_up("unit_price", 2).cast("decimal(10,2)").alias("unit_price"),
                    round_half_up("total_amount", 2).cast("decimal(10,2)").alias("total_amount")),
            offsets)
        return numbered.select(*TRANSACTIONS.fieldNames(), F.col("batch_id").alias("load_batch"))

    if any(f.matched < f.batch_orders for f in facts):
        smallest_per_batch(looked_up.where(F.col("stored").isNull())).write.mode("append").parquet(f"{store}/missing_orders")
    _commit_groups(spark, store, "transactions", outcomes, rows_of, commits)
    return line_report(spark, store)


def line_report(spark: SparkSession, store: str) -> DataFrame:
    return (read_log(spark, store, "transactions")
            .select("batch_id", "rows", "accepted", "batch_orders",
                    F.col("matched").alias("matched_orders"), "first_transaction_id",
                    "stored_total").orderBy("batch_id"))


def missing_orders(delivered: DataFrame, stored_orders: DataFrame, k: int = 5,
                   spread: int = 64) -> DataFrame:
    """Up to k missing order ids per line batch, smallest first."""
    missing = (delivered.where(F.col("order_id").isNotNull()).select("batch_id", "order_id").distinct()
               .join(stored_orders.select("order_id"), "order_id", "left_anti"))
    return smallest_per_batch(missing, k, spread)


def smallest_per_batch(missing: DataFrame, k: int = 5, spread: int = 64) -> DataFrame:
    """The k smallest of the distinct order ids of each batch.

    Candidates are first cut to k per (batch, hash slice) so that no task
    ranks all missing ids of a large batch, then to k per batch.
    """
    missing = missing.withColumn("slice", F.pmod(F.xxhash64("order_id"), F.lit(spread)))
    w1 = Window.partitionBy("batch_id", "slice").orderBy("order_id")
    w2 = Window.partitionBy("batch_id").orderBy("order_id")
    return (missing.withColumn("r", F.row_number().over(w1)).where(F.col("r") <= k)
            .withColumn("r", F.row_number().over(w2)).where(F.col("r") <= k)
            .select("batch_id", "order_id"))


def read_missing_orders(spark: SparkSession, store: str) -> DataFrame:
    """What the line loads noted about rejected batches: batch_id, order_id."""
    path, schema = f"{store}/missing_orders", "batch_id int, order_id string"
    if not path_has_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).distinct()


# ---------------------------------------------------------------------------
# the three loads together


def load_all(spark: SparkSession, customers: DataFrame, orders: DataFrame, lines: DataFrame,
             store: str, stop_at: tuple[str, int | None] | None = None) -> None:
    """Run the customer, order and line loads in that order.

    ``stop_at = (table, batch)`` stops after that batch of that load (None as
    the batch stops before its first), as a planned interruption.  A rerun
    skips every committed batch and continues in load order.
    """
    order = [("customers", load_customer_batches, customers),
             ("orders", load_order_batches, orders),
             ("transactions", load_line_batches, lines)]
    for table, loader, delivered in order:
        if stop_at is not None and stop_at[0] == table:
            if stop_at[1] is not None:
                loader(spark, delivered, store, stop_after=stop_at[1])
            return
        loader(spark, delivered, store)


def stored_counts(spark: SparkSession, store: str) -> DataFrame:
    parts = [read_stored(spark, store, t).groupBy().count()
             .select(F.lit(t).alias("table_name"), F.col("count").cast("bigint").alias("stored_rows"))
             for t in ("customers", "orders", "transactions")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def resume_interrupted_load(spark: SparkSession, customers: DataFrame, orders: DataFrame,
                            lines: DataFrame, store: str,
                            stop_at: tuple[str, int | None] | None = None) -> DataFrame:
    """Load after an interruption: a first run stops at ``stop_at``, a second
    run on the same inputs continues from the last committed batch.  Returns
    the stored row count per table."""
    if stop_at is not None:
        load_all(spark, customers, orders, lines, store, stop_at=stop_at)
    load_all(spark, customers, orders, lines, store)
    return stored_counts(spark, store)


# ---------------------------------------------------------------------------
# jobs


def _tables(spark: SparkSession, root: str):
    return (read_delivered(spark, root, "customers"), read_delivered(spark, root, "shop_orders"),
            read_delivered(spark, root, "order_lines"))


def load_customer_batches_job(spark: SparkSession, root: str) -> DataFrame:
    return load_customer_batches(spark, read_delivered(spark, root, "customers"),
                                 fresh_folder(spark, "store"))


def load_order_batches_job(spark: SparkSession, root: str) -> DataFrame:
    store = fresh_folder(spark, "store")
    c, o, _ = _tables(spark, root)
    load_customer_batches(spark, c, store)
    return load_order_batches(spark, o, store)


def load_line_batches_job(spark: SparkSession, root: str) -> DataFrame:
    store = fresh_folder(spark, "store")
    c, o, t = _tables(spark, root)
    load_customer_batches(spark, c, store)
    load_order_batches(spark, o, store)
    return load_line_batches(spark, t, store)


def resume_interrupted_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Stops the first run in the middle of the order load, then resumes."""
    c, o, t = _tables(spark, root)
    middle = o.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    return resume_interrupted_load(spark, c, o, t, fresh_folder(spark, "store"),
                                   stop_at=("orders", middle))


# ---------------------------------------------------------------------------
# idempotent customer reload

CUSTOMER_COLUMNS = CUSTOMERS.fieldNames()


def merge_customer_rows(rows: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge delivered customer rows (with batch_id) into a stored table.

    A row of a stored id is 'stored' (ignored) when equal in all 8 columns to
    the stored row, else 'conflict'.  For an id not yet stored, the first
    batch in which it comes with one content inserts that content; its rows
    in earlier batches (several contents) and later rows with other contents
    are 'conflict', and repeats of the inserted content are 'stored'.

    Set-based: contents are counted per (id, batch), the inserting batch is a
    grouped minimum per id, and each row is classified by a join on id.
    Returns (rows with an ``outcome`` column, inserted records).
    """
    known = stored.select(*[F.col(c).alias(f"s_{c}") for c in CUSTOMER_COLUMNS])
    fresh = rows.join(known, rows["customer_id"] == known["s_customer_id"], "left_anti")
    per_batch = (fresh.select(*CUSTOMER_COLUMNS, "batch_id").distinct()
                 .groupBy("customer_id", "batch_id")
                 .agg(F.count(F.lit(1)).alias("contents"),
                      F.first(F.struct(*CUSTOMER_COLUMNS)).alias("content")))
    first_single = (per_batch.where(F.col("contents") == 1)
                    .groupBy("customer_id")
                    .agg(F.min("batch_id").alias("insert_batch"),
                         F.min_by("content", "batch_id").alias("content")))
    inserted = first_single.select("content.*")
    target = (known.select(F.col("s_customer_id").alias("customer_id"),
                           F.struct(*[F.col(f"s_{c}").alias(c) for c in CUSTOMER_COLUMNS]).alias("content"),
                           F.lit(None).cast("int").alias("insert_batch"))
              .unionByName(first_single))
    same = None
    for c in CUSTOMER_COLUMNS:
        eq = F.col(c).eqNullSafe(F.col(f"content.{c}"))
        same = eq if same is None else (same & eq)
    classified = (
        rows.join(target, "customer_id", "left")
        .withColumn("outcome",
                    F.when(F.col("content").isNull(), "conflict")
                    .when(F.col("insert_batch").isNotNull() & (F.col("batch_id") < F.col("insert_batch")),
                          "conflict")
                    .when(same, "stored")
                    .otherwise("conflict"))
        .drop("content", "insert_batch")
    )
    return classified, inserted


def idempotent_reload(spark: SparkSession, delivered: DataFrame, store: str) -> DataFrame:
    """Load customer batches twice in full into an empty store; the second
    pass adds nothing.  Writes the stored table and a quarantine table of
    conflicting rows; returns delivered rows per (customer_id, outcome)."""
    target = f"{store.rstrip('/')}/customers"
    quarantine = f"{store.rstrip('/')}/customer_conflicts"
    outcomes = []
    for run in (1, 2):
        stored = (spark.read.schema(CUSTOMERS).parquet(target) if path_has_data(spark, target)
                  else spark.createDataFrame([], CUSTOMERS))
        classified, inserted = merge_customer_rows(delivered, stored)
        classified = classified.checkpoint()
        inserted.write.mode("append").parquet(target)
        (classified.where(F.col("outcome") == "conflict").withColumn("run", F.lit(run))
         .write.mode("append").parquet(quarantine))
        outcomes.append(classified.select("customer_id", "outcome"))
    return (outcomes[0].unionByName(outcomes[1])
            .groupBy("customer_id", "outcome")
            .agg(F.count(F.lit(1)).cast("bigint").alias("delivered_rows")))


def idempotent_reload_job(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return idempotent_reload(spark, read_delivered(spark, root, "customers"), fresh_folder(spark, "reload"))


def batch_missing_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Up to five order ids per rejected line batch that no stored order carries."""
    store = fresh_folder(spark, "store")
    c, o, t = _tables(spark, root)
    load_customer_batches(spark, c, store)
    load_order_batches(spark, o, store)
    load_line_batches(spark, t, store)
    return read_missing_orders(spark, store)


# ---------------------------------------------------------------------------
# single appends


def _next_batch(spark: SparkSession, store: str, table: str) -> int:
    last = read_log(spark, store, table).agg(F.max("batch_id")).first()[0]
    return 0 if last is None else int(last) + 1


def append_customers(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Append one batch of customer rows (the 8 customer columns); an empty
    batch is a no-op and a batch breaking a rule is rejected whole.  Returns
    the stored customers table."""
    rows = batch.select(*CUSTOMERS.fieldNames()).withColumn("batch_id", F.lit(_next_batch(spark, store, "customers")))
    if rows.limit(1).count() > 0:
        load_customer_batches(spark, rows, store)
    return read_stored(spark, store, "customers")


def append_orders(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Append one batch of orders (date as yyyy-MM-dd text); see ``load_order_batches``."""
    rows = (batch.select("order_id", "customer_id", "source_id", F.col("date").cast("string").alias("date"))
            .withColumn("batch_id", F.lit(_next_batch(spark, store, "orders"))))
    if rows.limit(1).count() > 0:
        load_order_batches(spark, rows, store)
    return read_stored(spark, store, "orders")


def append_transactions(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Append one batch of order lines; ids continue the stored sequence in
    the order of ``line_no`` (row position in the batch)."""
    rows = (batch.select("order_id", "product", "quantity", F.col("unit_price").cast("double"),
                         F.col("total_amount").cast("double"), "line_no")
            .withColumn("batch_id", F.lit(_next_batch(spark, store, "transactions"))))
    if rows.limit(1).count() > 0:
        load_line_batches(spark, rows, store)
    return read_stored(spark, store, "transactions")
