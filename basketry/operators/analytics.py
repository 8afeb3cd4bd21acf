"""Retail reports over customers, orders and order lines.

Each report is a DataFrame plan.  The shared shape: order lines are first
rolled up per ``order_id`` (line count and amount), so the joins to orders and
customers carry one row per order instead of one per line.  Repeated rows keep
their SQL meaning -- an order row sent twice joins its lines twice -- by
grouping the smaller side with a row count and multiplying.

Joins are plain equi-joins on ``order_id`` / ``customer_id``; AQE splits a hot
key (the walk-in customer holds many orders) and turns a join into a broadcast
when a side is small at run time.  Top-k reports end in ``orderBy().limit()``,
which Spark plans as a per-partition top-k merged once.

Every report has a reference statement in DuckDB SQL next to it (``*_SQL``),
written directly from the row-level definition, over views named
``customers``, ``shop_orders`` and ``order_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import strict_iso_date
from basketry.functions.money import ratio, round_half_up
from basketry.sources.raw import read_delivered

CUSTOMER_COLUMNS = ["customer_id", "country", "name", "surname", "date_of_birth",
                    "email", "mobile_phone_number", "source_id"]

NO_COUNTRY = "Non specificato"


def load_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """customers, shop_orders and order_lines as delivered under ``root``."""
    return (read_delivered(spark, root, "customers"),
            read_delivered(spark, root, "shop_orders"),
            read_delivered(spark, root, "order_lines"))


def lines_per_order(lines: DataFrame) -> DataFrame:
    """order_id -> n_lines (rows), amount (sum of total_amount) and n_amounts
    (rows with an amount: a mean leaves the others out)."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("total_amount").alias("n_amounts"),
        F.sum("total_amount").alias("amount"),
    )


def country_label(col: str = "country"):
    return F.coalesce(F.col(col), F.lit(NO_COUNTRY))


# ---------------------------------------------------------------------------
# largest_orders


def largest_orders(orders: DataFrame, lines: DataFrame, k: int = 100) -> DataFrame:
    """The k orders with the most joined lines, then the highest total.

    Grouped by the whole order row (order_id, customer_id, source_id, date);
    an order row delivered r times joins its lines r times.  The product list
    is built only for the k winners: their lines are fetched back with a join
    to the k keys (a broadcast of at most k rows).
    """
    keys = ["order_id", "customer_id", "source_id", "date"]
    order_rows = orders.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    per_order = lines_per_order(lines)
    ranked = (
        order_rows.join(per_order, "order_id")
        .select(*keys, "copies",
                (F.col("n_lines") * F.col("copies")).alias("num_items"),
                (F.col("amount") * F.col("copies")).alias("order_total"))
        .orderBy(F.desc("num_items"), F.desc("order_total"), F.asc("order_id"),
                 F.asc_nulls_last("customer_id"), F.asc_nulls_last("source_id"),
                 F.asc_nulls_last("date"))
        .limit(k)
    )
    winners = ranked.select("order_id").distinct()
    listed = (
        lines.join(F.broadcast(winners), "order_id")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list(F.struct("batch_id", "line_no", "product")))
             .alias("items"))
    )
    return (
        ranked.join(listed, "order_id")
        .select(
            *keys, "num_items", "order_total",
            F.array_join(
                F.flatten(F.transform("items", lambda x: F.array_repeat(x["product"], F.col("copies").cast("int")))),
                ", ").alias("products"))
        .orderBy(F.desc("num_items"), F.desc("order_total"), F.asc("order_id"),
                 F.asc_nulls_last("customer_id"), F.asc_nulls_last("source_id"),
                 F.asc_nulls_last("date"))
    )


LARGEST_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, o.source_id, o.date,
       count(*)::BIGINT AS num_items,
       sum(l.total_amount)::DOUBLE AS order_total,
       string_agg(l.product, ', ' ORDER BY l.batch_id, l.line_no) AS products
FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
GROUP BY o.order_id, o.customer_id, o.source_id, o.date
ORDER BY num_items DESC, order_total DESC, o.order_id
LIMIT 100
"""


# ---------------------------------------------------------------------------
# customer_purchase_stats


def customer_purchase_stats(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every customer row with the statistics of the lines bought through its orders.

    Lines reach a customer through an inner join of lines and order rows.
    Customers without lines get average 0 and NULL counts and date.
    """
    per_order = lines_per_order(lines)
    per_pair = (
        orders.select("order_id", "customer_id", strict_iso_date("date").alias("day"))
        .join(per_order, "order_id")
        .groupBy("customer_id", "order_id")
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("amount").alias("amount"), F.sum("n_amounts").alias("n_amounts"),
             F.max("day").alias("day"))
    )
    per_customer = per_pair.groupBy("customer_id").agg(
        F.sum("amount").alias("amount"), F.sum("n_amounts").alias("n_amounts"),
        F.max("day").alias("last_transaction_date"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("n_lines").alias("transaction_count"),
    )
    return (
        customers.select(*CUSTOMER_COLUMNS)
        .join(per_customer, "customer_id", "left")
        .select(*CUSTOMER_COLUMNS,
                F.coalesce(ratio(F.col("amount"), F.col("n_amounts")), F.lit(0.0))
                .alias("avg_transaction_amount"),
                "last_transaction_date",
                F.col("order_count").cast("bigint").alias("order_count"),
                F.col("transaction_count").cast("bigint").alias("transaction_count"))
    )


CUSTOMER_PURCHASE_STATS_SQL = """
WITH pairs AS (
  SELECT o.customer_id, o.order_id, l.total_amount,
         CASE WHEN regexp_full_match(o.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(o.date, '%Y-%m-%d')::DATE END AS day
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
), stats AS (
  SELECT customer_id, avg(total_amount) AS avg_amount, max(day) AS last_day,
         count(DISTINCT order_id) AS order_count, count(*) AS transaction_count
  FROM pairs GROUP BY customer_id
)
SELECT c.customer_id, c.country, c.name, c.surname, c.date_of_birth, c.email,
       c.mobile_phone_number, c.source_id,
       coalesce(s.avg_amount, 0)::DOUBLE AS avg_transaction_amount,
       s.last_day AS last_transaction_date,
       s.order_count::BIGINT AS order_count,
       s.transaction_count::BIGINT AS transaction_count
FROM customers c LEFT JOIN stats s ON c.customer_id = s.customer_id
"""


# ---------------------------------------------------------------------------
# customer_order_stats


def customer_order_stats(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per distinct customer row: orders, joined lines, mean line amount, last order day.

    Customer rows left-joined to order rows, then to lines.  Exact repeated
    customer rows form one group whose joined rows multiply.  Orders without
    lines still count as orders and can set the last order date.
    """
    per_order = lines_per_order(lines)
    order_rows = (
        orders.select("order_id", "customer_id", strict_iso_date("date").alias("day"))
        .join(per_order, "order_id", "left")
        .groupBy("customer_id", "order_id")
        .agg(F.sum(F.coalesce("n_lines", F.lit(0))).alias("n_lines"),
             F.sum("amount").alias("amount"), F.sum("n_amounts").alias("n_amounts"), F.max("day").alias("day"))
    )
    per_customer = order_rows.groupBy("customer_id").agg(
        F.count("order_id").alias("order_count"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("amount").alias("amount"), F.sum("n_amounts").alias("n_amounts"),
        F.max("day").alias("last_order_date"),
    )
    groups = customers.groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        groups.join(per_customer, "customer_id", "left")
        .select(*CUSTOMER_COLUMNS,
                F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                (F.coalesce("n_lines", F.lit(0)) * F.col("copies")).cast("bigint")
                .alias("transaction_count"),
                F.coalesce(ratio(F.col("amount"), F.col("n_amounts")), F.lit(0.0))
                .alias("avg_transaction_amount"),
                "last_order_date")
    )


CUSTOMER_ORDER_STATS_SQL = """
SELECT c.customer_id, c.country, c.name, c.surname, c.date_of_birth, c.email,
       c.mobile_phone_number, c.source_id,
       count(DISTINCT o.order_id)::BIGINT AS order_count,
       count(l.order_id)::BIGINT AS transaction_count,
       coalesce(avg(l.total_amount), 0)::DOUBLE AS avg_transaction_amount,
       max(CASE WHEN regexp_full_match(o.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(o.date, '%Y-%m-%d')::DATE END) AS last_order_date
FROM customers c
LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
LEFT JOIN order_lines l ON o.order_id = l.order_id
GROUP BY c.customer_id, c.country, c.name, c.surname, c.date_of_birth, c.email,
         c.mobile_phone_number, c.source_id
"""


# ---------------------------------------------------------------------------
# country_summary


def _customers_per_label(customers: DataFrame) -> DataFrame:
    """(label, customer_id, copies): customer rows counted per raw label and id."""
    return (customers.groupBy(country_label().alias("country"), "customer_id")
            .agg(F.count(F.lit(1)).alias("copies")))


def country_summary(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per raw country label, over all customers whether they bought or not.

    total_orders counts distinct order ids; orders without lines count in the
    revenue-per-order divisor.
    """
    per_order = lines_per_order(lines)
    order_side = (
        orders.select("order_id", "customer_id")
        .join(per_order, "order_id", "left")
        .groupBy("customer_id", "order_id")
        .agg(F.sum(F.coalesce("n_lines", F.lit(0))).alias("n_lines"),
             F.sum("amount").alias("amount"), F.sum("n_amounts").alias("n_amounts"))
    )
    labelled = _customers_per_label(customers)
    # Customers without orders only count as customers (per_label below), so
    # the order side joins inner: AQE may then split a hot customer's orders
    # on either side of the join.
    joined = labelled.join(order_side, "customer_id")
    per_label_order = (
        joined.where(F.col("order_id").isNotNull())
        .groupBy("country", "order_id")
        .agg(F.sum(F.col("n_lines") * F.col("copies")).alias("n_lines"),
             F.sum(F.col("amount") * F.col("copies")).alias("amount"),
             F.sum(F.col("n_amounts") * F.col("copies")).alias("n_amounts"))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("total_orders"),
             F.sum("n_lines").alias("n_lines"),
             F.sum("amount").alias("amount"), F.sum("n_amounts").alias("n_amounts"))
    )
    per_label = labelled.groupBy("country").agg(F.count(F.lit(1)).alias("total_customers"))
    return (
        per_label.join(per_label_order, "country", "left")
        .select(
            "country",
            F.col("total_customers").cast("bigint"),
            F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("total_transaction_items"),
            F.coalesce(ratio(F.col("amount"), F.col("n_amounts")), F.lit(0.0)).alias("avg_item_amount"),
            F.coalesce(ratio(F.col("amount"), F.col("total_orders")), F.lit(0.0)).alias("avg_order_amount"),
        )
        .orderBy(F.desc("total_customers"), F.desc("avg_order_amount"), F.asc("country"))
    )


COUNTRY_SUMMARY_SQL = """
SELECT coalesce(c.country, 'Non specificato') AS country,
       count(DISTINCT c.customer_id)::BIGINT AS total_customers,
       count(DISTINCT o.order_id)::BIGINT AS total_orders,
       count(l.order_id)::BIGINT AS total_transaction_items,
       coalesce(avg(l.total_amount), 0)::DOUBLE AS avg_item_amount,
       coalesce(sum(l.total_amount) / nullif(count(DISTINCT o.order_id), 0), 0)::DOUBLE
         AS avg_order_amount
FROM customers c
LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
LEFT JOIN order_lines l ON o.order_id = l.order_id
GROUP BY coalesce(c.country, 'Non specificato')
ORDER BY total_customers DESC, avg_order_amount DESC, country
"""


# ---------------------------------------------------------------------------
# channel_matrix


def channel_matrix(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Sign-up channel x sales channel over the inner customer-order-line join."""
    per_order = lines_per_order(lines)
    order_side = (
        orders.select("order_id", "customer_id", F.col("source_id").alias("order_source"))
        .join(per_order, "order_id")
    )
    cust_side = (customers.groupBy("customer_id", F.col("source_id").alias("customer_source"))
                 .agg(F.count(F.lit(1)).alias("copies")))
    joined = (
        order_side.join(cust_side, "customer_id")
        .select("customer_source", "order_source", "customer_id", "order_id",
                (F.col("n_lines") * F.col("copies")).alias("n_lines"),
                (F.col("amount") * F.col("copies")).alias("amount"),
                (F.col("n_amounts") * F.col("copies")).alias("n_amounts"))
    )
    cell = ["customer_source", "order_source"]
    totals = joined.groupBy(*cell).agg(
        F.countDistinct("customer_id").alias("unique_customers"),
        F.countDistinct("order_id").alias("unique_orders"),
        F.sum("n_lines").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.sum("n_amounts").alias("n_amounts"),
    )
    return (
        totals.select(
            *cell,
            F.col("unique_customers").cast("bigint"),
            F.col("unique_orders").cast("bigint"),
            F.col("transaction_count").cast("bigint"),
            F.col("total_amount").cast("double"),
            ratio(F.col("total_amount"), F.col("n_amounts")).alias("avg_transaction_amount"))
        .orderBy(F.asc_nulls_last("customer_source"), F.asc_nulls_last("order_source"))
    )


CHANNEL_MATRIX_SQL = """
SELECT c.source_id AS customer_source, o.source_id AS order_source,
       count(DISTINCT c.customer_id)::BIGINT AS unique_customers,
       count(DISTINCT o.order_id)::BIGINT AS unique_orders,
       count(*)::BIGINT AS transaction_count,
       sum(l.total_amount)::DOUBLE AS total_amount,
       avg(l.total_amount)::DOUBLE AS avg_transaction_amount
FROM customers c
JOIN shop_orders o ON c.customer_id = o.customer_id
JOIN order_lines l ON o.order_id = l.order_id
GROUP BY c.source_id, o.source_id
ORDER BY customer_source NULLS LAST, order_source NULLS LAST
"""


# ---------------------------------------------------------------------------
# country_receipts


def country_receipts(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per raw country label: customers, mean line amount, orders with lines, distinct lines.

    Amounts are rolled up per order before they meet customers.  Distinct lines
    are counted apart over (label, batch_id, line_no), because two orders may
    carry the same batch position.
    """
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("total_amount").alias("n_amounts"),
        F.sum("total_amount").alias("amount"),
    )
    order_side = (
        orders.select("order_id", "customer_id")
        .join(per_order, "order_id")
        .groupBy("customer_id", "order_id")
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("amount").alias("amount"), F.sum("n_amounts").alias("n_amounts"))
    )
    labelled = _customers_per_label(customers)
    per_label_order = (
        labelled.join(order_side, "customer_id")
        .groupBy("country", "order_id")
        .agg(F.sum(F.col("n_lines") * F.col("copies")).alias("n_lines"),
             F.sum(F.col("amount") * F.col("copies")).alias("amount"),
             F.sum(F.col("n_amounts") * F.col("copies")).alias("n_amounts"))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("total_orders"),
             F.sum("n_lines").alias("n_lines"),
             F.sum("amount").alias("amount"), F.sum("n_amounts").alias("n_amounts"))
    )
    order_labels = (labelled.join(orders.select("order_id", "customer_id"), "customer_id")
                    .select("country", "order_id").distinct())
    positions = (lines.select("order_id", "batch_id", "line_no").join(order_labels, "order_id")
                 .select("country", "batch_id", "line_no").distinct()
                 .groupBy("country").agg(F.count(F.lit(1)).alias("total_transactions")))
    per_label = labelled.groupBy("country").agg(F.count(F.lit(1)).alias("total_customers"))
    return (
        per_label.join(per_label_order, "country", "left").join(positions, "country", "left")
        .select(
            "country",
            F.col("total_customers").cast("bigint"),
            F.coalesce(ratio(F.col("amount"), F.col("n_amounts")), F.lit(0.0)).alias("avg_receipt_amount"),
            F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
            F.coalesce("total_transactions", F.lit(0)).cast("bigint").alias("total_transactions"),
        )
        .orderBy(F.desc("total_customers"), F.desc("avg_receipt_amount"), F.asc("country"))
    )


COUNTRY_RECEIPTS_SQL = """
WITH pairs AS (
  SELECT o.customer_id, l.order_id, l.batch_id, l.line_no, l.total_amount
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
)
SELECT coalesce(c.country, 'Non specificato') AS country,
       count(DISTINCT c.customer_id)::BIGINT AS total_customers,
       coalesce(avg(p.total_amount), 0)::DOUBLE AS avg_receipt_amount,
       count(DISTINCT p.order_id)::BIGINT AS total_orders,
       count(DISTINCT CASE WHEN p.order_id IS NOT NULL THEN (p.batch_id, p.line_no) END)::BIGINT
         AS total_transactions
FROM customers c LEFT JOIN pairs p ON c.customer_id = p.customer_id
GROUP BY coalesce(c.country, 'Non specificato')
ORDER BY total_customers DESC, avg_receipt_amount DESC, country
"""


# ---------------------------------------------------------------------------
# most_active_customers


def most_active_customers(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                          k: int = 20) -> DataFrame:
    """The k (customer_id, name, surname, country) groups with the most joined lines."""
    keys = ["customer_id", "name", "surname", "country"]
    per_customer = (
        orders.select("order_id", "customer_id")
        .join(lines_per_order(lines), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("amount").alias("amount"), F.sum("n_amounts").alias("n_amounts"))
    )
    groups = customers.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    return (
        groups.join(per_customer, "customer_id")
        .select(*keys,
                (F.col("n_lines") * F.col("copies")).cast("bigint").alias("transaction_count"),
                (F.col("amount") * F.col("copies")).cast("double").alias("total_spent"),
                ratio(F.col("amount"), F.col("n_amounts")).alias("avg_amount_per_transaction"))
        .orderBy(F.desc("transaction_count"), *[F.asc_nulls_last(c) for c in keys])
        .limit(k)
    )


MOST_ACTIVE_CUSTOMERS_SQL = """
SELECT c.customer_id, c.name, c.surname, c.country,
       count(*)::BIGINT AS transaction_count,
       sum(l.total_amount)::DOUBLE AS total_spent,
       avg(l.total_amount)::DOUBLE AS avg_amount_per_transaction
FROM order_lines l
JOIN shop_orders o ON l.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.name, c.surname, c.country
ORDER BY transaction_count DESC, c.customer_id NULLS LAST, c.name NULLS LAST,
         c.surname NULLS LAST, c.country NULLS LAST
LIMIT 20
"""


# ---------------------------------------------------------------------------
# top_products_by_quantity


def top_products_by_quantity(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k products (names as given) with the most units; every line row counts."""
    return (
        lines.groupBy("product")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
             F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
             F.sum("total_amount").cast("double").alias("total_revenue"))
        .orderBy(F.desc("total_quantity"), F.asc("product"))
        .limit(k)
    )


TOP_PRODUCTS_BY_QUANTITY_SQL = """
SELECT product, sum(quantity)::BIGINT AS total_quantity, count(*)::BIGINT AS transaction_count,
       sum(total_amount)::DOUBLE AS total_revenue
FROM order_lines GROUP BY product
ORDER BY total_quantity DESC, product
LIMIT 20
"""


# ---------------------------------------------------------------------------
# monthly_sales


def monthly_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per calendar month of valid order dates: joined lines, revenue, mean line."""
    dated = (
        orders.select("order_id", strict_iso_date("date").alias("day"))
        .where(F.col("day").isNotNull())
    )
    return (
        dated.join(lines_per_order(lines), "order_id")
        .groupBy(F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(F.sum("n_lines").cast("bigint").alias("transaction_count"),
             F.sum("amount").cast("double").alias("total_revenue"), F.sum("n_amounts").alias("n_amounts"))
        .withColumn("avg_transaction_amount", ratio(F.col("total_revenue"), F.col("n_amounts"))).drop("n_amounts")
        .orderBy("year", "month")
    )


MONTHLY_SALES_SQL = """
WITH dated AS (
  SELECT order_id, try_strptime(date, '%Y-%m-%d')::DATE AS day FROM shop_orders
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT year(d.day)::INTEGER AS year, month(d.day)::INTEGER AS month,
       count(*)::BIGINT AS transaction_count,
       sum(l.total_amount)::DOUBLE AS total_revenue,
       avg(l.total_amount)::DOUBLE AS avg_transaction_amount
FROM order_lines l JOIN dated d ON l.order_id = d.order_id
WHERE d.day IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


# ---------------------------------------------------------------------------
# email_domain_share


def email_domain(col: str = "email"):
    """The text from the first '@' to the end, '@' included; '' without '@'."""
    at = F.instr(F.col(col), "@")
    return F.when(at > 0, F.expr(f"substring({col}, instr({col}, '@'))")).otherwise(F.lit(""))


def email_domain_share(customers: DataFrame, k: int = 25) -> DataFrame:
    """The k most common email domains with their share of all non-NULL emails.

    The total is a scalar subquery, computed once and inlined as a constant.
    """
    with_email = customers.select("email").where(F.col("email").isNotNull())
    total = with_email.select(F.count(F.lit(1))).scalar()
    return (
        with_email.groupBy(email_domain().alias("email_domain"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("customer_count"))
        .select("email_domain", "customer_count",
                round_half_up(F.col("customer_count") * 100.0 / total).alias("percentage"))
        .orderBy(F.desc("customer_count"), F.asc("email_domain"))
        .limit(k)
    )


EMAIL_DOMAIN_SHARE_SQL = """
SELECT CASE WHEN instr(email, '@') > 0 THEN substr(email, instr(email, '@')) ELSE '' END
         AS email_domain,
       count(*)::BIGINT AS customer_count,
       round(CAST(count(*) * 100.0 / (SELECT count(*) FROM customers WHERE email IS NOT NULL)
                  AS DECIMAL(38,9)), 2)::DOUBLE AS percentage
FROM customers WHERE email IS NOT NULL
GROUP BY 1 ORDER BY customer_count DESC, email_domain
LIMIT 25
"""


# ---------------------------------------------------------------------------
# birth_date_format_share


def birth_date_shape(col: str = "date_of_birth"):
    """Class a date text by separator positions on exactly ten characters."""
    c = F.col(col)
    ten = F.length(c) == 10

    def at(pos: int, ch: str):
        return F.substring(c, pos, 1) == F.lit(ch)

    return (F.when(ten & at(5, "-") & at(8, "-"), "YYYY-MM-DD")
            .when(ten & at(3, "/") & at(6, "/"), "DD/MM/YYYY")
            .when(ten & at(5, "/") & at(8, "/"), "YYYY/MM/DD")
            .when(ten & at(3, "-") & at(6, "-"), "DD-MM-YYYY")
            .otherwise("Altri formati"))


def birth_date_format_share(customers: DataFrame) -> DataFrame:
    """Share of non-NULL birth-date texts by shape; month-first dates count as DD/MM/YYYY."""
    present = customers.select("date_of_birth").where(F.col("date_of_birth").isNotNull())
    total = present.select(F.count(F.lit(1))).scalar()
    return (
        present.groupBy(birth_date_shape().alias("date_format"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .select("date_format", "count",
                round_half_up(F.col("count") * 100.0 / total).alias("percentage"))
        .orderBy(F.desc("count"), F.asc("date_format"))
    )


BIRTH_DATE_FORMAT_SHARE_SQL = """
WITH shaped AS (
  SELECT CASE
    WHEN length(date_of_birth) = 10 AND substr(date_of_birth, 5, 1) = '-' AND substr(date_of_birth, 8, 1) = '-' THEN 'YYYY-MM-DD'
    WHEN length(date_of_birth) = 10 AND substr(date_of_birth, 3, 1) = '/' AND substr(date_of_birth, 6, 1) = '/' THEN 'DD/MM/YYYY'
    WHEN length(date_of_birth) = 10 AND substr(date_of_birth, 5, 1) = '/' AND substr(date_of_birth, 8, 1) = '/' THEN 'YYYY/MM/DD'
    WHEN length(date_of_birth) = 10 AND substr(date_of_birth, 3, 1) = '-' AND substr(date_of_birth, 6, 1) = '-' THEN 'DD-MM-YYYY'
    ELSE 'Altri formati' END AS date_format
  FROM customers WHERE date_of_birth IS NOT NULL
)
SELECT date_format, count(*)::BIGINT AS count,
       round(CAST(count(*) * 100.0 / (SELECT count(*) FROM shaped) AS DECIMAL(38,9)), 2)::DOUBLE
         AS percentage
FROM shaped GROUP BY date_format ORDER BY count DESC, date_format
"""


# ---------------------------------------------------------------------------
# top_customers_by_order_value


def top_customers_by_order_value(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                                 k: int = 10, min_orders: int = 2) -> DataFrame:
    """The k customers with the highest mean order value, among those with
    at least ``min_orders`` orders that have lines."""
    per_order = lines_per_order(lines)
    order_values = (
        orders.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("copies"))
        .join(per_order, "order_id")
        .select("customer_id",
                (F.col("amount") * F.col("copies")).alias("order_total"),
                (F.col("n_lines") * F.col("copies")).alias("items"))
    )
    per_customer = (
        order_values.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("total_orders"),
             F.avg("order_total").alias("mean_value"),
             F.sum("order_total").alias("total_spent"),
             F.avg("items").alias("mean_items"))
        .where(F.col("total_orders") >= min_orders)
    )
    channel = (F.when(F.col("source_id") == 1, "E-commerce")
               .when(F.col("source_id") == 2, "POS").otherwise("Altro"))
    return (
        customers.select("customer_id", "name", "surname", "country", "email", "source_id")
        .join(per_customer, "customer_id")
        .orderBy(F.desc("mean_value"), F.asc("customer_id"),
                 F.asc_nulls_last("name"), F.asc_nulls_last("surname"),
                 F.asc_nulls_last("country"), F.asc_nulls_last("email"),
                 F.asc_nulls_last("source_id"))
        .limit(k)
        .select("customer_id", "name", "surname", "country", "email",
                channel.alias("source_channel"),
                F.col("total_orders").cast("bigint"),
                round_half_up("mean_value", 2).alias("avg_order_value"),
                round_half_up("total_spent", 2).alias("total_spent"),
                round_half_up("mean_items", 1).alias("avg_items_per_order"),
                "mean_value")
        .orderBy(F.desc("mean_value"), F.asc("customer_id"))
        .drop("mean_value")
    )


TOP_CUSTOMERS_BY_ORDER_VALUE_SQL = """
WITH order_values AS (
  SELECT o.order_id, o.customer_id, sum(l.total_amount) AS order_total, count(*) AS items
  FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
  GROUP BY o.order_id, o.customer_id
), per_customer AS (
  SELECT customer_id, count(*) AS total_orders, avg(order_total) AS mean_value,
         sum(order_total) AS total_spent, avg(items) AS mean_items
  FROM order_values GROUP BY customer_id HAVING count(*) >= 2
)
SELECT c.customer_id, c.name, c.surname, c.country, c.email,
       CASE WHEN c.source_id = 1 THEN 'E-commerce' WHEN c.source_id = 2 THEN 'POS' ELSE 'Altro' END
         AS source_channel,
       p.total_orders::BIGINT AS total_orders,
       round(CAST(p.mean_value AS DECIMAL(38,9)), 2)::DOUBLE AS avg_order_value,
       round(CAST(p.total_spent AS DECIMAL(38,9)), 2)::DOUBLE AS total_spent,
       round(CAST(p.mean_items AS DECIMAL(38,9)), 1)::DOUBLE AS avg_items_per_order
FROM per_customer p JOIN customers c ON c.customer_id = p.customer_id
ORDER BY p.mean_value DESC, c.customer_id
LIMIT 10
"""


# ---------------------------------------------------------------------------
# country_order_value (flagship) and country_basket_summary


def order_values_by_label(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                          label: DataFrame | None = None) -> DataFrame:
    """(order_id, country, n_lines, amount) over the inner customer-order-line join.

    ``label`` optionally maps customer rows to another label column first; by
    default the raw country label is used with NULL shown as a fixed text.
    """
    per_order = lines_per_order(lines)
    with_lines = orders.select("order_id", "customer_id").join(per_order, "order_id")
    labelled = label if label is not None else _customers_per_label(customers)
    return (
        with_lines.join(labelled, "customer_id")
        .groupBy("order_id", "country")
        .agg(F.sum(F.col("n_lines") * F.col("copies")).alias("n_lines"),
             F.sum(F.col("amount") * F.col("copies")).alias("amount"))
    )


def summarise_order_values(order_values: DataFrame) -> DataFrame:
    per_label = order_values.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.avg("amount").alias("mean_value"),
        F.avg("n_lines").alias("mean_items"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("amount").alias("revenue"),
    )
    return per_label.select(
        "country",
        F.col("total_orders").cast("bigint"),
        round_half_up("mean_value").alias("avg_order_value"),
        round_half_up("mean_items").alias("avg_items_per_order"),
        round_half_up(ratio(F.col("revenue"), F.col("n_lines"))).alias("avg_transaction_value"),
        round_half_up("revenue").alias("total_country_revenue"),
        "mean_value",
    )


def country_order_value(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per raw country label, over orders that have lines: order count, mean
    order value, mean lines per order, mean line value and revenue."""
    return (
        summarise_order_values(order_values_by_label(customers, orders, lines))
        .orderBy(F.desc("total_orders"), F.desc("mean_value"), F.asc("country"))
        .drop("mean_value")
    )


COUNTRY_ORDER_VALUE_SQL = """
WITH groups AS (
  SELECT o.order_id, coalesce(c.country, 'Non specificato') AS country,
         sum(l.total_amount) AS order_total, count(*) AS n_lines
  FROM shop_orders o
  JOIN customers c ON o.customer_id = c.customer_id
  JOIN order_lines l ON o.order_id = l.order_id
  GROUP BY o.order_id, coalesce(c.country, 'Non specificato')
)
SELECT country, count(*)::BIGINT AS total_orders,
       round(CAST(avg(order_total) AS DECIMAL(38,9)), 2)::DOUBLE AS avg_order_value,
       round(CAST(avg(n_lines) AS DECIMAL(38,9)), 2)::DOUBLE AS avg_items_per_order,
       round(CAST(sum(order_total) / sum(n_lines) AS DECIMAL(38,9)), 2)::DOUBLE
         AS avg_transaction_value,
       round(CAST(sum(order_total) AS DECIMAL(38,9)), 2)::DOUBLE AS total_country_revenue
FROM groups GROUP BY country
ORDER BY total_orders DESC, avg(order_total) DESC, country
"""


def country_basket_summary(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The first four columns of the country order-value report, same rows and order."""
    return (
        summarise_order_values(order_values_by_label(customers, orders, lines))
        .orderBy(F.desc("total_orders"), F.desc("mean_value"), F.asc("country"))
        .select("country", "total_orders", "avg_order_value", "avg_items_per_order")
    )


COUNTRY_BASKET_SUMMARY_SQL = """
WITH groups AS (
  SELECT o.order_id, coalesce(c.country, 'Non specificato') AS country,
         sum(l.total_amount) AS order_total, count(*) AS n_lines
  FROM shop_orders o
  JOIN customers c ON o.customer_id = c.customer_id
  JOIN order_lines l ON o.order_id = l.order_id
  GROUP BY o.order_id, coalesce(c.country, 'Non specificato')
)
SELECT country, count(*)::BIGINT AS total_orders,
       round(CAST(avg(order_total) AS DECIMAL(38,9)), 2)::DOUBLE AS avg_order_value,
       round(CAST(avg(n_lines) AS DECIMAL(38,9)), 2)::DOUBLE AS avg_items_per_order
FROM groups GROUP BY country
ORDER BY total_orders DESC, avg(order_total) DESC, country
"""


# ---------------------------------------------------------------------------
# product_revenue


def product_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product as given: revenue, orders containing it, units, unweighted
    mean unit price and distinct buying customers.

    Lines are first rolled up per (product, order_id); that table feeds both
    the per-product totals and the customer reach, so distinct counts never
    expand the line table.
    """
    per_pair = lines.groupBy("product", "order_id").agg(
        F.sum("total_amount").alias("amount"),
        F.sum("quantity").alias("quantity"),
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_count"),
    )
    totals = per_pair.groupBy("product").agg(
        F.sum("amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_count").alias("price_count"),
    )
    buyers = orders.select("order_id", "customer_id").distinct()
    reach = (
        per_pair.select("product", "order_id").join(buyers, "order_id")
        .groupBy("product").agg(F.countDistinct("customer_id").alias("unique_customers"))
    )
    return (
        totals.join(reach, "product", "left")
        .select("product",
                F.col("total_revenue").cast("double"),
                F.col("total_orders").cast("bigint"),
                F.col("total_quantity").cast("bigint"),
                round_half_up(ratio(F.col("price_sum"), F.col("price_count"))).alias("avg_unit_price"),
                F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"))
        .orderBy(F.desc("total_revenue"), F.asc("product"))
    )


PRODUCT_REVENUE_SQL = """
SELECT l.product,
       sum(l.total_amount)::DOUBLE AS total_revenue,
       count(DISTINCT l.order_id)::BIGINT AS total_orders,
       sum(l.quantity)::BIGINT AS total_quantity,
       round(CAST(avg(l.unit_price) AS DECIMAL(38,9)), 2)::DOUBLE AS avg_unit_price,
       (SELECT count(DISTINCT o.customer_id) FROM shop_orders o
        WHERE o.order_id IN (SELECT l2.order_id FROM order_lines l2 WHERE l2.product = l.product))::BIGINT
         AS unique_customers
FROM order_lines l GROUP BY l.product
ORDER BY total_revenue DESC, l.product
"""


# ---------------------------------------------------------------------------
# jobs over a folder of delivered tables


def largest_orders_job(spark: SparkSession, root: str) -> DataFrame:
    _, o, t = load_tables(spark, root)
    return largest_orders(o, t)


def customer_purchase_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_purchase_stats(*load_tables(spark, root))


def customer_order_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_order_stats(*load_tables(spark, root))


def country_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return country_summary(*load_tables(spark, root))


def channel_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_matrix(*load_tables(spark, root))


def country_receipts_job(spark: SparkSession, root: str) -> DataFrame:
    return country_receipts(*load_tables(spark, root))


def most_active_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return most_active_customers(*load_tables(spark, root))


def top_products_by_quantity_job(spark: SparkSession, root: str) -> DataFrame:
    return top_products_by_quantity(read_delivered(spark, root, "order_lines"))


def monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    _, o, t = load_tables(spark, root)
    return monthly_sales(o, t)


def email_domain_share_job(spark: SparkSession, root: str) -> DataFrame:
    return email_domain_share(read_delivered(spark, root, "customers"))


def birth_date_format_share_job(spark: SparkSession, root: str) -> DataFrame:
    return birth_date_format_share(read_delivered(spark, root, "customers"))


def top_customers_by_order_value_job(spark: SparkSession, root: str) -> DataFrame:
    return top_customers_by_order_value(*load_tables(spark, root))


def country_order_value_job(spark: SparkSession, root: str) -> DataFrame:
    return country_order_value(*load_tables(spark, root))


def country_basket_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return country_basket_summary(*load_tables(spark, root))


def product_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    _, o, t = load_tables(spark, root)
    return product_revenue(o, t)
