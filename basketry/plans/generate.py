"""Generate dirty retail datasets with planted duplicates, then load them.

Everything starts from ``spark.range``: row i of a generated table is a pure
function of (seed, i) built from the transforms in
``basketry.operators.transforms``, so generation is a map-only job whose
size is set by the row count, not by the driver.  Shuffles happen only where
rows must meet: the exact duplicate sample, the dense parent index of the
order draw, and the global line numbering.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.draws import uniform, weighted_choice
from basketry.functions.keys import dense_index, id_from_index
from basketry.operators import transforms as X
from basketry.operators.validation import verify_loaded_data
from basketry.plans import loading as L
from basketry.session import checkpoint_root
from basketry.sources.raw import read_delivered, read_lookup

# Reference point for ages; birth dates give ages 18 to 90 on this day.
AS_OF = date(2025, 2, 25)
# Sign-up channel weights: 1 e-commerce 40%, 2 point of sale 60%.
CHANNELS, CHANNEL_WEIGHTS = [1, 2], [40, 60]
# Share of planted duplicates that copy the contacts (the rest copy the name).
CONTACT_SHARE = 0.8

CUSTOMER_COLUMNS = ["customer_id", "country", "name", "surname", "date_of_birth",
                    "email", "mobile_phone_number", "source_id"]


def _years_before(d: date, years: int) -> date:
    try:
        return d.replace(year=d.year - years)
    except ValueError:
        return d.replace(year=d.year - years, day=28)


def generate_base_customers(spark: SparkSession, n: int, profiles: DataFrame, domains: DataFrame,
                            lexicon: DataFrame, seed: int, source_id: int | None = None,
                            key_offset: int = 0) -> DataFrame:
    """``n`` dirty customer records with no planted duplicates.

    True country by GDP weight; names from its locale with a 20% typo chance
    each; birth date for ages 18 to 90, written in a weighted format; email
    from the typed names and written date; phone with the country's calling
    code; country label as native name, ISO code or English name; then
    country, birth date, email and phone kept at their fill rates.  A blank
    label never changes the names, which follow the true country.
    """
    countries = X._small(profiles)
    key = "customer_id"
    rows = spark.range(int(n)).select(id_from_index(F.col("id"), seed, key_offset).alias(key))
    rows = rows.withColumn("true_country", weighted_choice(
        [r.country for r in countries], [r.gdp_weight for r in countries], uniform(seed, "country", key)))
    named = X.assign_localized_names(rows, profiles, lexicon, seed)
    typed = (named.withColumnRenamed("first_name", "name").withColumnRenamed("last_name", "surname")
             .withColumn("name", X.typo_expr("name", 0.2, seed, key))
             .withColumn("surname", X.typo_expr("surname", 0.2, seed, key)))
    oldest = _years_before(AS_OF, 91)
    born = X.day_between(date.fromordinal(oldest.toordinal() + 1), _years_before(AS_OF, 18), seed, "birth", key)
    dated = typed.withColumn("date_of_birth", X.render_dates_expr(born, seed, key, tag="birth-format"))
    hosts = X._small(domains)
    host = weighted_choice([r.domain for r in hosts], [r.weight for r in hosts], uniform(seed, "email:domain", key))
    mailed = dated.withColumn("email", F.concat(X.email_local_part(seed, key), F.lit("@"), host))
    phoned = X.synthesize_phones(mailed, profiles, seed, name="mobile_phone_number")
    labelled = X.render_country_variants(phoned, profiles, seed, name="country")
    channel = (F.lit(int(source_id)) if source_id is not None
               else weighted_choice(CHANNELS, CHANNEL_WEIGHTS, uniform(seed, "channel", key)))
    full = labelled.withColumn("source_id", channel.cast("int"))
    return X.inject_nulls(full.select(*CUSTOMER_COLUMNS, "true_country"), seed)


def generate_customers(spark: SparkSession, n: int, profiles: DataFrame, domains: DataFrame,
                       lexicon: DataFrame, seed: int) -> DataFrame:
    """``n`` records: floor(n / 1.2) base rows and the rest planted duplicates,
    at most one per base row, 80% copying contacts and 20% copying the name.

    Working columns: true_country, duplicate_of (NULL for base rows) and
    match_type ('contact', 'name' or NULL).  One requested row gives one base
    row, since a duplicate needs a base row to copy.
    """
    checkpoint_root(spark)
    n = int(n)
    base_n = n if n < 2 else int(n / 1.2)
    dup_n = n - base_n
    base = generate_base_customers(spark, base_n, profiles, domains, lexicon, seed).checkpoint()
    out = base.withColumn("duplicate_of", F.lit(None).cast("string")).withColumn(
        "match_type", F.lit(None).cast("string"))
    if dup_n == 0:
        return out
    picked = X.sample_exact_split(base, dup_n, seed, share=CONTACT_SHARE)
    truth = base.select(F.col("customer_id").alias("duplicate_of"), "true_country")
    contact = X.duplicate_by_contact(picked.where("dup_kind = 'contact'").drop("dup_kind"), profiles, seed,
                                     key_offset=base_n)
    n_contact = int(dup_n * CONTACT_SHARE)
    by_name = X.duplicate_by_name(picked.where("dup_kind = 'name'").drop("dup_kind"), domains, profiles, seed,
                                  key_offset=base_n + n_contact)
    dups = (contact.withColumn("match_type", F.lit("contact"))
            .unionByName(by_name.withColumn("match_type", F.lit("name")))
            .join(truth, "duplicate_of"))
    return out.unionByName(dups.select(*out.columns))


def generate_orders(spark: SparkSession, customers: DataFrame, m: int, seed: int,
                    key_offset: int = 0) -> DataFrame:
    """``m`` orders over the distinct customer ids: uniform buyer with
    replacement, channel mostly following the buyer's, uniform day in the
    sales period.  No rows when there are no customers."""
    key = "order_id"
    rows = spark.range(int(m)).select(id_from_index(F.col("id"), seed + 1, key_offset, prefix="ORD-").alias(key))
    with_parent = X.sample_foreign_keys(rows, customers, seed)
    channel = X.assign_order_channel(with_parent, customers, seed, channel_col="parent_source_id")
    dated = X.assign_dates(channel, seed, name="date")
    return dated.select(key, F.col("parent_id").alias("customer_id"),
                        F.col("new_source_id").alias("source_id"), "date")


def generate_lines(orders: DataFrame, catalog: DataFrame, truth: DataFrame, profiles: DataFrame,
                   seed: int) -> DataFrame:
    """Priced lines (order_id, line_no, product, quantity, prices) for every
    distinct non-NULL order id: 1 to 10 lines, weighted category, uniform
    product, weighted quantity, price from the range and country factor.

    The orders get their factor and are laid out in key order before they become
    lines, so that sorting the lines by order moves none of them again."""
    ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    factors = X.order_price_factors(orders, truth, profiles)
    # A fixed number, since Spark would merge partitions by the size of the orders, not of their lines.
    parts = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stubs = X.explode_baskets(ids.join(factors, "order_id", "left").repartitionByRange(parts, "order_id"), seed)
    products = X.assign_products(stubs, catalog, seed, keys=("order_id", "line_no"))
    priced = X.price_lines(products, None, seed, keys=("order_id", "line_no"))
    return priced.select("order_id", "line_no", F.col("new_product").alias("product"),
                         F.col("new_quantity").alias("quantity"), "unit_price", "total_amount")


def generate_transactions(orders: DataFrame, catalog: DataFrame, truth: DataFrame, profiles: DataFrame,
                          seed: int) -> DataFrame:
    """Priced lines for every order, with transaction_id from 1 without gaps
    in (order_id, line number) order."""
    lines = generate_lines(orders, catalog, truth, profiles, seed)
    numbered = dense_index(lines, ["order_id", "line_no"], "row_index")
    return numbered.select((F.col("row_index") + 1).alias("transaction_id"), "order_id", "product",
                           "quantity", "unit_price", "total_amount")


# ---------------------------------------------------------------------------
# build and load


def _in_batches(df: DataFrame, order: list[str], batches: int) -> DataFrame:
    """Cut rows in ``order`` into at most ``batches`` load batches of near-equal
    size: adds batch_id and the row's position in its batch, line_no."""
    numbered = dense_index(df, order, "_i")
    n = max(numbered.count(), 1)
    return (numbered.withColumn("batch_id", F.expr(f"cast(_i * {batches} div {n} as int)"))
            .withColumn("line_no", F.expr(f"_i - (batch_id * {n}L + {batches - 1}) div {batches}")).drop("_i"))


def build_retail_dataset(spark: SparkSession, lookups_root: str, store: str, customers: int = 1_000_000,
                         orders: int = 2_000_000, seed: int = 42, batches: int = 20) -> DataFrame:
    """Generate customers with planted duplicates, their orders and priced
    lines; load each table in key order as ``batches`` checked batches; stop
    after a stage that stores nothing; return the verification counts."""
    checkpoint_root(spark)
    profiles = read_lookup(spark, lookups_root, "country_profiles")
    domains = read_lookup(spark, lookups_root, "email_domains")
    lexicon = read_lookup(spark, lookups_root, "name_lexicon")
    catalog = read_lookup(spark, lookups_root, "product_catalog")
    people = generate_customers(spark, customers, profiles, domains, lexicon, seed).checkpoint()
    delivered_c = _in_batches(people.select(*CUSTOMER_COLUMNS), ["customer_id"],
                              batches).drop("line_no")
    L.load_customer_batches(spark, delivered_c, store)
    stored_c = L.read_stored(spark, store, "customers")
    if stored_c.limit(1).count() > 0:
        made = generate_orders(spark, stored_c, orders, seed).checkpoint()
        delivered_o = _in_batches(made.withColumn("date", F.date_format("date", "yyyy-MM-dd")),
                                  ["order_id"], batches).drop("line_no")
        L.load_order_batches(spark, delivered_o, store)
        stored_o = L.read_stored(spark, store, "orders")
        if stored_o.limit(1).count() > 0:
            truth = people.select("customer_id", "true_country")
            lines = generate_lines(stored_o, catalog, truth, profiles, seed)
            L.load_line_batches(spark, _lines_in_batches(lines, batches), store)
    return verify_loaded_data(L.read_stored(spark, store, "customers"), L.read_stored(spark, store, "orders"),
                              L.read_stored(spark, store, "transactions"))


def _lines_in_batches(lines: DataFrame, batches: int) -> DataFrame:
    """Delivered line rows in (order_id, line number) order, cut into load batches."""
    return _in_batches(
        lines.select("order_id", "product", "quantity", F.col("line_no").alias("_line"),
                     F.col("unit_price").cast("double").alias("unit_price"),
                     F.col("total_amount").cast("double").alias("total_amount")),
        ["order_id", "_line"], batches).drop("_line")


# ---------------------------------------------------------------------------
# jobs: sizes follow the delivered tables under root


SEED = 42


def generate_base_customers_job(spark: SparkSession, root: str) -> DataFrame:
    n = read_delivered(spark, root, "customers").count()
    return generate_base_customers(spark, n, read_lookup(spark, root, "country_profiles"),
                                   read_lookup(spark, root, "email_domains"),
                                   read_lookup(spark, root, "name_lexicon"), SEED)


def generate_customers_job(spark: SparkSession, root: str) -> DataFrame:
    n = read_delivered(spark, root, "customers").count()
    return generate_customers(spark, n, read_lookup(spark, root, "country_profiles"),
                              read_lookup(spark, root, "email_domains"),
                              read_lookup(spark, root, "name_lexicon"), SEED)


def generate_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Two orders per delivered customer row over the delivered customers."""
    customers = read_delivered(spark, root, "customers")
    return generate_orders(spark, customers, 2 * customers.count(), SEED)


def generate_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    return generate_transactions(read_delivered(spark, root, "shop_orders"),
                                 read_lookup(spark, root, "product_catalog"),
                                 read_delivered(spark, root, "customer_truth"),
                                 read_lookup(spark, root, "country_profiles"), SEED)


def build_retail_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """Sizes follow the delivered customers and orders under root."""
    from basketry.session import fresh_folder

    n = read_delivered(spark, root, "customers").count()
    m = read_delivered(spark, root, "shop_orders").count()
    return build_retail_dataset(spark, root, fresh_folder(spark, "build"), n, m, SEED)
