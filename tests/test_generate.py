"""Generated datasets: exact sizes, keys, links and reproducibility."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketry.plans import generate as G
from basketry.plans import loading as L
from basketry.sources.raw import read_delivered, read_lookup

SEED = 11


@pytest.fixture(scope="module")
def lookups(spark, sf001):
    return {n: read_lookup(spark, sf001, n)
            for n in ("country_profiles", "email_domains", "name_lexicon", "product_catalog")}


def test_base_customers(spark, lookups):
    out = G.generate_base_customers(spark, 3000, lookups["country_profiles"], lookups["email_domains"],
                                    lookups["name_lexicon"], SEED).toPandas()
    assert len(out) == 3000 and out.customer_id.is_unique
    assert out.customer_id.str.fullmatch(r"[A-Z0-9]{10}").all()
    assert out.name.notna().all() and out.surname.notna().all()
    for col, rate in (("country", 0.95), ("date_of_birth", 0.5), ("email", 0.8), ("mobile_phone_number", 0.75)):
        assert abs(out[col].notna().mean() - rate) < 0.04, col
    assert abs((out.source_id == 1).mean() - 0.4) < 0.04
    one = G.generate_base_customers(spark, 50, lookups["country_profiles"], lookups["email_domains"],
                                    lookups["name_lexicon"], SEED, source_id=2).toPandas()
    assert (one.source_id == 2).all()


@pytest.mark.parametrize("n", [0, 1, 1200])
def test_customers_with_duplicates(spark, lookups, n):
    out = G.generate_customers(spark, n, lookups["country_profiles"], lookups["email_domains"],
                               lookups["name_lexicon"], SEED).toPandas()
    assert len(out) == n
    if n == 0:
        return
    assert out.customer_id.is_unique
    base = out[out.duplicate_of.isna()]
    dups = out[out.duplicate_of.notna()]
    assert len(base) == (n if n < 2 else int(n / 1.2))
    assert set(dups.duplicate_of) <= set(base.customer_id)
    assert dups.duplicate_of.is_unique
    assert (dups.match_type == "contact").sum() == int(len(dups) * 0.8)


def test_orders(spark, lookups):
    customers = G.generate_base_customers(spark, 300, lookups["country_profiles"], lookups["email_domains"],
                                          lookups["name_lexicon"], SEED)
    orders = G.generate_orders(spark, customers, 2000, SEED).toPandas()
    assert len(orders) == 2000 and orders.order_id.is_unique
    assert orders.order_id.str.fullmatch(r"ORD-[A-Z0-9]{10}").all()
    assert set(orders.customer_id) <= set(customers.toPandas().customer_id)
    assert orders.source_id.isin([1, 2]).all()
    assert orders.date.min() >= G.X.SALES_START and orders.date.max() <= G.X.SALES_END
    empty = G.generate_orders(spark, customers.where(F.lit(False)), 10, SEED)
    assert empty.count() == 0


def test_transactions_numbered(spark, lookups, sf001):
    orders = spark.read.parquet(os.path.join(sf001, "shop_orders.parquet"))
    truth = spark.read.parquet(os.path.join(sf001, "customer_truth.parquet"))
    out = G.generate_transactions(orders, lookups["product_catalog"], truth, lookups["country_profiles"],
                                  SEED).toPandas().sort_values("transaction_id")
    assert list(out.transaction_id) == list(range(1, len(out) + 1))
    assert list(out.order_id) == sorted(out.order_id)
    assert set(out.order_id) <= set(orders.toPandas().order_id)
    assert (out.total_amount == out.unit_price * out.quantity).all()
    per = out.groupby("order_id").size()
    assert per.min() >= 1 and per.max() <= 10


def test_build_is_reproducible(spark, sf001, scratch_dir):
    first = G.build_retail_dataset(spark, sf001, os.path.join(scratch_dir, "a"), 600, 1500, SEED).first()
    assert (first.customers, first.orders) == (600, 1500)
    assert first.orphan_orders == 0 and first.orphan_transactions == 0
    assert 1500 <= first.transactions <= 15000
    assert first.avg_transactions_per_order == round(first.transactions / 1500 + 1e-9, 2)
    G.build_retail_dataset(spark, sf001, os.path.join(scratch_dir, "b"), 600, 1500, SEED)
    for t in ("customers", "orders", "transactions"):
        a = L.read_stored(spark, os.path.join(scratch_dir, "a"), t)
        b = L.read_stored(spark, os.path.join(scratch_dir, "b"), t)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ids = [r[0] for r in L.read_stored(spark, os.path.join(scratch_dir, "a"), "transactions")
           .select("transaction_id").orderBy("transaction_id").collect()]
    assert ids == list(range(1, len(ids) + 1))


def test_build_empty(spark, sf001, scratch_dir):
    row = G.build_retail_dataset(spark, sf001, os.path.join(scratch_dir, "e"), 0, 100, SEED).first()
    assert (row.customers, row.orders, row.transactions) == (0, 0, 0)
    assert row.avg_transactions_per_order is None


def test_contact_duplicates_get_other_country_labels(spark, sf001):
    people = G.generate_customers_job(spark, sf001).toPandas()
    labels = people.set_index("customer_id").country
    copies = people[(people.match_type == "contact")].assign(original=lambda p: p.duplicate_of.map(labels)).dropna(
        subset=["country", "original"])
    # 30% are written again, a third of them in the same form; some forms coincide.
    assert 0.08 < (copies.country != copies.original).mean() < 0.28


def test_number_of_load_batches_is_set_by_the_caller(spark):
    for n in (3, 50, 1001):
        rows = G._in_batches(spark.range(n).withColumnRenamed("id", "key"), ["key"], 7).orderBy("key").collect()
        sizes = {}
        for r in rows:
            assert r.line_no == sizes.get(r.batch_id, 0)
            sizes[r.batch_id] = r.line_no + 1
        assert len(sizes) == min(n, 7) and max(sizes.values()) - min(sizes.values()) <= 1


def test_sorting_lines_by_order_does_not_move_them(spark, sf001, lookups):
    orders, truth = read_delivered(spark, sf001, "shop_orders"), read_delivered(spark, sf001, "customer_truth")
    lines = G.generate_lines(orders, lookups["product_catalog"], truth, lookups["country_profiles"], SEED)
    in_order = lines.orderBy("order_id", "line_no")
    plan = in_order._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate explode")].replace("BroadcastExchange", "")
    keys = [(r.order_id, r.line_no) for r in in_order.select("order_id", "line_no").collect()]
    assert keys == sorted(keys) and len(keys) == len(set(keys)) > 0
