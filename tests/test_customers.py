"""Customer, basket, cube and audit reports against their DuckDB statements."""

from __future__ import annotations

import os
import re

import pytest

from basketry.functions.ranks import rows_before, scored_by_rank
from basketry.operators import audit, baskets, customers
from basketry.sources.raw import CUSTOMERS
from tests.conftest import data_dir
FOLDERS = [n for n in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_dir(), n))]


def test_ranks_over_many_partitions(spark):
    values = [(i * i) % 97 for i in range(1000)] + [5] * 500
    frame = spark.createDataFrame([(v,) for v in values], "v int").repartition(13)
    assert {r.v: (r.n, r.before) for r in rows_before(frame, "v").collect()} == {
        v: (values.count(v), sum(x < v for x in values)) for v in set(values)}
    got = frame.select("v", scored_by_rank(frame, "v").alias("score")).distinct().collect()
    assert {r.v: r.score for r in got} == {v: 1 + 5 * sum(x < v for x in values) // len(values) for v in set(values)}


def test_rare_products_form_no_pairs(spark):
    rows = [(f"o{i}", p, 1) for i in range(200) for p in ("bread", "milk")] + [("o1", "caviar", 1), ("o2", "milk", -1), ("o3", "bread", 1)]
    got = baskets.basket_affinity(spark.createDataFrame(rows, "order_id string, product string, quantity int")).collect()
    assert [tuple(r) for r in got] == [("bread", "milk", 200, 1.0, 1.0)]


def test_repeated_lines_make_no_product_frequent(spark):
    """Salt is on as many lines as bread, but in one basket; lines without a product still count their basket."""
    rows = ([(f"o{i}", p, 1) for i in range(10) for p in ("bread", "milk")] + [("o0", "salt", 1)] * 10 + [("o1", "milk", 2)]
            + [("o10", None, 1), ("o11", "milk", None)])
    found = baskets.basket_affinity(spark.createDataFrame(rows, "order_id string, product string, quantity int"), 0.5)
    assert [tuple(r)[:4] for r in found.collect()] == [("bread", "milk", 10, 10 / 11)]
    # Tasks gather one set per order, not every pair of order and product.
    assert not re.search(r"keys=\[order_id#\d+, product", found._jdf.queryExecution().executedPlan().toString())


def test_empty_tables(spark):
    orders = spark.createDataFrame([], "order_id string, customer_id string, source_id int, date string, batch_id int")
    lines = spark.createDataFrame([], "order_id string, product string, quantity int, unit_price double, total_amount double, batch_id int, line_no int")
    people = spark.createDataFrame([], "customer_id string, source_id int")
    assert customers.customer_segments(orders, lines).count() == 0
    assert customers.channel_switching(orders, lines).count() == 0
    assert customers.repeat_purchase_rate(people, orders).count() == 0
    assert baskets.basket_affinity(lines).count() == 0
