"""Customer history, repairs, price levels and recommendations."""

from __future__ import annotations

import os

import pytest

from basketry.operators import baskets
from basketry.plans import history, repairs
from basketry.sources.raw import CUSTOMERS, ORDER_LINES, PRODUCT_CATALOG, SHOP_ORDERS, read_delivered
from tests.conftest import data_dir
FOLDERS = [n for n in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_dir(), n))]


def expected_versions(rows):
    """History by walking the batches; rows are customers tuples."""
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], {}).setdefault(r[-1], set()).add(tuple(r[1:-1]))
    out = set()
    for customer, batches in by_id.items():
        starts = []
        for batch in sorted(batches):
            if len(batches[batch]) == 1:
                (record,) = batches[batch]
                if not starts or starts[-1][1] != record:
                    starts.append((batch, record))
        ends = [b for b, _ in starts[1:]] + [None]
        out |= {(customer, *record, i + 1, b, end) for i, ((b, record), end) in enumerate(zip(starts, ends))}
    return out


def test_history_in_steps_equals_history_at_once(spark, scratch_dir):
    # Invented people: A changes and changes back, B contradicts itself in batch 2, C is sent twice.
    a, b, c = (["IT", n, n, None, None, None, 1] for n in "abc")
    a2, b2 = ["FR", *a[1:]], [None, *b[1:]]
    rows = [("A", *a, 1), ("A", *a2, 2), ("A", *a2, 3), ("A", *a, 5), ("B", *b, 1), ("B", *b, 2), ("B", *b2, 2),
            ("B", *b2, 4), ("C", *c, 3), ("C", *c, 3), ("D", *b, 2), ("D", *b2, 2)]
    table = spark.createDataFrame(rows, CUSTOMERS)
    whole = history.customer_history(table, f"{scratch_dir}/whole")
    assert {tuple(r) for r in whole.versions.collect()} == expected_versions(rows)
    assert sorted((r.customer_id, r.batch_id) for r in whole.set_aside.collect()) == [("B", 2)] * 2 + [("D", 2)] * 2
    known = None
    for batch in range(1, 6):
        known = history.customer_history(table.where(f"batch_id = {batch}"), f"{scratch_dir}/{batch}", known).versions
    assert sorted(map(tuple, known.collect()), key=str) == sorted(map(tuple, whole.versions.collect()), key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_repaired_tables_need_no_repair(spark, folder, scratch_dir):
    root = os.path.join(data_dir(), folder)
    orders, lines, customers, catalog = (read_delivered(spark, root, n) for n in ("shop_orders", "order_lines", "customers", "product_catalog"))
    first = repairs.repair_order_deliveries(orders, lines, customers, catalog, f"{scratch_dir}/first")
    second = repairs.repair_order_deliveries(first.orders, first.lines, customers, catalog, f"{scratch_dir}/second")
    assert first.repairs.count() > 0 and second.repairs.count() == 0
    for repaired, original, kept in ((first.orders, orders, ["order_id", "source_id", "batch_id"]),
                                     (first.lines, lines, ["order_id", "quantity", "total_amount", "batch_id", "line_no"])):
        assert repaired.columns == original.columns
        assert repaired.select(kept).exceptAll(original.select(kept)).count() == 0
        assert repaired.count() == original.count()


def test_only_certain_values_are_repaired(spark, scratch_dir):
    customers = spark.createDataFrame([(i, None, "n", "s", None, None, None, 1, 0) for i in ("A", "B", " B")], CUSTOMERS)
    orders = spark.createDataFrame([("1", "A ", 1, "31/12/2024", 0), ("1", "A ", 1, "31/12/2024", 0), ("2", " B", 1, "31/02/2024", 0),
                                    ("3", "C ", 1, None, 0), ("4", "A", None, "2024-01-01", 0)], SHOP_ORDERS)
    lines = spark.createDataFrame([("1", " TEA", 3, None, 10.0, 0, 0), ("1", "Milk", 0, None, 1.0, 0, 1), ("1", "MILK", 1, 1.0, 1.0, 0, 2),
                                   ("1", "tea", 1, None, 1e9, 0, 3), ("1", "Tea", -2, None, -2.01, 0, 4)], ORDER_LINES)
    catalog = spark.createDataFrame([(p, "c", 1, 1.0, 2.0) for p in ("Tea", "Milk", "milk")], PRODUCT_CATALOG)
    made = repairs.repair_order_deliveries(orders, lines, customers, catalog, f"{scratch_dir}/out")
    assert {tuple(r)[1:] for r in made.repairs.collect()} == {
        ("customer_id", "1", 0, None, "A ", "A"), ("date", "1", 0, None, "31/12/2024", "2024-12-31"),
        ("product", "1", 0, 0, " TEA", "Tea"), ("product", "1", 0, 3, "tea", "Tea"),
        ("unit_price", "1", 0, 0, None, "3.33"), ("unit_price", "1", 0, 4, None, "1.01")}
    assert made.orders.count() == 5 and made.lines.count() == 5


def test_empty_tables(spark, scratch_dir):
    customers, orders, lines, catalog = (spark.createDataFrame([], s) for s in (CUSTOMERS, SHOP_ORDERS, ORDER_LINES, PRODUCT_CATALOG))
    assert history.customer_history(customers, f"{scratch_dir}/h").versions.count() == 0
    assert baskets.recommend_products(orders, lines).count() == 0
    made = repairs.repair_order_deliveries(orders, lines, customers, catalog, f"{scratch_dir}/r")
    assert made.repairs.count() == made.orders.count() == made.lines.count() == 0


def test_recommendations_score_blocks_of_customers(spark, monkeypatch):
    baskets_of = {"1": "abc", "2": "abd", "3": "ace", "4": "bd", "5": "ef", "6": "e"}
    orders = spark.createDataFrame([(o, f"C{int(o) % 4}", 1, "2024-01-01", 0) for o in baskets_of], SHOP_ORDERS)
    lines = spark.createDataFrame([(o, p, 1, 1.0, 1.0, 0, i) for o, ps in baskets_of.items() for i, p in enumerate(ps)], ORDER_LINES)
    scored = baskets.recommend_products(orders, lines, k=2)
    assert "MapInArrow" in scored._jdf.queryExecution().toString()
    by_matrix = sorted(map(tuple, scored.collect()))
    monkeypatch.setattr(baskets, "MATRIX_PRODUCTS", 3)
    assert by_matrix and by_matrix == sorted(map(tuple, baskets.recommend_products(orders, lines, k=2).collect()))
