"""Streaming jobs: final results equal the batch reports, also across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketry.operators import analytics as A
from basketry.sources.raw import CUSTOMERS, ORDER_LINES, SHOP_ORDERS, read_delivered
from basketry.streaming import batches as S
from tests.helpers import assert_same_rows, duck_query


def land(df, folder, lo=None, hi=None):
    """Land batches one write at a time, in ascending batch order."""
    ids = sorted(r.batch_id for r in df.select("batch_id").distinct().collect())
    for b in ids:
        if (lo is None or b >= lo) and (hi is None or b <= hi):
            df.where(F.col("batch_id") == b).write.mode("append").partitionBy("batch_id").parquet(folder)


@pytest.fixture()
def tables(spark, sf001):
    return {n: read_delivered(spark, sf001, n) for n in ("customers", "shop_orders", "order_lines")}


def test_monthly_sales_with_restart(spark, sf001, tables, scratch_dir):
    o, t = f"{scratch_dir}/o", f"{scratch_dir}/t"
    land(tables["shop_orders"], o, hi=19)
    land(tables["order_lines"], t, hi=25)
    S.stream_monthly_sales(spark, o, t, f"{scratch_dir}/job")
    land(tables["shop_orders"], o, lo=20)
    land(tables["order_lines"], t, lo=26)
    got = S.stream_monthly_sales(spark, o, t, f"{scratch_dir}/job").toPandas()
    assert_same_rows(got, duck_query(sf001, A.MONTHLY_SALES_SQL), ordered=True)


def test_country_order_value_with_restart(spark, sf001, tables, scratch_dir):
    c, o, t = f"{scratch_dir}/c", f"{scratch_dir}/o", f"{scratch_dir}/t"
    land(tables["order_lines"], t, hi=30)
    land(tables["shop_orders"], o, hi=10)
    land(tables["customers"], c)
    S.stream_country_order_value(spark, c, o, t, f"{scratch_dir}/job")
    land(tables["shop_orders"], o, lo=11)
    land(tables["order_lines"], t, lo=31)
    got = S.stream_country_order_value(spark, c, o, t, f"{scratch_dir}/job").toPandas()
    assert_same_rows(got, duck_query(sf001, A.COUNTRY_ORDER_VALUE_SQL), ordered=True)


def test_line_load_holds_lines_until_orders(spark, sf001, tables, scratch_dir):
    o, t = f"{scratch_dir}/o", f"{scratch_dir}/t"
    land(tables["order_lines"], t)
    land(tables["shop_orders"], o, hi=0)
    early, waiting = S.stream_line_load_with_late_orders(spark, o, t, f"{scratch_dir}/job")
    held = early.count()
    assert waiting.agg(F.sum("lines_without_order")).first()[0] > held
    land(tables["shop_orders"], o, lo=1)
    enriched, unmatched = S.stream_line_load_with_late_orders(spark, o, t, f"{scratch_dir}/job")
    expected = duck_query(sf001, """
      SELECT l.batch_id, l.line_no, l.order_id, l.product, l.total_amount, o.customer_id, o.date
      FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id""")
    assert_same_rows(enriched.toPandas(), expected)
    missing = duck_query(sf001, """
      SELECT count(*) AS n FROM order_lines l
      WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)""").n[0]
    assert unmatched.agg(F.sum("lines_without_order")).first()[0] == missing


def test_drop_resent_customers_first_batch(spark, sf001, tables, scratch_dir):
    c = f"{scratch_dir}/c"
    land(tables["customers"], c, hi=20)
    S.stream_drop_resent_customers(spark, c, f"{scratch_dir}/job")
    land(tables["customers"], c, lo=21)
    got = S.stream_drop_resent_customers(spark, c, f"{scratch_dir}/job").toPandas()
    expected = duck_query(sf001, """
      SELECT customer_id, country, name, surname, date_of_birth, email, mobile_phone_number, source_id,
             min(batch_id) AS first_batch_id
      FROM customers GROUP BY ALL""")
    assert_same_rows(got, expected)


def kept_in_state(work):
    """Whether a stream keeps its arrivals in a state store, whose cost grows with partitions and micro-batches."""
    return os.path.exists(f"{work}/job/checkpoint/state")


@pytest.fixture()
def landed(spark, scratch_dir):
    """A customer, an order of batch 1 and its two lines of batch 0 and 1, each table in a landing folder."""
    rows = {
        "c": ([("C1", "Italia", "Ada", "Rossi", None, None, None, 1, 0)], CUSTOMERS),
        "o": ([("O1", "C1", 1, "2024-02-03", 1)], SHOP_ORDERS),
        "t": ([("O1", "Muesli", 1, 2.0, 2.0, 0, 0), ("O1", "Kefir", 2, 1.5, 3.0, 1, 0)], ORDER_LINES),
    }
    for name, (values, schema) in rows.items():
        land(spark.createDataFrame(values, schema), f"{scratch_dir}/{name}")
    return scratch_dir


def test_country_order_value_needs_no_state_store(spark, landed):
    got = S.stream_country_order_value(spark, f"{landed}/c", f"{landed}/o", f"{landed}/t", f"{landed}/job", 1)
    assert [tuple(r) for r in got.collect()] == [("Italia", 1, 5.0, 2.0, 2.5, 5.0)]
    assert not kept_in_state(landed)


def test_line_load_needs_no_state_store(spark, landed):
    lines, waiting = S.stream_line_load_with_late_orders(spark, f"{landed}/o", f"{landed}/t", f"{landed}/job", 1)
    assert sorted(tuple(r) for r in lines.collect()) == [
        (0, 0, "O1", "Muesli", 2.0, "C1", "2024-02-03"), (1, 0, "O1", "Kefir", 3.0, "C1", "2024-02-03")]
    assert waiting.count() == 0 and not kept_in_state(landed)


def test_monthly_sales_needs_no_state_store(spark, landed):
    got = S.stream_monthly_sales(spark, f"{landed}/o", f"{landed}/t", f"{landed}/job", 1)
    assert [tuple(r) for r in got.collect()] == [(2024, 2, 2, 5.0, 2.5)]
    assert not kept_in_state(landed)


def test_resent_customers_need_no_state_store(spark, landed):
    land(spark.createDataFrame([("C1", "Italia", "Ada", "Rossi", None, None, None, 1, 3)], CUSTOMERS), f"{landed}/c")
    got = S.stream_drop_resent_customers(spark, f"{landed}/c", f"{landed}/job", 1)
    assert [r.first_batch_id for r in got.collect()] == [0]
    assert not kept_in_state(landed)


def test_new_pairs_are_not_broadcast(spark):
    """Arrivals meet in the executors, however few they are: each pair with a new row comes up once."""
    old, new = (spark.createDataFrame([(k,)], "order_id string") for k in ("O1", "O2"))
    both = old.unionByName(new)
    pairs = S._new_pairs((old, both), (old, new), "order_id")
    assert sorted(r.order_id for r in pairs.collect()) == ["O1", "O2"]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def many_landed(spark, scratch_dir):
    """Ten batches, each with an order and a line of the order that lands five batches later or earlier."""
    orders = spark.createDataFrame([(f"O{b}", "C1", 1, "2024-02-03", b) for b in range(10)], SHOP_ORDERS)
    lines = spark.createDataFrame([(f"O{(b + 5) % 10}", "Kefir", 1, 1.5, 1.5, b, 0) for b in range(10)], ORDER_LINES)
    land(orders, f"{scratch_dir}/o")
    land(lines, f"{scratch_dir}/t")
    return scratch_dir


def test_earlier_arrivals_are_not_read_again_for_every_micro_batch(spark, many_landed):
    lines, _ = S.stream_line_load_with_late_orders(spark, f"{many_landed}/o", f"{many_landed}/t", f"{many_landed}/job", 1)
    assert sorted((r.batch_id, r.order_id) for r in lines.collect()) == [(b, f"O{(b + 5) % 10}") for b in range(10)]
    assert len(os.listdir(f"{many_landed}/job/arrived")) == 10
    assert len([d for d in os.listdir(f"{many_landed}/job/enriched") if d.startswith("mb=")]) == 3


def test_an_interrupted_join_step_is_repeated(spark, many_landed, monkeypatch):
    """A start that stops after a step wrote its rows, but before it was marked, counts nothing twice."""
    mark = S._mark_joined

    def stop(session, folder, micro_batch):
        if micro_batch == 3:
            raise RuntimeError("stopped")
        mark(session, folder, micro_batch)

    args = (spark, f"{many_landed}/o", f"{many_landed}/t", f"{many_landed}/job", 1)
    monkeypatch.setattr(S, "_mark_joined", stop)
    with pytest.raises(Exception, match="stopped"):
        S.stream_monthly_sales(*args)
    monkeypatch.setattr(S, "_mark_joined", mark)
    assert [tuple(r) for r in S.stream_monthly_sales(*args).collect()] == [(2024, 2, 10, 15.0, 1.5)]


def test_resent_customers_are_compared_when_arrivals_have_grown(spark, scratch_dir):
    """Ten batches that each send the same record again, and a new one."""
    rows = [(f"C{i}", "Italia", "Ada", "Rossi", None, None, None, 1, b) for b in range(10) for i in (0, b + 1)]
    land(spark.createDataFrame(rows, CUSTOMERS), f"{scratch_dir}/c")
    got = S.stream_drop_resent_customers(spark, f"{scratch_dir}/c", f"{scratch_dir}/job", 1)
    assert sorted((r.first_batch_id, r.customer_id) for r in got.collect()) == sorted(
        [(0, "C0")] + [(b, f"C{b + 1}") for b in range(10)])
    assert len([d for d in os.listdir(f"{scratch_dir}/job/records") if d.startswith("mb=")]) == 3
