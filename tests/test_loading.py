"""Batch loads against a plain sequential version, restarts, and reloads."""

from __future__ import annotations

import os
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from basketry.plans import loading as L
from basketry.sources.raw import CUSTOMERS as RAW_CUSTOMERS
from basketry.sources.raw import read_delivered
from tests.conftest import data_dir


def _folders():
    return [n for n in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_dir(), n))]


def _real_day(s) -> bool:
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return False
    try:
        datetime.strptime(s, "%Y-%m-%d")
        return True
    except ValueError:
        return False


def _fits(x) -> bool:
    if x is None or pd.isna(x):
        return False
    q = Decimal(repr(float(x))).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return abs(q) <= Decimal("99999999.99")


def _null(v) -> bool:
    return v is None or (isinstance(v, float) and pd.isna(v))


def sequential_loads(root: str):
    """Batch by batch, as a single-machine loader would do it."""
    c = pd.read_parquet(os.path.join(root, "customers.parquet"))
    o = pd.read_parquet(os.path.join(root, "shop_orders.parquet"))
    t = pd.read_parquet(os.path.join(root, "order_lines.parquet"))
    stored_c, total, rep_c = set(), 0, []
    for b, rows in sorted(c.groupby("batch_id"), key=lambda x: x[0]):
        ids = list(rows.customer_id)
        bad = any(_null(r.customer_id) or _null(r.name) or _null(r.surname) or _null(r.source_id)
                  or len(r.customer_id) > 10 for r in rows.itertuples())
        ok = not bad and len(set(ids)) == len(ids) and not (set(ids) & stored_c)
        if ok:
            stored_c |= set(ids)
            total += len(rows)
        rep_c.append((b, len(rows), ok, total))
    stored_o, total, rep_o = set(), 0, []
    for b, rows in sorted(o.groupby("batch_id"), key=lambda x: x[0]):
        ids = list(rows.order_id)
        bad = any(_null(r.order_id) or _null(r.customer_id) or _null(r.source_id) or not _real_day(r.date)
                  or len(r.order_id) > 15 for r in rows.itertuples())
        refs = set(x for x in rows.customer_id if not _null(x))
        ok = (not bad and len(set(ids)) == len(ids) and not (set(ids) & stored_o)
              and refs <= stored_c)
        if ok:
            stored_o |= set(ids)
            total += len(rows)
        rep_o.append((b, len(rows), ok, len(refs & stored_c), total))
    total, next_id, rep_t = 0, 1, []
    for b, rows in sorted(t.groupby("batch_id"), key=lambda x: x[0]):
        bad = any(_null(r.order_id) or _null(r.product) or _null(r.quantity) or _null(r.unit_price)
                  or _null(r.total_amount) or not _fits(r.unit_price) or not _fits(r.total_amount)
                  for r in rows.itertuples())
        refs = set(x for x in rows.order_id if not _null(x))
        ok = not bad and refs <= stored_o
        first = None
        if ok:
            first = next_id
            next_id += len(rows)
            total += len(rows)
        rep_t.append((b, len(rows), ok, len(refs), len(refs & stored_o), first, total))
    return rep_c, rep_o, rep_t


@pytest.mark.parametrize("folder", _folders())
def test_loads_equal_sequential_loader(spark, folder, scratch_dir):
    root = os.path.join(data_dir(), folder)
    c, o, t = (read_delivered(spark, root, n) for n in ("customers", "shop_orders", "order_lines"))
    store = os.path.join(scratch_dir, "store")
    rep_c = [tuple(r) for r in L.load_customer_batches(spark, c, store).collect()]
    rep_o = [tuple(r) for r in L.load_order_batches(spark, o, store).collect()]
    rep_t = [tuple(r) for r in L.load_line_batches(spark, t, store).collect()]
    exp_c, exp_o, exp_t = sequential_loads(root)
    assert rep_c == exp_c
    assert rep_o == exp_o
    assert rep_t == exp_t
    stored = L.read_stored(spark, store, "transactions")
    ids = sorted(r.transaction_id for r in stored.select("transaction_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    assert len(ids) == exp_t[-1][-1]
    # ids follow (batch_id, line_no) order
    lines = pd.read_parquet(os.path.join(root, "order_lines.parquet"))
    accepted = {b for (b, _, ok, *_rest) in exp_t if ok}
    keep = lines[lines.batch_id.isin(accepted)].sort_values(["batch_id", "line_no"])
    got = (stored.select("transaction_id", "order_id").toPandas().sort_values("transaction_id"))
    assert list(got.order_id) == list(keep.order_id)


def _snapshot(spark, store):
    out = {}
    for t in ("customers", "orders", "transactions"):
        out[t] = sorted(map(tuple, L.read_stored(spark, store, t).collect()), key=repr)
    out["logs"] = [sorted(map(tuple, L.read_log(spark, store, t).collect()))
                   for t in ("customers", "orders", "transactions")]
    return out


@pytest.mark.parametrize("stop_at", [("customers", None), ("customers", 20), ("orders", 7),
                                     ("transactions", 30)])
def test_resume_equals_uninterrupted(spark, sf001, scratch_dir, stop_at):
    c, o, t = (read_delivered(spark, sf001, n) for n in ("customers", "shop_orders", "order_lines"))
    straight = os.path.join(scratch_dir, "straight")
    L.load_all(spark, c, o, t, straight)
    resumed = os.path.join(scratch_dir, "resumed")
    counts = L.resume_interrupted_load(spark, c, o, t, resumed, stop_at=stop_at)
    assert _snapshot(spark, straight) == _snapshot(spark, resumed)
    got = {r.table_name: r.stored_rows for r in counts.collect()}
    assert got["transactions"] == len(_snapshot(spark, straight)["transactions"])


def test_rows_without_log_entry_stay_hidden(spark, sf001, scratch_dir):
    """Data written but no outcome recorded (a stop between the two writes)."""
    c = read_delivered(spark, sf001, "customers")
    store = os.path.join(scratch_dir, "store")
    L.load_customer_batches(spark, c, store, stop_after=3)
    before = L.read_stored(spark, store, "customers").count()
    orphan_rows = c.where("batch_id = 4").select(*L.CUSTOMERS.fieldNames(), c.batch_id.alias("load_batch"))
    L._commit(spark, store, "customers", orphan_rows, [])
    assert L.read_stored(spark, store, "customers").count() == before
    L.load_customer_batches(spark, c, store)
    full = os.path.join(scratch_dir, "full")
    L.load_customer_batches(spark, c, full)
    assert _snapshot(spark, store)["customers"] == _snapshot(spark, full)["customers"]


def test_crash_loses_one_group_of_batches(spark, sf001, scratch_dir, monkeypatch):
    c = read_delivered(spark, sf001, "customers")
    store, full = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "full")
    commit, calls = L._commit, []

    def fails_third_time(*args):
        calls.append(1)
        if len(calls) == 3:
            raise OSError("disk lost")
        commit(*args)

    monkeypatch.setattr(L, "_commit", fails_third_time)
    with pytest.raises(OSError):
        L.load_customer_batches(spark, c, store)
    monkeypatch.undo()
    done = {r.batch_id for r in L.read_log(spark, store, "customers").collect()}
    every = sorted(r.batch_id for r in c.select("batch_id").distinct().collect())
    assert done == set(every[:len(done)]) and 0 < len(done) < len(every)
    L.load_customer_batches(spark, c, store)
    L.load_customer_batches(spark, c, full)
    assert _snapshot(spark, store) == _snapshot(spark, full)


def sequential_reload(df: pd.DataFrame) -> dict[tuple[str, str], int]:
    cols = L.CUSTOMER_COLUMNS
    stored: dict[str, tuple] = {}
    counts: dict[tuple[str, str], int] = {}

    def key(r):
        return tuple(None if _null(getattr(r, c)) else getattr(r, c) for c in cols)

    for _ in (1, 2):
        for _, rows in sorted(df.groupby("batch_id"), key=lambda x: x[0]):
            contents: dict[str, set] = {}
            for r in rows.itertuples():
                contents.setdefault(r.customer_id, set()).add(key(r))
            for r in rows.itertuples():
                cid, k = r.customer_id, key(r)
                if cid in stored:
                    outcome = "stored" if stored[cid] == k else "conflict"
                elif len(contents[cid]) > 1:
                    outcome = "conflict"
                else:
                    stored[cid] = k
                    outcome = "stored"
                counts[(cid, outcome)] = counts.get((cid, outcome), 0) + 1
    return counts


@pytest.mark.parametrize("folder", _folders())
def test_idempotent_reload_equals_sequential(spark, folder, scratch_dir):
    root = os.path.join(data_dir(), folder)
    got = {(r.customer_id, r.outcome): r.delivered_rows
           for r in L.idempotent_reload(spark, read_delivered(spark, root, "customers"),
                                        os.path.join(scratch_dir, "reload")).collect()}
    expected = sequential_reload(pd.read_parquet(os.path.join(root, "customers.parquet")))
    assert got == expected


def test_rejected_line_batches_name_missing_orders(spark, sf01, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    L.load_customer_batches(spark, read_delivered(spark, sf01, "customers"), store)
    L.load_order_batches(spark, read_delivered(spark, sf01, "shop_orders"), store)
    lines = read_delivered(spark, sf01, "order_lines")
    report = L.load_line_batches(spark, lines, store).where("matched_orders < batch_orders").collect()
    stored = {r.order_id for r in L.read_stored(spark, store, "orders").select("order_id").collect()}
    expected = set()
    for r in report:
        ids = {x.order_id for x in lines.where(f"batch_id = {r.batch_id}").select("order_id").collect()} - stored - {None}
        expected |= {(r.batch_id, i) for i in sorted(ids)[:5]}
    assert {tuple(r) for r in L.read_missing_orders(spark, store).collect()} == expected
    assert {b for b, _ in expected} == {r.batch_id for r in report} != set()


def test_numbering_shuffles_the_lines_once(spark):
    """Two copies of a line and lines of another bucket get one sequence per batch."""
    lines = spark.createDataFrame([(0, 0, "Kefir"), (0, 0, "Kefir"), (0, 5, "Muesli"), (1, 1, "Kefir")],
                                  "batch_id int, line_no int, product string")
    firsts = spark.createDataFrame([(0, 1), (1, 4)], "batch_id int, first_transaction_id long")
    numbered = L.number_lines(lines, firsts.hint("broadcast"), bucket_size=4)
    assert sorted((r.transaction_id, r.line_no) for r in numbered.collect()) == [(1, 0), (2, 0), (3, 5), (4, 1)]
    plan = L.number_lines(lines, firsts.hint("broadcast"), bucket_size=4)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 4  # the lines once, the small counts per bucket thrice


def test_only_repeated_keys_are_compared(spark):
    rows = spark.createDataFrame([("A", 0), ("A", 0), ("B", 0), ("B", 2), ("C", 1), (None, 1), (None, 2)],
                                 "order_id string, batch_id int")
    repeats = L._repeated_keys(rows, "order_id")
    assert sorted(tuple(r) for r in repeats.collect()) == [("A", 0, 2), ("B", 0, 1), ("B", 2, 1)]
    assert L._shared_key_pairs(repeats, "order_id") == [(0, 2)]


def test_accepted_rows_are_written_once(spark, scratch_dir, monkeypatch):
    """The batches are logged in several groups, but one job moves and stores their rows."""
    rows = spark.createDataFrame([(f"C{b}", None, "Ana", "Roe", None, None, None, 1, b) for b in range(6)], RAW_CUSTOMERS)
    commit, calls = L._commit, []

    def counted(spark, store, table, rows, outcomes):
        calls.append((rows is not None, len(outcomes)))
        commit(spark, store, table, rows, outcomes)

    monkeypatch.setattr(L, "_commit", counted)
    store = os.path.join(scratch_dir, "store")
    assert [r.stored_total for r in L.load_customer_batches(spark, rows, store).collect()] == [1, 2, 3, 4, 5, 6]
    assert [n for wrote, n in calls if wrote] == [0] and [n for wrote, n in calls if not wrote] == [2, 2, 2]
    assert {r.customer_id for r in L.read_stored(spark, store, "customers").collect()} == {f"C{b}" for b in range(6)}
