"""Name corrections, merged persons and member scores against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb
import pytest

from basketry.operators import learning, spelling
from basketry.plans import master
from tests.conftest import data_dir

FOLDERS = [n for n in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_dir(), n))]


def one_edit_apart(a, b):
    """A single insertion, deletion, replacement or swap of neighbours."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return (a[i:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i + 1:] == b[i + 1:]
            or (a[i:i + 2] == b[i:i + 2][::-1] and a[i + 2:] == b[i + 2:]))


def corrected(name, words):
    if name is None:
        return None
    name = name.strip(" ")
    close = [] if name in words else [w for w in words if one_edit_apart(name, w)]
    return close[0] if len(close) == 1 else name


@pytest.mark.parametrize("folder", FOLDERS)
def test_corrections_equal_whole_lexicon_search(spark, folder):
    root = os.path.join(data_dir(), folder)
    words = defaultdict(set)
    for kind, value in duckdb.sql(f"SELECT DISTINCT kind, value FROM '{root}/name_lexicon.parquet'").fetchall():
        words[kind].add(value)
    got = spelling.correct_name_typos_job(spark, root).collect()
    assert len(got) == duckdb.sql(f"SELECT count(*) FROM '{root}/customers.parquet'").fetchall()[0][0]
    known = {}
    for r in got:
        for kind, name, new in (("first", r.name, r.corrected_name), ("last", r.surname, r.corrected_surname)):
            if (kind, name) not in known:
                known[kind, name] = corrected(name, words[kind])
            assert new == known[kind, name]


def test_odd_names(spark):
    words = {"anna", "ana", "peter", "o", "мария", "bb"}
    names = [None, "", " ", "  anna ", "ann", "anan", "petre", "peetr", "ptere", "pter", "peterr", "марля", "b", "bbb", "ab", "x" * 5000, "peteŕ", "oo"]
    table = spark.createDataFrame([(str(i), n, n) for i, n in enumerate(names)], "customer_id string, name string, surname string")
    lexicon = spark.createDataFrame([("xx", kind, w) for w in words for kind in ("first", "last")], "locale string, kind string, value string")
    got = {int(r.customer_id): (r.corrected_name, r.corrected_surname) for r in spelling.correct_name_typos(table, lexicon).collect()}
    assert got == {i: (corrected(n, words),) * 2 for i, n in enumerate(names)}


def expected_persons(root):
    """Persons by union-find over all records, orders and lines in memory."""
    def rows(table, columns):
        return duckdb.sql(f"SELECT DISTINCT {columns} FROM '{root}/{table}.parquet'").fetchall()

    up = {}

    def top(x):
        while up[x] != x:
            x = up[x]
        return x

    people = rows("customers", "customer_id, name, surname, email, mobile_phone_number, source_id")
    holders = {}
    for cid, name, surname, email, phone, _ in people:
        up.setdefault(cid, cid)
        for kind, contact in enumerate((email, phone)):
            if None not in (name, surname, contact):
                a, b = sorted((top(cid), top(holders.setdefault((kind, name, surname, contact), cid))))
                up[b] = a
    amounts, bought, channels, ids = defaultdict(float), defaultdict(set), defaultdict(set), defaultdict(set)
    for order_id, _, _, amount in rows("order_lines", "order_id, batch_id, line_no, total_amount"):
        amounts[order_id] += amount
    for order_id, cid in rows("shop_orders", "order_id, customer_id"):
        if cid in up:
            bought[top(cid)].add(order_id)
    for cid, *_, channel in people:
        ids[top(cid)].add(cid)
        channels[top(cid)] |= {channel} - {None}
    return {p: (len(ids[p]), len(channels[p]), len(bought[p]), sum(amounts[o] for o in bought[p])) for p in ids}


@pytest.mark.parametrize("folder", FOLDERS)
def test_persons_equal_union_find(spark, folder):
    root = os.path.join(data_dir(), folder)
    got = master.build_customer_master_job(spark, root).collect()
    expected = expected_persons(root)
    assert len(got) == len(expected)
    for r in got:
        *counts, revenue = expected[r.person_id]
        assert [r.customer_ids, r.sign_up_channels, r.total_orders] == counts
        assert r.revenue == pytest.approx(revenue, abs=0.006)


def test_chained_records_become_one_person(spark, scratch_dir):
    # Made-up people: a-b share an email, b-c a phone; d has c's phone under another name.
    people = [("c", "Ann", "Lee", None, "1"), ("b", "Ann", "Lee", "x@y", "1"), ("a", "Ann", "Lee", "x@y", None), ("d", "Bob", "Lee", "x@y", "1"),
              ("e", None, "Lee", "x@y", "1")]
    rows = [(i, None, n, s, None, e, p, 1, 0) for i, n, s, e, p in people] * 2
    customers = spark.createDataFrame(rows, "customer_id string, country string, name string, surname string, date_of_birth string, "
                                            "email string, mobile_phone_number string, source_id int, batch_id int")
    orders = spark.createDataFrame([("o1", "a"), ("o1", "c"), ("o2", "b"), ("o3", "lost")], "order_id string, customer_id string")
    lines = spark.createDataFrame([("o1", 1, 1, 10.0), ("o1", 1, 1, 10.0), ("o2", 1, 2, 5.0)],
                                  "order_id string, batch_id int, line_no int, total_amount double")
    made = master.build_customer_master(customers, orders, lines, scratch_dir + "/master")
    assert {r.customer_id: r.person_id for r in made.members.collect()} == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e"}
    ann = made.persons.where("person_id = 'a'").first()
    assert (ann.customer_ids, ann.email, ann.mobile_phone_number, ann.total_orders, ann.revenue) == (3, "x@y", "1", 2, 15.0)
    assert sorted((r.order_id, r.person_id) for r in made.orders.where("person_id is not null").collect()) == [("o1", "a"), ("o1", "a"), ("o2", "a")]


def test_member_scores_tell_duplicates_from_namesakes(spark, sf01):
    got = learning.duplicate_member_scores_job(spark, sf01).toPandas()
    truth = duckdb.sql(f"SELECT customer_id, coalesce(duplicate_of, customer_id) FROM '{sf01}/customer_truth.parquet'").fetchall()
    origin = dict(truth)
    pairs = duckdb.sql(f"""
        WITH keys AS (
          SELECT customer_id, 'e' || email AS key FROM '{sf01}/customers.parquet' UNION
          SELECT customer_id, 'p' || mobile_phone_number FROM '{sf01}/customers.parquet' UNION
          SELECT customer_id, 'n' || to_json([name, surname])::VARCHAR FROM '{sf01}/customers.parquet' WHERE name IS NOT NULL AND surname IS NOT NULL)
        SELECT DISTINCT customer_id, first FROM keys JOIN (SELECT key, min(customer_id) AS first FROM keys GROUP BY key) USING (key)
        WHERE key IS NOT NULL AND customer_id <> first""").fetchall()
    assert sorted(zip(got.customer_id, got.representative_id)) == sorted(pairs)
    assert got.score.between(0, 1).all()
    held = got[got.held_out & got.customer_id.isin(origin) & got.representative_id.isin(origin)]
    same = held.customer_id.map(origin) == held.representative_id.map(origin)
    ranks, n = held.score.rank(), same.sum()
    assert (ranks[same].sum() - n * (n + 1) / 2) / (n * (~same).sum()) > 0.95
