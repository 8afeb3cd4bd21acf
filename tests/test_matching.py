"""Duplicate matching against brute-force versions."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from basketry.operators import matching as M
from basketry.session import written
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck_query

CUSTOMER_DDL = ("customer_id string, country string, name string, surname string, "
                "date_of_birth string, email string, mobile_phone_number string, "
                "source_id int, batch_id int")

# Small invented records: repeats, NULL keys, case variants and a chain of
# links (C1-C2 by email, C2-C3 by phone, C3-C4 by name).
EDGE_ROWS = [
    ("C1", "Italy", "Ada", "Neri", None, "ada@a.test", "111", 1, 1),
    ("C1", "Italy", "Ada", "Neri", None, "ada@a.test", "111", 1, 1),
    ("C2", "IT", "Ada", "Nero", None, "ada@a.test", "222", 2, 1),
    ("C3", None, "Bo", "Lind", None, "x@b.test", "222", 1, 2),
    ("C4", None, "Bo", "Lind", None, None, None, 2, 2),
    ("C5", None, "Cy", "Moe", None, "ADA@a.test", None, None, 2),
    ("C6", None, None, None, None, None, None, 1, 3),
    ("C7", None, "Bo", "Lind", None, None, None, 1, 3),
]


def _union_find(df: pd.DataFrame) -> dict[str, str]:
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cid in df.customer_id:
        parent.setdefault(cid, cid)
    for cols in (["email"], ["mobile_phone_number"], ["name", "surname"]):
        sub = df.dropna(subset=cols)
        for _, grp in sub.groupby(cols):
            ids = list(grp.customer_id)
            for other in ids[1:]:
                ra, rb = find(ids[0]), find(other)
                if ra != rb:
                    lo, hi = sorted([ra, rb])
                    parent[hi] = lo
    return {cid: find(cid) for cid in parent}


def _folders():
    return [n for n in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_dir(), n))]


@pytest.mark.parametrize("folder", _folders())
def test_duplicate_customers_matches_pairwise_join(spark, folder):
    root = os.path.join(data_dir(), folder)
    actual = M.duplicate_customers_job(spark, root).toPandas()
    expected = duck_query(root, M.DUPLICATE_CUSTOMERS_SQL)
    assert_same_rows(actual, expected, ordered=True)


@pytest.mark.parametrize("folder", _folders())
def test_candidate_pairs_match_pairwise_join(spark, folder):
    root = os.path.join(data_dir(), folder)
    actual = M.duplicate_candidate_pairs_job(spark, root).toPandas()
    expected = duck_query(root, M.DUPLICATE_CANDIDATE_PAIRS_SQL)
    assert_same_rows(actual, expected)


def test_duplicate_customers_edge_rows(spark):
    df = spark.createDataFrame(EDGE_ROWS, CUSTOMER_DDL)
    got = [(r.name, r.surname, r.email, r.mobile_phone_number, r.num_records,
            r.customer_ids, r.source_channels) for r in M.duplicate_customers(df).collect()]
    # Each C1 row matches C2 by email; C2 matches both C1 rows and C3 (phone);
    # C3 matches C2, C4 and C7; C4 and C7 share a group and match C3 and each other.
    # C5's upper-case email matches nobody; C6 has no keys.
    assert got == [
        ("Bo", "Lind", None, None, 4, "C4, C4, C7, C7", "2, 2, 1, 1"),
        ("Ada", "Nero", "ada@a.test", "222", 3, "C2, C2, C2", "2, 2, 2"),
        ("Bo", "Lind", "x@b.test", "222", 3, "C3, C3, C3", "1, 1, 1"),
        ("Ada", "Neri", "ada@a.test", "111", 2, "C1, C1", "1, 1"),
    ]


def test_clusters_equal_union_find(spark):
    df = spark.createDataFrame(EDGE_ROWS, CUSTOMER_DDL)
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in M.customer_identity_clusters(spark, df).collect()}
    expected = _union_find(df.toPandas())
    sizes = pd.Series(expected).value_counts()
    assert got == {cid: (root, int(sizes[root])) for cid, root in expected.items()}
    assert got["C4"] == ("C1", 5)
    assert got["C6"] == ("C6", 1)


def test_clusters_on_tables_equal_union_find(spark, sf01):
    df = spark.read.parquet(os.path.join(sf01, "customers.parquet"))
    got = {r.customer_id: r.cluster_id
           for r in M.customer_identity_clusters(spark, df).collect()}
    assert got == _union_find(df.toPandas())


def test_recall_counts(spark, sf01):
    customers = spark.read.parquet(os.path.join(sf01, "customers.parquet"))
    truth = spark.read.parquet(os.path.join(sf01, "customer_truth.parquet"))
    clusters = _union_find(customers.toPandas())
    t = truth.toPandas()
    t = t[t.duplicate_of.notna()]
    rows = {r.match_type: r for r in M.duplicate_detection_recall(spark, customers, truth).collect()}
    for kind in ("contact", "name"):
        sub = t[t.match_type == kind]
        found = sum(1 for a, b in zip(sub.customer_id, sub.duplicate_of)
                    if a in clusters and b in clusters and clusters[a] == clusters[b])
        assert rows[kind].planted == len(sub)
        assert rows[kind].found == found


@pytest.mark.parametrize("folder", _folders())
def test_shared_keys_match_reference(spark, folder):
    root = os.path.join(data_dir(), folder)
    assert_same_rows(M.duplicate_key_groups_job(spark, root).toPandas(), duck_query(root, M.DUPLICATE_KEY_GROUPS_SQL))
    assert_same_rows(M.duplicate_key_members_job(spark, root).toPandas(), duck_query(root, M.DUPLICATE_KEY_MEMBERS_SQL))


def test_links_shrink_between_rounds(spark, monkeypatch):
    """A chain of ids, each sharing an email with the next: later rounds carry ever fewer links."""
    sizes = []

    def counted(frame, tag):
        kept = written(frame, tag)
        if tag == "links":
            sizes.append(kept.count())
        return kept

    monkeypatch.setattr(M, "written", counted)
    n = 300
    ids = [f"C{i:04d}" for i in range(n)]
    edges = spark.createDataFrame([(c, f"k{i + d}") for i, c in enumerate(ids) for d in (0, 1)], "customer_id string, key string")
    got = M.connected_ids(spark, edges, edges.select("customer_id").distinct()).collect()
    assert {tuple(r) for r in got} == {(c, ids[0]) for c in ids}
    assert sizes[0] == n - 1 and sizes[-1] == 0
    assert sum(sizes) < 4 * n
