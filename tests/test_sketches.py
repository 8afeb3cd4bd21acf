"""Approximate summaries checked against exact counts within their stated error."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from basketry.operators import sketches as S
from tests.conftest import data_dir
from tests.helpers import duck_query


def _folders():
    return [n for n in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_dir(), n))]


@pytest.mark.parametrize("folder", _folders())
def test_email_domains_within_error(spark, folder):
    root = os.path.join(data_dir(), folder)
    got = S.approx_email_domain_share_job(spark, root).toPandas()
    exact = duck_query(root, """
      SELECT CASE WHEN instr(email, '@') > 0 THEN substr(email, instr(email, '@')) ELSE '' END AS d,
             count(*) AS n FROM customers WHERE email IS NOT NULL GROUP BY 1 ORDER BY n DESC, d""")
    total = exact.n.sum()
    counts = dict(zip(exact.d, exact.n))
    assert len(got) <= 25
    for d, c in zip(got.email_domain, got.approx_count):
        assert abs(c - counts[d]) <= 0.01 * total
    cutoff = exact.n.iloc[min(24, len(exact) - 1)] * 100.0 / total
    must = [d for d, n in counts.items() if n * 100.0 / total > cutoff + 2]
    assert set(must) <= set(got.email_domain)


@pytest.mark.parametrize("folder", _folders())
def test_top_products_within_error(spark, folder):
    root = os.path.join(data_dir(), folder)
    got = dict(S.approx_top_products_job(spark, root).toPandas().values.tolist())
    lines = pd.read_parquet(os.path.join(root, "order_lines.parquet"), columns=["product"])
    exact = lines["product"].value_counts()
    total = len(lines)
    for p, n in exact.items():
        if n >= 0.011 * total:
            assert p in got
        if n < 0.009 * total:
            assert p not in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * total
    assert "Paper carrier bag" in got


@pytest.mark.parametrize("folder", _folders())
def test_product_reach_within_error(spark, folder):
    root = os.path.join(data_dir(), folder)
    got = S.approx_product_reach_job(spark, root).toPandas().set_index("product")
    exact = duck_query(root, """
      SELECT l.product, count(DISTINCT l.order_id) AS orders, count(DISTINCT o.customer_id) AS customers
      FROM order_lines l LEFT JOIN shop_orders o ON l.order_id = o.order_id GROUP BY l.product""")
    assert len(got) == len(exact)
    for col, est in (("orders", "approx_orders"), ("customers", "approx_customers")):
        errs = []
        for p, true in zip(exact["product"], exact[col]):
            e = got.loc[p, est]
            if true < 100:
                assert e == true, (p, col, e, true)
            else:
                errs.append(abs(e - true) / true)
        if errs:
            assert max(errs) <= 0.10
            assert sum(x <= 0.05 for x in errs) >= 0.95 * len(errs)


@pytest.mark.parametrize("folder", _folders())
def test_order_value_quantiles_within_rank_error(spark, folder):
    root = os.path.join(data_dir(), folder)
    got = S.approx_order_value_quantiles_job(spark, root).toPandas().set_index("country")
    values = duck_query(root, """
      SELECT coalesce(c.country, 'Non specificato') AS country, o.order_id, sum(l.total_amount) AS v
      FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
      JOIN order_lines l ON o.order_id = l.order_id GROUP BY 1, 2""")
    for country, grp in values.groupby("country"):
        vs = sorted(grp.v)
        n = len(vs)
        assert got.loc[country, "order_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            est = got.loc[country, col]
            rank = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            lo, hi = vs[max(0, rank - 1 - slack)], vs[min(n - 1, rank - 1 + slack)]
            assert lo - 1e-9 <= est <= hi + 1e-9, (country, col, est, lo, hi)


def test_many_equally_common_products_are_all_found(spark):
    lines = spark.range(50_000).selectExpr("concat('item ', id % 500) as product")
    assert S.approx_top_products(lines, share=0.001).count() == 500
