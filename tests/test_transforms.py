"""Test-data transforms: exact laws, and rates within a few standard errors."""

from __future__ import annotations

import math
import os
import re
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketry.operators import transforms as X
from basketry.sources.raw import read_delivered, read_lookup

SEED = 7


def within_se(count: int, total: int, p: float, k: float = 4.0) -> bool:
    se = math.sqrt(p * (1 - p) / total)
    return abs(count / total - p) <= k * se + 1e-12


def one_edit(a: str, b: str) -> bool:
    """b is a after one swap, deletion, doubling or lower-case key replacement."""
    if a == b:
        return False
    n = len(a)
    for i in range(n - 1):
        if a[:i] + a[i + 1] + a[i] + a[i + 2:] == b:
            return True
    for i in range(n):
        if n >= 3 and a[:i] + a[i + 1:] == b:
            return True
        if a[:i] + a[i] + a[i:] == b:
            return True
    near = X.keyboard_neighbours()
    if len(b) == n and n >= 2:
        diff = [i for i in range(n) if a[i] != b[i]]
        if len(diff) == 1:
            i = diff[0]
            return a[i].lower() in near and b[i] in near[a[i].lower()]
    return False


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(200_000).select(F.format_string("K%07d", "id").alias("customer_id"))


def test_keyboard_neighbours_are_symmetric():
    near = X.keyboard_neighbours()
    assert set(near) == set("abcdefghijklmnopqrstuvwxyz")
    for a, ns in near.items():
        for b in ns:
            assert a in near[b]


def test_unique_ids(spark, sf001):
    c = read_delivered(spark, sf001, "customers")
    doubled = c.unionByName(c.limit(10))
    a = X.assign_unique_ids(doubled, SEED).toPandas()
    assert a.new_id.is_unique and len(a) == doubled.count()
    assert a.new_id.str.fullmatch(r"[A-Z0-9]{10}").all()
    b = X.assign_unique_ids(doubled.repartition(7), SEED).toPandas()
    cols = list(c.columns)
    key = lambda df: sorted(map(tuple, df[cols + ["new_id"]].astype(str).values.tolist()))
    assert key(a) == key(b)
    other = X.assign_unique_ids(doubled, SEED, key_offset=10_000).toPandas()
    assert not set(other.new_id) & set(a.new_id)
    pref = X.assign_unique_ids(c.limit(5), SEED, prefix="ORD-").toPandas()
    assert pref.new_id.str.fullmatch(r"ORD-[A-Z0-9]{10}").all()


def test_weighted_category_shares(spark, keys, sf001):
    rows = read_lookup(spark, sf001, "email_domains").collect()
    values, weights = [r.domain for r in rows], [r.weight for r in rows]
    out = X.assign_weighted_category(keys, "customer_id", values, weights, SEED, "email_domain").toPandas()
    total = sum(weights)
    counts = out.email_domain.value_counts()
    for v, w in zip(values, weights):
        assert within_se(int(counts.get(v, 0)), len(out), w / total)
    again = X.assign_weighted_category(keys.repartition(3), "customer_id", values, weights, SEED, "email_domain")
    assert again.join(F.broadcast(out.pipe(spark.createDataFrame).withColumnRenamed("email_domain", "e")),
                      "customer_id").where("e <> email_domain").count() == 0


def test_localized_names_uniform(spark, keys, sf001):
    profiles = read_lookup(spark, sf001, "country_profiles")
    lexicon = read_lookup(spark, sf001, "name_lexicon")
    people = keys.limit(40_000).withColumn("true_country", F.lit("Italy"))
    out = X.assign_localized_names(people, profiles, lexicon, SEED).toPandas()
    locale = profiles.where("country = 'Italy'").first().locale
    assert (out.locale == locale).all()
    lex = lexicon.where(F.col("locale") == locale).toPandas()
    firsts = set(lex[lex.kind == "first"].value)
    assert set(out.first_name) <= firsts
    counts = out.first_name.value_counts()
    for v in firsts:
        assert within_se(int(counts.get(v, 0)), len(out), 1 / len(firsts))
    unknown = X.assign_localized_names(keys.limit(10).withColumn("true_country", F.lit(None).cast("string")),
                                       profiles, lexicon, SEED).toPandas()
    assert (unknown.locale == "en_US").all() and unknown.first_name.notna().all()


def test_typos_are_single_edits(spark, sf01):
    c = read_delivered(spark, sf01, "customers").select("customer_id", "name", "batch_id")
    out = X.inject_typos(c, "name", SEED).toPandas()
    before = c.toPandas()
    merged = before.assign(new=out.set_index(out.index).name.values)
    present = merged[merged.name.notna()]
    changed = present[present.name != present.new]
    assert all(one_edit(a, b) for a, b in zip(changed.name, changed.new))
    share = len(changed) / len(present)
    assert 0.5 * 0.2 - 0.01 <= share <= 0.2 + 0.01
    assert merged[merged.name.isna()].new.isna().all()


def test_forced_typos_always_change(spark, sf01):
    c = read_delivered(spark, sf01, "customers").select("customer_id", "surname", "batch_id")
    before = c.toPandas()
    out = X.force_typos(c, "surname", SEED).toPandas()
    for a, b in zip(before.surname, out.surname):
        if a is None:
            assert b is None
        elif a:
            assert one_edit(a, b), (a, b)


def test_null_rates(spark, keys):
    df = keys.select("customer_id", *[F.lit("x").alias(c) for c in X.FILL_RATES])
    out = X.inject_nulls(df, SEED).toPandas()
    for col, rate in X.FILL_RATES.items():
        assert abs(out[col].notna().mean() - rate) <= 0.01


def test_dates_uniform_and_inclusive(spark, keys):
    orders = keys.withColumnRenamed("customer_id", "order_id")
    out = X.assign_dates(orders, SEED).toPandas()
    days = (X.SALES_END - X.SALES_START).days + 1
    assert out.order_date.min() == X.SALES_START and out.order_date.max() == X.SALES_END
    months = pd.Series([d.strftime("%Y-%m") for d in out.order_date]).value_counts()
    for ym, n in months.items():
        y, m = map(int, ym.split("-"))
        month_days = sum(1 for k in range(days) if (X.SALES_START.toordinal() + k) and
                         date.fromordinal(X.SALES_START.toordinal() + k).year == y and
                         date.fromordinal(X.SALES_START.toordinal() + k).month == m)
        assert within_se(n, len(out), month_days / days)


def test_mixed_dates_round_trip(spark, keys):
    orders = keys.withColumnRenamed("customer_id", "order_id").withColumn(
        "date", F.date_format(F.date_add(F.lit("1990-01-01"), (F.hash("order_id") % 9000).cast("int")),
                              "yyyy-MM-dd"))
    out = X.render_mixed_dates(orders, SEED).toPandas()
    py = {"yyyy-MM-dd": "%Y-%m-%d", "dd/MM/yyyy": "%d/%m/%Y", "MM/dd/yyyy": "%m/%d/%Y",
          "yyyy/MM/dd": "%Y/%m/%d", "dd-MM-yyyy": "%d-%m-%Y"}
    shapes = {f: 0 for f in X.DATE_FORMATS}
    for d, t in zip(out.date, out.date_text):
        ok = [f for f in X.DATE_FORMATS if _parses(t, py[f]) == d]
        assert ok, (d, t)
        if "-" in t and t.index("-") == 4:
            shapes["yyyy-MM-dd"] += 1
        elif "-" in t:
            shapes["dd-MM-yyyy"] += 1
        elif t.index("/") == 4:
            shapes["yyyy/MM/dd"] += 1
    n = len(out)
    assert abs(shapes["yyyy-MM-dd"] / n - 0.50) <= 0.01
    assert abs(shapes["yyyy/MM/dd"] / n - 0.05) <= 0.01
    assert abs(shapes["dd-MM-yyyy"] / n - 0.05) <= 0.01


def _parses(text, fmt):
    try:
        return datetime.strptime(text, fmt).strftime("%Y-%m-%d")
    except ValueError:
        return None


def test_emails(spark, sf01, keys):
    domains = read_lookup(spark, sf01, "email_domains")
    hosts = {r.domain for r in domains.collect()}
    people = keys.select("customer_id", F.lit("Anna Maria").alias("name"), F.lit("Rossi-Bianchi").alias("surname"),
                         F.lit("1985-03-02").alias("date_of_birth"))
    out = X.synthesize_emails(people, domains, SEED).toPandas()
    local = out.new_email.str.split("@").str[0]
    assert out.new_email.str.split("@").str[1].isin(hosts).all()
    assert local.str.fullmatch(r"[\w.]+").all()
    derived = local.str.contains("annamaria|rossibianchi|arossibianchi|^a\\.", regex=True)
    assert abs(derived.mean() - 0.6) <= 0.02
    assert local[derived].str.contains("85|1985").sum() > 0


def test_phones(spark, sf01, keys):
    profiles = read_lookup(spark, sf01, "country_profiles")
    people = keys.withColumn("true_country", F.lit("Italy"))
    out = X.synthesize_phones(people, profiles, SEED).toPandas()
    code = profiles.where("country = 'Italy'").first().calling_code
    styles = [rf"\+{code} [2-9]\d\d \d{{3}} \d{{4}}", r"[2-9]\d{9}", r"\([2-9]\d\d\) \d{3}-\d{4}",
              r"[2-9]\d\d \d{3} \d{4}"]
    for s in styles:
        share = out.phone.str.fullmatch(s).sum()
        assert within_se(int(share), len(out), 0.25)


def test_country_variants(spark, sf01, keys):
    profiles = read_lookup(spark, sf01, "country_profiles")
    p = profiles.where("iso_code IS NOT NULL AND native_name IS NOT NULL").first()
    people = keys.withColumn("true_country", F.lit(p.country))
    out = X.render_country_variants(people, profiles, SEED).toPandas()
    for form in (p.country, p.iso_code, p.native_name):
        assert within_se(int((out.country_label == form).sum()), len(out), 1 / 3)
    none = X.render_country_variants(keys.limit(5).withColumn("true_country", F.lit("Atlantis")), profiles, SEED)
    assert none.where("country_label IS NOT NULL").count() == 0


def test_exact_split(spark, sf01):
    truth = read_delivered(spark, sf01, "customer_truth").select("customer_id")
    out = X.sample_exact_split(truth, 333, SEED).toPandas()
    assert len(out) == 333 and out.customer_id.is_unique
    assert (out.dup_kind == "contact").sum() == int(333 * 0.8)
    again = X.sample_exact_split(truth.repartition(5), 333, SEED).toPandas()
    assert sorted(map(tuple, out.values)) == sorted(map(tuple, again.values))
    assert len(X.sample_exact_split(truth, 10 ** 9, SEED).toPandas()) == truth.count()


def test_duplicates(spark, sf01):
    c = read_delivered(spark, sf01, "customers")
    profiles = read_lookup(spark, sf01, "country_profiles")
    domains = read_lookup(spark, sf01, "email_domains")
    base = c.toPandas()
    ids = set(base.customer_id)
    for out in (X.duplicate_by_contact(c, profiles, SEED).toPandas(),
                X.duplicate_by_name(c, domains, profiles, SEED).toPandas()):
        assert len(out) == len(base)
        assert out.customer_id.is_unique and not (set(out.customer_id) & ids)
        assert out.customer_id.str.fullmatch(r"[A-Z0-9]{10}").all()
        assert set(out.duplicate_of) == ids
    single = base[~base.customer_id.duplicated(keep=False)]
    contact = X.duplicate_by_contact(c, profiles, SEED).toPandas().merge(
        single, left_on="duplicate_of", right_on="customer_id", suffixes=("", "_o"))
    for col in ("name", "surname", "email", "mobile_phone_number"):
        assert (contact[col].fillna("~") == contact[f"{col}_o"].fillna("~")).all()
    flipped = contact[contact.source_id_o.isin([1, 2])]
    assert (flipped.source_id == 3 - flipped.source_id_o).all()


def test_foreign_keys_and_channels(spark, sf01, keys):
    customers = read_delivered(spark, sf01, "customers")
    orders = keys.withColumnRenamed("customer_id", "order_id")
    drawn = X.sample_foreign_keys(orders, customers, SEED).toPandas()
    assert len(drawn) == 200_000
    parents = set(customers.select("customer_id").distinct().toPandas().customer_id)
    assert set(drawn.parent_id) <= parents
    counts = drawn.parent_id.value_counts().reindex(list(parents), fill_value=0)
    expected = len(drawn) / len(parents)
    chi2 = float(((counts - expected) ** 2 / expected).sum())
    dof = len(parents) - 1
    assert chi2 < dof + 4.5 * math.sqrt(2 * dof)
    chan = X.assign_order_channel(drawn.pipe(spark.createDataFrame), customers, SEED,
                                  channel_col="parent_source_id").toPandas()
    has = chan[chan.parent_source_id.isin([1, 2])]
    assert abs((has.new_source_id == has.parent_source_id).mean() - 0.85) <= 0.01
    assert chan.new_source_id.isin([1, 2]).all()


def test_baskets(spark, keys):
    orders = keys.withColumnRenamed("customer_id", "order_id")
    out = X.explode_baskets(orders, SEED)
    per = out.groupBy("order_id").count().toPandas()
    assert abs(per["count"].mean() - 5.5) <= 0.055
    assert len(per) == 200_000
    assert X.explode_baskets(orders.limit(10), SEED, num_items=3).count() == 30
    assert X.explode_baskets(orders.limit(10), SEED, num_items=0).count() == 0


def test_products_and_prices(spark, sf01):
    catalog = read_lookup(spark, sf01, "product_catalog")
    lines = spark.range(1_000_000).select(F.lit(1).alias("batch_id"), F.col("id").cast("int").alias("line_no"),
                                          F.format_string("O%d", F.col("id") % 1000).alias("order_id"))
    out = X.assign_products(lines, catalog, SEED)
    cat = catalog.toPandas()
    stats = out.agg(F.avg("new_quantity").alias("q")).first()
    assert abs(stats.q - 1.88) <= 0.0188
    pairs = set(zip(cat.category, cat["product"]))
    got = out.select("category", "new_product").distinct().toPandas()
    assert set(zip(got.category, got.new_product)) <= pairs
    weights = cat.groupby("category").category_weight.max()
    weights = weights[weights > 0] / weights[weights > 0].sum()
    shares = out.groupBy("category").count().toPandas().set_index("category")["count"]
    for k, w in weights.items():
        assert within_se(int(shares.get(k, 0)), 1_000_000, w)
    factors = spark.createDataFrame([(f"O{i}", 0.5) for i in range(500)], "order_id string, price_factor double")
    priced = X.price_lines(out, factors, SEED).toPandas()
    assert (priced.total_amount == priced.unit_price * priced.new_quantity).all()
    f = priced.order_id.str[1:].astype(int).lt(500).map({True: 0.5, False: 1.0})
    ratio = priced.unit_price.astype(float) / f
    assert (ratio >= priced.min_price - 0.02).all() and (ratio <= priced.max_price + 0.02).all()


def test_price_factor_needs_one_known_buyer(spark):
    orders = spark.createDataFrame([("O1", "C1"), ("O2", "C1"), ("O2", "C2"), ("O3", "C3"), ("O4", None), ("O5", "C9")],
                                   "order_id string, customer_id string")
    truth = spark.createDataFrame([("C1", "Italy"), ("C2", "Italy"), ("C3", "Atlantis")],
                                  "customer_id string, true_country string")
    profiles = spark.createDataFrame([("Italy", 1.2)], "country string, price_factor double")
    factors = X.order_price_factors(orders, truth, profiles)
    assert [tuple(r) for r in factors.collect()] == [("O1", 1.2)]
    # Two buyers, an unknown country, no buyer and an order without a row all price at factor 1.
    lines = spark.createDataFrame([(o, 2.0, 2.0, 3, 0, i) for i, o in enumerate(["O1", "O2", "O3", "O4", "O7"])],
                                  "order_id string, min_price double, max_price double, new_quantity int, "
                                  "batch_id int, line_no int")
    priced = {r.order_id: float(r.unit_price) for r in X.price_lines(lines, factors, SEED).collect()}
    assert priced == {"O1": 2.4, "O2": 2.0, "O3": 2.0, "O4": 2.0, "O7": 2.0}
