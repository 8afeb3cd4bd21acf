"""Pseudonymized copies and demand forecasts."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest

from basketry.operators import forecast
from basketry.plans import pseudonyms
from basketry.sources.raw import CUSTOMERS, ORDER_LINES, PRODUCT_CATALOG, SHOP_ORDERS, read_delivered
from tests.conftest import data_dir
from tests.helpers import duck_query

FOLDERS = [n for n in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_dir(), n))]


def birth_date(text):
    """A birth-date text read in plain Python, with its shape; None if it is no date."""
    sign = "/" if "/" in text else "-"
    parts = text.split(sign)
    if len(text) != 10 or not all(p.isascii() and p.isdigit() for p in parts):
        return None
    sizes = [len(p) for p in parts]
    a, b, c = (int(p) for p in parts) if len(parts) == 3 else (0, 0, 0)
    if sizes == [4, 2, 2]:
        shape, ymd = "ymd", (a, b, c)
    elif sizes == [2, 2, 4]:
        shape, ymd = ("mdy", (c, a, b)) if sign == "/" and a <= 12 < b else ("dmy", (c, b, a))
    else:
        return None
    try:
        return date(*ymd), shape + sign
    except ValueError:
        return None


def assert_pseudonyms(pairs, delivered):
    """Equal for equal, different for different, spaces kept, nothing delivered."""
    there, back = {}, {}
    for old, new in pairs:
        if old is None or not old.strip(" "):
            assert new == old
            continue
        core, other = old.strip(" "), new.strip(" ")
        assert new == old.replace(core, other)
        assert there.setdefault(core, other) == other and back.setdefault(other, core) == core
        assert other not in delivered


def check_copy(customers, orders, copy):
    """Rows are matched by a marker in batch_id, which is never replaced."""
    old, new = ({r.batch_id: r for r in t.collect()} for t in (customers, copy.customers))
    old_orders, new_orders = ({r.batch_id: r for r in t.collect()} for t in (orders, copy.orders))
    assert old.keys() == new.keys() and old_orders.keys() == new_orders.keys()
    for field in pseudonyms.REPLACED:
        pairs = [(r[field], new[i][field]) for i, r in old.items()]
        if field == "customer_id":
            pairs += [(r.customer_id, new_orders[i].customer_id) for i, r in old_orders.items()]
            assert all((len(a) == 10) == (len(b) == 10) for a, b in pairs if a is not None)
        if field == "email":
            assert all(a.rpartition("@")[2] == b.rpartition("@")[2] for a, b in pairs if a and "@" in a)
        assert_pseudonyms(pairs, {a.strip(" ") for a, _ in pairs if a})
    days = {}
    for i, r in old.items():
        a, b = r.date_of_birth, new[i].date_of_birth
        if a is None or not a.strip(" "):
            assert a == b
        elif not birth_date(a):
            assert b == "N/A"
        else:
            (day, shape), (other, other_shape) = birth_date(a), birth_date(b)
            assert shape == other_shape and day != other and day.year == other.year and days.setdefault(day, other) == other
        assert (r.country, r.source_id) == (new[i].country, new[i].source_id)
    assert all((r.order_id, r.source_id, r.date) == (new_orders[i].order_id, new_orders[i].source_id, new_orders[i].date)
               for i, r in old_orders.items())


def numbered(spark, table):
    rows = [(*r[:-1], i) for i, r in enumerate(table.collect())]
    return spark.createDataFrame(rows, table.schema)


@pytest.mark.parametrize("folder", FOLDERS)
def test_pseudonymized_copy_keeps_links_and_no_texts(spark, folder, scratch_dir):
    root = os.path.join(data_dir(), folder)
    customers, orders = (numbered(spark, read_delivered(spark, root, n)) for n in ("customers", "shop_orders"))
    lines = read_delivered(spark, root, "order_lines")
    copy = pseudonyms.pseudonymize_dataset(customers, orders, lines, "s1", f"{scratch_dir}/a")
    check_copy(customers, orders, copy)
    assert copy.lines.exceptAll(lines).isEmpty() and copy.lines.count() == lines.count()


def test_draws_that_were_delivered_are_drawn_again(spark, scratch_dir):
    # Invented people; ids of odd lengths, padded texts, emails without a host and dates of every shape.
    dates = ["1990-01-31", "31/01/1990", "01/31/1990", "1990/01/31", "31-01-1990", "05/06/2000", "2000-06-05", "30/02/2000", "", "  ", None]
    ids = ["A" * 10, "A" * 10 + " ", "A", "A" + " " * 9, "  B", "C" * 40, " ", None, "é" * 10, "D" * 9, "E" * 9 + " "]
    mails = ["a@x.test", "A@x.test", "a@@x.test", "@x.test", "none", "a@x.test ", "a@", "\n@x.test", "", None, "b@y.test"]
    rows = [(ids[i], None, mails[i], mails[-i], dates[i], mails[i], dates[-i], 1, i) for i in range(11)]
    customers = spark.createDataFrame(rows, CUSTOMERS)
    orders = spark.createDataFrame([(str(i), c, 1, None, i) for i, c in enumerate([*ids, "only here", "A"])], SHOP_ORDERS)
    lines = spark.createDataFrame([], ORDER_LINES)
    first = pseudonyms.pseudonymize_dataset(customers, orders, lines, "s1", f"{scratch_dir}/first")
    check_copy(customers, orders, first)
    again = pseudonyms.pseudonymize_dataset(customers, orders, lines, "s1", f"{scratch_dir}/again")
    assert sorted(map(str, first.customers.collect())) == sorted(map(str, again.customers.collect()))
    other = pseudonyms.pseudonymize_dataset(customers, orders, lines, "s2", f"{scratch_dir}/other")
    assert not {r.name for r in other.customers.collect() if r.name} & {r.name for r in first.customers.collect() if r.name}
    # The copy is delivered beside the original: every first draw is taken now.
    both, both_orders = (numbered(spark, a.union(b)) for a, b in ((customers, first.customers), (orders, first.orders)))
    check_copy(both, both_orders, pseudonyms.pseudonymize_dataset(both, both_orders, lines, "s1", f"{scratch_dir}/both"))
    with pytest.raises(ValueError):
        pseudonyms.pseudonymize_dataset(customers, orders, lines, "", f"{scratch_dir}/none")


WEEKLY_UNITS_SQL = """
WITH days AS (
  SELECT order_id, min(TRY_CAST(date AS DATE)) AS day FROM shop_orders
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL GROUP BY ALL),
sold AS (
  SELECT lower(trim(product)) AS item, date_diff('day', day, (SELECT max(day) FROM days)) // 7 AS age, sum(quantity) AS units
  FROM (SELECT DISTINCT batch_id, line_no, order_id, product, quantity FROM order_lines) JOIN days USING (order_id) GROUP BY ALL)
SELECT p.product, ((SELECT max(day) FROM days) - (7 * w.age + 6)::INT)::DATE AS week_start, coalesce(s.units, 0)::BIGINT AS units,
       coalesce(b.units, 0)::BIGINT AS plain_guess
FROM (SELECT DISTINCT product FROM product_catalog) p CROSS JOIN range(4) w(age)
LEFT JOIN sold s ON s.item = lower(trim(p.product)) AND s.age = w.age
LEFT JOIN sold b ON b.item = lower(trim(p.product)) AND b.age = w.age + 4
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_forecast_beats_the_plain_guess(spark, folder):
    root = os.path.join(data_dir(), folder)
    got = forecast.forecast_product_demand_job(spark, root).toPandas()
    expected = duck_query(root, WEEKLY_UNITS_SQL)
    assert (got.forecast >= 0).all() and len(got) == len(expected)
    got["week_start"], expected["week_start"] = got.week_start.astype(str), expected.week_start.astype(str).str[:10]
    both = got.merge(expected, on=["product", "week_start"])
    assert len(both) == len(got) and (both.units_x == both.units_y).all()
    assert (both.forecast - both.units_x).abs().sum() <= 0.9 * (both.plain_guess - both.units_x).abs().sum()


def test_forecast_of_regular_sales(spark, scratch_dir):
    # Made-up sales: tea sells 3 a week for a year, milk 5 a week since three weeks before the test weeks, salt never.
    last = date(2024, 12, 31)
    sales = [("Tea", 3, w) for w in range(52)] + [(" MILK", 5, w) for w in range(7)]
    orders = [(str(i), "c", 1, str(last - timedelta(7 * w)), 0) for i, (_, _, w) in enumerate(sales)]
    orders += [("0", "c", 1, "2025-01-02", 0), ("bad", "c", 1, "2025-02-30", 0)]
    lines = [(str(i), p, n, 1.0, 1.0, 0, i) for i, (p, n, _) in enumerate(sales)] * 2 + [("bad", "Tea", 9, 1.0, 9.0, 1, 0)]
    catalog = spark.createDataFrame([(p, "c", 1, 1.0, 2.0) for p in ("Tea", "Tea", "Milk", "Salt")], PRODUCT_CATALOG)
    made = forecast.forecast_product_demand(spark.createDataFrame(orders, SHOP_ORDERS), spark.createDataFrame(lines, ORDER_LINES),
                                            catalog, f"{scratch_dir}/a")
    starts = [last - timedelta(6 + 7 * w) for w in range(4)]
    assert {tuple(r) for r in made.proof.collect()} == {(p, s, n, float(n)) for p, n in (("Tea", 3), ("Milk", 5), ("Salt", 0)) for s in starts}
    coming = [last + timedelta(1 + 7 * w) for w in range(4)]
    assert {tuple(r) for r in made.coming.collect()} == {(p, s, n) for p, n in (("Tea", 3.0), ("Milk", 5.0), ("Salt", 0.0)) for s in coming}
    empty = forecast.forecast_product_demand(spark.createDataFrame([], SHOP_ORDERS), spark.createDataFrame([], ORDER_LINES),
                                             catalog, f"{scratch_dir}/b")
    assert empty.proof.count() == empty.coming.count() == 0
