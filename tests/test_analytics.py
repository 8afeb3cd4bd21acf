"""Reports against their DuckDB reference statements, on generated and odd tables."""

from __future__ import annotations

import os

import pytest

from basketry.operators import analytics as A
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck_query

# (job, reference statement, whether the row order is fully fixed)
CASES = {
    "largest_orders": (A.largest_orders_job, A.LARGEST_ORDERS_SQL, True),
    "customer_purchase_stats": (A.customer_purchase_stats_job, A.CUSTOMER_PURCHASE_STATS_SQL, False),
    "customer_order_stats": (A.customer_order_stats_job, A.CUSTOMER_ORDER_STATS_SQL, False),
    "country_summary": (A.country_summary_job, A.COUNTRY_SUMMARY_SQL, True),
    "channel_matrix": (A.channel_matrix_job, A.CHANNEL_MATRIX_SQL, True),
    "country_receipts": (A.country_receipts_job, A.COUNTRY_RECEIPTS_SQL, True),
    "most_active_customers": (A.most_active_customers_job, A.MOST_ACTIVE_CUSTOMERS_SQL, True),
    "top_products_by_quantity": (A.top_products_by_quantity_job, A.TOP_PRODUCTS_BY_QUANTITY_SQL, True),
    "monthly_sales": (A.monthly_sales_job, A.MONTHLY_SALES_SQL, True),
    "email_domain_share": (A.email_domain_share_job, A.EMAIL_DOMAIN_SHARE_SQL, True),
    "birth_date_format_share": (A.birth_date_format_share_job, A.BIRTH_DATE_FORMAT_SHARE_SQL, True),
    "top_customers_by_order_value": (A.top_customers_by_order_value_job,
                                     A.TOP_CUSTOMERS_BY_ORDER_VALUE_SQL, False),
    "country_order_value": (A.country_order_value_job, A.COUNTRY_ORDER_VALUE_SQL, True),
    "country_basket_summary": (A.country_basket_summary_job, A.COUNTRY_BASKET_SUMMARY_SQL, True),
    "product_revenue": (A.product_revenue_job, A.PRODUCT_REVENUE_SQL, True),
}


def folders():
    names = ["sf0.01", "odd"]
    return [n for n in names if os.path.isdir(os.path.join(data_dir(), n))]


@pytest.mark.parametrize("folder", folders())
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference(spark, name, folder):
    job, sql, ordered = CASES[name]
    root = os.path.join(data_dir(), folder)
    actual = job(spark, root).toPandas()
    expected = duck_query(root, sql)
    assert_same_rows(actual, expected, ordered=ordered)


def test_means_leave_out_missing_amounts(spark):
    customers = spark.createDataFrame(
        [("C1", "Italy", "A", "B", None, None, None, 1, 0)],
        "customer_id string, country string, name string, surname string, date_of_birth string, email string, "
        "mobile_phone_number string, source_id int, batch_id int")
    orders = spark.createDataFrame([("O1", "C1", 1, "2024-03-01", 0)],
                                   "order_id string, customer_id string, source_id int, date string, batch_id int")
    lines = spark.createDataFrame([("O1", "p", 1, 10.0, 10.0, 0, 0), ("O1", "p", 1, None, None, 0, 1)],
                                  "order_id string, product string, quantity int, unit_price double, "
                                  "total_amount double, batch_id int, line_no int")
    for report, column in ((A.customer_purchase_stats, "avg_transaction_amount"),
                           (A.customer_order_stats, "avg_transaction_amount"), (A.country_summary, "avg_item_amount"),
                           (A.channel_matrix, "avg_transaction_amount"), (A.country_receipts, "avg_receipt_amount"),
                           (A.most_active_customers, "avg_amount_per_transaction")):
        assert [r[column] for r in report(customers, orders, lines).collect()] == [10.0], report.__name__
    assert A.monthly_sales(orders, lines).first().avg_transaction_amount == 10.0


def test_lines_of_two_orders_at_one_position_count_once(spark):
    customers = spark.createDataFrame([("C1", "Italy", 1)], "customer_id string, country string, source_id int")
    orders = spark.createDataFrame([("O1", "C1"), ("O2", "C1")], "order_id string, customer_id string")
    lines = spark.createDataFrame([("O1", 4.0, 0, 0), ("O2", 6.0, 0, 0), ("O2", 5.0, 0, 1)],
                                  "order_id string, total_amount double, batch_id int, line_no int")
    row = A.country_receipts(customers, orders, lines).first()
    assert (row.total_orders, row.total_transactions, row.avg_receipt_amount) == (2, 2, 5.0)
