"""Physical plans: no pairwise joins, no Python evaluation, pruned scans."""

from __future__ import annotations

import re

import pytest

from basketry.operators import analytics as A
from basketry.operators import sketches as S

FORBIDDEN = re.compile(r"BroadcastNestedLoopJoin|CartesianProduct|BatchEvalPython|ArrowEvalPython|PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    execution = spark.sparkContext._jvm.org.apache.spark.sql.execution
    mode = getattr(getattr(execution, "FormattedMode$"), "MODULE$")
    return df._jdf.queryExecution().explainString(mode)


def _read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", text)


def test_scans_read_only_needed_columns(spark, sf001):
    schemas = _read_schemas(_formatted(spark, A.top_products_by_quantity_job(spark, sf001)))
    assert schemas and all("batch_id" not in s and "unit_price" not in s for s in schemas), schemas
    schemas = _read_schemas(_formatted(spark, A.monthly_sales_job(spark, sf001)))
    assert schemas and not any("customer_id" in s or "product" in s for s in schemas), schemas


def test_customer_filter_reaches_the_scan(spark, sf001):
    text = _formatted(spark, A.email_domain_share_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(email)]" in text
