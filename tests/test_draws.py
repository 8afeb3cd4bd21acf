"""Weighted draws from short and long lists."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.functions.draws import COMPARED, weighted_choice
from basketry.operators.transforms import synthesize_emails


@pytest.mark.parametrize("n", [1, 7, COMPARED + 1, 1000])
def test_shares_follow_the_weights(spark, n):
    """Evenly spread draws give each value its exact share, but for rounding."""
    draws, weights = 200_000, [0.0] + [1 + i % 5 for i in range(n)]
    even = spark.range(draws).select(((F.col("id") + 0.5) / draws).alias("u"))
    got = {r.v: r["count"] for r in even.select(weighted_choice([f"v{i}" for i in range(n + 1)], weights, F.col("u")).alias("v"))
           .groupBy("v").count().collect()}
    assert set(got) <= {f"v{i}" for i in range(1, n + 1)}
    # A value may hold parts of several slots, each rounded by up to one draw.
    assert all(abs(got.get(f"v{i}", 0) - draws * w / sum(weights)) <= 8 for i, w in enumerate(weights))


def test_emails_from_fifty_thousand_hosts(spark):
    hosts = spark.range(50_000).select(F.concat(F.lit("h"), "id", F.lit(".test")).alias("domain"), (F.col("id") % 7).cast("double").alias("weight"),
                                       F.lit("global").alias("scope"))
    people = spark.range(20_000).select(F.col("id").cast("string").alias("customer_id"), F.lit("Ann").alias("name"), F.lit("Lee").alias("surname"),
                                        F.lit("1990-01-02").alias("date_of_birth"))
    drawn = synthesize_emails(people, hosts, 42).select(F.regexp_extract("new_email", r"@h([0-9]+)\.test$", 1).cast("int").alias("host"))
    assert drawn.where("host % 7 = 0 or host is null").count() == 0
    assert drawn.distinct().count() > 14_000
