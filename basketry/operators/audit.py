"""Delivered data against the rates and weights that generated data follow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.transforms import FILL_RATES, QUANTITY_WEIGHTS
from basketry.sources.raw import read_delivered, read_lookup

# Expected share of each value, by rule.  Quantities and fill rates are the generator's own.
SHARES: dict[str, dict[str, float]] = {
    "filled": FILL_RATES,
    "sign_up_channel": {"1": 0.4, "2": 0.6},
    "sales_channel": {"1": 0.5, "2": 0.5},
    "quantity": {str(n): weight / 100 for n, weight in enumerate(QUANTITY_WEIGHTS, 1)},
    "lines_per_order": {str(n): 0.1 for n in range(1, 11)},
    "match_type": {"contact": 0.8, "name": 0.2},
}


def expected_shares(profiles: DataFrame, domains: DataFrame) -> DataFrame:
    """rule, value and expected_share of every value that a rule lists."""
    def weighted(rule: str, frame: DataFrame, value: str, weight: str) -> DataFrame:
        return frame.select(F.lit(rule).alias("rule"), F.col(value).alias("value"),
                            (F.col(weight) / frame.select(F.sum(weight)).scalar()).alias("expected_share"))

    fixed = profiles.sparkSession.createDataFrame(
        [(rule, value, share) for rule, shares in SHARES.items() for value, share in shares.items()],
        "rule string, value string, expected_share double")
    return (fixed.union(weighted("true_country", profiles, "country", "gdp_weight"))
            .union(weighted("email_domain", domains, "domain", "weight")))


def _tallied(frame: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows per rule and value in one pass over a table: rule, value, n."""
    pairs = F.array(*(F.struct(F.lit(rule).alias("rule"), value.cast("string").alias("value")) for rule, value in rules.items()))
    return frame.select(F.inline(pairs)).where("value is not null").groupBy("rule", "value").agg(F.count(F.lit(1)).alias("n"))


def audit_generation_rules(customers: DataFrame, orders: DataFrame, lines: DataFrame, truth: DataFrame,
                           profiles: DataFrame, domains: DataFrame) -> DataFrame:
    """Expected and observed share of every value that a generation rule lists,
    also of those that never occur.

    Observed shares are of all rows with a value, listed or not; for ``filled``
    they are the non-NULL rows among all.  Repeated rows count.
    """
    host = F.lower(F.substring_index("email", "@", -1))
    per_order = lines.where("order_id is not null").groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines"))
    tallies = reduce(DataFrame.union, [
        _tallied(customers, {"sign_up_channel": F.col("source_id"), "email_domain": F.when(F.col("email").contains("@"), host)}),
        _tallied(orders, {"sales_channel": F.col("source_id")}), _tallied(lines, {"quantity": F.col("quantity")}),
        _tallied(per_order, {"lines_per_order": F.col("n_lines")}),
        _tallied(truth, {"match_type": F.col("match_type"), "true_country": F.col("true_country")})])
    totals = tallies.groupBy("rule").agg(F.sum("n").alias("total"))
    filled = customers.agg(F.count(F.lit(1)).alias("total"), *(F.count(c).alias(c) for c in FILL_RATES)).select(
        F.inline(F.array(*(F.struct(F.lit("filled").alias("rule"), F.lit(c).alias("value"), F.col(c).alias("n"), F.col("total"))
                           for c in FILL_RATES))))
    observed = tallies.join(totals, "rule").select("rule", "value", "n", "total").union(filled)
    share = F.try_divide(F.coalesce("n", F.lit(0)).cast("double"), F.coalesce("total", "rule_total").cast("double"))
    rule_totals = observed.groupBy("rule").agg(F.max("total").alias("rule_total"))
    return (expected_shares(profiles, domains).join(observed, ["rule", "value"], "left").join(rule_totals, "rule", "left")
            .select("rule", "value", F.coalesce("n", F.lit(0)).alias("rows"), "expected_share", share.alias("observed_share")))


AUDIT_GENERATION_RULES_SQL = """
WITH expected AS (
  SELECT * FROM (VALUES
    ('filled', 'country', 0.95), ('filled', 'date_of_birth', 0.5), ('filled', 'email', 0.8), ('filled', 'mobile_phone_number', 0.75),
    ('sign_up_channel', '1', 0.4), ('sign_up_channel', '2', 0.6), ('sales_channel', '1', 0.5), ('sales_channel', '2', 0.5),
    ('quantity', '1', 0.5), ('quantity', '2', 0.25), ('quantity', '3', 0.15), ('quantity', '4', 0.07), ('quantity', '5', 0.03),
    ('match_type', 'contact', 0.8), ('match_type', 'name', 0.2)) t(rule, value, expected_share)
  UNION ALL SELECT 'lines_per_order', range::VARCHAR, 0.1 FROM range(1, 11)
  UNION ALL SELECT 'true_country', country, gdp_weight / (SELECT sum(gdp_weight) FROM country_profiles) FROM country_profiles
  UNION ALL SELECT 'email_domain', domain, weight / (SELECT sum(weight) FROM email_domains) FROM email_domains),
seen AS (
  SELECT 'sign_up_channel' AS rule, source_id::VARCHAR AS value FROM customers
  UNION ALL SELECT 'email_domain', lower(split_part(email, '@', -1)) FROM customers WHERE email LIKE '%@%'
  UNION ALL SELECT 'sales_channel', source_id::VARCHAR FROM shop_orders
  UNION ALL SELECT 'quantity', quantity::VARCHAR FROM order_lines
  UNION ALL SELECT 'lines_per_order', count(*)::VARCHAR FROM order_lines GROUP BY order_id
  UNION ALL SELECT 'match_type', match_type FROM customer_truth
  UNION ALL SELECT 'true_country', true_country FROM customer_truth),
counts AS (SELECT rule, value, count(*) AS n FROM seen WHERE value IS NOT NULL GROUP BY ALL),
filled AS (
  SELECT 'filled' AS rule, unnest(['country', 'date_of_birth', 'email', 'mobile_phone_number']) AS value,
         unnest([count(country), count(date_of_birth), count(email), count(mobile_phone_number)]) AS n, count(*) AS total FROM customers),
observed AS (
  SELECT rule, value, n, total FROM counts JOIN (SELECT rule, sum(n) AS total FROM counts GROUP BY rule) USING (rule)
  UNION ALL SELECT * FROM filled)
SELECT rule, value, coalesce(n, 0)::BIGINT AS rows, expected_share::DOUBLE AS expected_share,
       coalesce(n, 0) / (SELECT max(total) FROM observed o WHERE o.rule = e.rule) AS observed_share
FROM expected e LEFT JOIN observed USING (rule, value)
"""


def audit_generation_rules_job(spark: SparkSession, root: str) -> DataFrame:
    delivered = (read_delivered(spark, root, name) for name in ("customers", "shop_orders", "order_lines", "customer_truth"))
    return audit_generation_rules(*delivered, read_lookup(spark, root, "country_profiles"), read_lookup(spark, root, "email_domains"))
