"""One record per person from customer records registered more than once."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.money import round_half_up
from basketry.operators.customers import order_amounts
from basketry.operators.matching import connected_ids
from basketry.session import fresh_folder
from basketry.sources.raw import read_delivered

PERSONAL = ["name", "surname", "country", "date_of_birth", "email", "mobile_phone_number"]
CONTACTS = ["email", "mobile_phone_number"]


class CustomerMaster(NamedTuple):
    """The stored tables: persons, the person of every id, and orders by person."""

    persons: DataFrame
    members: DataFrame
    orders: DataFrame


def person_ids(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """customer_id and person_id, the smallest id of its person.

    Two ids are linked when a record of each agrees in name, surname and in
    email or phone; links chain.  Ids meet at the values they share, never in
    pairs, and only values shared by two or more ids take part.
    """
    keys = reduce(DataFrame.union, (
        customers.where(f"name is not null and surname is not null and {contact} is not null")
        .select("customer_id", F.to_json(F.array(F.lit(contact), "name", "surname", contact)).alias("key")) for contact in CONTACTS))
    linked = connected_ids(spark, keys, customers.select("customer_id").distinct())
    return linked.withColumnRenamed("cluster_id", "person_id")


def merge_customers(customers: DataFrame, members: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per person; ``orders`` are order rows with their person_id.

    Each personal column shows a value of one of the person's records, if any
    has one.  An order counts once for a person, whichever of its ids it names.
    """
    people = customers.join(members, "customer_id").groupBy("person_id").agg(
        F.count_distinct("source_id").alias("sign_up_channels"), *(F.min(c).alias(c) for c in PERSONAL))
    sizes = members.groupBy("person_id").agg(F.count(F.lit(1)).alias("customer_ids"))
    bought = (orders.where("person_id is not null").select("person_id", "order_id").distinct()
              .join(order_amounts(lines), "order_id", "left")
              .groupBy("person_id").agg(F.count(F.lit(1)).alias("total_orders"), F.sum("amount").alias("revenue")))
    return people.join(sizes, "person_id").join(bought, "person_id", "left").select(
        "person_id", "customer_ids", "sign_up_channels", *PERSONAL, F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        round_half_up(F.coalesce("revenue", F.lit(0.0))).alias("revenue"))


def build_customer_master(customers: DataFrame, orders: DataFrame, lines: DataFrame, out: str) -> CustomerMaster:
    """Build the master tables and store them under ``out``: ``persons``,
    ``members`` (person_id of every customer_id) and ``orders`` (order rows
    with their person_id, NULL where the customer is unknown)."""
    spark = customers.sparkSession

    def store(frame: DataFrame, name: str) -> DataFrame:
        path = f"{out.rstrip('/')}/{name}"
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    members = store(person_ids(spark, customers), "members")
    by_person = store(orders.join(members, "customer_id", "left"), "orders")
    return CustomerMaster(store(merge_customers(customers, members, by_person, lines), "persons"), members, by_person)


def build_customer_master_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored table of persons from all delivered customers."""
    customers, orders, lines = (read_delivered(spark, root, name) for name in ("customers", "shop_orders", "order_lines"))
    return build_customer_master(customers, orders, lines, fresh_folder(spark, "customer-master")).persons
