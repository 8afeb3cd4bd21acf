"""Copies of the delivered tables without personal details, for testing."""

from __future__ import annotations

from itertools import count
from secrets import token_hex
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import mixed_birth_date
from basketry.functions.keys import ID_SPACE
from basketry.session import fresh_folder, written
from basketry.sources.raw import read_delivered

REPLACED = ("customer_id", "name", "surname", "email", "mobile_phone_number")


class PseudonymizedTables(NamedTuple):
    """The three stored copies."""

    customers: DataFrame
    orders: DataFrame
    lines: DataFrame


def _digest(secret: str, *parts: Column) -> Column:
    """64 hex digits that nobody can work out without the secret."""
    message = F.concat_ws("\n", F.lit(secret), *parts)
    return F.sha2(F.concat(F.lit(secret), F.sha2(message, 256)), 256)


def _number(digest: Column, below: int) -> Column:
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % F.lit(below)


def replacement(field: Column, text: Column, digest: Column) -> Column:
    """The text that ``digest`` draws for ``text`` (without surrounding spaces) in a column.

    Ids get A-Z0-9, ten of them for ten characters and sixteen for more.
    Shorter ids keep their length, because spaces around them count when a
    length is checked; A-Z0-9 would run out there, so they get Chinese
    characters.  Emails keep their host, phones become 15 digits, and names 20
    letters.
    """
    letters = F.translate(digest, "0123456789abcdef", "abcdefghijklmnop")
    ten = F.lpad(F.conv(_number(digest, ID_SPACE).cast("string"), 10, 36), 10, "0")
    more = F.lpad(F.conv(F.substring(digest, 41, 7), 16, 36), 6, "0")
    # Two bytes of the digest choose one of 16,384 characters from U+4E00 on.
    short = F.array_join(F.transform(F.sequence(F.lit(0), F.length(text) - 1), lambda i: F.decode(F.unhex(F.lpad(F.hex(
        F.conv(F.substring(digest, i * 4 + 1, 4), 16, 10).cast("int") % 16384 + 0x4E00), 4, "0")), "UTF-16BE")), "")
    return (F.when(field == "customer_id", F.when(F.length(text) == 10, ten).when(F.length(text) > 10, F.concat(ten, more))
                   .otherwise(short))
            .when(field == "mobile_phone_number", F.lpad(_number(digest, 10 ** 15).cast("string"), 15, "0"))
            .when(field == "email", F.concat(F.substring(letters, 1, 20), F.regexp_extract(text, "(?s)@[^@]*$", 0)))
            .otherwise(F.initcap(F.substring(letters, 1, 20))))


def redrawn(texts: DataFrame, secret: str) -> DataFrame:
    """The few texts whose first draw is taken, with the attempt that is free.

    ``texts`` holds every delivered (field, text) once.  A draw is taken if it
    was delivered in the same column or drawn for another text too; then all
    who drew it draw again, until none is left.
    """
    taken = texts.select("field", F.col("text").alias("new"))
    pending, free = texts, None
    for attempt in count():
        drawn = (pending.withColumn("digest", _digest(secret, F.col("field"), F.lit(str(attempt)), F.col("text")))
                 .select("field", "text", replacement(F.col("field"), F.col("text"), F.col("digest")).alias("new")))
        taken = taken.union(drawn.select("field", "new"))
        clashes = written(taken.groupBy("field", "new").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "taken-texts")
        pending = written(drawn.join(clashes, ["field", "new"], "left_semi").select("field", "text"), "redrawn-texts")
        settled = drawn.join(clashes, ["field", "new"], "left_anti").select("field", "text", F.lit(attempt).alias("attempt"))
        if attempt:
            free = settled if free is None else free.union(settled)
        if pending.isEmpty():
            return written(pending.withColumn("attempt", F.lit(0)) if free is None else free, "free-attempts")


def _replaced(table: DataFrame, field: str, attempts: DataFrame, secret: str) -> DataFrame:
    """``table`` with the texts of one column replaced; spaces around them stay."""
    again = attempts.where(F.col("field") == field).select(F.col("text").alias("_text"), F.col("attempt").alias("_attempt"))
    text = F.trim(field)
    attempt = F.coalesce("_attempt", F.lit(0)).cast("string")
    padded = F.concat(F.regexp_extract(field, "^ *", 0), replacement(F.lit(field), text, F.col("_digest")),
                      F.regexp_extract(field, " *$", 0))
    return (table.join(again, text == F.col("_text"), "left").withColumn("_digest", _digest(secret, F.lit(field), attempt, text))
            .withColumn(field, F.when(text != "", padded).otherwise(F.col(field))).drop("_text", "_attempt", "_digest"))


def _other_birth_dates(customers: DataFrame, secret: str) -> DataFrame:
    """Birth dates become another day of the same year in the same shape, texts that are no date 'N/A'.

    Equal days get equal days whatever their shape.  Days up to the 12th stay
    below it and later ones above, so that a text written month first is still
    read so.
    """
    old, day = F.col("date_of_birth"), F.col("_day")
    first, width, place = F.col("_first"), F.col("_width"), F.col("_place")
    late = F.dayofmonth(day) > 12
    step = F.conv(F.substring(_digest(secret, F.lit("date_of_birth"), day.cast("string")), 1, 7), 16, 10).cast("int")
    start = (F.month(day) - 1) * width + F.least(F.dayofmonth(day), F.lit(28)) - first
    year_first = old.rlike("^[0-9]{4}")
    sign = F.when(old.contains("/"), "/").otherwise("-")
    month_first = old.contains("/") & (F.substring(old, 1, 2).cast("int") <= 12) & (F.substring(old, 4, 2).cast("int") > 12)
    month, of_month = F.col("_month"), F.col("_of_month")
    text = (F.when(year_first, F.concat(F.substring(old, 1, 4), sign, month, sign, of_month))
            .when(month_first, F.concat(month, sign, of_month, sign, F.substring(old, 7, 4)))
            .otherwise(F.concat(of_month, sign, month, sign, F.substring(old, 7, 4))))
    return (customers.withColumn("_day", mixed_birth_date("date_of_birth"))
            .withColumns({"_first": F.when(late, 13).otherwise(1), "_width": F.when(late, 16).otherwise(12)})
            .withColumn("_place", (start + 1 + step % (width * 12 - 1)) % (width * 12))
            .withColumns({"_month": F.lpad(F.floor(place / width + 1).cast("string"), 2, "0"),
                          "_of_month": F.lpad((place % width + first).cast("string"), 2, "0")})
            .withColumn("date_of_birth", F.when(F.trim(old) == "", old).when(day.isNotNull(), text).when(old.isNotNull(), "N/A"))
            .select(customers.columns))


def pseudonymize_dataset(customers: DataFrame, orders: DataFrame, lines: DataFrame, secret: str, out: str) -> PseudonymizedTables:
    """Store copies of the three tables in which people can't be recognised.

    Ids, names, emails and phone numbers are replaced column by column: equal
    texts by equal ones, different texts by different ones, and never by a text
    that was delivered.  So duplicates, gaps and links between the tables stay.
    The same secret gives the same copy of the same tables.  Spark writes
    literals into its plans and event log: keep these from the copy's readers.

    Replacements are computed in place.  Only texts whose first draw was taken
    are joined, and these are few, so a customer with a large part of all
    orders is not shuffled.
    """
    if not secret:
        raise ValueError("a secret is needed")
    spark = customers.sparkSession
    fields = F.explode(F.array(*(F.struct(F.lit(f).alias("field"), F.trim(f).alias("text")) for f in REPLACED)))
    texts = written(customers.select(fields.alias("t")).select("t.*")
                    .union(orders.select(F.lit("customer_id"), F.trim("customer_id")))
                    .where("text != ''").distinct(), "delivered-texts")
    attempts = redrawn(texts, secret)
    people = _other_birth_dates(customers, secret)
    for field in REPLACED:
        people = _replaced(people, field, attempts, secret)
    copies = {"customers": (people, customers), "shop_orders": (_replaced(orders, "customer_id", attempts, secret), orders),
              "order_lines": (lines, lines)}
    stored = []
    for name, (copy, original) in copies.items():
        path = f"{out.rstrip('/')}/{name}.parquet"
        copy.select(original.columns).write.parquet(path)
        stored.append(spark.read.schema(original.schema).parquet(path))
    return PseudonymizedTables(*stored)


def pseudonymize_dataset_job(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """The copy of the customers; without a secret, a new one is drawn and forgotten."""
    tables = (read_delivered(spark, root, name) for name in ("customers", "shop_orders", "order_lines"))
    return pseudonymize_dataset(*tables, secret or token_hex(32), fresh_folder(spark, "pseudonymized")).customers
