"""Weekly demand of each product."""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import strict_iso_date
from basketry.operators.countries import fold
from basketry.session import fresh_folder, written
from basketry.sources.raw import read_delivered, read_lookup

HORIZON = 4                           # weeks ahead
WINDOWS = (4, 8, 13, 26, 52, 104)     # weeks that a mean may cover
TRIALS = 6                            # past forecasts that choose between them


class DemandForecast(NamedTuple):
    """The last weeks with their forecast, and the forecast of the coming ones."""

    proof: DataFrame
    coming: DataFrame


def daily_units(orders: DataFrame, lines: DataFrame) -> tuple[DataFrame, date | None]:
    """Units by folded product name and order day, and the latest order day.

    Copies of a line count once.  An order's day is its earliest real one.
    """
    days = (orders.select("order_id", strict_iso_date("date").alias("day")).where("day is not null")
            .groupBy("order_id").agg(F.min("day").alias("day")))
    sales = (lines.groupBy("batch_id", "line_no").agg(F.max(F.struct("order_id", "product", "quantity")).alias("line")).select("line.*")
             .join(days, "order_id").groupBy(fold(F.col("product")).alias("item"), "day").agg(F.sum("quantity").alias("units")))
    return written(sales, "daily-units"), days.agg(F.max("day")).first()[0]


def _mean(history: Column, start: Column, weeks: Column) -> Column:
    """Mean of up to ``weeks`` weeks from place ``start`` on; 0 if there are none."""
    part = F.slice(history, start + 1, weeks)
    return F.coalesce(F.try_divide(F.aggregate(part, F.lit(0.0), lambda total, x: total + x), F.size(part)), F.lit(0.0))


def expected_units(sales: DataFrame, first: date) -> DataFrame:
    """item and ``forecast``: units a week from day ``first`` on, learned from earlier sales.

    The forecast is a mean of the latest weeks.  How many is learned: each
    window makes the forecasts of the last ``TRIALS`` periods, and the one with
    the smallest total error is used.  A product's history starts with its
    first sale, so new products are not held down by weeks before it.
    """
    weekly = (sales.where(F.col("day") < F.lit(first))
              .groupBy("item", F.floor((F.date_diff(F.lit(first), F.col("day")) - 1) / 7).cast("int").alias("age"))
              .agg(F.sum("units").cast("double").alias("units")))
    # One value a week, newest first: the calendar bounds its length.
    by_age = F.map_from_entries(F.collect_list(F.struct("age", "units")))
    history = written(weekly.groupBy("item").agg(by_age.alias("units"), F.max("age").alias("oldest")).select(
        "item", F.transform(F.sequence(F.lit(0), "oldest"), lambda age: F.coalesce(F.col("units")[age], F.lit(0.0))).alias("history")),
        "weekly-units")

    trials = F.explode(F.array(*(F.struct(F.lit(start).alias("start"), F.lit(window).alias("window"))
                                 for start in range(0, TRIALS * HORIZON, HORIZON) for window in WINDOWS)))
    tried = (history.select("history", trials.alias("trial")).select("history", "trial.*")
             .withColumn("guess", _mean(F.col("history"), F.col("start") + HORIZON, F.col("window"))))
    miss = F.aggregate(F.slice("history", F.col("start") + 1, HORIZON), F.lit(0.0), lambda total, x: total + F.abs(x - F.col("guess")))
    best = tried.groupBy("window").agg(F.sum(miss).alias("error")).orderBy("error", "window").first()
    window = F.lit(best.window if best else WINDOWS[0])
    return history.select("item", F.greatest(_mean(F.col("history"), F.lit(0), window), F.lit(0.0)).alias("forecast"))


def forecast_product_demand(orders: DataFrame, lines: DataFrame, catalog: DataFrame, out: str) -> DemandForecast:
    """Units of each catalog product in each of the next four weeks.

    The same forecast is made for the last four weeks from the sales before
    them, next to what was sold, so its error can be judged.  Products without
    sales are listed with 0.  The coming weeks are stored under ``out``.
    """
    spark = orders.sparkSession
    products = catalog.select("product").where("product is not null").distinct().withColumn("item", fold(F.col("product")))
    sales, latest = daily_units(orders, lines)

    def weeks(first: date | None) -> DataFrame:
        starts = [first + timedelta(7 * i) for i in range(HORIZON)] if first else []
        forecast = expected_units(sales, first) if first else spark.createDataFrame([], "item string, forecast double")
        listed = F.explode(F.array(*map(F.lit, starts)).cast("array<date>"))
        return products.join(forecast, "item", "left").select(
            "product", "item", listed.alias("week_start"), F.coalesce("forecast", F.lit(0.0)).alias("forecast"))

    first = latest and latest - timedelta(7 * HORIZON - 1)
    week = F.date_sub("day", F.pmod(F.date_diff("day", F.lit(first).cast("date")), F.lit(7)))
    sold = sales.where(F.col("day") >= F.lit(first)).groupBy("item", week.alias("week_start")).agg(F.sum("units").alias("units"))
    proof = weeks(first).join(sold, ["item", "week_start"], "left").select(
        "product", "week_start", F.coalesce("units", F.lit(0)).cast("long").alias("units"), "forecast")
    weeks(latest and latest + timedelta(1)).drop("item").write.parquet(out)
    return DemandForecast(proof, spark.read.schema("product string, week_start date, forecast double").parquet(out))


def forecast_product_demand_job(spark: SparkSession, root: str) -> DataFrame:
    """The last four weeks: units sold and forecast."""
    orders, lines = (read_delivered(spark, root, name) for name in ("shop_orders", "order_lines"))
    return forecast_product_demand(orders, lines, read_lookup(spark, root, "product_catalog"), fresh_folder(spark, "demand")).proof
