"""Plausibility checks for rows that satisfy every constraint but look anomalous."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.functions.numbers import parse_integer


def outlying_prices(prices: DataFrame, factor: int = 3) -> DataFrame:
    """Return listings priced more than ``factor`` times above or below the product's median.

    Price rows are deduplicated to one listing per product, region and channel, using the maximum
    price as the revenue report does. ``usual_price`` is the lower median of the product's positive
    prices, so a zero or negative price is always an outlier relative to it.
    """
    price = col("price").cast("bigint")
    usual_price = col("usual_price").cast("bigint")
    median = expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY IF(price > 0, price, NULL))"
    )
    return (
        prices.groupBy("material", "region", "distr_chan")
        .agg(F.max("price").alias("price"))
        .withColumn(
            "usual_price", median.over(Window.partitionBy("material")).cast("int")
        )
        .where((price > usual_price * factor) | (price * factor < usual_price))
    )


def uncovered_returns(sales: DataFrame) -> DataFrame:
    """Return the products whose cumulative returns ever exceeded cumulative sales in a region.

    This indicates sales that were never loaded, or refunds for goods that were never bought.
    Quantities are netted per day: ``first_date`` is the first day to end in a deficit and
    ``deficit_qty`` is the largest deficit. The running total is over daily aggregates, so
    bestsellers do not skew the window partitions.
    """
    keys = ["region", "material"]
    return (
        sales.groupBy(
            "region", parse_integer("material").alias("material"), "sale_date"
        )
        .agg(F.sum("quantity").alias("net"))
        .dropna()
        .withColumn(
            "held", F.sum("net").over(Window.partitionBy(*keys).orderBy("sale_date"))
        )
        .where(col("held") < 0)
        .groupBy(*keys)
        .agg(
            F.min("sale_date").alias("first_date"),
            (-F.min("held")).alias("deficit_qty"),
        )
    )
