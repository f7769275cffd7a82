"""Product dimension lookups for the product codes on receipt lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillhouse.functions.numbers import parse_integer


def listings(products: DataFrame) -> DataFrame:
    """Return one row per ``product`` and ``direction``, with its row count as ``listings``.

    Weighting by ``listings`` gives the same totals as a plain join, without the fan-out caused by
    heavily duplicated products.
    """
    return products.groupBy(
        col("material").alias("product"), col("matdirec").alias("direction")
    ).agg(count("*").alias("listings"))


def with_main_direction(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add the minimum ``direction`` to per-``product`` totals, dropping products without one."""
    main_direction_df = (
        products.dropna(subset="matdirec")
        .groupBy(col("material").alias("product"))
        .agg(F.min("matdirec").alias("direction"))
    )
    return totals.join(main_direction_df, "product")


def find_unlisted_codes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return distinct ``material`` codes not in ``products``, with the parsed ``product`` ID."""
    codes_df = (
        lines.select("material")
        .distinct()
        .withColumn("product", parse_integer("material"))
    )
    listed_df = products.selectExpr("material AS product").distinct()
    return codes_df.join(listed_df, "product", "left_anti")


def aggregate_listed_sales(
    sales: DataFrame, products: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum ``quantity`` by ``keys``, ``material`` and ``direction`` for known products.

    Lines are pre-aggregated before the lookup, so only totals are shuffled or joined and the
    bestselling product does not skew the join.
    """
    return (
        sales.groupBy(*keys, "material")
        .agg(F.sum("quantity").alias("quantity"))
        .withColumn("product", parse_integer("material"))
        .join(listings(products), "product")
        .selectExpr(
            *keys, "material", "product", "direction", "quantity * listings AS quantity"
        )
    )


def aggregate_product_totals(sales_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up :func:`aggregate_listed_sales` to ``total_qty`` per ``keys`` and ``material``."""
    # Grouping by product as well lets Spark reuse the partitioning of the lookup join.
    product_totals = sales_totals.groupBy(*keys, "material", "product").agg(
        F.sum("quantity").alias("total_qty")
    )
    return product_totals.drop("product")


def bestseller_sort_key() -> Column:
    """Return a sort key for ``total_qty`` descending, nulls first, then ``material`` ascending."""
    return expr(
        "struct(total_qty IS NOT NULL AS counted, -total_qty AS negated_qty, material)"
    )
