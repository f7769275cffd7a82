"""Referential integrity checks and their impact on mart coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, get, lit, when

from tillhouse.functions.numbers import parse_integer, sum_or_zero
from tillhouse.functions.periods import in_year, month_start, to_period
from tillhouse.operators.joins import union_all, with_match_flag
from tillhouse.quality.skew import unpivot_keys
from tillhouse.runtime.scratch import materialize

SELLING_CHANNELS = ("1", "2", "3", "4")
WHOLESALE_CHANNEL = "4"
MAX_RETAIL_QUANTITY = 10

# String columns that join to their dimension on the parsed integer value, not the raw text.
_INTEGER_CODE_COLUMNS = ("material", "matdirec")


def find_suspicious_lines(
    sales: DataFrame, year: int, region_checking_returns: str
) -> DataFrame:
    """Return the receipt lines in ``year`` that need manual review.

    Flags null quantities, bulk quantities outside the wholesale channel, returns in
    ``region_checking_returns``, and sales in a non-selling channel.
    """
    quantity = col("quantity")
    channel = col("distr_chan")
    return sales.where(in_year("sale_date", year)).where(
        quantity.isNull()
        | ((quantity > MAX_RETAIL_QUANTITY) & (channel != WHOLESALE_CHANNEL))
        | ((quantity < 0) & (col("region") == region_checking_returns))
        | ~channel.isin(*SELLING_CHANNELS)
    )


def orphan_codes(
    sales: DataFrame,
    plan: DataFrame,
    prices: DataFrame,
    regions: DataFrame,
    channels: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return the fact and price list foreign keys missing from their dimension, with row counts.

    Null is always an orphan. Every table is scanned once, and only distinct codes are looked up.
    """
    foreign_keys = {
        "receipt_lines": unpivot_keys(sales, ["region", "distr_chan", "material"]),
        "plan_lines": unpivot_keys(plan, ["region", "distr_chan", "matdirec"]),
        "prices": unpivot_keys(prices, ["region", "distr_chan", "material"]),
    }
    dimension_keys = union_all(
        [
            unpivot_keys(regions, ["region"]),
            unpivot_keys(channels, ["distr_chan"]),
            unpivot_keys(products, ["material", "matdirec"]),
        ]
    ).toDF("column_name", "looked_up")
    parsed_code = when(
        col("column_name").isin(*_INTEGER_CODE_COLUMNS), parse_integer("code")
    )
    join_key = coalesce(parsed_code.cast("string"), "code")
    code_counts = (
        union_all(
            df.withColumn("table_name", lit(name)) for name, df in foreign_keys.items()
        )
        .withColumnsRenamed({"key_column": "column_name", "key_value": "code"})
        .groupBy("table_name", "column_name", "code")
        .agg(count("*").alias("row_count"))
        .withColumn("looked_up", join_key)
    )
    orphans = code_counts.join(
        dimension_keys.distinct(), dimension_keys.columns, "left_anti"
    )
    return orphans.select("table_name", "column_name", "code", "row_count")


def coverage(
    sales: DataFrame, plan: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Return line counts and quantities in ``year`` by month and mart coverage ``outcome``.

    The outcome is ``unknown_product``, ``null_key`` (null region, channel or direction),
    ``unplanned`` or ``in_mart``. Each line is counted once, under the best outcome among its
    product's directions.
    """
    outcomes = ["unknown_product", "null_key", "unplanned", "in_mart"]
    group_keys = ["month", "region", "distr_chan", "product"]
    totals = (
        sales.where(in_year("sale_date", year))
        .withColumns(
            {"month": month_start("sale_date"), "product": parse_integer("material")}
        )
        .groupBy(*group_keys)
        .agg(count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    )
    directions = products.selectExpr(
        "material AS product", "matdirec AS direction", "true AS known"
    )
    planned_cells = plan.where(in_year("plan_date", year)).select(
        month_start("plan_date").alias("month"),
        "region",
        "distr_chan",
        parse_integer("matdirec").alias("direction"),
    )
    joined = totals.join(directions.distinct(), "product", "left")
    has_keys = expr(
        "region IS NOT NULL AND distr_chan IS NOT NULL AND direction IS NOT NULL"
    )
    outcome_idx = (
        when(col("planned"), 3).when(has_keys, 2).when(col("known"), 1).otherwise(0)
    )
    return (
        with_match_flag(
            joined, materialize(planned_cells.distinct(), "cells"), "planned"
        )
        .groupBy(*group_keys, "lines", "quantity")
        .agg(F.max(outcome_idx).alias("reached"))
        .groupBy("month", "reached")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_or_zero("quantity").alias("total_qty"),
        )
        .select(
            to_period("month").alias("period"),
            get(lit(outcomes), "reached").alias("outcome"),
            "line_count",
            "total_qty",
        )
    )
