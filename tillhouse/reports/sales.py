"""Sales reports by product, region and period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count_distinct,
    dayofyear,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.numbers import to_decimal, parse_integer, sum_or_zero
from tillhouse.functions.periods import Month, in_range, in_year, month_start, to_period
from tillhouse.loads.history import join_as_of
from tillhouse.marts.products import listings
from tillhouse.marts.trailing import get_trailing_window
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import read_with_row_numbers, write_sorted
from tillhouse.runtime.tasks import small_tasks, estimate_shuffle_partitions

EXTRACT_ORDER = (
    "region",
    "material",
    "distr_chan",
    "sale_date",
    "check_nm",
    "check_pos",
    "quantity",
)


def join_dimensions(
    sales: DataFrame, regions: DataFrame, channels: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich sales with region, channel and product attributes, returning one row per match."""
    product_attributes = products.select(
        col("material").alias("product"), "brand", "matdirec"
    )
    region_names = regions.select("region", col("txt").alias("region_name"))
    channel_names = channels.select("distr_chan", col("txtsh").alias("channel_name"))
    return (
        sales.withColumn("product", parse_integer("material"))
        .transform(join_lookup, region_names, ["region"])
        .transform(join_lookup, channel_names, ["distr_chan"])
        .transform(join_lookup, product_attributes, ["product"])
        .select(*sales.columns, "region_name", "channel_name", "brand", "matdirec")
    )


def direction_stats(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate quantities and line and receipt counts by month, region, direction and channel."""
    dated_sales = sales.dropna(subset="sale_date").withColumn(
        "product", parse_integer("material")
    )
    return (
        join_lookup(
            dated_sales.drop("material", "check_pos"), listings(products), ["product"]
        )
        .groupBy(
            month_start("sale_date").alias("period"),
            "region",
            col("direction").alias("matdirec"),
            "distr_chan",
        )
        .agg(
            F.sum(col("quantity") * col("listings")).alias("sum_fact"),
            F.max("quantity").alias("max_fact"),
            F.sum("listings").alias("line_count"),
            count_distinct("check_nm").alias("receipt_count"),
        )
        .withColumn("period", to_period("period"))
    )


def top_receipts(sales: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` receipts by total quantity, with their rank in ``place``.

    Ties are broken by receipt number.
    """
    top_n = (
        sales.groupBy("check_nm")
        .agg(
            sum_or_zero("quantity").alias("total_qty"),
            F.count("*").alias("line_count"),
            F.min("sale_date").alias("first_date"),
        )
        .orderBy(desc("total_qty"), "check_nm")
        .limit(count)
    )
    sorted_receipts = sort_array(
        collect_list(struct(-col("total_qty"), *top_n.columns))
    )
    return (
        top_n.agg(sorted_receipts.alias("receipts"))
        .select(posexplode("receipts").alias("index", "receipt"))
        .select(
            (col("index") + 1).alias("place"),
            *(f"receipt.{name}" for name in top_n.columns),
        )
    )


def daily_calendar(sales: DataFrame, regions: DataFrame, year: int) -> DataFrame:
    """Return a year's daily line counts and quantities for each of ``regions``, zero-filled."""
    year_dates = sequence(lit(date(year, 1, 1)), lit(date(year, 12, 31)))
    distinct_regions = regions.select("region").dropna().distinct()
    date_spine = distinct_regions.withColumn("sale_date", explode(year_dates))
    daily_sales = (
        sales.where(in_year("sale_date", year))
        .groupBy("region", "sale_date")
        .agg(F.count("*").alias("line_count"), F.sum("quantity").alias("total_qty"))
    )
    return (
        date_spine.join(daily_sales, ["region", "sale_date"], "left")
        .fillna(0, ["line_count", "total_qty"])
        .withColumn("day_no", dayofyear("sale_date"))
        .select("region", "day_no", "sale_date", "line_count", "total_qty")
    )


def revenue(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute list-price revenue and unpriced volume by month, region and channel.

    If a product has several prices in one region and channel, the highest is used. Sales are
    pre-aggregated by month and product to avoid skew in the join with prices.
    """
    join_keys = ["product", "region", "distr_chan"]
    list_prices = (
        prices.withColumnRenamed("material", "product")
        .groupBy(*join_keys)
        .agg(F.max("price").alias("price"))
    )
    monthly_sales = (
        sales.groupBy(
            month_start("sale_date").alias("period"), "region", "distr_chan", "material"
        )
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))
        .withColumn("product", parse_integer("material"))
    )
    is_unpriced = col("price").isNull()
    return (
        monthly_sales.join(list_prices, join_keys, "left")
        .groupBy("period", "region", "distr_chan")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_or_zero(when(is_unpriced, col("lines"))).alias("unpriced_lines"),
            sum_or_zero(when(is_unpriced, col("quantity"))).alias("unpriced_qty"),
            sum_or_zero(to_decimal("quantity") * col("price"))
            .cast("decimal(38,0)")
            .alias("revenue"),
        )
        .withColumn("period", to_period("period"))
    )


def compute_repricing_effect(
    sales: DataFrame, changes: DataFrame, month: Month | str
) -> DataFrame:
    """Compare revenue at old and new prices, using sales from the three months before ``month``.

    ``changes`` comes from :func:`tillhouse.quality.differences.diff_prices`. Returns one row per
    region, channel and change kind. Quantities are held constant, and a null price adds no revenue.
    """
    window = get_trailing_window(month, include_first_day=False)
    trailing_sales = (
        sales.where(in_range("sale_date", window.start, window.end))
        .groupBy(parse_integer("material").alias("material"), "region", "distr_chan")
        .agg(F.sum("quantity").alias("quantity"))
    )

    def sum_revenue(price_col: str) -> Column:
        return sum_or_zero(to_decimal("quantity") * col(price_col)).cast(
            "decimal(38,0)"
        )

    return (
        changes.join(trailing_sales, ["material", "region", "distr_chan"], "left")
        .groupBy("region", "distr_chan", "change_kind")
        .agg(
            F.count("*").alias("listings"),
            sum_or_zero("quantity").alias("total_qty"),
            sum_revenue("old_price").alias("old_revenue"),
            sum_revenue("new_price").alias("new_revenue"),
        )
    )


def compute_reclassified_sales(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate monthly sales by product direction as of the sale date and by current direction.

    The marts attribute all sales to the current direction, so rows where the two differ show what
    rebuilding past marts would reclassify. ``listed_then`` is false if the product has no history
    record valid on the sale date, or if the date or product is null.
    """
    daily_sales = sales.groupBy(
        "sale_date", parse_integer("material").alias("material")
    ).agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    current_directions = history.where("valid_to IS NULL").selectExpr(
        "material", "matdirec AS direction_now"
    )
    return (
        join_as_of(daily_sales, history, ["material"], "sale_date")
        .join(current_directions, "material", "left")
        .groupBy(
            to_period("sale_date").alias("period"),
            col("valid_from").isNotNull().alias("listed_then"),
            col("matdirec").alias("direction_then"),
            "direction_now",
        )
        .agg(
            F.sum("lines").alias("line_count"),
            sum_or_zero("quantity").alias("total_qty"),
        )
    )


def write_ordered_extract(sales: DataFrame, path: str) -> DataFrame:
    """Write the sales globally sorted, nulls last, and read them back with a ``row_no`` column."""
    sort_order = [asc_nulls_last(column) for column in EXTRACT_ORDER]
    with small_tasks(sales):
        write_sorted(sales, sort_order, path, estimate_shuffle_partitions(sales))
    return read_with_row_numbers(sales.sparkSession, path, sales.schema, "row_no")
