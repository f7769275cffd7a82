"""Report queries that run against a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.loads.queries import product_history
from tillhouse.quality.queries import price_list_changes
from tillhouse.reports import assortment, attainment, sales, targets, trends
from tillhouse.retail import YEAR
from tillhouse.runtime.scratch import new_scratch_path
from tillhouse.sources.extracts import (
    read_extract,
    read_extracts,
    read_sales_plan_products,
)

PLANNING_MONTH = "202108"
REPRICING_MONTH = "202106"


def plan_fact_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date plan attainment per region, direction and channel."""
    return attainment.year_to_date(*read_sales_plan_products(spark, data_dir), YEAR)


def plan_fact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual plan attainment with subtotals over region, direction and channel."""
    return attainment.subtotals(*read_sales_plan_products(spark, data_dir), YEAR)


def plan_pace_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's daily month-to-date sales against its monthly plan."""
    lines, plan = read_extracts(spark, data_dir, "receipt_lines", "plan_lines")
    return attainment.daily_pace(lines, plan, YEAR)


def plan_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute error of the year's monthly plans per region and direction."""
    return attainment.planning_errors(*read_sales_plan_products(spark, data_dir), YEAR)


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich receipt lines with region name, channel name, brand and direction."""
    tables = ("receipt_lines", "sales_regions", "channels", "products")
    return sales.join_dimensions(*read_extracts(spark, data_dir, *tables))


def direction_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales per region, direction and channel, with the maximum line quantity."""
    return sales.direction_stats(
        *read_extracts(spark, data_dir, "receipt_lines", "products")
    )


def largest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 receipts by total quantity."""
    return sales.top_receipts(read_extract(spark, data_dir, "receipt_lines"), count=100)


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's daily sales for the year, zero-filling days without sales."""
    lines, regions = read_extracts(spark, data_dir, "receipt_lines", "sales_regions")
    return sales.daily_calendar(lines, regions, YEAR)


def revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue at list prices and unpriced sales totals per month, region and channel."""
    return sales.revenue(*read_extracts(spark, data_dir, "receipt_lines", "prices"))


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare March to May revenue at the stored prices and at the newly delivered prices."""
    lines = read_extract(spark, data_dir, "receipt_lines")
    return sales.compute_repricing_effect(
        lines, price_list_changes(spark, data_dir), REPRICING_MONTH
    )


def reclassified_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by product direction as of the sale date and the latest delivery."""
    lines = read_extract(spark, data_dir, "receipt_lines")
    return sales.compute_reclassified_sales(lines, product_history(spark, data_dir))


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales as a globally sorted extract and read it back with row numbers."""
    lines = read_extract(spark, data_dir, "receipt_lines")
    return sales.write_ordered_extract(lines, new_scratch_path(spark, "ordered_sales"))


def rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per region and month, with the prior month's rank."""
    lines, products = read_extracts(spark, data_dir, "receipt_lines", "products")
    return assortment.monthly_top_products(lines, products, count=10)


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each region's products as A, B or C by their share of the year's units."""
    return assortment.abc_by_region(
        read_extract(spark, data_dir, "receipt_lines"), YEAR
    )


def unsold_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return priced products unsold in their region and channel in August's trailing window."""
    prices, lines = read_extracts(spark, data_dir, "prices", "receipt_lines")
    return assortment.idle_listings(prices, lines, PLANNING_MONTH)


def plan_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate August's plan to products in whole units, in proportion to recent sales."""
    return targets.allocate_plan(
        *read_sales_plan_products(spark, data_dir), PLANNING_MONTH
    )


def plan_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit product targets to August's plan totals per region and per direction."""
    return targets.balance_plan(
        *read_sales_plan_products(spark, data_dir), PLANNING_MONTH
    )


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each region's monthly year-over-year growth into new, lost and continuing products."""
    return trends.growth_bridge(
        read_extract(spark, data_dir, "receipt_lines"), f"{YEAR}12"
    )


def xyz_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each region's products as X, Y or Z by the variability of their monthly sales."""
    return trends.xyz_by_region(read_extract(spark, data_dir, "receipt_lines"), YEAR)


def suspected_stock_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's date ranges in which a regularly sold product had no sales in a region."""
    return trends.stock_outs(read_extract(spark, data_dir, "receipt_lines"), YEAR)


def bestseller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's bestsellers with the runs of consecutive months they ranked first."""
    return trends.bestseller_spells(
        *read_extracts(spark, data_dir, "receipt_lines", "products")
    )
