"""Data quality queries that run against a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse import retail
from tillhouse.functions.periods import in_months
from tillhouse.marts.plan_fact import plan_fact
from tillhouse.operators.joins import union_all
from tillhouse.quality import differences, duplicates, integrity, plausibility, skew
from tillhouse.quality.profile import profile_columns
from tillhouse.sources.csv_records import parse_lines, filter_valid_records
from tillhouse.sources.extracts import (
    RELOADED_MONTHS,
    read_extract,
    read_extracts,
    read_sales_plan_products,
)


def filter_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's receipt lines that need manual review."""
    sales = read_extract(spark, data_dir, "receipt_lines")
    return integrity.find_suspicious_lines(
        sales, retail.YEAR, region_checking_returns="R001"
    )


def orphan_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact and price list foreign keys that have no matching dimension row."""
    tables = (
        "receipt_lines",
        "plan_lines",
        "prices",
        "sales_regions",
        "channels",
        "products",
    )
    return integrity.orphan_codes(*read_extracts(spark, data_dir, *tables))


def mart_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales included in the plan-versus-actual mart, and exclusions by reason."""
    return integrity.coverage(*read_sales_plan_products(spark, data_dir), retail.YEAR)


def dedupe_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by receipt position, keeping the latest date and then the largest quantity."""
    sales = read_extract(spark, data_dir, "receipt_lines")
    return duplicates.deduplicate_by_key(
        sales, retail.RECEIPT_KEY, ["sale_date", "quantity"]
    )


def receipt_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each receipt's content to detect duplicates posted under different receipt numbers."""
    return duplicates.fingerprint_receipts(
        read_extract(spark, data_dir, "receipt_lines")
    )


def reload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored sales with the reload extract by day and region."""
    return differences.reconcile_days(*_read_stored_and_reloaded(spark, data_dir))


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipt positions that the reload extract would insert, delete or update."""
    return differences.diff_receipt_lines(*_read_stored_and_reloaded(spark, data_dir))


def price_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the stored price list against the valid records of the latest delivery."""
    prices, lines = read_extracts(spark, data_dir, "prices", "price_csv")
    latest = lines.where(
        col("delivered_on") == lines.agg(F.max("delivered_on")).first()[0]
    )
    delivered_prices = filter_valid_records(
        parse_lines(latest, retail.DELIVERED_PRICES)
    )
    return differences.diff_prices(prices, delivered_prices)


def mart_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the May and June mart rows that the reload extract would restate."""
    stored, plan, products = read_sales_plan_products(spark, data_dir)
    reloaded = read_extract(spark, data_dir, "receipt_reload")
    return differences.diff_marts(
        *(
            plan_fact(sales, plan, products, RELOADED_MONTHS)
            for sales in (stored, reloaded)
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, min, max and max length for each column of the six warehouse tables."""
    return union_all(
        profile_columns(read_extract(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in retail.TABLES
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices more than three times above or below the product's median."""
    return plausibility.outlying_prices(read_extract(spark, data_dir, "prices"))


def excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose cumulative returns exceeded cumulative sales in a region."""
    return plausibility.uncovered_returns(
        read_extract(spark, data_dir, "receipt_lines")
    )


def skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew of sales across eight segments for each candidate distribution key."""
    candidate_keys = ["check_nm", "material", "region", "distr_chan", "sale_date"]
    sales = read_extract(spark, data_dir, "receipt_lines")
    return skew.measure_distribution_skew(sales, candidate_keys, segments=8)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products, regions and receipts account for at least 1% of all lines."""
    sales = read_extract(spark, data_dir, "receipt_lines")
    return skew.find_hot_keys(sales, ["material", "region", "check_nm"], share=0.01)


def _read_stored_and_reloaded(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    extracts = read_extracts(spark, data_dir, "receipt_lines", "receipt_reload")
    return [df.where(in_months("sale_date", RELOADED_MONTHS)) for df in extracts]
