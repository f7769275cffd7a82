"""Basket analysis, sketch and sampling queries over a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse import retail
from tillhouse.analytics import sketches
from tillhouse.analytics.baskets import affinity_groups, frequent_sets, pairs_with_lift
from tillhouse.analytics.sampling import sample_receipts
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.periods import months_in_year
from tillhouse.sources.extracts import read_extract
from tillhouse.warehouse import Warehouse


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five receipts, with their lift."""
    return pairs_with_lift(read_extract(spark, data_dir, "receipt_lines"))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of two to four products that appear in at least ten receipts."""
    return frequent_sets(read_extract(spark, data_dir, "receipt_lines"))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products transitively linked by 3+ shared receipts and Jaccard similarity >= 0.1."""
    return affinity_groups(read_extract(spark, data_dir, "receipt_lines"))


def approx_trailing_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate distinct receipts per trailing window from them alone."""
    daily_sketches = sketches.build_daily_receipt_sketches(
        read_extract(spark, data_dir, "receipt_lines")
    )
    table = Warehouse.temporary(spark).store(
        "daily_receipts", sketches.DAILY_SKETCH_SPEC, daily_sketches
    )
    return sketches.estimate_trailing_receipts(
        table.read(), months_in_year(retail.YEAR)
    )


def approx_receipt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of receipt size per region and channel."""
    return sketches.receipt_size_quantiles(
        read_extract(spark, data_dir, "receipt_lines")
    )


def receipt_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a deterministic 10% sample of whole receipts and return totals per stored receipt."""
    sample_df = sample_receipts(
        read_extract(spark, data_dir, "receipt_lines"), fraction=0.1
    )
    stored_df = (
        Warehouse.temporary(spark)
        .store("receipt_lines", retail.RECEIPTS, sample_df)
        .read()
    )
    return stored_df.groupBy("check_nm").agg(
        count("*").alias("line_count"), sum_or_zero("quantity").alias("total_qty")
    )
