"""Run each load from a directory of extracts into a temporary warehouse and return the result.

Database loads accept a ``source``, such as ``RemoteTable.jdbc(...)``. If it is omitted, the
table's extract is used instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse import retail
from tillhouse.loads.from_files import append_conforming_lines
from tillhouse.loads.from_remote import (
    overwrite_changed_months,
    overwrite_from_remote,
    overwrite_month_range,
)
from tillhouse.loads.gate import (
    QUARANTINE,
    append_placeholder_products,
    validate_and_append,
)
from tillhouse.loads.history import apply_deliveries, build_history_spec
from tillhouse.loads.repair import repair_codes
from tillhouse.loads.upsert import merge_changes
from tillhouse.operators.joins import union_all
from tillhouse.sources.extracts import (
    RELOADED_MONTHS,
    read_extract,
    read_extracts,
    extract_as_remote_table,
    load_extract_table,
    create_warehouse_from_extracts,
)
from tillhouse.sources.remote import RemoteTable
from tillhouse.warehouse import PART_ID, BatchId, Warehouse
from tillhouse.warehouse.maintenance import list_partitions


def load_full_jdbc(
    spark: SparkSession, data_dir: str, source: RemoteTable | None = None
) -> DataFrame:
    """Overwrite a receipt table seeded from the partial extract with the full remote table."""
    receipts = load_extract_table(spark, data_dir, "receipt_reload")
    overwrite_from_remote(
        receipts, source or extract_as_remote_table(data_dir, "receipt_lines")
    )
    return receipts.read_placed()


def load_delta_partition(
    spark: SparkSession, data_dir: str, source: RemoteTable | None = None
) -> DataFrame:
    """Overwrite the May partition from the remote table to pick up late and corrected sales."""
    receipts = load_extract_table(spark, data_dir, "receipt_lines")
    source = source or extract_as_remote_table(data_dir, "receipt_reload")
    overwrite_month_range(receipts, source, date(2021, 5, 1), date(2021, 6, 1))
    return receipts.read_placed()


def load_delta_month_range(
    spark: SparkSession, data_dir: str, source: RemoteTable | None = None
) -> DataFrame:
    """Overwrite May to July, and return each partition's row count before and after."""
    receipts = load_extract_table(spark, data_dir, "receipt_lines")
    counts_before = list_partitions(receipts).select(
        PART_ID, col("row_count").alias("rows_before")
    )
    source = source or extract_as_remote_table(data_dir, "receipt_reload")
    result = overwrite_month_range(
        receipts, source, date(2021, 5, 17), date(2021, 8, 9)
    )
    return counts_before.join(
        list_partitions(receipts, qty_after="quantity"), PART_ID
    ).select(
        PART_ID,
        col(PART_ID).isin(*map(str, result.months)).alias("replaced"),
        "rows_before",
        col("row_count").alias("rows_after"),
        "qty_after",
    )


def load_differing_months(
    spark: SparkSession, data_dir: str, source: RemoteTable | None = None
) -> DataFrame:
    """Reload each of May and June if it differs from the remote table, and list the partitions."""
    receipts = load_extract_table(spark, data_dir, "receipt_lines")
    source = source or extract_as_remote_table(data_dir, "receipt_reload")
    replaced = [
        str(month)
        for month in overwrite_changed_months(receipts, source, RELOADED_MONTHS)
    ]
    return list_partitions(receipts, total_qty="quantity").select(
        PART_ID, col(PART_ID).isin(replaced).alias("replaced"), "row_count", "total_qty"
    )


def load_delta_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest change for each receipt line into the receipt table."""
    receipts = load_extract_table(spark, data_dir, "receipt_lines")
    merge_changes(
        receipts, read_extract(spark, data_dir, "receipt_changes"), retail.RECEIPT_KEY
    )
    return receipts.read_placed()


def repair_fact_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the region, product and direction codes in both fact tables; return their union."""
    warehouse = create_warehouse_from_extracts(
        spark, data_dir, *retail.FACTS, "sales_regions"
    )
    repair_codes(warehouse)
    renames = dict(
        sale_date="fact_date", plan_date="fact_date", material="code", matdirec="code"
    )
    return union_all(
        table.read()
        .selectExpr(f"'{table.name}' AS table_name", "*")
        .withColumnsRenamed(renames)
        for table in map(warehouse.table, retail.FACTS)
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price lines that match the table schema, and return the rejects with reasons."""
    prices = Warehouse.temporary(spark).create_table("prices", retail.DELIVERED_PRICES)
    return append_conforming_lines(prices, read_extract(spark, data_dir, "price_csv"))


def validated_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the receipt lines, and return the quarantined rows."""
    warehouse = Warehouse.temporary(spark)
    receipts = warehouse.create_table("receipt_lines", retail.RECEIPTS)
    quarantine = warehouse.create_table("receipt_quarantine", QUARANTINE)
    table_names = ("receipt_lines", "sales_regions", "channels", "products")
    inputs = read_extracts(spark, data_dir, *table_names)
    validate_and_append(receipts, quarantine, *inputs, batch=BatchId("extract", 1))
    return quarantine.read()


def placeholder_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table with a placeholder added for each sold product missing from it."""
    products = load_extract_table(spark, data_dir, "products")
    append_placeholder_products(
        products, read_extract(spark, data_dir, "receipt_lines")
    )
    return products.read()


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD Type 2 product history from the delivered product snapshots."""
    spec = build_history_spec(retail.DELIVERED_PRODUCTS)
    history = Warehouse.temporary(spark).create_table("product_history", spec)
    apply_deliveries(
        history, read_extract(spark, data_dir, "product_csv"), key=["material"]
    )
    return history.read()
