"""Receipt headers: one row per receipt, bucketed for joins on the receipt number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, greatest, lit

from tillhouse.audit.log import AuditLog, Step
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.periods import month_start, to_period
from tillhouse.runtime.sizing import get_shuffle_partitions
from tillhouse.warehouse import TableSpec, Warehouse

HEADERS_TABLE = "receipt_headers"
HEADERS = TableSpec.of(
    check_nm="string",
    region="string",
    first_date="date",
    last_date="date",
    line_count="bigint",
    sold_qty="bigint",
    returned_qty="bigint",
).having(primary_key=("check_nm",))


def build_receipt_headers(sales: DataFrame) -> DataFrame:
    """Return each receipt's minimum region, date range, line count, and units sold and returned."""
    quantity = col("quantity").cast("bigint")
    return sales.groupBy("check_nm").agg(
        F.min("region").alias("region"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        count("*").alias("line_count"),
        F.sum(greatest(quantity, lit(0))).alias("sold_qty"),
        F.sum(greatest(-quantity, lit(0))).alias("returned_qty"),
    )


def write_receipt_headers(warehouse: Warehouse, sales: DataFrame) -> int:
    """Overwrite the headers table as an audit-logged step and return the row count.

    The bucket count equals the number of shuffle partitions, so a join input that was grouped by
    receipt is already co-partitioned with the table.
    """
    spec = HEADERS.having(buckets=get_shuffle_partitions(warehouse.spark))
    table = warehouse.create_table(HEADERS_TABLE, spec)
    headers_df = build_receipt_headers(sales)
    step = Step(f"build {HEADERS_TABLE}", f"{HEADERS_TABLE} build")
    return AuditLog(warehouse).run_step(
        step, lambda: table.overwrite(headers_df, spec=spec)
    )


def compute_monthly_corrections(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Count corrected receipts per region and month of the receipt's ``first_date``.

    Redelivered changes are counted once. ``longest_delay_days`` is the maximum lag from
    ``first_date`` to a change's arrival, which shows how long a month must stay open for reloads.
    """
    corrections_df = changes.groupBy("check_nm").agg(
        count_distinct("change_id").alias("changes"),
        F.max(col("arrived_at").cast("date")).alias("last_arrival"),
    )
    return (
        headers.join(corrections_df, "check_nm", "left")
        .groupBy(month_start("first_date").alias("period"), "region")
        .agg(
            count("*").alias("receipts"),
            count("changes").alias("corrected_receipts"),
            sum_or_zero("changes").alias("changes"),
            F.max(datediff("last_arrival", "first_date")).alias("longest_delay_days"),
        )
        .withColumn("period", to_period("period"))
    )
