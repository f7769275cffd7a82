"""Queries that build marts from an extract directory in a temporary warehouse and read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import retail
from tillhouse.audit.log import AuditLog
from tillhouse.functions.periods import months_in_year
from tillhouse.marts import headers, serving, trailing
from tillhouse.marts.labels import VIEW_LABELS
from tillhouse.marts.plan_fact import plan_fact, build_plan_fact_across_years
from tillhouse.marts.stored import get_mart_name, write_marts
from tillhouse.marts.table_function import call_mart_function, register_mart_function
from tillhouse.marts.view import (
    LABELLED_VIEW_NAME,
    VIEW_NAME,
    publish_labelled_view,
    publish_view,
)
from tillhouse.operators.joins import union_all
from tillhouse.runtime.parallel import run_in_parallel
from tillhouse.runtime.scratch import new_scratch_path
from tillhouse.sources.extracts import (
    read_extract,
    extract_as_remote_table,
    read_sales_plan_products,
)
from tillhouse.sources.remote import RemoteTable
from tillhouse.warehouse import Table, Warehouse

REPORTING_MONTH = "202105"
SERVING_MONTH = "202102"
TRAILING_MONTH = "202108"


def plan_fact_mart(
    spark: SparkSession, data_dir: str, month: str = REPORTING_MONTH
) -> DataFrame:
    """Return a month's plan versus actual by region, direction and channel, with the bestseller."""
    return _build_mart_table(Warehouse.temporary(spark), data_dir, month).read()


def plan_fact_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plan versus actual for May, aggregated across all years."""
    return build_plan_fact_across_years(
        *read_sales_plan_products(spark, data_dir), month_number=5
    )


def plan_fact_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return May's plan versus actual, including unplanned sales and regions without sales."""
    inputs = read_sales_plan_products(spark, data_dir)
    return plan_fact(*inputs, [REPORTING_MONTH], keep_unmatched=True).drop("period")


def plan_fact_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return May's reporting view, with dimension names and the bestseller's regional prices."""
    return _build_warehouse_with_view(spark, data_dir).read_view(VIEW_NAME)


def plan_fact_view_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return May's reporting view with the bestseller's price in each row's own channel."""
    return _build_warehouse_with_view(spark, data_dir, price_by_channel=True).read_view(
        VIEW_NAME
    )


def plan_fact_view_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return May's reporting view with the Russian column labels that its consumers expect."""
    warehouse = _build_warehouse_with_view(spark, data_dir)
    publish_labelled_view(warehouse)
    return warehouse.read_view(LABELLED_VIEW_NAME)


def mart_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the February and December marts by calling the SQL table function for each."""
    register_mart_function(*read_sales_plan_products(spark, data_dir))
    return union_all(call_mart_function(spark, month) for month in ("202102", "202112"))


def trailing_sales_mart(
    spark: SparkSession, data_dir: str, month: str = TRAILING_MONTH
) -> DataFrame:
    """Return trailing three-month units and receipt counts per region, product and channel."""
    warehouse = Warehouse.temporary(spark)
    trailing.write_trailing_sales(
        warehouse, month, read_extract(spark, data_dir, "receipt_lines")
    )
    return warehouse.table(trailing.TRAILING_TABLE).read()


def trailing_sales_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing sales for every month of the year."""
    sales = read_extract(spark, data_dir, "receipt_lines")
    return trailing.compute_trailing_sales_by_month(sales, months_in_year(retail.YEAR))


def receipt_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per receipt, read from the table bucketed by receipt number."""
    warehouse = Warehouse.temporary(spark)
    headers.write_receipt_headers(
        warehouse, read_extract(spark, data_dir, "receipt_lines")
    )
    return warehouse.table(headers.HEADERS_TABLE).read_bucketed()


def correction_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed's receipt correction counts and maximum delay per month and region."""
    changes = read_extract(spark, data_dir, "receipt_changes")
    return headers.compute_monthly_corrections(
        receipt_headers(spark, data_dir), changes
    )


def serving_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return February's mart from the serving table, cast and sorted for dashboards."""
    mart = _build_mart_table(Warehouse.temporary(spark), data_dir, SERVING_MONTH)
    return serving.read_serving_table(serving.write_serving_table(mart))


def sharded_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write February's mart to four shards and read them back as one table."""
    mart = _build_mart_table(Warehouse.temporary(spark), data_dir, SERVING_MONTH)
    return serving.read_shards(serving.write_sharded_table(mart, shards=4))


def publish_serving_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard view from a remote warehouse and return it with internal column names.

    Parquet files simulate the remote warehouse: the extracts and February's mart built from them.
    """
    path = new_scratch_path(spark, "remote_mart")
    mart_df = plan_fact(*read_sales_plan_products(spark, data_dir), [SERVING_MONTH])
    mart_df.drop("period").write.parquet(path)
    remote_tables = {
        name: extract_as_remote_table(data_dir, name) for name in retail.DIMENSIONS
    }
    remote_tables[get_mart_name(SERVING_MONTH)] = RemoteTable.parquet(path)
    serving_warehouse = Warehouse.temporary(spark)
    serving.publish_remote_mart(
        serving_warehouse, remote_tables.__getitem__, SERVING_MONTH
    )
    return serving_warehouse.sql(f"SELECT * FROM {{{LABELLED_VIEW_NAME}}}").toDF(
        *VIEW_LABELS
    )


def _build_mart_table(warehouse: Warehouse, data_dir: str, month: str) -> Table:
    write_marts(
        AuditLog(warehouse),
        [month],
        *read_sales_plan_products(warehouse.spark, data_dir),
    )
    return warehouse.table(get_mart_name(month))


def _build_warehouse_with_view(
    spark: SparkSession, data_dir: str, price_by_channel: bool = False
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)

    def write_table(name: str) -> Table:
        if name not in retail.DIMENSIONS:
            return _build_mart_table(warehouse, data_dir, REPORTING_MONTH)
        return warehouse.store(
            name, retail.DIMENSIONS[name], read_extract(spark, data_dir, name)
        )

    run_in_parallel(
        spark, write_table, [get_mart_name(REPORTING_MONTH), *retail.DIMENSIONS]
    )
    publish_view(warehouse, REPORTING_MONTH, price_by_channel=price_by_channel)
    return warehouse
