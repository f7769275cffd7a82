"""Readers for a folder of Parquet extracts, with one ``<table>.parquet`` per source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import retail
from tillhouse.runtime.parallel import run_in_parallel
from tillhouse.sources.remote import RemoteTable
from tillhouse.warehouse import Table, TableSpec, Warehouse

EXTRACT_SPECS = {
    **retail.FACTS,
    **retail.DIMENSIONS,
    "receipt_reload": retail.RECEIPTS,
    "receipt_changes": retail.RECEIPT_CHANGES,
    "product_csv": retail.DELIVERED_LINES,
    "price_csv": retail.DELIVERED_LINES,
    "load_logs": retail.AUDIT_LOG,
    "log_calls": retail.LOG_CALLS,
}

# Months covered by ``receipt_reload``, a later extract of the receipt lines.
RELOADED_MONTHS = ("202105", "202106")


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract with its declared schema."""
    return spark.read.schema(EXTRACT_SPECS[name].ddl).parquet(
        _extract_path(data_dir, name)
    )


def read_extracts(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_extract(spark, data_dir, name) for name in names]


def read_sales_plan_products(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the three extracts required by every plan-versus-sales comparison."""
    return read_extracts(spark, data_dir, "receipt_lines", "plan_lines", "products")


def extract_as_remote_table(data_dir: str, name: str) -> RemoteTable:
    """Wrap an extract as a stand-in for the remote table it was taken from."""
    return RemoteTable.parquet(_extract_path(data_dir, name))


def load_extract_table(
    spark: SparkSession, data_dir: str, name: str, spec: TableSpec | None = None
) -> Table:
    """Load an extract into a temporary warehouse table, using ``spec`` or the extract's default."""
    df = read_extract(spark, data_dir, name)
    return Warehouse.temporary(spark).store(name, spec or EXTRACT_SPECS[name], df)


def create_warehouse_from_extracts(
    spark: SparkSession, data_dir: str, *names: str
) -> Warehouse:
    """Create a temporary warehouse with a table for each named extract."""
    warehouse = Warehouse.temporary(spark)

    def load_table(name: str) -> Table:
        return warehouse.store(
            name, EXTRACT_SPECS[name], read_extract(spark, data_dir, name)
        )

    run_in_parallel(spark, load_table, names)
    return warehouse


def _extract_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
