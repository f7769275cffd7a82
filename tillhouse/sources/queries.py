"""Queries that run the sources and sinks against a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse import retail
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.periods import months_in_year
from tillhouse.operators.joins import union_all
from tillhouse.reports.assortment import compute_price_ranges
from tillhouse.runtime.literals import create_local_df
from tillhouse.runtime.parallel import run_in_parallel
from tillhouse.runtime.scratch import new_scratch_path
from tillhouse.sources.csv_files import export_csv
from tillhouse.sources.extracts import read_extract, extract_as_remote_table
from tillhouse.sources.federation import Federation
from tillhouse.sources.remote import RemoteTable, build_date_slice_predicates


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export prices and products as CSV and return the raw records that were written."""

    def export_and_read_back(name: str) -> DataFrame:
        files = export_csv(
            read_extract(spark, data_dir, name), new_scratch_path(spark, name)
        )
        return files.records(spark).selectExpr(
            f"'{name}' AS table_name", "raw_line AS record"
        )

    return union_all(
        run_in_parallel(spark, export_and_read_back, ["prices", "products"]).values()
    )


def jdbc_partitioned_scan(
    spark: SparkSession, data_dir: str, source: RemoteTable | None = None
) -> DataFrame:
    """Read remote sales in monthly slices and aggregate each slice, including empty ones.

    If no ``source`` (e.g. ``RemoteTable.jdbc(...)``) is given, the extract is read instead.
    """
    source = source or extract_as_remote_table(data_dir, "receipt_lines")
    slices = build_date_slice_predicates("sale_date", months_in_year(retail.YEAR))
    slice_stats = (
        source.read_slices(spark, retail.RECEIPTS, slices)
        .groupBy("slice_name")
        .agg(
            count("*").alias("row_count"),
            sum_or_zero("quantity").alias("total_qty"),
            F.min("sale_date").alias("min_date"),
            F.max("sale_date").alias("max_date"),
        )
    )
    slice_names = create_local_df(spark, zip(slices), "slice_name string")
    return slice_names.join(slice_stats, "slice_name", "left").fillna(0)


def federated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price ranges by region, channel and direction from federated dimension tables."""
    federation = Federation(spark)
    for name, spec in retail.DASHBOARD_DIMENSIONS.items():
        federation.expose(
            f"remote_{name}", extract_as_remote_table(data_dir, name), spec
        )
    table_names = ("prices", "products", "sales_regions", "channels")
    return compute_price_ranges(
        *(spark.table(f"remote_{name}") for name in table_names)
    )
