"""Queries that run warehouse pipelines against a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse import retail
from tillhouse.functions.periods import months_in_year
from tillhouse.marts.stored import INPUT_TABLES, read_marts
from tillhouse.plans.incremental import upsert_and_rebuild_marts, rebuild_stale_marts
from tillhouse.sources.extracts import read_extract, create_warehouse_from_extracts


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the year's marts, upsert the change feed and return the marts with a rebuilt flag."""
    warehouse = create_warehouse_from_extracts(spark, data_dir, *INPUT_TABLES)
    months = months_in_year(retail.YEAR)
    rebuild_stale_marts(warehouse, months)
    rebuilt_months = upsert_and_rebuild_marts(
        warehouse, read_extract(spark, data_dir, "receipt_changes"), months
    )
    was_rebuilt = col("period").isin([str(month) for month in rebuilt_months])
    return read_marts(warehouse, months).withColumn("rebuilt", was_rebuilt)
