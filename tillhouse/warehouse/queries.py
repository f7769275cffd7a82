"""Example queries that apply table layouts, constraints and maintenance to source extracts."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse import retail
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.periods import in_year, months_in_year
from tillhouse.operators.joins import union_all
from tillhouse.runtime.literals import create_local_df
from tillhouse.runtime.parallel import run_in_parallel
from tillhouse.sources.extracts import (
    read_extract,
    load_extract_table,
    create_warehouse_from_extracts,
)
from tillhouse.warehouse import (
    DEFAULT_PARTITION,
    PART_ID,
    SEGMENT,
    Distribution,
    LoadRefused,
    Range,
    RangePartitioning,
    Table,
    TableSpec,
    Warehouse,
    constraints,
)
from tillhouse.warehouse.archive import archive_before, get_archive_table
from tillhouse.warehouse.maintenance import (
    list_partitions,
    split_months_from_default,
    split_default,
)
from tillhouse.warehouse.sequences import IdSequence

NUM_SEGMENTS = 8

RECEIPT_IDS = TableSpec.of(receipt_id="bigint", check_nm="string", batch="int")

logger = logging.getLogger(__name__)


def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row counts after every stage of its lifecycle.

    The stages are: create, load, clone the schema, copy the rows, truncate, and drop the clone.
    """
    warehouse = Warehouse.temporary(spark)

    def run_lifecycle(name: str) -> DataFrame:
        table = warehouse.table(name)
        clone = warehouse.table(f"{name}_twin")
        stages = (
            lambda: warehouse.create_table(name, retail.TABLES[name]),
            lambda: table.append(read_extract(spark, data_dir, name)),
            lambda: warehouse.create_table_like(clone.name, table),
            lambda: clone.append(table.read()),
            table.truncate,
            lambda: warehouse.drop(clone.name),
        )
        snapshots = []
        for number, stage in enumerate(stages, 1):
            stage()
            snapshots.append(
                _snapshot_row_counts(table, clone).withColumn("stage", lit(number))
            )
        return union_all(snapshots)

    return (
        union_all(run_in_parallel(spark, run_lifecycle, retail.TABLES).values())
        .groupBy("table_name", "stage", "column_names")
        .agg(
            F.sum("table_rows").alias("table_rows"),
            F.sum("twin_rows").alias("twin_rows"),
        )
        .select("table_name", "stage", "table_rows", "twin_rows", "column_names")
    )


def partition_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the plan into a table with twelve monthly partitions and no default partition.

    Tries to append the full plan, then appends only the target year's rows. Returns totals per
    partition, plus a ``refused`` row for the plan rows that match no partition.
    """
    partitioning = RangePartitioning.monthly(
        "plan_date", months_in_year(retail.YEAR), default=None
    )
    spec = retail.PLAN.having(partitioning=partitioning)
    table = Warehouse.temporary(spark).create_table("plan_lines", spec)
    plan = read_extract(spark, data_dir, "plan_lines")
    _try_append(table, plan)
    table.append(plan.where(in_year("plan_date", retail.YEAR)))
    rejected = constraints.find_unroutable_rows(plan, spec).agg(
        lit("refused").alias(PART_ID),
        count("*").alias("row_count"),
        sum_or_zero("quantity").alias("total_qty"),
    )
    return (
        list_partitions(table, total_qty="quantity")
        .select(*rejected.columns)
        .union(rejected)
    )


def partition_by_int_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices range-partitioned from 0 to 1000 in steps of 100, with a default partition."""
    spec = retail.PRICES.having(
        partitioning=RangePartitioning.stepped("price", 0, 1000, 100)
    )
    return load_extract_table(spark, data_dir, "prices", spec).read_placed()


def partition_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices list-partitioned by region, with a default partition for unlisted regions."""
    return load_extract_table(spark, data_dir, "prices").read_placed()


def partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan rows for May, scanning only that partition."""
    return load_extract_table(spark, data_dir, "plan_lines").read(["202105"])


def default_partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales outside the declared months, scanning only the default partition."""
    return load_extract_table(spark, data_dir, "receipt_lines").read(
        [DEFAULT_PARTITION]
    )


def sql_date_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query sales for three date ranges in SQL, with partition pruning."""
    warehouse = create_warehouse_from_extracts(spark, data_dir, "receipt_lines")
    ranges = {
        "month": (date(2021, 5, 1), date(2021, 5, 31)),
        "trailing": (date(2021, 5, 1), date(2021, 8, 1)),
        "year_turn": (date(2020, 11, 1), date(2021, 2, 1)),
    }
    query = "SELECT :name AS range_name, * EXCEPT (part_id) FROM {receipt_lines}(:first, :last)"
    return union_all(
        warehouse.sql(query, name=name, first=start_date, last=end_date)
        for name, (start_date, end_date) in ranges.items()
    )


def archive_old_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive sales before February, then before April; return each row's table and partition."""
    live_table = load_extract_table(spark, data_dir, "receipt_lines")
    for cutoff in ("202102", "202104"):
        logger.info(
            "archived %d rows before %s", archive_before(live_table, cutoff), cutoff
        )
    return union_all(
        table.read_placed().select(
            lit(tier).alias("holder"), PART_ID, *table.spec.names
        )
        for tier, table in {
            "archive": get_archive_table(live_table),
            "live": live_table,
        }.items()
    )


def split_default_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split next January out of the default partition, then append the change feed.

    Returns row counts per partition before the split, after the split and after the append.
    """
    receipts = load_extract_table(spark, data_dir, "receipt_lines")

    def count_by_partition(alias: str) -> DataFrame:
        return list_partitions(receipts).select(PART_ID, col("row_count").alias(alias))

    before = count_by_partition("rows_before")
    split_default(receipts, Range.of_month(f"{retail.YEAR + 1}01"))
    after_split = count_by_partition("rows_after_split")
    receipts.append(_read_changes_with_non_null_keys(spark, data_dir))
    after_append = count_by_partition("rows_after_append")
    return (
        before.join(after_split, PART_ID, "right").join(after_append, PART_ID).fillna(0)
    )


def roll_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split months with sales on 2+ days out of the default partition and list all partitions."""
    receipts = load_extract_table(spark, data_dir, "receipt_lines")
    added_months = [
        str(month) for month in split_months_from_default(receipts, min_days=2)
    ]
    return list_partitions(receipts, total_qty="quantity").select(
        PART_ID,
        col(PART_ID).isin(added_months).alias("added"),
        "row_count",
        "total_qty",
    )


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact tables' partitions with their bounds and statistics, including empty ones."""
    table_names = ("receipt_lines", "receipt_reload", "plan_lines")
    warehouse = create_warehouse_from_extracts(spark, data_dir, *table_names)
    inventory = union_all(
        list_partitions(warehouse.table(name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in table_names
    )
    return inventory.withColumnsRenamed(
        {"min_value": "min_date", "max_value": "max_date"}
    )


def distribute_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-distribute sales by receipt and return each receipt's segment and line count."""
    spec = TableSpec(
        retail.RECEIPTS.fields, distribution=Distribution(NUM_SEGMENTS, ("check_nm",))
    )
    receipt_lines = load_extract_table(
        spark, data_dir, "receipt_lines", spec
    ).read_placed()
    grouped = receipt_lines.groupBy("check_nm", col(SEGMENT).alias("bucket"))
    return grouped.agg(count("*").alias("line_count"))


def distribute_randomly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute the plan round-robin across segments and return each row with its segment."""
    spec = TableSpec(retail.PLAN.fields, distribution=Distribution(NUM_SEGMENTS))
    return load_extract_table(spark, data_dir, "plan_lines", spec).read_placed()


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to append the change feed to an empty receipt table and return NOT NULL violations."""
    receipts = Warehouse.temporary(spark).create_table("receipt_lines", retail.RECEIPTS)
    changes = read_extract(spark, data_dir, "receipt_changes")
    _try_append(receipts, changes)
    violations = constraints.find_null_violations(changes, receipts.spec)
    return violations.select("change_id", "column_name", *retail.RECEIPT_KEY)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to append the change feed to the existing sales and return primary key violations."""
    receipts = load_extract_table(spark, data_dir, "receipt_lines")
    receipts.add_primary_key(retail.RECEIPT_KEY)
    changes = read_extract(spark, data_dir, "receipt_changes")
    violations = constraints.find_key_violations(
        changes, receipts.read(), receipts.spec.primary_key
    )
    _try_append(receipts, changes)
    return violations


def check_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to append prices under a ``price > 10`` check constraint and return the violations."""
    spec = retail.PRICES.having(checks=("price > 10",))
    table = Warehouse.temporary(spark).create_table("prices", spec)
    prices = read_extract(spark, data_dir, "prices")
    _try_append(table, prices)
    return constraints.find_check_violations(prices, table.spec)


def sequence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs from 1 to existing receipts, then to new ones in the change feed."""
    sequence = IdSequence(
        Warehouse.temporary(spark).create_table("receipt_ids", RECEIPT_IDS)
    )
    for batch, name in enumerate(("receipt_lines", "receipt_changes"), 1):
        batch_df = read_extract(spark, data_dir, name).selectExpr(
            "check_nm", f"{batch} AS batch"
        )
        sequence.assign(batch_df, key=["check_nm"])
    return sequence.table.read().select("check_nm", "receipt_id", "batch")


def _snapshot_row_counts(table: Table, clone: Table) -> DataFrame:
    """Return rows that sum to the current row counts of a table and its clone, if it exists."""
    zero_counts = [(0, 0 if clone.exists() else None)]
    indicator_dfs = (
        source.read().selectExpr(f"1 AS {column}")
        for column, source in [("table_rows", table), ("twin_rows", clone)]
        if source.exists()
    )
    labels = {
        "table_name": lit(table.name),
        "column_names": lit(",".join(table.spec.names)),
    }
    zeros_df = create_local_df(
        table.spark, zero_counts, "table_rows int, twin_rows int"
    )
    return union_all([zeros_df, *indicator_dfs]).withColumns(labels)


def _read_changes_with_non_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = read_extract(spark, data_dir, "receipt_changes")
    return changes.dropna(subset=list(retail.RECEIPT_KEY)).select(
        *retail.RECEIPTS.names
    )


def _try_append(table: Table, batch_df: DataFrame) -> None:
    """Append a batch. If it fails validation, log the error and leave the table unchanged."""
    try:
        table.append(batch_df.select(*table.spec.names))
    except LoadRefused as error:
        logger.info("%s refused the batch: %s", table.name, error)
