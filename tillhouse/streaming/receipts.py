"""Streaming jobs for receipt lines and receipt change events."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, last_day
from pyspark.sql.streaming import StreamingQuery

from tillhouse import retail
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.periods import (
    Month,
    distinct_months,
    in_months,
    month_start,
    to_period,
)
from tillhouse.loads.upsert import get_latest_per_key, upsert_if_newer
from tillhouse.marts.plan_fact import PLAN_FACT, plan_fact
from tillhouse.marts.stored import get_mart_name
from tillhouse.runtime.scratch import materialized, scratch_scope
from tillhouse.streaming.feed import Feed, merge_into_totals, get_distinct_periods
from tillhouse.warehouse import (
    BatchId,
    CalendarPartitioning,
    Field,
    Table,
    TableSpec,
    Warehouse,
)
from tillhouse.warehouse.constraints import any_null_sql

# Receipt lines with the ID of the last applied change, so an older change cannot overwrite them.
VERSIONED_RECEIPTS = retail.RECEIPTS.with_fields(Field("last_change_id", "bigint"))

# Monthly sales totals. sale_date is the first day of the month.
SALES_TOTALS = TableSpec.of(
    sale_date="date",
    region="string",
    material="string",
    distr_chan="string",
    quantity="bigint",
).having(partitioning=CalendarPartitioning("sale_date"))

LATE_CHANGES = TableSpec.of(
    period="string",
    arrival_date="date",
    late_changes="bigint",
    total_qty="bigint",
    max_lag_days="int",
).having(partitioning=CalendarPartitioning("arrival_date"))

# Deduplicated late changes that have already been counted.
COUNTED_CHANGES = TableSpec.of(
    change_id="bigint", sale_date="date", arrival_date="date", quantity="int"
).having(partitioning=LATE_CHANGES.partitioning)


def ingest_receipts(source: Feed, receipts: Table) -> StreamingQuery:
    """Append each incoming receipt line exactly once. A constraint violation fails the stream."""
    return source.start(
        source.read(receipts.spark, receipts.spec),
        receipts.warehouse,
        f"{receipts.name}_ingest",
        receipts.append_once,
    )


def merge_receipt_changes(
    source: Feed, receipts: Table, quarantine: Table
) -> StreamingQuery:
    """Upsert the latest change for each receipt line into a :data:`VERSIONED_RECEIPTS` table.

    Changes may arrive out of order and more than once. Those with a null key column are written
    to ``quarantine``.
    """
    key = list(retail.RECEIPT_KEY)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        quarantine.append_once(batch_df.where(any_null_sql(key)), batch_id)
        latest_df = get_latest_per_key(batch_df, key, "change_id")
        versioned_df = latest_df.selectExpr(
            *retail.RECEIPTS.names, "change_id AS last_change_id"
        )
        with materialized(versioned_df, "changes") as staged_df:
            upsert_if_newer(receipts, staged_df, key, "last_change_id")

    changes_df = source.read(receipts.spark, retail.RECEIPT_CHANGES)
    return source.start(
        changes_df, receipts.warehouse, f"{receipts.name}_merge", process_batch
    )


def maintain_marts(
    source: Feed,
    warehouse: Warehouse,
    plan_df: DataFrame,
    products_df: DataFrame,
    months: Iterable[Month | str],
) -> StreamingQuery:
    """Incrementally update the plan-versus-actual marts for ``months`` as receipt lines arrive.

    Each micro-batch is merged into stored totals by month, region, product and channel, and the
    marts of the affected months are rebuilt from those totals. Earlier lines are never reread, but
    a late return can still change the top-selling product.
    """
    months = distinct_months(months)
    totals = warehouse.create_table("sales_totals", SALES_TOTALS)
    for month in months:
        warehouse.create_table(get_mart_name(month), PLAN_FACT)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        affected_periods = merge_into_totals(
            totals, batch_df, batch_id, {"quantity": F.sum}
        )
        mart_names = {period: get_mart_name(period) for period in affected_periods}
        with scratch_scope(warehouse.spark):
            marts_df = plan_fact(
                totals.read(affected_periods), plan_df, products_df, affected_periods
            )
            warehouse.store_split(mart_names, PLAN_FACT, marts_df, "period")

    lines_df = (
        source.read(warehouse.spark, retail.RECEIPTS)
        .where(in_months("sale_date", months))
        .withColumn("sale_date", month_start("sale_date"))
        .select(*SALES_TOTALS.names)
    )
    return source.start(lines_df, warehouse, totals.name, process_batch)


def watch_late_changes(source: Feed, report: Table) -> StreamingQuery:
    """Count changes that arrived after their sale month closed, by sale month and arrival date.

    Those months need reloading. Redelivered changes are counted once. Duplicates share their first
    arrival time, so each micro-batch is deduplicated only against the counted changes in its own
    arrival months. These are stored in a table rather than in streaming state, which could never
    be evicted and would shuffle all duplicates of a change to a single task.
    """
    counted_changes = report.warehouse.create_table(
        f"{report.name}_counted", COUNTED_CHANGES
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        affected_periods = get_distinct_periods(batch_df, "arrival_date")
        new_changes_df = batch_df.distinct().exceptAll(
            counted_changes.read(affected_periods)
        )
        counted_changes.append_once(new_changes_df, batch_id)
        report.overwrite(
            _aggregate_late_changes(counted_changes.read(affected_periods)),
            affected_periods,
        )

    late_changes_df = (
        source.read(report.spark, retail.RECEIPT_CHANGES)
        .withColumn("arrival_date", col("arrived_at").cast("date"))
        .where(col("arrival_date") > last_day("sale_date"))
        .select(*COUNTED_CHANGES.names)
    )
    return source.start(
        late_changes_df, report.warehouse, counted_changes.name, process_batch
    )


def _aggregate_late_changes(late_changes_df: DataFrame) -> DataFrame:
    return late_changes_df.groupBy(
        to_period("sale_date").alias("period"), "arrival_date"
    ).agg(
        count("*").alias("late_changes"),
        sum_or_zero("quantity").alias("total_qty"),
        F.max(datediff("arrival_date", "sale_date")).alias("max_lag_days"),
    )
