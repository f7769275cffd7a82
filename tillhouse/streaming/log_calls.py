"""Streaming jobs that monitor calls to the audit log.

Both merge each micro-batch into stored totals. They keep no streaming state, which would grow
unbounded without a watermark, and each batch rewrites only the monthly partitions it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, window
from pyspark.sql.streaming import StreamingQuery

from tillhouse import retail
from tillhouse.audit.log import ERROR, filter_valid_calls
from tillhouse.streaming.feed import Feed, merge_into_totals
from tillhouse.warehouse import BatchId, CalendarPartitioning, Table, TableSpec

SESSION_GAP_MINUTES = 30

ERROR_ALERTS = TableSpec.of(
    log_location="string",
    window_start="timestamp_ntz",
    error_count="bigint",
    call_count="bigint",
).having(partitioning=CalendarPartitioning("window_start"))

ACTIVITY_SLOTS = TableSpec.of(
    caller="string",
    slot_start="timestamp_ntz",
    first_at="timestamp_ntz",
    last_at="timestamp_ntz",
    call_count="bigint",
    error_count="bigint",
).having(partitioning=CalendarPartitioning("slot_start"))

_COUNT_AGGREGATIONS = {"call_count": F.sum, "error_count": F.sum}


def alert_on_errors(
    feed: Feed,
    alerts: Table,
    min_errors: int = 3,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> StreamingQuery:
    """Maintain an alert for each location and sliding window with at least ``min_errors`` errors."""
    window_totals = alerts.warehouse.create_table_like(f"{alerts.name}_windows", alerts)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        periods = merge_into_totals(
            window_totals, batch_df, batch_id, _COUNT_AGGREGATIONS
        )
        alerts.overwrite(
            window_totals.read(periods).where(col("error_count") >= min_errors), periods
        )

    calls = (
        filter_valid_calls(feed.read(alerts.spark, retail.LOG_CALLS))
        .withColumn("window", window("called_at", window_duration, slide_duration))
        .selectExpr("log_location", "window.start", "bigint(is_error)", "1L")
    )
    return feed.start(calls, alerts.warehouse, window_totals.name, process_batch)


def track_activity(feed: Feed, slots: Table) -> StreamingQuery:
    """Aggregate each caller's calls into tumbling windows (slots), the input to :func:`sessionize`.

    The slot length equals the session gap, so all calls in a slot belong to the same session. Each
    caller thus has one row per slot regardless of traffic, and a late call updates only its own slot.
    """

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        merge_into_totals(
            slots,
            batch_df,
            batch_id,
            {"first_at": F.min, "last_at": F.max, **_COUNT_AGGREGATIONS},
        )

    is_error = f"bigint(upper(log_type) <=> '{ERROR}')"
    calls = (
        feed.read(slots.spark, retail.LOG_CALLS)
        .withColumn("slot", window("called_at", f"{SESSION_GAP_MINUTES} minutes"))
        .selectExpr(
            "caller", "slot.start", "called_at", "called_at AS last_at", "1L", is_error
        )
    )
    return feed.start(calls, slots.warehouse, slots.name, process_batch)


def sessionize(slots: DataFrame) -> DataFrame:
    """Group each caller's activity into sessions in which calls are at most 30 minutes apart.

    A caller has at most 48 slots per day, so window partitions grow with time rather than traffic.
    """
    caller_window = Window.partitionBy("caller").orderBy("slot_start")
    gap = expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
    return (
        slots.withColumn(
            "after_gap", col("first_at") > lag("last_at").over(caller_window) + gap
        )
        .withColumn("session", count_if("after_gap").over(caller_window))
        .groupBy("caller", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("call_count").alias("call_count"),
            F.sum("error_count").alias("error_count"),
        )
        .drop("session")
    )
