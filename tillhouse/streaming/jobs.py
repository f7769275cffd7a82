"""Registry of named streaming jobs and the warehouse tables they maintain."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from tillhouse import retail
from tillhouse.streaming import log_calls, receipts
from tillhouse.streaming.feed import Feed
from tillhouse.warehouse import BatchId, Warehouse


def _ingest(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    return receipts.ingest_receipts(
        feed, warehouse.create_table("receipt_lines", retail.RECEIPTS)
    )


def _start_changes_stream(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Merge changes into ``live_receipt_lines``, which is seeded from ``receipt_lines``."""
    base_table = warehouse.table("receipt_lines")
    spec = base_table.spec.having(fields=receipts.VERSIONED_RECEIPTS.fields)
    live_table = warehouse.create_table("live_receipt_lines", spec)
    live_table.append_once(
        base_table.read().selectExpr("*", "NULL"), BatchId(base_table.name, 0)
    )
    quarantine_table = warehouse.create_table("keyless_changes", retail.RECEIPT_CHANGES)
    return receipts.merge_receipt_changes(feed, live_table, quarantine_table)


def _start_marts_stream(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Maintain a mart for each monthly partition of the plan table."""
    plan = warehouse.table("plan_lines")
    products = warehouse.table("products")
    months = [partition.start for partition in plan.spec.partitioning.partitions]
    return receipts.maintain_marts(
        feed, warehouse, plan.read(), products.read(), months
    )


def _start_late_changes_stream(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    report = warehouse.create_table("late_changes", receipts.LATE_CHANGES)
    return receipts.watch_late_changes(feed, report)


def _start_error_alerts_stream(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    alerts = warehouse.create_table("error_alerts", log_calls.ERROR_ALERTS)
    return log_calls.alert_on_errors(feed, alerts)


def _start_activity_stream(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    slots = warehouse.create_table("activity_slots", log_calls.ACTIVITY_SLOTS)
    return log_calls.track_activity(feed, slots)


STREAMS = {
    "ingest": _ingest,
    "changes": _start_changes_stream,
    "marts": _start_marts_stream,
    "late_changes": _start_late_changes_stream,
    "error_alerts": _start_error_alerts_stream,
    "activity": _start_activity_stream,
}
