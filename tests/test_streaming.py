from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.shop import SALES, create_df, line, create_mart_inputs
from tillhouse import retail
from tillhouse.marts.plan_fact import plan_fact
from tillhouse.marts.stored import read_marts
from tillhouse.streaming import log_calls, receipts
from tillhouse.streaming.feed import Feed, merge_into_totals

NOON = datetime(2022, 1, 10, 12)


@pytest.fixture
def feed(tmp_path):
    return Feed(str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def deliver(spark, feed):
    def write_input_file(rows, spec=retail.RECEIPTS):
        create_df(spark, rows, spec).coalesce(1).write.mode("append").parquet(feed.path)

    return write_input_file


@pytest.fixture
def crash_and_resume(stopping_after):
    """Crash a stream after its first table commit, before Spark checkpoints it, then restart it."""

    def run(start_query):
        with stopping_after(1):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def call(call_id, offset_minutes, log_type="ERROR", caller=None):
    return (
        call_id,
        NOON + timedelta(minutes=offset_minutes),
        log_type,
        None,
        "Here",
        caller,
    )


def test_ingest_is_exactly_once_after_crash(warehouse, feed, deliver, crash_and_resume):
    table = warehouse.create_table("receipt_lines", retail.RECEIPTS)
    deliver(SALES)
    deliver(SALES[:3])
    crash_and_resume(lambda: receipts.ingest_receipts(feed, table))
    assert_same_rows(table.read(), SALES + SALES[:3])


def test_checkpoints_are_not_listed_for_retention(warehouse, feed, deliver):
    table = warehouse.create_table("load_history", retail.RECEIPTS)
    deliver(SALES)
    receipts.ingest_receipts(feed, table).awaitTermination()
    assert warehouse.unpublished_folders() == []


def test_ingest_fails_on_constraint_violation(warehouse, feed, deliver):
    table = warehouse.create_table("receipt_lines", retail.RECEIPTS)
    deliver([line("2021-05-01"), line("2021-05-01", None)])
    with pytest.raises(StreamingQueryException, match="check_nm is null"):
        receipts.ingest_receipts(feed, table).awaitTermination()
    assert table.count() == 0


def test_merge_ignores_stale_changes(warehouse, feed, deliver, crash_and_resume):
    table = warehouse.create_table("receipt_lines", receipts.VERSIONED_RECEIPTS)
    quarantine = warehouse.create_table("aside", retail.RECEIPT_CHANGES)
    other = line("2021-01-01", "other")
    latest = line("2021-03-01", quantity=None)
    table.append_values(
        [line("2021-01-01"), line(None), other, other], retail.RECEIPTS.names
    )
    null_key_change = (6, NOON, *line("2021-01-01", position=None))
    deliver([(3, NOON, *line("2021-02-01")), null_key_change], retail.RECEIPT_CHANGES)
    deliver([(5, NOON, *latest)], retail.RECEIPT_CHANGES)
    crash_and_resume(lambda: receipts.merge_receipt_changes(feed, table, quarantine))

    version_before = table.version
    deliver([(4, NOON, *line("2021-04-01"))], retail.RECEIPT_CHANGES)
    deliver([(5, NOON, *latest)], retail.RECEIPT_CHANGES)
    receipts.merge_receipt_changes(feed, table, quarantine).awaitTermination()
    assert table.version == version_before
    assert_same_rows(table.read(), [(*latest, 5), (*other, None), (*other, None)])
    assert_same_rows(quarantine.read(), [null_key_change])


def test_merge_into_totals_bounds_task_size(spark, warehouse, feed, shuffled_rows):
    lines = spark.range(0, 12_000, 1, 1).selectExpr(
        "DATE '2021-05-01' AS sale_date",
        "nullif(concat('R', id % 3), 'R0') AS region",
        "IF(id % 100 = 0, NULL, md5(string(id % 9000))) AS material",
        "IF(id % 2 = 0, NULL, '') AS distr_chan",
        "nullif(id % 5 - 2, 0) AS quantity",
    )
    for _ in range(2):
        lines.write.mode("append").parquet(feed.path)
    totals = warehouse.create_table("totals", receipts.SALES_TOTALS)

    def merge_batch(batch_df, batch_id):
        merge_into_totals(totals, batch_df, batch_id, {"quantity": F.sum})

    feed.start(
        feed.read(spark, totals.spec), warehouse, totals.name, merge_batch
    ).awaitTermination()
    assert_same_rows(
        totals.read(), lines.union(lines).groupBy(lines.columns[:-1]).sum("quantity")
    )
    assert max(shuffled_rows) < totals.count() / 4


def test_late_return_updates_bestseller(
    spark, warehouse, feed, deliver, crash_and_resume
):
    _, plan, products = create_mart_inputs(spark)
    months = ["202102", "202105"]

    def start_query():
        return receipts.maintain_marts(feed, warehouse, plan, products, months)

    def get_bestseller():
        return read_marts(warehouse, months).where("region = 'R001'").first().bestseller

    deliver(SALES)
    start_query().awaitTermination()
    assert get_bestseller() == "100"

    late_returns = [line("2021-05-02", quantity=-4)]
    deliver(late_returns)
    deliver([line("2019-01-01")])
    crash_and_resume(start_query)
    assert get_bestseller() == "200"
    expected = plan_fact(create_df(spark, SALES + late_returns), plan, products, months)
    assert_same_rows(read_marts(warehouse, months), expected)


def test_late_changes_are_deduplicated_across_batches(
    warehouse, feed, deliver, crash_and_resume
):
    report = warehouse.create_table("late", receipts.LATE_CHANGES)
    late = (1, datetime(2021, 6, 1), *line("2021-05-30", quantity=4))
    on_time = (2, datetime(2021, 5, 31, 23, 59), *line("2021-05-01"))
    deliver([late, on_time], retail.RECEIPT_CHANGES)
    deliver([late, (3, *late[1:])], retail.RECEIPT_CHANGES)
    crash_and_resume(lambda: receipts.watch_late_changes(feed, report))
    assert_same_rows(report.read(), [("202105", date(2021, 6, 1), 2, 8, 2)])


def test_very_late_error_triggers_alert(warehouse, feed, deliver, crash_and_resume):
    alerts = warehouse.create_table("alerts", log_calls.ERROR_ALERTS)
    deliver(
        [call(1, 0), call(2, 59), call(3, 5, "info"), call(4, 90_000)], retail.LOG_CALLS
    )
    log_calls.alert_on_errors(feed, alerts).awaitTermination()
    assert alerts.count() == 0
    deliver([call(5, 14, "Error")], retail.LOG_CALLS)
    crash_and_resume(lambda: log_calls.alert_on_errors(feed, alerts))
    assert_same_rows(alerts.read(), [("here", NOON, 3, 4)])
    assert warehouse.folder.glob("_streams/*/state") == []


def test_late_call_merges_two_sessions(warehouse, feed, deliver, crash_and_resume):
    slots = warehouse.create_table("slots", log_calls.ACTIVITY_SLOTS)

    def ingest_and_sessionize(calls):
        deliver(calls, retail.LOG_CALLS)
        crash_and_resume(lambda: log_calls.track_activity(feed, slots))
        return log_calls.sessionize(slots.read()).select("call_count", "error_count")

    isolated_calls = [call(1, 0), call(2, 60), call(3, 90.001), call(4, 90_000)]
    assert_same_rows(ingest_and_sessionize(isolated_calls), [(1, 1)] * 4)
    assert_same_rows(
        ingest_and_sessionize([call(5, 30, "warn")]), [(3, 2), (1, 1), (1, 1)]
    )
    assert warehouse.folder.glob("_streams/*/state") == []
