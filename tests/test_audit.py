from __future__ import annotations

from datetime import UTC, datetime
from threading import Barrier

import pytest

from tests.comparing import assert_same_rows
from tests.shop import day, create_df
from tillhouse import retail
from tillhouse.audit.log import AuditLog, Step
from tillhouse.audit.runs import (
    daily_overlap,
    days_without_finish,
    job_runs,
    summarise_job_runs,
)
from tillhouse.runtime.parallel import run_in_parallel


def test_append_calls_normalises_timestamps_and_continues_id_sequence(spark, warehouse):
    log = AuditLog(warehouse)
    existing_row = (40, datetime(2021, 1, 1), "INFO", "old", "here", None, None)
    log.table.append_values([existing_row])
    calls = [
        (7, None, "error", None, "ТУТ ", "someone"),
        (3, None, "Info", "it's", "", None),
        (4, None, "INFO ", "untrimmed", "here", None),
        (5, None, "INFO", "nowhere", None, None),
        (6, None, None, "untyped", "here", None),
    ]
    start_time = datetime.now(UTC).replace(tzinfo=None)
    assert log.append_calls(create_df(spark, calls, retail.LOG_CALLS)) == (2, 3)

    old_row, *new_rows = log.table.read().orderBy("log_id").collect()
    user = spark.sql("SELECT current_user()").first()[0]
    assert tuple(old_row) == existing_row
    assert [(row.log_id, *row[2:]) for row in new_rows] == [
        (41, "INFO", "it's", "", False, user),
        (42, "ERROR", "empty", "тут ", True, user),
    ]
    assert all(row.log_timestamp >= start_time for row in new_rows)


@pytest.mark.parametrize(
    "call", [("WARN", "x", "here"), (None, "x", "here"), ("INFO", "x", None)]
)
def test_write_raises_on_invalid_log_call(warehouse, call):
    with pytest.raises(ValueError, match="log call"):
        AuditLog(warehouse).write(*call)


def test_concurrent_writers_get_unique_contiguous_ids(spark, warehouse):
    run_in_parallel(
        spark, lambda n: AuditLog(warehouse).write("info", str(n), "here"), range(5)
    )
    log_df = AuditLog(warehouse).table.read()
    assert_same_rows(log_df.select("log_id"), zip(range(1, 6)))
    assert_same_rows(log_df.select("log_msg"), zip("01234"))


def test_job_runs_include_successful_and_failed_steps(warehouse):
    log = AuditLog(warehouse)
    with pytest.raises(ZeroDivisionError):
        log.run_steps({Step("good", "A"): lambda: 12, Step("bad", "B"): lambda: 1 // 0})
    runs_df = job_runs(log.table.read())
    assert_same_rows(
        runs_df.selectExpr(
            "log_location", "job", "rows_inserted", "error_count", "duration_us > 0"
        ),
        [("a", "good", 12, 0, True), ("b", "bad", None, 1, None)],
    )


def test_durations_ignore_dst_in_session_time_zone(spark, configure):
    rows = [
        (1, datetime(2021, 3, 28, 1), "INFO", "Start a", "here", False, None),
        (2, datetime(2021, 3, 28, 4, 0, 0, 1), "INFO", "End a", "here", False, None),
    ]
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    assert (
        job_runs(create_df(spark, rows, retail.AUDIT_LOG)).first().duration_us
        == 10_800_000_001
    )


def test_concurrent_steps_batch_log_writes_and_preserve_order(warehouse):
    log = AuditLog(warehouse)
    barrier = Barrier(6, timeout=60)
    log.run_steps({Step("load", f"place {n}"): barrier.wait for n in range(6)})
    assert len(log.table.release().folders) <= 3
    assert_same_rows(log.table.read().select("log_id"), zip(range(1, 19)))
    finished_df = job_runs(log.table.read()).where("duration_us > 0")
    assert_same_rows(finished_df.select("rows_inserted"), zip(range(6)))


def test_unwritten_message_is_retried_on_next_write(warehouse, monkeypatch):
    log = AuditLog(warehouse)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(log.ids, "append", lambda rows: 1 // 0)
        log.write("info", "first", "here")
    log.write("info", "second", "here")
    assert_same_rows(
        log.table.read().select("log_id", "log_msg"), [(1, "first"), (2, "second")]
    )


def create_january_log(spark, entries):
    """Build an audit log from ``(day, hour, location, message)``, assigning ids in sorted order."""
    rows = [
        (
            log_id,
            datetime(2021, 1, day_of_month, hour),
            "ERROR" if message == "failed" else "INFO",
            message,
            location,
        )
        for log_id, (day_of_month, hour, location, message) in enumerate(
            sorted(entries)
        )
    ]
    return create_df(spark, [(*row, None, "loader") for row in rows], retail.AUDIT_LOG)


def test_daily_overlap_counts_multi_day_and_unfinished_runs(spark):
    starts = [(1, 9, location, "Start load") for location in "abc"]
    ends = [(3, 6, "a", "End load"), (3, 6, "b", "End load"), (3, 7, "c", "failed")]
    later_entries = [
        (3, 9, "a", "Start load"),
        (3, 10, "a", "End load"),
        (5, 9, "a", "Start load"),
    ]
    expected = {"01": (3, 3), "02": (0, 3), "03": (1, 3), "05": (1, 1)}
    assert_same_rows(
        daily_overlap(create_january_log(spark, [*starts, *ends, *later_entries])),
        [
            (day(f"2021-01-{day_of_month}"), *counts)
            for day_of_month, counts in expected.items()
        ],
    )


def test_failing_or_never_finished_job_has_open_stale_period(spark):
    entries = [(day_of_month, 1, "a", "Start sales") for day_of_month in range(1, 31)]
    entries += [(1, 2, "a", "End sales"), (28, 1, "b", "Start plan")]
    entries += [
        (2, 1, "c", "Start prices"),
        (4, 1, "c", "End prices"),
        (30, 1, "c", "End prices"),
    ]
    assert_same_rows(
        days_without_finish(create_january_log(spark, entries)),
        [
            ("sales", day("2021-01-02"), day("2021-01-30"), 29, True),
            ("plan", day("2021-01-28"), day("2021-01-30"), 3, True),
            ("prices", day("2021-01-02"), day("2021-01-03"), 2, False),
            ("prices", day("2021-01-05"), day("2021-01-29"), 25, False),
        ],
    )


def test_job_summary_counts_finished_and_failed_runs(spark):
    messages = [
        "Start load",
        "7 rows inserted",
        "End load",
        "Start load",
        "2 rows inserted",
    ]
    entries = [
        (1, hour, "a", message) for hour, message in enumerate([*messages, "failed"])
    ]
    summary_df = summarise_job_runs(job_runs(create_january_log(spark, entries)))
    assert_same_rows(summary_df, [("202101", "load", 2, 1, 1, 2 * 3600 * 10**6, 2, 7)])
