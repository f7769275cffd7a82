"""Writer for a warehouse's audit log table."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, upper

from tillhouse import retail
from tillhouse.runtime.literals import create_local_df
from tillhouse.runtime.parallel import meanwhile, run_in_parallel
from tillhouse.warehouse import ConcurrentChange, LoadRefused, Warehouse
from tillhouse.warehouse.sequences import IdSequence

LOG_TABLE = "load_logs"

# Valid log types, the default for a null message, and the fixed parts of job status messages.
INFO = "INFO"
ERROR = "ERROR"
DEFAULT_MESSAGE = "empty"
START_PREFIX = "Start "
END = "End "
ROWS_INSERTED_SUFFIX = " rows inserted"

_CONTENT_COLUMNS = ["log_type", "log_msg", "log_location", "is_error"]

# log_timestamp is an absolute instant here. The table stores it in the session time zone.
_MESSAGE_SCHEMA = (
    "log_id bigint, log_timestamp timestamp_ltz, log_type string, log_msg string, "
    "log_location string, is_error boolean"
)

logger = logging.getLogger(__name__)


class Step(NamedTuple):
    """Identifies a job in the audit log. Concurrent steps must use different locations."""

    job: str
    location: str


class CallCounts(NamedTuple):
    stored: int
    refused: int


def filter_valid_calls(calls_df: DataFrame) -> DataFrame:
    """Keep log calls with a valid type and a location, normalise them and add ``is_error``."""
    log_type = upper("log_type")
    return calls_df.where(
        log_type.isin(INFO, ERROR) & col("log_location").isNotNull()
    ).withColumns(
        {
            "log_type": log_type,
            "log_msg": coalesce("log_msg", lit(DEFAULT_MESSAGE)),
            "log_location": lower("log_location"),
            "is_error": log_type == ERROR,
        }
    )


class AuditLog:
    """An append-only log table that records an id, timestamp and user for each row.

    The log is written separately from job data, so a failed job's entries are retained. Messages
    that arrive during a write are batched into the next one, so parallel steps do not each have to
    wait for a write of their own.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.create_table(LOG_TABLE, retail.AUDIT_LOG)
        self.ids = IdSequence(self.table)
        self._waiting: list[tuple] = []
        self._turn = threading.Lock()

    def append_calls(self, calls_df: DataFrame) -> CallCounts:
        """Append the valid log calls in a batch, assigning ids in ``call_id`` order."""
        valid_df = filter_valid_calls(calls_df).select("call_id", *_CONTENT_COLUMNS)
        stored_count = self.ids.append_in_order(valid_df, ["call_id"], _CONTENT_COLUMNS)
        counts = CallCounts(stored_count, refused=calls_df.count() - stored_count)
        logger.info("stored %d log calls and refused %d", *counts)
        return counts

    def write(self, log_type: str, message: str | None, location: str) -> None:
        """Write a single log message."""
        if str(log_type).upper() not in (INFO, ERROR) or location is None:
            raise ValueError(
                f"a log call needs a location and the type {INFO} or {ERROR}"
            )
        self._write(
            [
                (
                    log_type.upper(),
                    DEFAULT_MESSAGE if message is None else message,
                    location,
                )
            ]
        )

    @contextmanager
    def starting(self, steps: Collection[Step]) -> Iterator[None]:
        """Write each step's start message in the background while the ``with`` block runs."""
        self._queue((INFO, START_PREFIX + step.job, step.location) for step in steps)
        with meanwhile(self.table.spark, self._flush):
            yield

    def finished(self, row_counts: Mapping[Step, int]) -> None:
        self._write(
            [
                (INFO, message, step.location)
                for step, row_count in row_counts.items()
                for message in (f"{row_count}{ROWS_INSERTED_SUFFIX}", END + step.job)
            ]
        )

    @contextmanager
    def noting_failure(self, steps: Collection[Step]) -> Iterator[None]:
        """Log an error for each step and re-raise if the ``with`` block fails."""
        try:
            yield
        except Exception as error:
            cause = _format_safe_error(error)
            self._write(
                [
                    (ERROR, f"{step.job} failed: {cause}", step.location)
                    for step in steps
                ]
            )
            raise

    def run_step(self, step: Step, task: Callable[[], int]) -> int:
        """Run a task that returns a row count, logging its start, row count and end."""
        with self.starting([step]):
            return self._complete(step, task)

    def run_steps(self, tasks: Mapping[Step, Callable[[], int]]) -> dict[Step, int]:
        """Run steps in parallel. Each step logs its end as soon as it completes."""
        spark = self.table.spark
        with self.starting(tasks):
            return run_in_parallel(
                spark, lambda step: self._complete(step, tasks[step]), tasks
            )

    def _complete(self, step: Step, task: Callable[[], int]) -> int:
        with self.noting_failure([step]):
            row_count = task()
        self.finished({step: row_count})
        return row_count

    def _write(self, entries: Iterable[tuple[str, str, str]]) -> None:
        self._queue(entries)
        self._flush()

    def _queue(self, entries: Iterable[tuple[str, str, str]]) -> None:
        now = datetime.now(UTC)
        self._waiting.extend(
            [
                (now, level, msg, location.lower(), level == ERROR)
                for level, msg, location in entries
            ]
        )

    def _flush(self) -> None:
        """Block until all messages queued so far have been written, by this or another thread."""
        with self._turn:
            messages = self._waiting.copy()

            def build_batch_df(next_id: int) -> DataFrame:
                rows = [
                    (log_id, *message)
                    for log_id, message in enumerate(messages, next_id)
                ]
                return create_local_df(
                    self.table.spark, rows, _MESSAGE_SCHEMA
                ).coalesce(1)

            if messages:
                self.ids.append(build_batch_df)
                del self._waiting[: len(messages)]


def _format_safe_error(error: Exception) -> str:
    """Describe an error, omitting third-party messages, which may contain a connection string."""
    if isinstance(error, (LoadRefused, ConcurrentChange)):
        return str(error)
    condition = error.getCondition() if isinstance(error, PySparkException) else None
    return condition or type(error).__name__
