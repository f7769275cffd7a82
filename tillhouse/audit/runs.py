"""Reconstruct job runs from the audit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    date_sub,
    expr,
    lit,
    min_by,
    struct,
    substr,
    substring_index,
    to_date,
    when,
)

from tillhouse.audit.log import END, ERROR, ROWS_INSERTED_SUFFIX, START_PREFIX
from tillhouse.functions.periods import to_period
from tillhouse.operators.gaps import find_date_gaps
from tillhouse.operators.ordering import with_running_max, with_running_sums
from tillhouse.runtime.scratch import frees_scratch, materialize


def job_runs(log: DataFrame) -> DataFrame:
    """Return one row per run with its duration, inserted row count and error count.

    Entries are sessionised by location and user: in id order, a run spans from one start message
    to the next. ``ended_at`` and ``duration_us`` are null if the run has no matching end message.

    The log can be heavily skewed towards a nightly batch account, so entries are matched to their
    start message with a range-partitioned running maximum rather than in one task per account.
    """
    return _runs(log).drop("last_seen_at")


def _runs(log: DataFrame) -> DataFrame:
    message = col("log_msg")
    run_start = struct(
        col("log_id").alias("start_id"),
        substr(message, lit(len(START_PREFIX) + 1)).alias("job"),
        col("log_timestamp").alias("started_at"),
    )
    run_entries_df = (
        with_running_max(
            log.drop("is_error"),
            ["log_location", "log_user"],
            ["log_id"],
            {"run": when(message.startswith(START_PREFIX), run_start)},
        )
        .where(col("run").isNotNull())
        .select("*", "run.*")
    )

    def first_matching(value: Column, condition: Column) -> Column:
        return min_by(when(condition, value), when(condition, col("log_id")))

    is_end = message == concat(lit(END), "job")
    is_row_count = message.rlike(rf"\A[0-9]{{1,18}}{ROWS_INSERTED_SUFFIX}\z")
    row_count = substring_index(message, " ", 1).try_cast("bigint")
    run_cols = ["start_id", "log_location", "log_user", "job", "started_at"]
    return (
        run_entries_df.groupBy(*run_cols)
        .agg(
            first_matching(col("log_timestamp"), is_end).alias("ended_at"),
            first_matching(row_count, is_row_count).alias("rows_inserted"),
            count_if(col("log_type") == ERROR).alias("error_count"),
            F.max("log_timestamp").alias("last_seen_at"),
        )
        .withColumn(
            "duration_us", _to_epoch_micros("ended_at") - _to_epoch_micros("started_at")
        )
        .select(
            *run_cols,
            "ended_at",
            "duration_us",
            "rows_inserted",
            "error_count",
            "last_seen_at",
        )
    )


def summarise_job_runs(runs_df: DataFrame) -> DataFrame:
    """Aggregate run counts by outcome, maximum duration and min/max rows per job and month."""
    return runs_df.groupBy(to_period(to_date("started_at")).alias("period"), "job").agg(
        count("*").alias("runs"),
        count("ended_at").alias("finished_runs"),
        count_if(col("error_count") > 0).alias("runs_with_errors"),
        F.max("duration_us").alias("longest_us"),
        F.min("rows_inserted").alias("fewest_rows"),
        F.max("rows_inserted").alias("most_rows"),
    )


@frees_scratch
def daily_overlap(log: DataFrame) -> DataFrame:
    """Return the number of runs started and the peak concurrency for each day with an active run.

    A run is active from its start through its end, or through its last entry if it logged no end.
    A sweep line (a running sum over start and end events) avoids a self-join. A zero-delta event
    is added at each midnight so that runs carried over from earlier days are counted.
    """
    events_df = (
        _runs(log)
        .selectExpr(
            "started_at",
            "greatest(coalesce(ended_at, last_seen_at), started_at) AS until",
        )
        .selectExpr(
            "stack(2, started_at, false, 1, until, true, -1) AS (moment, is_end, step)"
        )
    )
    events_df = materialize(events_df, "steps")
    days_df = events_df.selectExpr(
        "explode(sequence(date(min(moment)), date(max(moment)))) AS day"
    )
    deltas_df = (
        events_df.union(days_df.selectExpr("CAST(day AS timestamp_ntz)", "false", "0"))
        .groupBy("moment", "is_end")
        .agg(F.sum("step").alias("step"))
    )
    return (
        with_running_sums(
            deltas_df, [], ["moment", "is_end"], {"under_way": col("step")}
        )
        .where("NOT is_end AND under_way > 0")
        .groupBy(col("moment").cast("date").alias("run_date"))
        .agg(
            F.sum("step").alias("started_runs"),
            F.max("under_way").alias("most_at_once"),
        )
    )


def days_without_finish(log: DataFrame) -> DataFrame:
    """Return the gaps of whole days in which a job logged no end, leaving its tables stale.

    Each job is tracked from its first start or end message through the last date in the log. A gap
    that reaches that date is flagged ``is_open``, as is the only gap of a job that never finished.
    """
    log_date = col("log_timestamp").cast("date")
    message = col("log_msg")
    is_end = message.startswith(END)
    job = substr(message, when(is_end, len(END)).otherwise(len(START_PREFIX)) + 1)
    entries_df = log.where(is_end | message.startswith(START_PREFIX)).select(
        job.alias("job"), log_date.alias("day"), is_end.alias("is_end")
    )
    # Add a sentinel end on the day before each job's first entry, so leading gaps are detected too.
    sentinels_df = entries_df.groupBy("job").agg(date_sub(F.min("day"), 1).alias("day"))
    last_day = lit(log.agg(F.max(log_date)).first()[0]).cast("date").alias("last_day")
    ends_df = entries_df.where("is_end").drop("is_end").unionByName(sentinels_df)
    gaps_df = find_date_gaps(
        ends_df, ["job"], "day", sentinels_df.select("job", last_day)
    )
    return gaps_df.drop("active_days", "other_days")


def _to_epoch_micros(column: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to epoch microseconds, regardless of session time zone."""
    seconds = f"CAST({column} - TIMESTAMP_NTZ '1970-01-01' AS decimal(24,6))"
    return expr(f"CAST({seconds} * 1000000 AS bigint)")
