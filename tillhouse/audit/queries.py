"""Audit log queries that run against a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.audit.log import LOG_TABLE, AuditLog
from tillhouse.audit.runs import (
    daily_overlap,
    days_without_finish,
    job_runs,
    summarise_job_runs,
)
from tillhouse.sources.extracts import read_extract, create_warehouse_from_extracts


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid log calls to the audit log and return the new rows."""
    log = AuditLog(create_warehouse_from_extracts(spark, data_dir, LOG_TABLE))
    previous_last_id = log.ids.last_id()
    log.append_calls(read_extract(spark, data_dir, "log_calls"))
    appended_df = log.table.read().where(col("log_id") > previous_last_id)
    return appended_df.drop("log_timestamp", "log_user")


def audit_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged job run with its duration, inserted row count and error count."""
    return job_runs(read_extract(spark, data_dir, "load_logs"))


def audit_job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly run statistics per job, to identify failing, slow or low-volume loads."""
    return summarise_job_runs(audit_run_durations(spark, data_dir))


def audit_run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent runs per day, for sizing the cluster and its concurrency limit."""
    return daily_overlap(read_extract(spark, data_dir, "load_logs"))


def audit_stale_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a job had no completed run, to monitor data freshness."""
    return days_without_finish(read_extract(spark, data_dir, "load_logs"))
