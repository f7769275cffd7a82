"""Slowly changing dimension (SCD Type 2) history, built from successive full snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, max_by, struct

from tillhouse.runtime.literals import create_local_df
from tillhouse.sources.csv_records import parse_lines, filter_valid_records
from tillhouse.warehouse import CalendarPartitioning, Field, Table, TableSpec

CURRENT = "current"

_APPLIED_DELIVERIES_KEY = "applied_deliveries"


def build_history_spec(dimension_spec: TableSpec) -> TableSpec:
    """Add validity dates to a dimension spec. Closed versions go in their own immutable partitions."""
    return TableSpec(
        (
            *dimension_spec.fields,
            Field("valid_from", "date", required=True),
            Field("valid_to", "date"),
        ),
        CalendarPartitioning("valid_to", "yyyyMMdd", default=CURRENT),
    )


def apply_deliveries(
    history: Table, lines: DataFrame, key: Sequence[str]
) -> list[date]:
    """Apply the unprocessed deliveries in ``lines`` to a history table and return their dates.

    A version stays open while consecutive deliveries contain its key with unchanged values.
    ``valid_to`` is the date of the first delivery that does not, or null. Invalid lines and null
    keys are dropped. Each delivery is deduplicated by key, keeping the last line of the last file.

    All new deliveries are merged with the open versions in a single pass.
    """
    release = history.release()
    applied_dates = release.marks.get(_APPLIED_DELIVERIES_KEY, [])
    input_dates = {
        row.delivered_on for row in lines.select("delivered_on").distinct().collect()
    }
    new_dates = sorted(input_dates.difference(applied_dates))
    if not new_dates:
        return []
    if applied_dates and new_dates[0] < applied_dates[-1]:
        raise ValueError(
            f"the delivery of {new_dates[0]} is older than the history's last one"
        )

    dimension_spec = TableSpec(release.spec.fields[:-2])
    attributes = struct(*(name for name in dimension_spec.names if name not in key))
    snapshots = (
        filter_valid_records(
            parse_lines(
                lines.where(col("delivered_on") >= new_dates[0]), dimension_spec
            )
        )
        .dropna(subset=list(key))
        .groupBy(*key, "delivered_on")
        .agg(max_by(attributes, struct("file_name", "line_no")).alias("_values"))
        .withColumn("valid_from", col("delivered_on"))
    )
    if applied_dates:
        open_versions = history.read([CURRENT]).select(
            *key,
            lit(applied_dates[-1]).alias("delivered_on"),
            attributes.alias("_values"),
            "valid_from",
        )
        snapshots = snapshots.unionByName(open_versions)
    history.overwrite(
        _build_versions(snapshots, [*applied_dates[-1:], *new_dates], key).select(
            *release.spec.names
        ),
        [CURRENT, *(f"{day:%Y%m%d}" for day in new_dates)],
        marks={_APPLIED_DELIVERIES_KEY: [*applied_dates, *new_dates]},
        based_on=release.number,
    )
    return new_dates


def join_as_of(
    df: DataFrame, history: DataFrame, key: Sequence[str], date_col: str
) -> DataFrame:
    """Left join each row to the version of its key that was valid on ``date_col``, if any.

    The equi-join on the key limits each row to a few candidate versions, and at most one matches.
    """
    versions = history.withColumnsRenamed(
        {column: f"_version_{column}" for column in key}
    )
    key_conditions = [col(column) == col(f"_version_{column}") for column in key]
    is_open = col("valid_to").isNull()
    date_conditions = [
        col(date_col) >= col("valid_from"),
        is_open | (col(date_col) < col("valid_to")),
    ]
    history_cols = (column for column in history.columns if column not in key)
    return df.join(versions, [*key_conditions, *date_conditions], "left").select(
        *df.columns, *history_cols
    )


def _build_versions(
    snapshots: DataFrame, dates: list[date], key: Sequence[str]
) -> DataFrame:
    """Merge consecutive unchanged rows. Windows stay small: at most one row per key and delivery."""
    calendar = create_local_df(
        snapshots.sparkSession,
        zip(dates, [*dates[1:], None]),
        "delivered_on date, valid_to date",
    )
    key_window = Window.partitionBy(*key).orderBy("delivered_on")
    is_consecutive = lag("valid_to").over(key_window).eqNullSafe(col("delivered_on"))
    is_unchanged = lag("_values").over(key_window).eqNullSafe(col("_values"))
    return (
        snapshots.join(calendar, "delivered_on")
        .withColumn("_starts", ~(is_consecutive & is_unchanged))
        .withColumn("_version", count_if("_starts").over(key_window))
        .groupBy(*key, "_version", "_values")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "delivered_on").alias("valid_to"),
        )
        .select("*", "_values.*")
    )
