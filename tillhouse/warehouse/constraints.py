"""Table constraints checked on every write, and queries that report their violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, count, explode, expr, when

from tillhouse.runtime.literals import sql_name, sql_value
from tillhouse.runtime.tasks import materialize_in_small_tasks, small_tasks
from tillhouse.warehouse.errors import LoadRefused
from tillhouse.warehouse.spec import TableSpec


def get_row_violation_conditions(spec: TableSpec) -> dict[str, str]:
    """Map the description of each row-level violation to the SQL condition that detects it."""
    conditions = {
        f"{name} is null": f"{sql_name(name)} IS NULL" for name in spec.required_names
    }
    for field in spec.fields:
        if field.width is not None:
            too_long = f"length({sql_name(field.name)}) > {field.width}"
            conditions[f"{field.name} is longer than {field.width}"] = too_long
    for check in spec.checks:
        conditions[f"{check} is false"] = f"NOT ({check})"
    return conditions


def any_null_sql(columns: Sequence[str]) -> str:
    return " OR ".join(f"{sql_name(column)} IS NULL" for column in columns) or "false"


def find_null_violations(batch_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per NOT NULL violation, with the violating column in ``column_name``."""
    null_columns_sql = ", ".join(
        f"IF({sql_name(name)} IS NULL, {sql_value(name)}, NULL)"
        for name in spec.required_names
    )
    null_columns = array_compact(
        expr(f"array({null_columns_sql})").cast("array<string>")
    )
    invalid_df = batch_df.where(any_null_sql(spec.required_names))
    return invalid_df.withColumn("column_name", explode(null_columns))


def find_check_violations(batch_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that violate a CHECK constraint. A check that evaluates to null passes."""
    return batch_df.where(
        " OR ".join(f"NOT ({check})" for check in spec.checks) or "false"
    )


def find_unroutable_rows(batch_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that match no partition of a partitioned table."""
    return batch_df.where(f"{spec.partitioning.route_sql()} IS NULL")


def find_key_violations(
    batch_df: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys that would violate the primary key if the batch were appended.

    ``reason`` is the first that applies of ``null_key``, ``already_stored`` and ``repeated``.
    ``batch_rows`` and ``stored_rows`` count the rows with that key on each side.
    """
    return materialize_in_small_tasks(
        _classify_key_violations(batch_df, stored_df, key), "violations"
    )


def _classify_key_violations(
    batch_df: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    batch_counts_df = batch_df.groupBy(*key).agg(count("*").alias("batch_rows"))
    # If the batch keys can be broadcast, Spark pushes the semi join below the aggregation.
    conflicts_df = (
        stored_df.groupBy(*key)
        .agg(count("*").alias("stored_rows"))
        .join(batch_counts_df.select(*key), list(key), "left_semi")
    )
    reason = (
        when(expr(any_null_sql(key)), "null_key")
        .when(col("stored_rows") > 0, "already_stored")
        .when(col("batch_rows") > 1, "repeated")
    )
    return (
        batch_counts_df.join(conflicts_df, list(key), "left")
        .fillna(0, ["stored_rows"])
        .select(*key, reason.alias("reason"), "batch_rows", "stored_rows")
        .where(col("reason").isNotNull())
    )


def require_new_keys(
    batch_df: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> None:
    """Raise :class:`LoadRefused` with counts by reason if any key is null, duplicated or stored."""
    violations_df = _classify_key_violations(batch_df, stored_df, key)
    with small_tasks(violations_df):
        violation_counts = dict(violations_df.groupBy("reason").count().collect())
    if violation_counts:
        raise LoadRefused(violation_counts)


def require_unique_keys(batch_df: DataFrame, key: Sequence[str]) -> None:
    """Like :func:`require_new_keys`, for a batch that overwrites all existing rows."""
    require_new_keys(batch_df, batch_df.where("false"), key)
