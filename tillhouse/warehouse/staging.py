"""Write a batch to an unpublished staging folder, validating it in the same pass."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.operators.ordering import sort_globally
from tillhouse.runtime.files import SPLITTABLE_PARQUET_OPTIONS
from tillhouse.runtime.literals import sql_name, sql_value
from tillhouse.runtime.session import MAX_OPEN_FILES, MAX_OPEN_FILES_KEY
from tillhouse.runtime.tally import RowCountObserver
from tillhouse.runtime.tasks import having_settings, small_tasks
from tillhouse.warehouse.catalog import Catalog
from tillhouse.warehouse.constraints import get_row_violation_conditions
from tillhouse.warehouse.errors import LoadRefused
from tillhouse.warehouse.names import PART_ID, SEGMENT
from tillhouse.warehouse.partitioning import DeclaredPartitioning
from tillhouse.warehouse.spec import Field, TableSpec

TYPE_MISMATCH_ERROR = "value does not fit its type"
OUT_OF_BOUNDS_ERROR = "row is outside the partitions being written"


def align_columns_by_position(
    rows: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None
) -> DataFrame:
    """Map a batch's columns to the table schema by position, ignoring their names.

    If ``columns`` lists the table columns that the batch supplies, the rest get their defaults.
    """
    input_columns = spec.names if columns is None else list(columns)
    if unknown_columns := set(input_columns).difference(spec.names):
        raise ValueError(f"undeclared columns: {', '.join(sorted(unknown_columns))}")
    if len(rows.columns) != len(input_columns):
        raise ValueError(
            f"expected {len(input_columns)} columns but the batch has {len(rows.columns)}"
        )
    renamed_df = rows if rows.columns == input_columns else rows.toDF(*input_columns)
    if input_columns == spec.names:
        return renamed_df

    def build_select_expr(field: Field) -> str:
        default = f"CAST({field.default or 'NULL'} AS {field.data_type})"
        name = sql_name(field.name)
        return name if field.name in input_columns else f"{default} AS {name}"

    return renamed_df.selectExpr(*map(build_select_expr, spec.fields))


def validate_and_write(
    rows: DataFrame,
    spec: TableSpec,
    path: str,
    catalog: Catalog,
    partitions: Collection[str] | None = None,
) -> int:
    """Write schema-aligned rows to a new folder in the table's layout and return the row count.

    Raises :class:`LoadRefused` if any row violates a constraint or falls outside ``partitions``.
    Violations are counted by the write tasks, so validation needs no second scan and retried
    tasks are not double-counted. Only a sort key or bucketing causes a shuffle.
    """
    rules = {TYPE_MISMATCH_ERROR: "_misfit", **get_row_violation_conditions(spec)}
    if spec.partitioning:
        rules[OUT_OF_BOUNDS_ERROR] = f"{PART_ID} IS NULL"
    if partitions is not None:
        allowed_sql = ", ".join(map(sql_value, partitions))
        rules[
            OUT_OF_BOUNDS_ERROR
        ] += f" OR NOT array_contains(array({allowed_sql}), {PART_ID})"

    observer = RowCountObserver({"written": "true", **rules})
    writer = (
        observer.watch(_apply_write_layout(_cast_and_flag_mismatches(rows, spec), spec))
        .drop("_misfit")
        .write.partitionBy(*spec.placement_columns)
        .options(compression=spec.compression, **SPLITTABLE_PARQUET_OPTIONS)
    )
    with _limit_writer_memory(rows, spec, partitions):
        if spec.buckets:
            key = list(spec.primary_key)
            catalog.write_through_table(
                writer.bucketBy(spec.buckets, key).sortBy(key), path
            )
        else:
            writer.parquet(path)
    counts = observer.counts()
    if violations := {rule: counts[rule] for rule in rules if counts[rule]}:
        raise LoadRefused(violations)
    return counts["written"]


@contextmanager
def _limit_writer_memory(
    rows: DataFrame, spec: TableSpec, partitions: Collection[str] | None
) -> Iterator[None]:
    """Temporarily limit the rows each write task buffers, however the session was configured.

    By default, a task sorts all its rows by output folder. With concurrent writers it keeps one
    file open per folder instead, and sorts only the rows remaining once it hits the open file
    limit. If the limit can be hit, or the layout requires a sort, task size is reduced as well.
    """
    spark = rows.sparkSession
    file_limit = int(spark.conf.get(MAX_OPEN_FILES_KEY)) or MAX_OPEN_FILES
    may_hit_limit = (
        spec.placement_columns and _max_output_folders(spec, partitions) >= file_limit
    )
    with ExitStack() as stack:
        if spec.placement_columns:
            stack.enter_context(
                having_settings(spark, {MAX_OPEN_FILES_KEY: file_limit})
            )
        if spec.sort_key or spec.buckets or may_hit_limit:
            stack.enter_context(small_tasks(rows))
        yield


def _max_output_folders(spec: TableSpec, partitions: Collection[str] | None) -> float:
    num_segments = spec.distribution.segments if spec.distribution else 1
    if partitions is not None:
        return num_segments * len(partitions)
    if isinstance(spec.partitioning, DeclaredPartitioning):
        return num_segments * len(spec.partitioning.names)
    return math.inf if spec.partitioning else num_segments


def _cast_and_flag_mismatches(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast columns to their declared types, flagging failed or lossy casts in ``_misfit``."""
    select_exprs, loss_conditions = [], []
    for field, (_, source_type) in zip(spec.fields, rows.dtypes, strict=True):
        name = expr = sql_name(field.name)
        if source_type != field.data_type:
            expr = f"try_cast({name} AS {field.data_type})"
            loss_conditions.append(
                _is_lossy_cast_sql(name, expr, source_type, field.data_type)
            )
        select_exprs.append(f"{expr} AS {name}")
    return rows.selectExpr(
        *select_exprs, f"{' OR '.join(loss_conditions) or 'false'} AS _misfit"
    )


def _is_lossy_cast_sql(
    column: str, cast_expr: str, source_type: str, target_type: str
) -> str:
    """Return a SQL predicate that is true if the cast nulls a value or loses precision."""
    if source_type == "string" and target_type.startswith("decimal"):
        return f"({column} IS NOT NULL AND (try_cast({column} AS double) = {cast_expr}) IS NOT TRUE)"
    if source_type in ("string", "void") or target_type in (
        "string",
        "float",
        "double",
    ):
        return f"({column} IS NOT NULL AND {cast_expr} IS NULL)"
    return f"(NOT try_cast({cast_expr} AS {source_type}) <=> {column})"


def _apply_write_layout(rows: DataFrame, spec: TableSpec) -> DataFrame:
    if spec.partitioning:
        rows = rows.withColumn(PART_ID, F.expr(spec.partitioning.route_sql()))
    if spec.buckets:
        return rows.repartition(spec.buckets, *map(sql_name, spec.primary_key))
    sort_order = [col(sql_name(name)).asc_nulls_last() for name in spec.sort_key]
    if sort_order:
        rows = sort_globally(rows, sort_order)
    # Round-robin segment assignment depends on row order in a task, so no shuffle may follow it.
    if spec.distribution:
        rows = rows.withColumn(SEGMENT, spec.distribution.segment())
    return (
        rows.sortWithinPartitions(*spec.placement_columns, *sort_order)
        if sort_order
        else rows
    )
