"""Row numbers, ranks and running totals that never sort a whole table or group in one task.

A plain window function sends all rows of a window partition to one task. These operators instead
range-partition the data into similar sizes, process each partition independently, and exchange
only one subtotal per partition.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from tillhouse.operators.copies import with_stable_id
from tillhouse.runtime.literals import create_local_df
from tillhouse.runtime.scratch import materialize, new_scratch_path

SortOrder = Sequence[Column | str]


def sort_globally(
    df: DataFrame, order_by: SortOrder, num_partitions: int | None = None
) -> DataFrame:
    """Sort rows globally, allowing rows with equal sort keys to span multiple partitions.

    If ``num_partitions`` is set, partitions are balanced by row count. Otherwise Spark sizes them
    by compressed bytes, which keeps a small result in one partition but produces larger partitions
    for duplicate rows.
    """
    partition_args = (
        [*order_by, "_tie"]
        if num_partitions is None
        else [num_partitions, *order_by, "_tie"]
    )
    partitioned_df = with_stable_id(df, "_tie").repartitionByRange(*partition_args)
    return partitioned_df.sortWithinPartitions(*order_by).drop("_tie")


def write_sorted(
    df: DataFrame, order_by: SortOrder, path: str, num_partitions: int | None = None
) -> None:
    """Write globally sorted Parquet files to a new directory, with file names in sort order."""
    sort_globally(df, order_by, num_partitions).write.parquet(path, compression="zstd")


def read_with_row_numbers(
    spark: SparkSession, path: str, schema: StructType, output_col: str, first: int = 1
) -> DataFrame:
    """Read the output of :func:`write_sorted`, adding a row number as the first column.

    The row number is the row's index within its file, offset by the row counts of all preceding
    files. Only one count per write task is collected to the driver, regardless of data size.
    """
    df = spark.read.schema(schema).parquet(path)
    df = df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    row_counts = dict(df.groupBy("_file").count().collect())
    file_offsets, offset = [], first
    for file_name in sorted(row_counts, key=lambda name: (len(name), name)):
        file_offsets.append((file_name, offset))
        offset += row_counts[file_name]
    joined_df = df.join(
        create_local_df(spark, file_offsets, "_file string, _start bigint"), "_file"
    )
    return joined_df.select(
        (col("_start") + col("_index")).alias(output_col), *schema.names
    )


def with_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers, in global sort order, as the first column."""
    path = new_scratch_path(df.sparkSession, "sorted")
    write_sorted(df, order_by, path)
    return read_with_row_numbers(df.sparkSession, path, df.schema, output_col, first)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    count: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the top ``count`` rows of each group, numbered from 1.

    Spark limits each group to ``count`` rows per partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(col(output_col) <= count)


def with_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    running: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-group cumulative sums for ``running`` and group totals for ``overall``.

    Cumulative sums include the current row. ``order_by`` must have no ties within a group. Null
    keys form their own group.
    """
    return _with_running_aggregates(
        df, group_by, order_by, F.sum, operator.add, running, overall or {}
    )


def with_running_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    running: Mapping[str, Column],
) -> DataFrame:
    """Add the per-group cumulative maximum of each expression, including the current row."""
    return _with_running_aggregates(
        df, group_by, order_by, F.max, greatest, running, {}
    )


def _with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    running: Mapping[str, Column],
    overall: Mapping[str, Column],
) -> DataFrame:
    """Aggregate each group per range partition, then merge in its other partitions' subtotals."""
    # Range boundaries are sampled, so materialize the data to fix them before reading it twice.
    partitioned_df = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranged").withColumn(
        "_group", struct(*group_by)
    )
    segment_keys = ["_range", "_group"]
    exprs = {**running, **overall}

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = (
        partitioned_df.groupBy(*segment_keys)
        .agg(*(aggregate(expr).alias(name) for name, expr in exprs.items()))
        .select(
            *segment_keys,
            F.count("*").over(group_window).alias("_pieces"),
            *(
                aggregate(name).over(preceding_window).alias(f"_carried_{name}")
                for name in running
            ),
            *(
                aggregate(name).over(group_window).alias(f"_carried_{name}")
                for name in overall
            ),
        )
        .where("_pieces > 1")
    )

    segment_window = Window.partitionBy(*segment_keys)
    running_window = segment_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )

    def merge_aggregates(name: str) -> Column:
        carryover = col(f"_carried_{name}")
        if name in overall:
            return coalesce(
                carryover, aggregate(exprs[name]).over(segment_window)
            ).alias(name)
        local_agg = aggregate(exprs[name]).over(running_window)
        return coalesce(combine(carryover, local_agg), carryover, local_agg).alias(name)

    # Only a partition's first and last groups can span partitions, so the broadcast has at most
    # two rows per partition.
    joined_df = partitioned_df.join(broadcast(subtotals_df), segment_keys, "left")
    return joined_df.select(*df.columns, *map(merge_aggregates, exprs))
