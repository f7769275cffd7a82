"""Hilbert curve sharding, which enables file skipping for filters on any of several columns.

Each dimension is quantised by its exact quantiles, the cells are ordered along the curve, and the
sorted rows are split into shards whose row counts differ by at most one. Neighbours on the curve
are close in every dimension, so each shard covers a narrow range of all of them.

Nulls map to the lowest cell of their dimension. Rows within a cell are ordered by ``doc_id``. A
cell or a run of duplicate rows may span shards and tasks, so hot values do not cause skew. Every
row gets a unique slot regardless of its text. With fewer rows than shards, some shards are empty.
Extra columns are passed through.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    count,
    floor,
    get,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.llm.corpus import row_struct
from tillhouse.operators.ordering import with_row_numbers, with_running_sums
from tillhouse.runtime.literals import sql_name
from tillhouse.runtime.scratch import materialized

DEFAULT_DIMENSIONS = ("lang", "source", "n_chars")


def assign_shards(
    docs: DataFrame,
    shards: int,
    dimensions: Sequence[str] = DEFAULT_DIMENSIONS,
    bits: int = 8,
) -> DataFrame:
    """Add or replace ``curve_index``, ``shard`` and ``slot``, the zero-based position in the shard.

    Each dimension is quantised into ``2 ** bits`` cells. Rows are returned in curve order.
    """
    if shards < 1 or not 0 < bits <= 16 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "give at least one shard, 1 to 16 bits, and under 64 bits in all"
        )

    def compute_curve_index(*cells: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([axis.to_numpy() for axis in cells], bits))

    curve_index = arrow_udf(compute_curve_index, "bigint")(
        *_quantise_dimensions(docs, dimensions, bits)
    )
    indexed_df = docs.select(curve_index.alias("curve_index"), "doc_id", row_struct())
    numbered_df = with_row_numbers(
        indexed_df, ["curve_index", "doc_id"], "position", first=0
    )
    total_rows = max(numbered_df.count(), 1)
    shard_sql = f"position * {shards} DIV {total_rows}"
    new_columns = {
        "curve_index": "curve_index",
        "shard": f"int({shard_sql})",
        "slot": f"position - (({shard_sql}) * {total_rows} + {shards - 1}) DIV {shards}",
    }
    passthrough_columns = [
        f"row.{sql_name(name)}"
        for name in docs.columns
        if name.lower() not in new_columns
    ]
    return numbered_df.selectExpr(
        *passthrough_columns,
        *(f"{expr} AS {name}" for name, expr in new_columns.items()),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` partitioned by shard, without another shuffle."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")


def compute_shard_stats(
    sharded_df: DataFrame, dimensions: Sequence[str] = DEFAULT_DIMENSIONS
) -> DataFrame:
    """Compute each shard's ``n_rows`` and the ``min_`` and ``max_`` of each dimension, for pruning."""
    min_max_aggs = [
        agg_fn(col(sql_name(name))).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded_df.groupBy("shard").agg(count("*").alias("n_rows"), *min_max_aggs)


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = np.array(cells, np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_reflected = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are a Gray code, so XOR each with the previous decoded bit.
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _quantise_dimensions(
    docs: DataFrame, dimensions: Sequence[str], bits: int
) -> list[Column]:
    """Return a cell index column per dimension. Only each cell's lower bound is collected."""
    columns = {
        f"value_{axis}": col(sql_name(name)) for axis, name in enumerate(dimensions)
    }
    axis_structs = [
        struct(
            when(column.isNotNull(), axis).alias("axis"),
            *(
                when(lit(name == axis), value).alias(name)
                for name, value in columns.items()
            ),
        )
        for axis, column in columns.items()
    ]
    unpivoted_df = docs.select(inline(array(*axis_structs))).dropna(subset="axis")
    with materialized(
        unpivoted_df.groupBy("axis", *columns).count(), "values"
    ) as value_counts:
        n = col("count")
        cumulative_df = with_running_sums(
            value_counts, ["axis"], list(columns), {"through": n}, {"total": n}
        )
        cell = floor((col("through") - n / 2) / col("total") * 2**bits).alias("cell")
        lower_bounds = (F.min(name).alias(name) for name in columns)
        boundaries = cumulative_df.groupBy("axis", cell).agg(*lower_bounds).collect()
    return [
        _find_cell_index(
            column,
            sorted((row.cell, row[axis]) for row in boundaries if row.axis == axis),
            bits,
        )
        for axis, column in columns.items()
    ]


def _find_cell_index(
    value: Column, boundaries: Sequence[tuple[int, object]], bits: int
) -> Column:
    """Binary search for the last cell whose lower bound is at most ``value``."""
    if not boundaries:
        return lit(0)
    cells, lower_bounds = (lit(list(part)) for part in zip(*boundaries))
    position = aggregate(
        lit([1 << bit for bit in reversed(range(bits))]),
        lit(0),
        lambda acc, step: when(
            get(lower_bounds, acc + step) <= value, acc + step
        ).otherwise(acc),
    )
    return when(value.isNull(), 0).otherwise(get(cells, position))
