"""Data skew analysis for distribution keys, and hot key detection."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.runtime.literals import create_local_df
from tillhouse.runtime.scratch import materialize
from tillhouse.warehouse import Distribution


def unpivot_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``key_column``, ``key_value`` rows so one scan covers them all."""
    string_df = df.select(*(col(column).cast("string") for column in columns))
    return string_df.unpivot([], list(columns), "key_column", "key_value")


def measure_distribution_skew(
    df: DataFrame, candidate_keys: Sequence[str], segments: int
) -> DataFrame:
    """Return the cardinality, hottest value's row count and min/max segment size per candidate key.

    Rows are assigned to segments exactly as in a table distributed on that column.
    """
    segment_assignments = [
        struct(
            lit(column).alias("key_column"),
            col(column).cast("string").alias("key_value"),
            Distribution(segments, (column,)).segment().alias("segment"),
        )
        for column in candidate_keys
    ]
    min_segment_rows = when(count("*") == segments, F.min("segment_rows"))
    skew_stats = (
        df.select(inline(array(*segment_assignments)))
        .groupBy("key_column", "segment", "key_value")
        .agg(count("*").alias("key_rows"))
        .groupBy("key_column", "segment")
        .agg(
            F.sum("key_rows").alias("segment_rows"),
            count("*").alias("keys"),
            F.max("key_rows").alias("key_rows"),
        )
        .groupBy("key_column")
        .agg(
            F.sum("segment_rows").alias("total_rows"),
            F.sum("keys").alias("key_count"),
            F.max("key_rows").alias("top_key_rows"),
            min_segment_rows.alias("min_segment_rows"),
            F.max("segment_rows").alias("max_segment_rows"),
        )
    )
    candidates_df = create_local_df(
        df.sparkSession, zip(candidate_keys), "key_column string"
    )
    return candidates_df.join(skew_stats, "key_column", "left").fillna(0)


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find the values that occur in at least ``share`` of the rows, without a full shuffle.

    Each task builds a fixed-size frequent-items sketch and emits its top-k values. The combined
    sketch error is under a quarter of ``share``, which bounds the error of ``approx_rows``. Every
    value at or above ``share`` is therefore reported, and none below half of it.
    """
    top_k = math.ceil(10 / share)
    sketches = materialize(
        unpivot_keys(df, columns)
        .withColumn("task", spark_partition_id())
        .groupBy("key_column", "task")
        .agg(
            count("*").alias("task_rows"),
            expr(f"approx_top_k(key_value, {top_k}, {3 * top_k})").alias("leaders"),
        ),
        "sketches",
    )
    totals = sketches.groupBy("key_column").agg(F.sum("task_rows").alias("total_rows"))
    return (
        sketches.select("key_column", inline("leaders"))
        .groupBy("key_column", col("item").alias("key_value"))
        .agg(F.sum("count").alias("approx_rows"))
        .join(
            broadcast(totals), "key_column"
        )  # Safe to broadcast: one row per key column.
        .where(col("approx_rows") >= col("total_rows") * share * 0.75)
    )
