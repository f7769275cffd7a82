"""Reconciliation and diffs of new extracts, price lists and marts against stored versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count_if, lit, when

from tillhouse import retail
from tillhouse.operators.joins import union_all


def compare_rows(
    old_df: DataFrame, new_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Return each side's row count and total ``quantity`` per group, with an ``in_sync`` flag.

    A group is in sync if both sides contain the same rows with the same duplicate counts, using
    null-safe equality. Each distinct row is counted rather than checksummed, so differences cannot
    cancel out.
    """
    counts_df = (
        _union_old_and_new(old_df, new_df)
        .groupBy(*old_df.columns)
        .agg(
            count_if(~col("is_new")).alias("in_old"), count_if("is_new").alias("in_new")
        )
    )

    def sum_quantity(count_col: str) -> Column:
        return F.sum(when(col(count_col) > 0, col(count_col) * col("quantity")))

    return counts_df.groupBy(*group_by).agg(
        F.sum("in_old").alias("old_rows"),
        F.sum("in_new").alias("new_rows"),
        sum_quantity("in_old").alias("old_qty"),
        sum_quantity("in_new").alias("new_qty"),
        bool_and(col("in_old") == col("in_new")).alias("in_sync"),
    )


def reconcile_days(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Reconcile stored and source receipt lines by day and region to find what needs reloading."""
    column_mapping = {
        "old_rows": "stored_rows",
        "new_rows": "source_rows",
        "old_qty": "stored_qty",
        "new_qty": "source_qty",
    }
    comparison_df = compare_rows(stored_df, source_df, ["sale_date", "region"])
    return comparison_df.fillna(0, ["old_qty", "new_qty"]).withColumnsRenamed(
        column_mapping
    )


def diff_receipt_lines(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the receipt lines that a reload would add, remove or change, one row per key."""
    change_kind = _change_kind(col("old_rows") > 0, col("new_rows") > 0)
    return (
        compare_rows(old_df, new_df, retail.RECEIPT_KEY)
        .where(~col("in_sync"))
        .select(
            *retail.RECEIPT_KEY,
            change_kind,
            "old_rows",
            "new_rows",
            "old_qty",
            "new_qty",
        )
    )


def diff_prices(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return added, removed and repriced listings, comparing the maximum price per listing."""
    diff_df = _diff_by_key(
        old_df, new_df, ["material", "region", "distr_chan"], ["price"]
    )
    return diff_df.withColumn(
        "price_delta", col("new_price").cast("bigint") - col("old_price")
    )


def diff_marts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return rows whose sales or bestseller differ between two plan-versus-actual mart builds."""
    mart_key = ["period", "region", "matdirec", "distr_chan"]
    return _diff_by_key(old_df, new_df, mart_key, ["fact_qty", "pct", "bestseller"])


def _diff_by_key(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return keys found on only one side or whose maximum values differ, with old and new values.

    Uses a single aggregation instead of a full outer join, so null keys match and duplicate keys
    do not fan out.
    """
    is_new = col("is_new")
    side_filters = {"old": ~is_new, "new": is_new}
    max_exprs = {
        f"{side}_{column}": F.max(when(is_side, col(column)))
        for column in values
        for side, is_side in side_filters.items()
    }
    unchanged_sql = " AND ".join(
        ["in_old", "in_new", *(f"old_{c} <=> new_{c}" for c in values)]
    )
    return (
        _union_old_and_new(old_df, new_df)
        .groupBy(*key)
        .agg(
            *(
                bool_or(is_side).alias(f"in_{side}")
                for side, is_side in side_filters.items()
            ),
            *(expr.alias(name) for name, expr in max_exprs.items()),
        )
        .where(f"NOT ({unchanged_sql})")
        .select(*key, _change_kind(col("in_old"), col("in_new")), *max_exprs)
    )


def _union_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return union_all(
        df.select(*old_df.columns, lit(is_new).alias("is_new"))
        for df, is_new in [(old_df, False), (new_df, True)]
    )


def _change_kind(in_old: Column, in_new: Column) -> Column:
    kind = when(~in_old, "added").when(~in_new, "removed").otherwise("changed")
    return kind.alias("change_kind")
