"""Deduplicate receipt lines and detect receipts that were posted twice."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    dense_rank,
    lead,
    lit,
    md5,
    repeat,
    row_number,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
)

from tillhouse.operators.joins import hot_key_sql, join_lookup
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.tasks import (
    at_least_tasks,
    materialize_by_key_in_small_tasks,
    materialize_in_small_tasks,
    estimate_shuffle_partitions,
)

ENTRY_SEPARATOR = ", "


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep one row per key: the one with the largest values, compared in ``order_by`` order.

    Nulls rank lowest. ``copies`` is the key's row count and ``versions`` its distinct row count.
    Rows are shuffled and sorted once. Hot keys would overload a task that way, so an initial scan
    of the keys detects them and they are deduplicated with map-side partial aggregation instead.
    """
    values = [
        *order_by,
        *(name for name in rows.columns if name not in (*key, *order_by)),
    ]
    with at_least_tasks(rows, estimate_shuffle_partitions(rows)):
        hot_key_filter = hot_key_sql(rows, key)
    non_skewed_df = rows.where(f"NOT {hot_key_filter}") if hot_key_filter else rows
    dedupe_fn = partial(_deduplicate_with_window, key=key, values=values)
    deduped_df = materialize_by_key_in_small_tasks(
        non_skewed_df, key, dedupe_fn, "survivors"
    )
    if not hot_key_filter:
        return deduped_df
    hot_deduped_df = _deduplicate_with_aggregation(
        rows.where(hot_key_filter), key, values
    )
    return deduped_df.unionByName(
        materialize_in_small_tasks(hot_deduped_df, "hot_survivors")
    )


def _deduplicate_with_window(
    rows: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Keep each key's last row, whose row number and dense rank give the copies and versions."""
    key_window = Window.partitionBy(*key).orderBy(*(values or key))
    ranked_df = rows.select(
        "*",
        row_number().over(key_window).cast("bigint").alias("copies"),
        dense_rank().over(key_window).cast("bigint").alias("versions"),
        lead(lit(True), default=False).over(key_window).alias("_beaten"),
    )
    return ranked_df.where("NOT _beaten").drop("_beaten")


def _deduplicate_with_aggregation(
    rows: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Deduplicate in two stages, each aggregating map-side so no task gets all rows of a key."""
    return (
        rows.groupBy(*rows.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*key)
        .agg(
            F.max(struct(*values)).alias("survivor"),
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
        )
        .select("*", "survivor.*")
        .select(*rows.columns, "copies", "versions")
    )


def fingerprint_receipts(sales: DataFrame) -> DataFrame:
    """Return each receipt's serialized basket, its MD5 hash and the count of receipts sharing it.

    ``basket`` is a sorted list with one ``material:quantity`` entry per line, so it is independent
    of row order and line positions. Duplicate entries are counted before ``collect_list``, so only
    a receipt's distinct entries are collected. Baskets are compared by SHA-256 hash.
    """
    entry = concat_ws("", "material", lit(":"), col("quantity").cast("string"))
    expanded_entries = transform(
        sort_array(collect_list(struct("entry", "lines"))),
        lambda item: concat(
            repeat(
                concat(item.entry, lit(ENTRY_SEPARATOR)), (item.lines - 1).cast("int")
            ),
            item.entry,
        ),
    )
    receipts_df = materialize(
        sales.groupBy("check_nm", entry.alias("entry"))
        .agg(count("*").alias("lines"))
        .groupBy("check_nm")
        .agg(
            array_join(expanded_entries, ENTRY_SEPARATOR).alias("basket"),
            F.sum("lines").alias("line_count"),
        )
        .withColumn("digest", unhex(sha2("basket", 256))),
        "baskets",
    )
    basket_counts_df = receipts_df.groupBy("digest").agg(
        count("*").alias("same_basket")
    )
    return (
        join_lookup(
            receipts_df, basket_counts_df.where("same_basket > 1"), ["digest"], "left"
        )
        .fillna(1, ["same_basket"])
        .withColumn("fingerprint", md5("basket"))
        .select("check_nm", "basket", "fingerprint", "line_count", "same_basket")
    )
