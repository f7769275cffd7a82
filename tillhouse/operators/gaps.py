"""Gap detection: find the date ranges in which a key has no rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lead

from tillhouse.operators.joins import join_lookup


def find_date_gaps(
    df: DataFrame, key: Sequence[str], date_col: str, end_dates_df: DataFrame
) -> DataFrame:
    """Return each range of consecutive missing dates after a key's first active date.

    ``end_dates_df`` holds a subset of the key columns and ``last_day``, the last date on which a
    row could occur. ``is_open`` flags gaps that extend to that date. Each gap spans ``gap_days``
    days, from ``gap_start`` to ``gap_end`` inclusive. ``active_days`` counts the key's dates with
    rows, and ``other_days`` counts all days from its first to its last active date, excluding this
    gap.

    Rows are deduplicated by key and date first, so window size scales with the date range rather
    than the row count.
    """
    key_window = Window.partitionBy(*key)
    island_ends_df = (
        df.select(*key, col(date_col).alias("day"))
        .dropna(subset="day")
        .distinct()
        .withColumns(
            {
                "next_day": lead("day").over(key_window.orderBy("day")),
                "active_days": count("*").over(key_window),
                "span": datediff(
                    F.max("day").over(key_window), F.min("day").over(key_window)
                )
                + 1,
            }
        )
        .where("NOT next_day <=> date_add(day, 1)")
    )
    return (
        join_lookup(
            island_ends_df,
            end_dates_df,
            [name for name in key if name in end_dates_df.columns],
        )
        .selectExpr(
            *key,
            "date_add(day, 1) AS gap_start",
            "coalesce(date_sub(next_day, 1), last_day) AS gap_end",
            "datediff(gap_end, day) AS gap_days",
            "next_day IS NULL AS is_open",
            "active_days",
            "span - IF(is_open, 0, gap_days) AS other_days",
        )
        .where("gap_days > 0")
    )
