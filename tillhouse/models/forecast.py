"""Forecast next month's demand per region and product direction."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, median, try_divide, when, year

from tillhouse.functions.numbers import parse_integer, sum_or_zero
from tillhouse.functions.periods import Month, in_range
from tillhouse.marts.products import with_main_direction
from tillhouse.runtime.scratch import materialize

# Smoothing pseudo-count: a ratio based on this many lines is shrunk halfway towards its prior.
PRIOR_LINES = 100

# Number of months over which the change in year-on-year growth is measured.
TREND_MONTHS = 3

# Number of months of history used before the forecast month.
LOOKBACK_MONTHS = 13 + TREND_MONTHS


def forecast_month(
    sales: DataFrame, products: DataFrame, month: Month | str
) -> DataFrame:
    """Forecast a month's units for each region and direction with sales in the prior 11 months.

    A direction's line count is projected from last month using the month-on-month change a year
    earlier, adjusted for the trend in growth. Lines are allocated to regions by their share over
    the 11 months and converted to units using the median of the monthly units per line. The
    median is robust to mis-keyed quantities but still reflects consistent bulk sales.

    ``last_qty`` (previous month) and ``actual_qty`` (forecast month) are included for evaluation.
    The forecast uses no data from the forecast month or later.
    """
    month = Month.of(month)
    history = materialize(_aggregate_monthly_history(sales, products, month), "history")
    training = history.where("age > 0")
    lines_by_age = Counter(dict(training.groupBy("age").agg(F.sum("lines")).collect()))

    def sum_at_age(column: str, min_age: int, max_age: int | None = None) -> Column:
        return sum_or_zero(
            when(col("age").between(min_age, max_age or min_age), col(column))
        )

    prior = PRIOR_LINES * _line_count_ratio(lines_by_age, 12, 13)
    seasonality = (sum_at_age("lines", 12) + prior) / (
        sum_at_age("lines", 13) + PRIOR_LINES
    )
    growth = when(sum_at_age("lines", 13) > 0, seasonality).otherwise(
        _line_count_ratio(lines_by_age, 12, 13)
    ) * _monthly_growth_trend(lines_by_age)
    direction_factors = training.groupBy("direction").agg(
        try_divide(sum_at_age("lines", 1) * growth, sum_at_age("lines", 1, 11)).alias(
            "month_per_recent"
        )
    )
    units_per_line = expr("coalesce(quantity, 0) / lines")
    cells = (
        history.groupBy("region", "direction")
        .agg(
            sum_at_age("quantity", 1).alias("last_qty"),
            sum_at_age("quantity", 0).alias("actual_qty"),
            median(when(col("age").between(1, 11), units_per_line)).alias("units"),
            sum_at_age("lines", 1, 11).alias("recent_lines"),
        )
        .where("recent_lines > 0")
    )
    forecast = expr("greatest(recent_lines * month_per_recent * units, 0D)")
    return cells.join(direction_factors, "direction").select(
        "region", "direction", "last_qty", "actual_qty", forecast.alias("forecast_qty")
    )


def _aggregate_monthly_history(
    sales: DataFrame, products: DataFrame, month: Month
) -> DataFrame:
    """Aggregate lines and units by region, direction and ``age`` (months before ``month``)."""
    first_month = month.shift(-LOOKBACK_MONTHS)
    age = (month.year - year("sale_date")) * 12 + month.number - F.month("sale_date")
    per_product = (
        sales.where(
            in_range("sale_date", first_month.start, month.end)
            & col("region").isNotNull()
        )
        .groupBy(age.alias("age"), "region", parse_integer("material").alias("product"))
        .agg(count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    )
    sums = (F.sum(name).alias(name) for name in ("lines", "quantity"))
    with_direction = with_main_direction(per_product, products)
    return with_direction.groupBy("age", "region", "direction").agg(*sums)


def _line_count_ratio(lines_by_age: Counter[int], age: int, base_age: int) -> float:
    """Return the smoothed ratio of two months' total line counts, or 1 if either is zero."""
    if not (lines_by_age[age] and lines_by_age[base_age]):
        return 1.0
    return (lines_by_age[age] + PRIOR_LINES) / (lines_by_age[base_age] + PRIOR_LINES)


def _monthly_growth_trend(lines_by_age: Counter[int]) -> float:
    """Return the monthly factor by which year-on-year growth has recently changed."""
    if not lines_by_age[LOOKBACK_MONTHS]:
        return 1.0
    change = _line_count_ratio(lines_by_age, 1, 13) / _line_count_ratio(
        lines_by_age, 1 + TREND_MONTHS, LOOKBACK_MONTHS
    )
    return change ** (1 / TREND_MONTHS)
