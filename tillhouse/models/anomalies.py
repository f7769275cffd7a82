"""Detect anomalies in daily sales that indicate a faulty data load."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    log,
    median,
    percentile,
    sequence,
    sign,
    sqrt,
    try_divide,
    weekday,
    when,
    xxhash64,
)

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.periods import (
    Month,
    distinct_months,
    in_months,
    month_range,
    find_months_with_data,
)
from tillhouse.runtime.scratch import materialize

# Number of days with sales on each side of a day that make up its rolling baseline.
BASELINE_WINDOW_DAYS = 35

# Minimum number of days with sales for a month to count as a trading month.
MIN_TRADING_DAYS = 5

# A gap between trading months counts as missing data unless they are this many years apart.
DATE_OUTLIER_YEARS = 10

# Gaps of at least this many days are outages and are ignored when inferring weekday closures.
OUTAGE_DAYS = 21

# A day is flagged as fully or partly loaded twice when it reaches both this ratio of lines to
# distinct receipt positions and this number of duplicate lines.
DUPLICATE_LOAD_RATIO = 1.2
DUPLICATE_LOAD_MIN_LINES = 4

# Multiples of the baseline units per line above which a day is flagged as mis-keyed. The first
# applies to the mean, which one bad line can inflate; the second to the geometric mean, which
# indicates a wrong unit of measure.
ENTRY_ERROR_RATIO = 20
WRONG_UNIT_RATIO = 4

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def unusual_days(
    sales: DataFrame, threshold: float = 4.0, through: date | None = None
) -> DataFrame:
    """Return each region's anomalous sales days, with the suspected ``problem``.

    ``stray_date``: sales dated far from any trading month. ``mis_keyed``: far more units per line
    than usual. ``doubled``: many receipt positions are duplicated. ``missing`` and ``surge``: the
    receipt count is at least ``threshold`` deviations (``score``) below or above its expected
    value. Consecutive days without sales are scored together, so a missing month is detected even
    in a low-volume region.

    Sales are expected up to ``through``, which defaults to the last trading day with sales. All
    windows run over daily aggregates, so their size does not depend on the number of lines.
    """
    region_window = Window.partitionBy("region")
    receipts = col("receipts")
    lines = col("line_count")
    score = col("score")
    expected = F.sum("expected_receipts").over(_gap_window())
    # Poisson deviance residuals have a standard deviation of about 1 for counts of any size.
    log_term = coalesce(receipts * log(try_divide(receipts, expected)), lit(0))
    abs_residual = sqrt(2 * greatest(log_term - receipts + expected, lit(0)))
    mad = median(when(receipts > 0, F.abs("surprise"))).over(region_window)

    def ratio_to_median(column: str) -> Column:
        return col(column) / greatest(median(column).over(region_window), lit(1.0))

    is_wrong_unit = (receipts > 1) & (
        ratio_to_median("typical_units") > WRONG_UNIT_RATIO
    )
    min_duplicates = greatest(
        col("positions") * (DUPLICATE_LOAD_RATIO - 1), lit(DUPLICATE_LOAD_MIN_LINES)
    )
    problem = (
        when(~col("trading"), "stray_date")
        .when(
            (ratio_to_median("mean_units") > ENTRY_ERROR_RATIO) | is_wrong_unit,
            "mis_keyed",
        )
        .when(lines >= col("positions") + min_duplicates, "doubled")
        .when(score <= -threshold, "missing")
        .when(score >= threshold, "surge")
    )
    return (
        _with_expected_receipts(
            _fill_missing_days(_aggregate_daily_sales(sales), through)
        )
        .withColumn("surprise", sign(receipts - expected) * abs_residual)
        .withColumn("scatter", greatest(mad * _MAD_TO_SIGMA, lit(1.0)))
        .withColumn("score", col("surprise") / col("scatter"))
        .withColumn("problem", problem)
        .dropna(subset="problem")
        .select(
            "region",
            "sale_date",
            "problem",
            "line_count",
            "total_qty",
            "receipts",
            F.round("expected_receipts", 1).alias("expected_receipts"),
            F.round(score, 2).alias("score"),
        )
    )


def _aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales by region and day, using HLL sketches to avoid shuffling individual lines."""

    def approx_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns)))

    units = F.abs(col("quantity").cast("double"))
    return materialize(
        sales.dropna(subset=["region", "sale_date"])
        .groupBy("region", "sale_date")
        .agg(
            count("*").alias("line_count"),
            sum_or_zero("quantity").alias("total_qty"),
            avg(units).alias("mean_units"),
            exp(avg(log(units))).alias("typical_units"),
            approx_distinct("check_nm").alias("receipts"),
            approx_distinct("check_nm", "check_pos").alias("positions"),
        ),
        "days",
    )


def _fill_missing_days(daily: DataFrame, through: date | None) -> DataFrame:
    """Flag ``trading`` days from each region's first one on, zero-filling those without sales."""
    months = find_months_with_data(daily, "sale_date", MIN_TRADING_DAYS)
    is_trading = in_months(
        "sale_date", _fill_month_gaps([*months, through] if through else months)
    )
    last_day = through or daily.where(is_trading).agg(F.max("sale_date")).first()[0]
    last_day = lit(last_day).cast("date")
    trading_days = (
        daily.where(is_trading & (col("sale_date") <= last_day))
        .groupBy("region")
        .agg(sequence(F.min("sale_date"), last_day).alias("days"))
        .select(
            "region", explode("days").alias("sale_date"), lit(True).alias("trading")
        )
        .where(is_trading)
    )
    days = trading_days.join(daily, ["region", "sale_date"], "full")
    return days.fillna(0, ["line_count", "total_qty", "receipts"]).fillna(False)


def _fill_month_gaps(active_months: list[Month | date]) -> list[Month]:
    """Return the active months, those between them, and the possibly partial month after each."""
    months = distinct_months(active_months)
    spans = [
        (a, b) for a, b in pairwise(months) if b.year - a.year < DATE_OUTLIER_YEARS
    ]
    between = [month for first, last in spans for month in month_range(first, last)]
    return [*months, *between, *(month.shift(1) for month in months)]


def _gap_window() -> Window:
    """Return a window with one partition per run of days without sales and per day with sales."""
    return Window.partitionBy("region", "selling_days", col("receipts") > 0)


def _with_expected_receipts(days: DataFrame) -> DataFrame:
    """Add ``expected_receipts``: the baseline times the region's weekday factor and open rate.

    The baseline (``level``) is a rolling median over days with sales, forward-filled across the
    others, so it is robust to outliers and to gaps of any length.
    """
    receipts = col("receipts")
    has_sales = col("receipts") > 0
    cumulative = Window.partitionBy("region").orderBy("sale_date")
    rolling = Window.partitionBy("region", "trading", has_sales).orderBy("sale_date")
    rolling = rolling.rowsBetween(-BASELINE_WINDOW_DAYS, BASELINE_WINDOW_DAYS)
    by_weekday = Window.partitionBy("region", "trading", weekday("sale_date"))
    weekday_factor = median(when(has_sales, receipts / col("level"))).over(by_weekday)
    open_rate = avg(when(col("spell_days") < OUTAGE_DAYS, has_sales.cast("int"))).over(
        by_weekday
    )
    return (
        days.withColumn("selling_days", count_if(has_sales).over(cumulative))
        .withColumn("spell_days", count("*").over(_gap_window()))
        .withColumn("level", when(has_sales, percentile(receipts, 0.5).over(rolling)))
        .withColumn("level", F.last("level", ignorenulls=True).over(cumulative))
        .withColumn(
            "expected_receipts",
            coalesce(col("level") * weekday_factor * open_rate, lit(0.0)),
        )
    )
