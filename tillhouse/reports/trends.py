"""Sales trend reports: growth, demand variability, stock-outs and bestseller streaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, expr, when

from tillhouse.functions.numbers import to_decimal, parse_integer, percent, sum_or_zero
from tillhouse.functions.periods import Month, in_range, in_year, month_start, to_period
from tillhouse.marts.plan_fact import bestsellers
from tillhouse.marts.products import aggregate_listed_sales
from tillhouse.operators.gaps import find_date_gaps
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.tasks import materialize_in_small_tasks

# Inclusive upper bound per class on the coefficient of variation of monthly sales, in percent.
CLASS_X_MAX_CV_PCT = 50
CLASS_Y_MAX_CV_PCT = 100


def growth_bridge(sales: DataFrame, month: Month | str) -> DataFrame:
    """Break down each region's year-over-year growth for the twelve months through ``month``.

    ``current_qty`` is ``prior_qty`` plus ``new_qty`` (products not sold in the region in the same
    month a year earlier), minus ``lost_qty`` (products sold then but not now), plus
    ``like_for_like_change`` (products sold in both months). ``like_for_like_pct`` is that change as
    a percentage of those products' prior-year quantity. Returns and non-numeric codes are excluded.

    If no region has sales in the prior-year month, there is no baseline and every measure except
    ``current_qty`` is null.
    """
    first_month = Month.of(month).shift(-11)
    is_current = col("sale_date") >= first_month.start
    sale_month = month_start("sale_date")
    prior, current = col("prior"), col("current")
    has_prior_sales = F.max("prior_qty").over(Window.partitionBy("period")) > 0
    comparison_cols = ("prior_qty", "new_qty", "lost_qty", "like_for_like_change")
    return (
        _filter_purchases(
            sales.where(
                in_range("sale_date", first_month.shift(-12).start, Month.of(month).end)
            )
        )
        .withColumn(
            "period", when(is_current, sale_month).otherwise(add_months(sale_month, 12))
        )
        .groupBy("period", "region", "material")
        .agg(
            F.sum(when(~is_current, col("quantity"))).alias("prior"),
            F.sum(when(is_current, col("quantity"))).alias("current"),
        )
        .groupBy("period", "region")
        .agg(
            sum_or_zero(prior).alias("prior_qty"),
            sum_or_zero(when(prior.isNull(), current)).alias("new_qty"),
            sum_or_zero(when(current.isNull(), prior)).alias("lost_qty"),
            sum_or_zero(current - prior).alias("like_for_like_change"),
            sum_or_zero(current).alias("current_qty"),
        )
        .withColumns(
            {name: when(has_prior_sales, col(name)) for name in comparison_cols}
        )
        .withColumns(
            {"period": to_period("period"), "base": expr("prior_qty - lost_qty")}
        )
        .withColumn("like_for_like_pct", percent("like_for_like_change", "base"))
        .drop("base")
    )


def xyz_by_region(sales: DataFrame, year: int) -> DataFrame:
    """Assign each region's products an XYZ demand variability class for a year, excluding returns.

    The measure is the coefficient of variation (CV) of the twelve monthly quantities, with months
    without sales counted as 0. Class X can be forecast from its average and class Z cannot.
    """

    def is_cv_at_most(max_cv_pct: int) -> Column:
        # Square and cross-multiply the inequality to keep the comparison exact.
        squared_total = to_decimal("total_qty") * to_decimal("total_qty")
        return col("squares") * (12 * 100**2) <= squared_total * (
            100**2 + max_cv_pct**2
        )

    xyz_class = when(is_cv_at_most(CLASS_X_MAX_CV_PCT), "X").when(
        is_cv_at_most(CLASS_Y_MAX_CV_PCT), "Y"
    )
    return (
        _filter_purchases(sales.where(in_year("sale_date", year)))
        .groupBy("region", "material", F.month("sale_date"))
        .agg(F.sum("quantity").alias("quantity"))
        .groupBy("region", "material")
        .agg(
            F.sum("quantity").alias("total_qty"),
            count("*").alias("selling_months"),
            F.sum(to_decimal("quantity") * to_decimal("quantity")).alias("squares"),
        )
        .withColumn("xyz_class", xyz_class.otherwise("Z"))
        .drop("squares")
    )


def stock_outs(
    sales: DataFrame, year: int, min_selling_days: int = 10, min_missed_days: int = 10
) -> DataFrame:
    """Find likely stock-outs in a year: gaps in the regional sales of a regularly sold product.

    ``missed_days`` is the expected number of selling days in the gap, based on the product's rate
    in the region outside the gap. Ten missed days are rarely due to chance, so they suggest a
    stock-out. ``is_open`` is true if the gap lasts through the region's last trading day of the year.
    """
    purchases = _filter_purchases(sales.where(in_year("sale_date", year)))
    last_sale_dates = purchases.groupBy("region").agg(
        F.max("sale_date").alias("last_day")
    )
    return (
        find_date_gaps(
            purchases,
            ["region", "material"],
            "sale_date",
            materialize(last_sale_dates, "days"),
        )
        .withColumn("missed_days", expr("gap_days * active_days div other_days"))
        .where(col("active_days") >= min_selling_days)
        .where(col("missed_days") >= min_missed_days)
        .drop("active_days", "other_days")
    )


def bestseller_spells(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Find streaks of consecutive months in which a region has the same bestseller in the mart."""
    group_keys = ["month", "region"]
    valid_sales = sales.withColumn("month", month_start("sale_date")).dropna(
        subset=group_keys
    )
    # Gaps and islands: the month minus its row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("region", "bestseller").orderBy("month")
    )
    return (
        materialize_in_small_tasks(
            bestsellers(
                aggregate_listed_sales(valid_sales, products, group_keys), group_keys
            ),
            "bestsellers",
        )
        .withColumn("spell", add_months("month", -row_number))
        .groupBy("region", "bestseller", "spell")
        .agg(
            to_period(F.min("month")).alias("first_period"),
            to_period(F.max("month")).alias("last_period"),
            count("*").alias("months"),
            sum_or_zero("total_qty").alias("total_qty"),
        )
        .drop("spell")
    )


def _filter_purchases(sales: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity, a region and a ``material``, parsed as an integer."""
    purchases = sales.where(col("quantity") > 0).withColumn(
        "material", parse_integer("material")
    )
    return purchases.where("region IS NOT NULL AND material IS NOT NULL")
