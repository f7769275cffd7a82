"""Plan attainment reports: year-to-date, subtotals, planning error and daily pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    day,
    explode,
    format_string,
    last_day,
    lit,
    map_from_entries,
    month,
    sequence,
    struct,
    try_element_at,
)

from tillhouse.functions.numbers import to_decimal, parse_integer, percent, sum_or_zero
from tillhouse.functions.periods import in_year, month_start
from tillhouse.marts.products import aggregate_listed_sales
from tillhouse.operators.joins import union_all
from tillhouse.runtime.tasks import materialize_in_small_tasks

CELL_KEYS = ["region", "direction", "distr_chan"]


def year_to_date(
    sales: DataFrame, plan: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Return monthly and year-to-date plan and actual quantities per region, direction and channel.
    Each combination has twelve rows; months without plan or sales are zero-filled.
    """
    plan_and_sales = _union_plan_and_sales(sales, plan, products, year, "month")
    monthly_totals = plan_and_sales.groupBy(*CELL_KEYS, "month").agg(
        struct(F.sum("plan_qty").alias("plan"), F.sum("fact_qty").alias("fact")).alias(
            "sums"
        )
    )
    sums_by_month = map_from_entries(collect_list(struct("month", "sums")))
    month_sums = try_element_at("by_month", col("month"))
    ytd_window = Window.partitionBy(*CELL_KEYS).orderBy("period")
    return (
        materialize_in_small_tasks(monthly_totals, "cells")
        .groupBy(*CELL_KEYS)
        .agg(sums_by_month.alias("by_month"))
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .select(
            format_string("%04d%02d", lit(year), "month").alias("period"),
            *CELL_KEYS,
            month_sums["plan"].alias("plan_qty"),
            month_sums["fact"].alias("fact_qty"),
        )
        .fillna(0, ["plan_qty", "fact_qty"])
        .withColumn("plan_ytd", F.sum("plan_qty").over(ytd_window))
        .withColumn("fact_ytd", F.sum("fact_qty").over(ytd_window))
        .withColumn("pct_ytd", percent("fact_ytd", "plan_ytd"))
    )


def subtotals(
    sales: DataFrame, plan: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Return annual plan attainment as a cube over region, direction and channel.

    A null key marks a subtotal over that column. The grand total row is present even for a year
    without data.
    """
    aggs = [
        sum_or_zero("plan_qty").alias("plan_qty"),
        sum_or_zero("fact_qty").alias("fact_qty"),
    ]
    cells = (
        _union_plan_and_sales(sales, plan, products, year)
        .groupBy(*CELL_KEYS)
        .agg(*aggs)
    )
    grand_total = sales.sparkSession.range(1).select()
    return (
        union_all(
            [
                materialize_in_small_tasks(cells, "cells").cube(*CELL_KEYS).agg(*aggs),
                grand_total,
            ]
        )
        .groupBy(*CELL_KEYS)
        .agg(*aggs)
        .withColumn("pct", percent("fact_qty", "plan_qty"))
    )


def planning_errors(
    sales: DataFrame, plan: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Return annual planning error per region and direction, measured at month and channel grain.

    Over- and underplanning cancel out in attainment, so ``error_qty`` sums the absolute errors.
    ``error_pct`` expresses it as a percentage of the year's sales.
    """
    plan_qty = col("plan_qty")
    fact_qty = col("fact_qty")
    aggs = [
        sum_or_zero(plan_qty).alias("plan_qty"),
        sum_or_zero(fact_qty).alias("fact_qty"),
    ]
    plan_and_sales = _union_plan_and_sales(sales, plan, products, year, "month")
    return (
        materialize_in_small_tasks(
            plan_and_sales.groupBy(*CELL_KEYS, "month").agg(*aggs), "cells"
        )
        .groupBy("region", "direction")
        .agg(
            *aggs,
            count_if(plan_qty > fact_qty).alias("overplanned_cells"),
            count_if(plan_qty < fact_qty).alias("underplanned_cells"),
            F.sum(F.abs(plan_qty - fact_qty)).alias("error_qty"),
        )
        .withColumn("error_pct", percent("error_qty", "fact_qty"))
    )


def daily_pace(sales: DataFrame, plan: DataFrame, year: int) -> DataFrame:
    """Return month-to-date sales and an on-pace flag for each day of a region's planned months.

    A region is on pace if its month-to-date sales are at least the monthly plan prorated by days
    elapsed. All product codes are included, whether or not they are in the product dimension.
    """
    plan_days = (
        plan.where(in_year("plan_date", year) & col("region").isNotNull())
        .groupBy("region", month_start("plan_date").alias("month"))
        .agg(sum_or_zero("quantity").alias("month_plan"))
        .withColumn("sale_date", explode(sequence("month", last_day("month"))))
    )
    daily_sales = (
        sales.where(in_year("sale_date", year))
        .groupBy("region", "sale_date")
        .agg(F.sum("quantity").alias("day_qty"))
    )
    mtd_window = Window.partitionBy("region", "month").orderBy("sale_date")
    days_in_month = day(last_day("month"))
    days_elapsed = day("sale_date")
    on_pace = (
        to_decimal("mtd_qty") * days_in_month >= to_decimal("month_plan") * days_elapsed
    )
    return (
        plan_days.join(daily_sales, ["region", "sale_date"], "left")
        .fillna(0, ["day_qty"])
        .withColumn("mtd_qty", F.sum("day_qty").over(mtd_window))
        .select(
            "region",
            "sale_date",
            "month_plan",
            "day_qty",
            "mtd_qty",
            on_pace.alias("on_pace"),
        )
    )


def _union_plan_and_sales(
    sales: DataFrame, plan: DataFrame, products: DataFrame, year: int, *extra_keys: str
) -> DataFrame:
    """Union plan and actual quantities so that a single aggregation aligns them.

    Rows with a null cell key are dropped. Sales are aggregated over the whole year unless
    ``extra_keys`` includes ``month``.
    """
    planned = plan.where(in_year("plan_date", year)).select(
        month("plan_date").alias("month"),
        "region",
        parse_integer("matdirec").alias("direction"),
        "distr_chan",
        col("quantity").alias("plan_qty"),
    )
    lines = sales.where(in_year("sale_date", year)).withColumn(
        "month", month("sale_date")
    )
    actuals = aggregate_listed_sales(
        lines, products, [*extra_keys, "region", "distr_chan"]
    ).select(*extra_keys, *CELL_KEYS, col("quantity").alias("fact_qty"))
    return union_all([planned, actuals]).dropna(subset=CELL_KEYS)
