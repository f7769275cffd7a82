"""The plan-versus-actual mart: plan attainment per region, product direction and channel."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, month

from tillhouse.functions.numbers import parse_integer, null_to_zero, percent
from tillhouse.functions.periods import (
    Month,
    distinct_months,
    in_months,
    month_start,
    to_period,
)
from tillhouse.marts.products import (
    aggregate_listed_sales,
    aggregate_product_totals,
    bestseller_sort_key,
)
from tillhouse.runtime.tasks import materialize_in_small_tasks
from tillhouse.warehouse import TableSpec

PLAN_FACT = TableSpec.of(
    region="string",
    matdirec="string",
    distr_chan="string",
    plan_qty="bigint",
    fact_qty="bigint",
    pct="decimal(25,1)",
    bestseller="string",
)

# Placeholder for regions with no bestseller (Russian for "absent").
NO_BESTSELLER = "Отсутствует"


def plan_fact(
    sales: DataFrame,
    plan: DataFrame,
    products: DataFrame,
    months: Iterable[Month | str],
    keep_unmatched: bool = False,
) -> DataFrame:
    """Build the mart for the given months in one sales scan, with ``period`` as the first column.

    Returns one row per plan group whose region sold a known product that month. ``pct`` is null
    when the plan is 0. ``bestseller`` is the product code with the region's highest quantity across
    all directions and channels; null totals rank first and ties go to the smallest code.

    ``keep_unmatched`` also includes plans for regions without sales and sales without a plan.
    """
    months = distinct_months(months)
    comparison_df = _compare_plan_to_actual(
        sales.where(in_months("sale_date", months)).withColumn(
            "month", month_start("sale_date")
        ),
        plan.where(in_months("plan_date", months)).withColumn(
            "month", month_start("plan_date")
        ),
        products,
        keep_unmatched,
    )
    return comparison_df.select(to_period("month").alias("period"), *PLAN_FACT.names)


def build_plan_fact_across_years(
    sales: DataFrame, plan: DataFrame, products: DataFrame, month_number: int
) -> DataFrame:
    """Build the mart for one calendar month (1 to 12), aggregated across all years."""
    if month_number not in range(1, 13):
        raise ValueError(f"there is no month {month_number!r}")

    def filter_to_month(df: DataFrame, date_col: str) -> DataFrame:
        return df.withColumn("month", month(date_col)).where(
            col("month") == month_number
        )

    sales = filter_to_month(sales, "sale_date")
    plan = filter_to_month(plan, "plan_date")
    return _compare_plan_to_actual(sales, plan, products, keep_unmatched=False).select(
        *PLAN_FACT.names
    )


def bestsellers(sales_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``bestseller`` and its ``total_qty`` for each group of sales totals."""
    bestsellers_df = (
        aggregate_product_totals(sales_totals, keys)
        .groupBy(*keys)
        .agg(F.min(bestseller_sort_key()).alias("best"))
    )
    return bestsellers_df.selectExpr(
        *keys, "best.material AS bestseller", "-best.negated_qty AS total_qty"
    )


def _compare_plan_to_actual(
    sales: DataFrame, plan: DataFrame, products: DataFrame, keep_unmatched: bool
) -> DataFrame:
    """Aggregate plan and sales to the same grain within each ``month`` and join them."""
    sales_totals = aggregate_listed_sales(
        sales, products, ["month", "region", "distr_chan"]
    )
    grain_keys = ["month", "region", "direction", "distr_chan"]
    actual_df = sales_totals.groupBy(
        *(col(key).alias(f"sold_{key}") for key in grain_keys)
    ).agg(F.sum("quantity").alias("fact_qty"))
    planned_df = (
        plan.groupBy("month", "region", "matdirec", "distr_chan")
        .agg(F.sum("quantity").alias("plan_qty"))
        .withColumn("direction", parse_integer("matdirec"))
    )
    joined_df = planned_df.join(
        actual_df,
        _sales_join_condition(grain_keys),
        "full" if keep_unmatched else "left",
    )
    if keep_unmatched:
        joined_df = joined_df.withColumns(
            {
                "month": coalesce("month", "sold_month"),
                "region": coalesce("region", "sold_region"),
                "matdirec": coalesce("matdirec", col("sold_direction").cast("string")),
                "distr_chan": coalesce("distr_chan", "sold_distr_chan"),
            }
        )
    joined_df = joined_df.drop(*(f"sold_{key}" for key in grain_keys))

    bestseller_keys = ["month", "region"]
    bestsellers_df = bestsellers(sales_totals, bestseller_keys).withColumnsRenamed(
        {key: f"sold_{key}" for key in bestseller_keys}
    )
    comparison_df = (
        joined_df.join(
            bestsellers_df,
            _sales_join_condition(bestseller_keys),
            "left" if keep_unmatched else "inner",
        )
        .withColumns(
            {"plan_qty": null_to_zero("plan_qty"), "fact_qty": null_to_zero("fact_qty")}
        )
        .withColumn("pct", percent("fact_qty", "plan_qty"))
        .fillna(NO_BESTSELLER, ["bestseller"])
    )
    return materialize_in_small_tasks(comparison_df, "compared")


def _sales_join_condition(keys: Sequence[str]) -> Column:
    """Return an equi-join condition on the ``sold_`` keys in which nulls never match.

    With ``=``, Spark would push a different not-null filter into each branch that uses the sales
    totals and scan the sales once per branch. This form lets them reuse one scan and shuffle.
    """
    return expr(
        " AND ".join(f"{key} <=> sold_{key} AND {key} IS NOT NULL" for key in keys)
    )
