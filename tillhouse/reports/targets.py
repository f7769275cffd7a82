"""Allocation of a monthly plan to product-level targets, based on recent sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from tillhouse.functions.numbers import to_decimal, parse_integer
from tillhouse.functions.periods import Month, in_range
from tillhouse.marts.products import with_main_direction
from tillhouse.marts.trailing import get_trailing_window
from tillhouse.operators.ordering import with_running_sums
from tillhouse.runtime.scratch import frees_scratch, materialize

BALANCING_ITERATIONS = 20

_CHECKPOINT_INTERVAL = 5


def allocate_plan(
    sales: DataFrame, plan: DataFrame, products: DataFrame, month: Month | str
) -> DataFrame:
    """Allocate the plan for each region, direction and channel to its products, in whole units.

    Shares are proportional to ``base_qty``, the quantity sold in the previous three months.
    Rounding uses the largest remainder method, so each cell sums exactly to its planned quantity.
    """
    cell_keys = ["region", "direction", "distr_chan"]
    baseline = materialize(
        _compute_base_quantities(
            sales, products, month, ["region", "distr_chan"]
        ).where("base_qty > 0"),
        "base",
    )
    plan_totals = (
        _get_month_plan(plan, month)
        .groupBy(*cell_keys)
        .agg(F.sum("quantity").alias("plan_qty"))
    )
    cell_totals = materialize(
        baseline.groupBy(*cell_keys)
        .agg(F.sum("base_qty").alias("cell_base"))
        .join(plan_totals.where("plan_qty > 0"), cell_keys),
        "cells",
    )
    shares = (
        baseline.join(cell_totals, cell_keys)
        .withColumn("claim", to_decimal("plan_qty") * to_decimal("base_qty"))
        .selectExpr(
            "*", "claim div cell_base AS whole_units", "claim % cell_base AS remainder"
        )
    )
    ranked_shares = with_running_sums(
        shares.drop("claim", "cell_base"),
        cell_keys,
        [desc("remainder"), "material"],
        running={"turn": lit(1)},
        overall={"handed_out": col("whole_units")},
    )
    should_round_up = col("turn") <= col("plan_qty") - col("handed_out")
    allocated_qty = col("whole_units") + should_round_up.cast("int")
    return ranked_shares.select(
        *cell_keys, "material", "base_qty", allocated_qty.alias("allocated_qty")
    )


def balance_plan(
    sales: DataFrame,
    plan: DataFrame,
    products: DataFrame,
    month: Month | str,
    passes: int = BALANCING_ITERATIONS,
) -> DataFrame:
    """Fit product targets to both the regional and the per-direction plan totals.

    Uses iterative proportional fitting. Starting from the quantities sold in the previous three
    months, each pass scales every region and then every direction to its plan total. A region or
    direction without a plan total is not scaled. Only positive quantities are included.

    All products in a region and direction share one scaling factor, so the passes run on the small
    region-by-direction grid and the factors are applied to the products once, at the end.
    """
    is_valid = (col("quantity") > 0) & col("region").isNotNull()
    baseline = materialize(
        _compute_base_quantities(sales.where(is_valid), products, month, ["region"]),
        "base",
    )
    plan_totals = (
        _get_month_plan(plan.where(is_valid), month)
        .dropna(subset="direction")
        .groupBy("region", "direction")
        .agg(F.sum("quantity").alias("quantity"))
    )
    grid = baseline.groupBy("region", "direction").agg(
        F.sum("base_qty").alias("cell_base")
    )
    for dimension in ("region", "direction"):
        marginal_totals = plan_totals.groupBy(dimension).agg(
            F.sum("quantity").alias(f"{dimension}_plan")
        )
        grid = grid.join(marginal_totals, dimension, "left")

    factors = _fitted(grid, passes).select("region", "direction", "factor")
    balanced_qty = (col("base_qty") * col("factor")).alias("balanced_qty")
    return baseline.join(factors, ["region", "direction"]).select(
        "region", "material", "direction", "base_qty", balanced_qty
    )


@frees_scratch
def _fitted(grid: DataFrame, passes: int) -> DataFrame:
    """Run iterative proportional fitting and add each cell's scaling ``factor``."""
    grid = materialize(grid.withColumn("factor", lit(1.0)), "grid")
    for completed_passes in range(0, passes, _CHECKPOINT_INTERVAL):
        for _ in range(min(_CHECKPOINT_INTERVAL, passes - completed_passes)):
            grid = _scale_to_margin(_scale_to_margin(grid, "region"), "direction")
        grid = materialize(grid, "grid")
    return grid


def _scale_to_margin(grid: DataFrame, dimension: str) -> DataFrame:
    factor = col("factor")
    current_total = F.sum(col("cell_base") * factor).over(Window.partitionBy(dimension))
    return grid.withColumn(
        "factor", coalesce(factor * col(f"{dimension}_plan") / current_total, factor)
    )


def _compute_base_quantities(
    sales: DataFrame, products: DataFrame, month: Month | str, keys: list[str]
) -> DataFrame:
    """Sum the three months before ``month`` by product and ``keys``, and add the main direction."""
    window = get_trailing_window(month, include_first_day=False)
    totals = (
        sales.where(in_range("sale_date", window.start, window.end))
        .groupBy(*keys, parse_integer("material").alias("product"))
        .agg(F.sum("quantity").alias("base_qty"))
    )
    return with_main_direction(totals, products).withColumnRenamed(
        "product", "material"
    )


def _get_month_plan(plan: DataFrame, month: Month | str) -> DataFrame:
    month = Month.of(month)
    month_plan = plan.where(in_range("plan_date", month.start, month.end))
    return month_plan.withColumn("direction", parse_integer("matdirec"))
