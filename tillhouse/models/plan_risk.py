"""Estimate at mid-month the probability that a plan cell will miss its target."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    day,
    exp,
    greatest,
    lit,
    log1p,
    month,
    when,
    year,
)

from tillhouse.functions.numbers import parse_integer, null_to_zero, sum_or_zero
from tillhouse.functions.periods import Month, in_range, month_start, to_period
from tillhouse.marts.products import with_main_direction
from tillhouse.operators.joins import union_all
from tillhouse.runtime.scratch import materialize

CUTOFF_DAY = 15
HISTORY_MONTHS = 6

_CELL_KEYS = ["region", "direction", "distr_chan"]


def miss_risk(
    sales: DataFrame,
    plan: DataFrame,
    products: DataFrame,
    train_from: Month,
    score_from: Month,
    score_through: Month,
) -> DataFrame:
    """Score the months ``score_from`` to ``score_through`` with a model trained on earlier ones.

    Each example is a month, region, direction and channel with a positive plan, labelled ``missed``
    if its sales were below plan. ``risk`` comes from a logistic regression on features available
    on the 15th: the plan, month-to-date sales and the cell's sales in earlier months.
    """
    examples = materialize(
        _build_examples(sales, plan, products, train_from, score_through), "cases"
    )
    risk = _fit_risk_model(examples.where(col("month") < score_from.start))
    return examples.where(col("month") >= score_from.start).select(
        to_period("month").alias("period"),
        *_CELL_KEYS,
        "plan_qty",
        "missed",
        F.round(risk, 6).alias("risk"),
    )


def _fit_risk_model(training: DataFrame) -> Column:
    """Fit the model and return it as a column expression.

    Falls back to the Laplace-smoothed miss rate unless both classes are present.
    """
    example_count, miss_count = training.agg(count("*"), count_if("missed")).first()
    if miss_count in (0, example_count):
        return lit((miss_count + 1) / (example_count + 2))
    features = _feature_columns()
    examples = training.select(
        array_to_vector(array(*features)).alias("features"),
        col("missed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=25).fit(examples)
    weighted = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(weighted, lit(model.intercept))))


def _build_examples(
    sales: DataFrame, plan: DataFrame, products: DataFrame, first: Month, last: Month
) -> DataFrame:
    qty_to_cutoff = when(day("sale_date") <= CUTOFF_DAY, col("quantity"))
    per_product = (
        sales.where(in_range("sale_date", first.shift(-HISTORY_MONTHS).start, last.end))
        .withColumns(
            {"month": month_start("sale_date"), "product": parse_integer("material")}
        )
        .groupBy("month", "region", "distr_chan", "product")
        .agg(F.sum("quantity").alias("sold"), F.sum(qty_to_cutoff).alias("sold_early"))
    )
    planned = plan.where(in_range("plan_date", first.start, last.end)).select(
        month_start("plan_date").alias("month"),
        "region",
        parse_integer("matdirec").alias("direction"),
        "distr_chan",
        col("quantity").alias("plan_qty"),
    )
    month_number = year("month") * 12 + month("month")
    cell_window = Window.partitionBy(*_CELL_KEYS).orderBy(month_number)
    history_window = cell_window.rangeBetween(-HISTORY_MONTHS, -1)
    return (
        union_all([with_main_direction(per_product, products), planned])
        .dropna(subset=_CELL_KEYS)
        .groupBy("month", *_CELL_KEYS)
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("plan_qty", "sold", "sold_early")
            )
        )
        .withColumn(
            "usual", null_to_zero(F.sum("sold").over(history_window)) / HISTORY_MONTHS
        )
        .withColumn("missed", col("sold") < col("plan_qty"))
        .where("plan_qty > 0")
        .drop("sold")
    )


def _feature_columns() -> list[Column]:
    """Return log-scaled quantity features, so that one model fits both small and large cells."""

    def log_scale(quantity: Column) -> Column:
        return log1p(greatest(quantity.cast("double"), lit(0.0)))

    plan = col("plan_qty")
    to_date = col("sold_early")
    baseline = col("usual")
    projected = to_date + baseline / 2
    return [
        log_scale(qty) for qty in (plan, to_date, baseline, plan - to_date, projected)
    ]
