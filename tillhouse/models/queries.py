"""Queries that train and evaluate the models on a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.periods import Month
from tillhouse.models.anomalies import unusual_days
from tillhouse.models.directions import suggest_directions
from tillhouse.models.forecast import forecast_month
from tillhouse.models.plan_risk import miss_risk
from tillhouse.models.recommendations import suggest_products, with_hits
from tillhouse.models.seasons import cluster_by_season
from tillhouse.retail import YEAR
from tillhouse.sources.extracts import (
    read_extract,
    read_extracts,
    read_sales_plan_products,
)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast December's units per region and direction, with November and December actuals."""
    sales, products = read_extracts(spark, data_dir, "receipt_lines", "products")
    return forecast_month(sales, products, Month(YEAR, 12))


def plan_miss_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the mid-month miss risk of each Q4 plan cell, training on Q1 to Q3."""
    return miss_risk(
        *read_sales_plan_products(spark, data_dir),
        train_from=Month(YEAR, 1),
        score_from=Month(YEAR, 10),
        score_through=Month(YEAR, 12),
    )


def product_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict directions for unlabelled products and for a 20% holdout set used for evaluation."""
    products = read_extract(spark, data_dir, "products")
    return suggest_directions(products, held_out=col("material") % 5 == 0)


def season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into four clusters by their seasonal sales profile."""
    return cluster_by_season(read_extract(spark, data_dir, "receipt_lines"), YEAR)


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five items per product, training on sales before November and testing on the rest."""
    sales = read_extract(spark, data_dir, "receipt_lines")
    is_training = col("sale_date") < Month(YEAR, 11).start
    return with_hits(
        suggest_products(sales.where(is_training)), sales.where(~is_training)
    )


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a region's sales suggest a missing, duplicate or mis-keyed load."""
    return unusual_days(read_extract(spark, data_dir, "receipt_lines"))
