"""Cluster products by their seasonal sales profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    get,
    lit,
    zip_with,
)

from tillhouse.functions.numbers import parse_integer
from tillhouse.functions.periods import in_year
from tillhouse.runtime.parallel import run_in_parallel
from tillhouse.runtime.scratch import materialize

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)


def cluster_by_season(
    sales: DataFrame, year: int, clusters: int = 4, min_lines: int = 24
) -> DataFrame:
    """Cluster products by each month's share of their positive-quantity lines in a year.

    Products with fewer than ``min_lines`` such lines are too sparse to profile and are excluded.
    ``distance`` is the squared distance from a product's monthly shares to its cluster centroid.
    """
    profiles = materialize(_build_seasonal_profiles(sales, year, min_lines), "profiles")
    points = profiles.withColumn("features", array_to_vector("shares"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=clusters, seed=seed, predictionCol="cluster_id").fit(points)

    # Spark's k-means fails with fewer than two distinct points.
    if not profiles.agg(F.min("shares") != F.max("shares")).first()[0]:
        assigned = profiles.withColumn("cluster_id", lit(0))
    else:
        models = run_in_parallel(sales.sparkSession, fit, SEEDS).values()
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )

    centroid = array(*(avg(get("shares", index)) for index in range(12)))
    centroids = assigned.groupBy("cluster_id").agg(centroid.alias("mean"))
    squared_diffs = zip_with("shares", "mean", lambda share, mean: (share - mean) ** 2)
    distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    with_centroid = assigned.join(
        broadcast(centroids), "cluster_id"
    )  # One row per cluster.
    return with_centroid.select(
        "material", "line_count", "cluster_id", distance.alias("distance")
    )


def _build_seasonal_profiles(sales: DataFrame, year: int, min_lines: int) -> DataFrame:
    line_count = count("*")
    month = F.month("sale_date")
    shares = array(*(count_if(month == number) / line_count for number in range(1, 13)))
    return (
        sales.where(in_year("sale_date", year) & (col("quantity") > 0))
        .groupBy(parse_integer("material").alias("material"))
        .agg(line_count.alias("line_count"), shares.alias("shares"))
        .where(col("material").isNotNull() & (col("line_count") >= min_lines))
    )
