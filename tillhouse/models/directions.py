"""Predict a product's direction from its name and attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    log,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    struct,
)

from tillhouse.operators.joins import join_lookup
from tillhouse.runtime.scratch import materialize

# Smoothing pseudo-count per token, split across directions by class prior, so that a rare word
# or brand cannot outweigh a frequent one.
PRIOR_PRODUCTS = 20

_ATTRIBUTES = ("brand", "matcateg", "asgrp")


def suggest_directions(
    products: DataFrame, held_out: Column | None = None
) -> DataFrame:
    """Return a ``predicted_direction`` for each unlabelled product, using naive Bayes.

    Products whose ``material`` satisfies ``held_out`` are excluded from training and also
    predicted, so the model can be evaluated against their ``known_direction``. Duplicate rows of a
    product are resolved by taking the maximum. With no training data, the prediction is null.

    The model is a table of weights per token and direction, trained by aggregation and applied
    with a join, so it scales to any vocabulary size.
    """
    tokenized = materialize(
        products.dropna(subset="material")
        .groupBy("material")
        .agg(
            F.min("matdirec").alias("direction"),
            F.max(struct("txt", *_ATTRIBUTES)).alias("row"),
        )
        .select("material", "direction", _tokenize_product(col("row")).alias("tokens")),
        "products",
    )
    needs_prediction = col("direction").isNull()
    if held_out is not None:
        needs_prediction = needs_prediction | held_out
    training = tokenized.where(~needs_prediction)
    to_predict = tokenized.where(needs_prediction)

    class_sizes = materialize(
        training.groupBy("direction").agg(count("*").alias("size")), "sizes"
    )
    train_count, majority_class = class_sizes.agg(
        F.sum("size"), _best_direction(col("size"))
    ).first()
    token = explode("tokens").alias("token")
    pseudo_count = col("size") / lit(train_count) * PRIOR_PRODUCTS
    weights = materialize(
        training.select("direction", token)
        .groupBy("direction", "token")
        .agg(count("*").alias("seen"))
        .transform(join_lookup, class_sizes, ["direction"])
        .withColumn("weight", _to_fixed_point(log1p(col("seen") / pseudo_count))),
        "weights",
    )
    predictions = (
        join_lookup(to_predict.select("material", token), weights, ["token"])
        .groupBy("material", "direction", "size")
        .agg(F.sum("weight").alias("evidence"))
        .groupBy("material")
        .agg(
            _best_direction(col("evidence") + _to_fixed_point(log("size"))).alias(
                "predicted"
            )
        )
    )
    return to_predict.join(predictions, "material", "left").select(
        "material",
        col("direction").alias("known_direction"),
        coalesce("predicted", lit(majority_class).cast("int")).alias(
            "predicted_direction"
        ),
    )


def _tokenize_product(product: Column) -> Column:
    """Return the distinct words in the product name, plus one token per non-null attribute."""
    words = regexp_extract_all(
        lower(coalesce(product["txt"], lit(""))), lit(r"(\p{L}+)")
    )
    attributes = (
        concat(lit(f"{name}="), product[name].cast("string")) for name in _ATTRIBUTES
    )
    return array_compact(array_union(words, array(*attributes)))


def _best_direction(score: Column) -> Column:
    return min_by("direction", struct(-score, "direction"))


def _to_fixed_point(log_value: Column) -> Column:
    """Convert to fixed point so that sums are deterministic regardless of task order."""
    return (log_value * 1e9).cast("bigint")
