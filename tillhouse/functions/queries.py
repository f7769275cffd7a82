"""Queries that apply the text functions to product names in a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import (
    LATIN_ALPHABET,
    RUSSIAN_ALPHABET,
    rotate_letters,
    with_product_labels,
)
from tillhouse.sources.extracts import read_extract


def product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a display label and a search name for each product."""
    products_df = read_extract(spark, data_dir, "products")
    return with_product_labels(products_df).select(
        "material", "txt", "label", "search_name"
    )


def text_rotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caesar-shift product names in both directions, by 1 for Russian letters and 29 for Latin."""
    return read_extract(spark, data_dir, "products").select(
        "material",
        "txt",
        rotate_letters("txt", RUSSIAN_ALPHABET, 1).alias("ru_forward"),
        rotate_letters("txt", RUSSIAN_ALPHABET, -1).alias("ru_back"),
        rotate_letters("txt", LATIN_ALPHABET, 29).alias("en_forward"),
        rotate_letters("txt", LATIN_ALPHABET, -29).alias("en_back"),
    )
