"""Shared helpers for reading document tables and joining results back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tillhouse.operators.bloom import bloom_anti_join

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitised_text() -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def doc_key() -> Column:
    """Build a composite key that handles null or reused ids. Duplicate rows share the same key."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("key")


def row_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def in_holdout_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC32 of a document's id assigns it to ``fold``. False for null ids."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def exclude_doc_keys(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop documents whose :func:`doc_key` matches a ``key`` in ``keys_df``.

    A Bloom filter lets most documents bypass the anti-join shuffle.
    """
    return bloom_anti_join(
        docs_df.select(doc_key(), row_struct()), keys_df.distinct()
    ).select("row.*")
