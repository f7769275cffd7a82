"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the input columns,
whatever their names. Texts are never truncated, and an empty input yields an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import drop_contaminated, find_leaks
from tillhouse.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from tillhouse.llm.quality import PROSE_POLICY, apply_policy, write_quality_metrics
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.similarity import SimilarityConfig, drop_near_duplicates
from tillhouse.runtime.scratch import (
    new_scratch_path,
    scratch_scope,
    write_and_read_back,
)


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule.

    Null or empty text fails; other nulls are ignored. Duplicate rows are kept or dropped together.
    """
    return apply_policy(docs, write_quality_metrics(docs), PROSE_POLICY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 80% on five-word shingles).

    The document with the smallest id is kept, with null ids ordered last. Null and empty texts
    never match other documents. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item from the ``benchmark`` table anywhere in their text.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with round-robin weights 1, 2 and 3. Each row appears zero to three times.

    A null source is ordered last, and a null text counts as zero words. Duplicate rows get the
    same number of copies.
    """
    return apply_mix(docs, plan_mix(docs, assign_round_robin_weights(docs)))


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, duplicates included, a slot in 1 of 16 shards by language, source and length.

    Nulls sort first, and ties are broken by id.
    """
    return assign_shards(docs, shards=16)


STAGES = [
    ("quality_rules", keep_prose),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_and_read_back(stage(spark, docs, sf_dir), path)
    return docs
