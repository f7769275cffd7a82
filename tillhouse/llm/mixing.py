"""Mix data sources to target weights using weighted sampling (Efraimidis and Spirakis 2006).

Each source's target is first filled with full epochs. For the remainder, each document gets an
exponentially distributed sort key divided by its quality, and documents are selected in key order
while doing so moves their cumulative size closer to the target. A source therefore misses its
target by at most half a document, and higher-quality documents are more likely to be sampled.

Sort keys are hashes of id, text and seed, so results are deterministic under any partitioning. A
null source is treated as a separate source. Null or empty text has size 0. Documents with null,
zero or negative quality are sampled last. Rows with the same id, source and text all count towards
the size and share one sampling decision. Empty input produces empty output. Text is never
truncated, and extra columns are ignored regardless of their names.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import doc_key, row_struct, sanitised_text
from tillhouse.llm.text.batches import slice_batches
from tillhouse.llm.text.words import TokenisedTexts
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import with_row_numbers, with_running_sums
from tillhouse.runtime.scratch import frees_scratch, materialize


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = materialize(docs.select(_source_column()).distinct(), "sources")
    numbered = with_row_numbers(sources, [asc_nulls_last("source")], "place", first=0)
    weight = lit(list(map(float, cycle)))[(col("place") % len(cycle)).cast("int")]
    return numbered.select("source", weight.alias("weight"))


@frees_scratch
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``weights`` has ``source`` and ``weight`` columns; sources without a positive weight are not
    sampled. The budget is ``budget_share`` times the total corpus size. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed to the other sources by
    weight. By default, ``size`` is a document's word count and ``quality`` is the fraction of its
    word bytes that are lower-case letters or non-ASCII.

    Returns ``key``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``
    for every input row. Only this metadata is shuffled, never the text.
    """
    text_stats = arrow_udf(_compute_size_and_quality, "size bigint, quality double")(
        sanitised_text()
    )
    size = coalesce(
        (text_stats["size"] if size is None else size).cast("bigint"), lit(0)
    )
    quality = (text_stats["quality"] if quality is None else quality).cast("double")
    doc_stats = docs.select(
        doc_key(), _source_column(), size.alias("size"), quality.alias("quality")
    )
    doc_stats = materialize(doc_stats, "sizes")

    uniform = (shiftrightunsigned(xxhash64("key", lit(seed)), 11) + 1) / 2.0**53
    draws = doc_stats.groupBy("source", "key").agg(
        F.sum("size").alias("drawn_size"),
        (-log(uniform) / F.max(when(col("quality") > 0, col("quality")))).alias("draw"),
    )
    sort_order = [asc_nulls_last("draw"), "key"]
    draws = with_running_sums(
        draws, ["source"], sort_order, {"through": col("drawn_size")}
    )

    targets = _allocate_source_targets(doc_stats, weights, budget_share, max_epochs)
    joined = join_lookup(doc_stats, targets, ["source"], nulls_match=True)
    joined = join_lookup(joined, draws, ["source", "key"], nulls_match=True)
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - full_epochs * col("source_size")
    has_extra_copy = col("through") - col("drawn_size") / 2 < remainder
    copies = (full_epochs + has_extra_copy.cast("int")).cast("int").alias("copies")
    return joined.select(
        "key", "key.doc_id", "source", "size", "source_size", "target", copies
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document by its ``copies`` count in ``plan``, keeping its original id."""
    selected = plan.where("copies > 0").select("key", "source", "copies").distinct()
    keyed_docs = docs.select(doc_key(), _source_column(), row_struct())
    joined = join_lookup(keyed_docs, selected, ["key", "source"], nulls_match=True)
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _allocate_source_targets(
    doc_stats: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget to sources by water-filling.

    Raises the target per unit of weight until the uncapped sources use up the remaining budget.
    """
    sources = (
        doc_stats.select("source", "size")
        .unionByName(
            weights.select(_source_column(), "weight"), allowMissingColumns=True
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            expr("greatest(max(weight), 0D) AS weight"),
        )
    )
    sources = materialize(sources.dropna(subset="source_size"), "source_sizes")
    cap = col("source_size") * max_epochs
    target_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = cap <= col("weight") * target_per_weight
        n_capped, total_size, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * target_per_weight)
            )
        target_per_weight = (total_size * budget_share - capped_size) / uncapped_weight
        prev_n_capped = n_capped


def _compute_size_and_quality(texts: pa.Array) -> pa.Array:
    sizes = []
    lower_or_non_ascii_bytes = []
    word_bytes = []
    for batch in slice_batches([pa.record_batch({"text": texts})]):
        words = TokenisedTexts(batch["text"])
        sizes.append(words.counts)
        lower_or_non_ascii_bytes.append(
            words.count_bytes((words.data - ord("a") < 26) | (words.data >= 128))
        )
        word_bytes.append(words.count_bytes(words.in_word))
    quality = (np.concatenate(lower_or_non_ascii_bytes) + 1) / (
        np.concatenate(word_bytes) + 1
    )
    return pa.StructArray.from_arrays(
        [np.concatenate(sizes), quality], ["size", "quality"]
    )
