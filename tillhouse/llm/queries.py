"""End-to-end queries that run each corpus operator on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillhouse.llm import quality
from tillhouse.llm.corpus import in_holdout_fold, read_table
from tillhouse.llm.decontamination import summarise_contamination, find_leaks
from tillhouse.llm.language import fit_language_models, identify_languages
from tillhouse.llm.language_model import fit_ngram_model, score_texts
from tillhouse.llm.mixing import assign_round_robin_weights, plan_mix
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.pii.detector import find_personal_data, fit_span_model
from tillhouse.llm.pii.examples import generate_training_examples
from tillhouse.llm.sharding import DEFAULT_DIMENSIONS, assign_shards
from tillhouse.llm.similarity import SimilarityConfig, find_similar_groups
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity

NUM_SHARDS = 16
TOXICITY_THRESHOLD = 0.3


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts by kind and a digest of the ``certain`` ones."""
    model = fit_span_model(generate_training_examples(spark))
    pii_df = find_personal_data(read_table(spark, data_dir, "documents"), model)
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_certain_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return pii_df.select(
        "doc_id",
        *(
            count_certain_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_holdout_fold(2, 4)
    predictions = identify_languages(docs, fit_language_models(docs.where(~is_holdout)))
    return predictions.select("doc_id", is_holdout, "lang_pred", "score", "code_bits")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labels outside the holdout fold."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_holdout_fold(2, 4)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~is_holdout))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", is_holdout, "score", predicted)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum for verifying copies.

    The size is the text's UTF-8 byte length plus one. Null text is treated as empty (checksum 0).
    """
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        *DEFAULT_DIMENSIONS,
    )
    return assign_shards(manifest, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 85% on four-word shingles."""
    return find_similar_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(width=4, percent=85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and return word counts and a digest of each remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, base and prose policy results, and failure bitmask."""
    return quality.write_quality_metrics(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        quality.PROSE_POLICY.keeps().alias("kept"),
        col("failed").alias("failed_bits"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it matches."""
    docs = read_table(spark, data_dir, "documents")
    return summarise_contamination(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix with source weights 1, 2 and 3."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs)).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an n-gram model, holding out one of seven folds from training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_holdout_fold(2, 7)
    model = fit_ngram_model(docs.where(~is_holdout))
    return score_texts(docs, model).select(
        "doc_id",
        is_holdout,
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
