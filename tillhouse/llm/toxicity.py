"""A bag-of-subwords toxicity classifier (Joulin et al. 2017, Bojanowski et al. 2017).

Each text is represented by the mean embedding of its words' character n-grams, and a linear
softmax layer maps that to a probability. The embeddings and softmax layer are trained jointly. An
unseen misspelling shares most of its n-grams with the correct word, so it gets a similar score.

Case and punctuation are ignored. A null or empty text has no subwords, so its score depends only
on the bias. A model trained on a single class, or on no data, scores every text with the smoothed
toxic class prior. Rows are scored independently, including duplicates and rows with a null id.
Empty input gives empty output. Texts are never truncated, and extra columns are ignored regardless
of their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    log,
    try_divide,
    xxhash64,
)

from tillhouse.llm.corpus import doc_id, sanitised_text
from tillhouse.llm.text.arrays import to_list_array, group_sums, find_run_starts
from tillhouse.llm.text.batches import map_slices
from tillhouse.llm.text.characters import (
    SPACE_CODE_POINT,
    NormalisedTexts,
    iter_ngram_hashes,
)
from tillhouse.operators.bloom import split_by_keys
from tillhouse.operators.joins import union_all
from tillhouse.runtime.scratch import materialize, scratch_scope

# Subword lengths in characters, including the spaces around a word. Subwords are hashed to buckets.
SUBWORD_LENGTHS = range(3, 7)
BUCKET_BITS = 22

# Number of zero vectors added to each mean, so one chance n-gram cannot flag a short text as toxic.
PADDING_BUCKET = 1000


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters. Fitting stores a float per example and vocabulary entry.

    At most ``max_examples`` are sampled per class. Only the ``vocabulary`` subwords most predictive
    of the toxic class get an embedding; the rest are treated as zero vectors. ``sparsity`` is an L1
    penalty on the embeddings that prevents overfitting to words seen in one or two toxic texts.
    """

    max_examples: int = 3000
    vocabulary: int = 1024
    dimensions: int = 16
    steps: int = 400
    learning_rate: float = 0.02
    sparsity: float = 0.002
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """Embeddings for the sorted hash ``buckets``, and a softmax layer over clean and toxic."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _softmax(features @ self.embeddings @ self.output + self.bias)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``."""
    labels = (
        labels.select(doc_id(), col("toxic").cast("int"))
        .dropna()
        .where("toxic IN (0, 1)")
    )
    with scratch_scope(docs.sparkSession):
        labels = materialize(
            labels.join(docs.select(doc_id()), "doc_id", "left_semi"), "labels"
        )
        label_counts = dict(labels.groupBy("toxic").count().collect())
        class_sizes = np.array([label_counts.get(label, 0) for label in (0, 1)])
        if not class_sizes.all():
            empty_params = np.zeros(0, np.int64), np.zeros((0, 1)), np.zeros((1, 2))
            return SubwordClassifier(
                *empty_params, bias=np.log(class_sizes + [0.9, 0.1])
            )
        sample = _stratified_sample(docs, labels, config)
        buckets = _select_vocabulary(
            sample, np.minimum(class_sizes, config.max_examples), config
        )

        def featurise(batch: pa.RecordBatch) -> dict:
            features = _subword_frequencies(batch["text"], buckets).ravel()
            offsets = np.arange(len(batch) + 1) * len(buckets)
            return dict(
                draw=batch["draw"],
                toxic=batch["toxic"],
                shares=to_list_array(features, offsets),
            )

        rows = map_slices(
            sample, featurise, "draw bigint, toxic int, shares array<float>"
        ).toArrow()
    rows = rows.sort_by([("toxic", "ascending"), ("draw", "ascending")])
    features = (
        rows["shares"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(rows), len(buckets))
    )
    return SubwordClassifier(
        buckets,
        *_train_with_adam(features, rows["toxic"].to_numpy(), class_sizes, config),
    )


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the whole text is toxic."""

    def score_batch(batch: pa.RecordBatch) -> dict:
        features = _subword_frequencies(batch["text"], model.buckets)
        return {
            "doc_id": batch["doc_id"],
            "score": model.probabilities(features)[:, 1].astype(float),
        }

    return map_slices(
        docs.select(doc_id(), sanitised_text()),
        score_batch,
        "doc_id bigint, score double",
    )


def _hash_subwords(texts: NormalisedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield every n-gram's bucket and a mask of the n-grams that are subwords."""
    in_word = np.pad(texts.points != SPACE_CODE_POINT, (0, SUBWORD_LENGTHS[-1]))
    is_subword = np.ones(len(texts.points), bool)
    for length, hashes in enumerate(
        iter_ngram_hashes(texts.points, SUBWORD_LENGTHS[-1]), 1
    ):
        if length > 2:
            is_subword = is_subword & in_word[length - 2 : length - 2 + len(is_subword)]
        if length in SUBWORD_LENGTHS:
            yield hashes >> (32 - BUCKET_BITS), is_subword


def _subword_frequencies(texts: pa.Array, buckets: np.ndarray) -> np.ndarray:
    """Return a text-by-bucket matrix of smoothed relative subword frequencies."""
    normalised = NormalisedTexts(texts)
    in_vocabulary = np.zeros(1 << BUCKET_BITS, bool)
    in_vocabulary[buckets] = True
    flat_indexes = []
    totals = np.full(len(texts), PADDING_BUCKET)
    for bucket, is_subword in _hash_subwords(normalised):
        matches = np.flatnonzero(in_vocabulary.take(bucket) & is_subword)
        flat_indexes.append(
            normalised.text_at(matches) * len(buckets)
            + np.searchsorted(buckets, bucket[matches])
        )
        totals += group_sums(is_subword, normalised.bounds)
    counts = np.bincount(
        np.concatenate(flat_indexes), minlength=len(texts) * len(buckets)
    )
    counts = counts.reshape(len(texts), len(buckets))
    return (counts / totals[:, None]).astype(np.float32)


def _stratified_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample up to ``max_examples`` texts per class, taking the smallest ``doc_id`` hashes."""
    hashed = labels.distinct().withColumn("draw", xxhash64("doc_id", lit(config.seed)))
    class_dfs = (
        hashed.where(col("toxic") == label).orderBy("draw") for label in (0, 1)
    )
    sampled_labels = materialize(
        union_all(df.limit(config.max_examples) for df in class_dfs), "chosen"
    )
    texts = split_by_keys(
        docs.select(doc_id(), sanitised_text()), sampled_labels.select("doc_id")
    ).possible
    sample = texts.join(broadcast(sampled_labels), "doc_id").groupBy("draw", "toxic")
    return materialize(sample.agg(F.min("text").alias("text")), "sample")


def _select_vocabulary(
    sample: DataFrame, class_sizes: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Select the buckets most predictive of the toxic class, by mutual information."""

    def count_docs_per_bucket(batch: pa.RecordBatch) -> dict:
        normalised = NormalisedTexts(batch["text"])
        text_idx = np.repeat(np.arange(len(batch)), np.diff(normalised.bounds))
        pairs = [
            (bucket * np.int64(len(batch)) + text_idx)[mask]
            for bucket, mask in _hash_subwords(normalised)
        ]
        pairs = np.sort(np.concatenate(pairs))
        bucket, text_idx = np.divmod(pairs[find_run_starts(pairs)], len(batch))
        offsets = np.append(find_run_starts(bucket), len(bucket))
        toxic = group_sums(batch["toxic"].to_numpy()[text_idx], offsets)
        return {
            "bucket": bucket[offsets[:-1]],
            "clean": np.diff(offsets) - toxic,
            "toxic": toxic,
        }

    def entropy(clean: Column, toxic: Column) -> Column:
        terms = (n * log(try_divide(clean + toxic, n)) for n in (clean, toxic))
        return sum(coalesce(term, lit(0)) for term in terms)

    clean, toxic, (n_clean, n_toxic) = (
        F.sum("clean"),
        F.sum("toxic"),
        class_sizes.tolist(),
    )
    conditional_entropy = entropy(clean, toxic) + entropy(
        n_clean - clean, n_toxic - toxic
    )
    ranked = (
        map_slices(
            sample, count_docs_per_bucket, "bucket bigint, clean bigint, toxic bigint"
        )
        .groupBy("bucket")
        .agg(
            conditional_entropy.alias("entropy_left"),
            (toxic / n_toxic > clean / n_clean).alias("leans_toxic"),
        )
        .where("leans_toxic")
        .orderBy("entropy_left", "bucket")
    )
    return np.array(
        sorted(row.bucket for row in ranked.take(config.vocabulary)), np.int64
    )


def _train_with_adam(
    features: np.ndarray,
    labels: np.ndarray,
    class_sizes: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train the embeddings, output weights and bias with Adam on the cross-entropy loss.

    Examples are weighted by the inverse sampling rate of their class to keep scores calibrated.
    """
    sample_weights = (
        class_sizes / np.bincount(labels, minlength=2).clip(1) / class_sizes.sum()
    )[labels, None]
    # Scale by the median non-zero frequency so that one learning rate suits all parameters.
    scale = float(np.median(features[features > 0])) if features.any() else 1.0
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((features.shape[1], config.dimensions), np.float32)
    output = rng.normal(0, 0.1, (config.dimensions, 2)).astype(np.float32)
    bias = np.log(class_sizes).astype(np.float32)
    parameters = embeddings, output, bias
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )

    for step in range(1, config.steps + 1):
        hidden = features @ embeddings / scale
        error = np.float32(
            (_softmax(hidden @ output + bias) - np.eye(2)[labels]) * sample_weights
        )
        gradients = (
            features.T @ error @ output.T / scale
            + config.sparsity * np.sign(embeddings),
            hidden.T @ error + config.sparsity * output,
            error.sum(axis=0),
        )
        learning_rate = config.learning_rate * min(1, 4 * (1 - step / config.steps))
        for param, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return embeddings / scale, output, bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
