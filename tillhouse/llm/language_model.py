"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

All n-grams in the training texts are counted. The model interpolates them by absolute discounting
(Ney, Essen and Kneser 1994) over add-one unigrams. The discount is 1, so a singleton n-gram only
adds to its context's backoff mass for unseen words and does not need to be stored in the filter.

Texts are split on ASCII whitespace, ASCII-lowercased, and terminated with an end token, which also
serves as the context of the first word. Tokens are identified by 64-bit fingerprints. A null or
empty text consists of the end token only. Duplicate rows and rows with a null id are all counted
and each produce a score. A model trained on no texts assigns probability 1 to every token. Empty
input produces empty output. Texts are never truncated, and extra columns are ignored regardless of
their names.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from tillhouse.llm.corpus import doc_id, sanitised_text
from tillhouse.llm.count_filter import (
    PAGE_BYTES,
    CountFilter,
    build_count_filter,
    probe_counts,
    build_lookup_requests,
)
from tillhouse.llm.text.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    sizes_to_offsets,
    distinct,
    group_sums,
    lookup_sorted,
    members,
    find_run_starts,
    mix64,
    sum_by_key,
)
from tillhouse.llm.text.batches import make_batch_builder, map_slices, slice_batches
from tillhouse.llm.text.words import TokenisedTexts
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.runtime.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    write_and_read_back,
)
from tillhouse.runtime.sizing import get_shuffle_partitions

# Broadcast limits for the filter and the exact token counts. Anything beyond these limits is
# looked up through a shuffle instead, with identical results.
MAX_BROADCAST_BYTES = 64 << 20
MAX_BROADCAST_TOKENS = 1 << 20

# N-grams are deduplicated within text blocks of this size before the shuffle.
BLOCK_BYTES = 4 << 20

_COUNTS_SCHEMA = "order bigint, gram bigint, count bigint, as_context bigint"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
    "rare array<bigint>"
)

_END_TOKEN_HASH = GOLDEN_GAMMA
_LOW_32_BITS_MASK = (1 << 32) - 1
_EMPTY_COUNTS = np.zeros(0, np.int64), np.zeros(0)


@dataclass(frozen=True)
class NgramModel:
    """A Bloom filter of quantised counts, plus each token's exact ``count`` in ``vocabulary``."""

    order: int
    counts: CountFilter
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int

    @property
    def add_one_total(self) -> int:
        """The add-one smoothing denominator, including one extra entry for unknown tokens."""
        return self.train_tokens + self.distinct_tokens + 1


def fit_ngram_model(docs: DataFrame, order: int = 2) -> NgramModel:
    """Fit a model by counting every n-gram of up to ``order`` tokens in all texts."""
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    model_dir = new_scratch_path(spark, "ngram_model")
    with scratch_scope(spark):
        grams = materialize(
            _count_ngrams(docs.select(sanitised_text()), order), "grams"
        )
        vocabulary = grams.where("order = 1").select("gram", "count")
        vocabulary = write_and_read_back(vocabulary, f"{model_dir}/vocabulary")
        scratch_filter = build_count_filter(
            union_all([vocabulary, *_discount_counts(grams, order)])
        )
        count_filter = CountFilter(
            write_and_read_back(scratch_filter.pages, f"{model_dir}/filter"),
            scratch_filter.n_pages,
        )
    total_tokens, distinct_tokens = vocabulary.agg(F.sum("count"), count("*")).first()
    return NgramModel(
        order, count_filter, vocabulary, total_tokens or 0, distinct_tokens
    )


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    *,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    broadcast_tokens: int = MAX_BROADCAST_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``score``, the log10 probability of the whole text.

    As a baseline, ``n_known`` counts the tokens that were seen in training, and ``base_score`` is
    the log10 probability under add-one unigrams with exact counts.
    """
    order = model.order
    n_pages = model.counts.n_pages
    total = model.add_one_total
    n_broadcast_pages = broadcast_bytes // PAGE_BYTES
    frequent_tokens, has_rare = _collect_frequent_tokens(
        model.vocabulary, broadcast_tokens
    )
    sc = docs.sparkSession.sparkContext
    model_broadcast = sc.broadcast(
        (model.counts.first_pages(n_broadcast_pages), frequent_tokens)
    )

    def score_batch(
        batch: pa.RecordBatch,
        shuffled_counts: tuple[np.ndarray, np.ndarray] = _EMPTY_COUNTS,
    ) -> dict:
        pages, frequent_tokens = model_broadcast.value

        def lookup_counts(keys: np.ndarray) -> np.ndarray:
            counts = lookup_sorted(*shuffled_counts, keys)
            page_idx = keys % n_pages
            is_broadcast = page_idx < len(pages)
            counts[is_broadcast] = probe_counts(
                pages, page_idx[is_broadcast], keys[is_broadcast]
            )
            return counts

        grams = _NgramBatch(batch["text"], order)
        tokens, inverse = grams.by_order[0]
        exact_counts = lookup_sorted(*frequent_tokens, tokens)
        is_known = (exact_counts > 0).take(inverse)
        is_rare = ~is_known & has_rare
        log_probs = np.log10((exact_counts + 1) / total).take(inverse)
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(grams.bounds),
            "n_known": group_sums(is_known, grams.bounds),
            "base_score": group_sums(log_probs, grams.bounds, float),
            "score": group_sums(
                np.log10(grams.smoothed(lookup_counts, total)), grams.bounds, float
            ),
            "rare": to_list_array(
                tokens[inverse[is_rare]],
                sizes_to_offsets(group_sums(is_rare, grams.bounds)),
            ),
        }

    texts = docs.select(doc_id(), sanitised_text())
    if n_pages <= n_broadcast_pages:
        scored = map_slices(texts, score_batch, _SCORES_SCHEMA)
    else:
        blocks = _assign_block_ids(texts, block_bytes)
        scored = _score_blocks(
            blocks,
            _lookup_non_broadcast_counts(blocks, model, n_broadcast_pages),
            score_batch,
        )
    scored = scored.withColumn("row", monotonically_increasing_id())
    return _add_rare_token_counts(materialize(scored, "scores"), model.vocabulary)


class _NgramBatch:
    """The n-grams ending at each token in a batch of texts.

    The low 32 bits of an n-gram's key identify its context. For each order, ``by_order`` holds the
    distinct keys and the inverse index that maps each token to its n-gram's key.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = TokenisedTexts(pc.ascii_lower(texts))
        tokens = np.insert(words.fingerprints(), words.bounds[1:], _END_TOKEN_HASH)
        self.bounds = sizes_to_offsets(words.counts + 1)
        _, self._position = members(words.counts + 1)
        self.keys = [tokens.view(np.int64)]
        for _ in range(1, order):
            prefix_keys = np.roll(self.keys[-1], 1)
            digest = mix64(prefix_keys.view(np.uint64) * GOLDEN_GAMMA + tokens).view(
                np.int64
            )
            self.keys.append(digest & ~_LOW_32_BITS_MASK | _hash_context(prefix_keys))

    @functools.cached_property
    def by_order(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [distinct(keys) for keys in self.keys]

    def within_text(self, order: int) -> np.ndarray:
        """Return a mask of the n-grams that start no earlier than the end token before their text."""
        return self._position >= order - 2

    def smoothed(
        self, lookup_counts: Callable[[np.ndarray], np.ndarray], total: int
    ) -> np.ndarray:
        """Return the smoothed probability of each token given the preceding tokens."""
        (tokens, inverse), *higher_orders = self.by_order
        probs = ((lookup_counts(tokens) + 1) / total).take(inverse)
        for order, (keys, inverse) in enumerate(higher_orders, 2):
            contexts, context_idx = distinct(keys & _LOW_32_BITS_MASK)
            discounted_total, backoff_mass = (
                lookup_counts(part).take(context_idx)
                for part in _context_keys(contexts)
            )
            backoff_mass = np.maximum(backoff_mass, 1)
            gram_counts = np.minimum(lookup_counts(keys), discounted_total)
            interpolated = (
                gram_counts.take(inverse) + backoff_mass.take(inverse) * probs
            ) / (discounted_total + backoff_mass).take(inverse)
            probs = np.where(self.within_text(order), interpolated, probs)
        return np.minimum(probs, 1)

    def needed_keys(self) -> np.ndarray:
        """Return the distinct keys that :meth:`smoothed` will look up."""
        context_keys = [
            part
            for keys in self.keys[1:]
            for part in _context_keys(keys & _LOW_32_BITS_MASK)
        ]
        return pa.chunked_array([*self.keys, *context_keys]).unique().to_numpy()


def _hash_context(keys: np.ndarray) -> np.ndarray:
    return mix64(keys.view(np.uint64)).view(np.int64) & _LOW_32_BITS_MASK


def _context_keys(context):
    """Return the filter keys for a context's discounted total and for its backoff mass."""
    return 2 * context, 2 * context + 1


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """The ``order`` and ``count`` of each token, and of each longer ``gram`` seen more than once.

    A slice's counts cross the shuffle as arrays, one pair for each range of keys. There are as many
    ranges as slices, so each holds a bounded number, however frequent some n-grams are.
    """
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    n_ranges = max(
        math.ceil(total_bytes / BLOCK_BYTES), get_shuffle_partitions(texts.sparkSession)
    )

    def count_batch(batch: pa.RecordBatch) -> dict:
        grams = _NgramBatch(batch["text"], order)
        counts_by_order = [
            np.unique(keys[grams.within_text(gram_order)], return_counts=True)
            for gram_order, keys in enumerate(grams.keys, 1)
        ]
        keys, counts = map(np.concatenate, zip(*counts_by_order))
        orders = np.repeat(
            np.arange(1, order + 1),
            [len(order_keys) for order_keys, _ in counts_by_order],
        )
        key_range = (keys >> 32) * n_ranges >> 32
        starts = find_run_starts(orders, key_range)
        bounds = np.append(starts, len(keys))
        return {
            "order": orders[starts],
            "key_range": key_range[starts],
            "grams": to_list_array(keys, bounds),
            "counts": to_list_array(counts.astype(np.int32), bounds),
        }

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = np.zeros(0, np.int64)
        for batch in batches:
            batch_keys, batch_counts = (
                batch[name].flatten().to_numpy() for name in ("grams", "counts")
            )
            keys, counts = sum_by_key(
                np.append(keys, batch_keys), np.append(counts, batch_counts)
            )
        gram_order = batch["order"][0].as_py()
        keys, counts = (
            values[(counts > 1) | (gram_order == 1)] for values in (keys, counts)
        )
        columns = [np.full(len(keys), gram_order), keys, counts, _hash_context(keys)]
        yield pa.record_batch(columns, ["order", "gram", "count", "as_context"])

    schema = "order int, key_range bigint, grams array<bigint>, counts array<int>"
    by_range = map_slices(texts, count_batch, schema, BLOCK_BYTES).groupBy(
        "order", "key_range"
    )
    return by_range.applyInArrow(merge_counts, _COUNTS_SCHEMA)


def _discount_counts(grams: DataFrame, order: int) -> list[DataFrame]:
    """Return the filter entries for higher-order n-grams: counts minus one, and context totals."""
    discounted = grams.where("order > 1").selectExpr("gram", "count - 1 AS count")
    context_grams = grams.where(f"order < {order} AND count > 1")
    contexts = materialize(
        discounted.selectExpr(
            f"gram & {_LOW_32_BITS_MASK} AS context", "count AS kept", "0 AS seen"
        )
        .unionByName(
            context_grams.selectExpr(
                "as_context AS context", "0 AS kept", "count AS seen"
            )
        )
        .groupBy("context")
        .agg(
            F.sum("kept").alias("kept"),
            expr("greatest(sum(seen - kept), 1) AS reserve"),
        )
        .where("kept > 0"),
        "contexts",
    )
    total_columns = zip(_context_keys(col("context")), ("kept", "reserve"))
    return [
        discounted,
        *(
            contexts.select(key, name).toDF("gram", "count")
            for key, name in total_columns
        ),
    ]


def _collect_frequent_tokens(
    vocabulary: DataFrame, limit: int
) -> tuple[tuple[np.ndarray, ...], bool]:
    """Return the keys and counts of up to ``limit`` frequent tokens, and whether others remain."""
    histogram = vocabulary.groupBy(length(F.bin("count"))).count().collect()
    max_rare_count = 0
    for bit_length, n_tokens in sorted(histogram, reverse=True):
        if (limit := limit - n_tokens) < 0:
            max_rare_count = 2**bit_length - 1
            break
    frequent_tokens = (
        vocabulary.where(col("count") > max_rare_count).toArrow().sort_by("gram")
    )
    return (
        frequent_tokens["gram"].to_numpy(),
        frequent_tokens["count"].to_numpy(),
    ), max_rare_count > 0


def _assign_block_ids(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Assign a ``block`` id per roughly ``block_bytes`` of text, materializing for stable ids."""

    def add_row_index(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "text": batch["text"],
            "place": np.arange(len(batch)),
        }

    indexed = map_slices(
        texts, add_row_index, "doc_id bigint, text string, place bigint", block_bytes
    )
    block_id = monotonically_increasing_id() - col("place")
    return materialize(
        indexed.select(block_id.alias("block"), "doc_id", "text"), "blocks"
    )


def _lookup_non_broadcast_counts(
    blocks: DataFrame, model: NgramModel, n_broadcast_pages: int
) -> DataFrame:
    """Look up the counts that each block needs from the filter pages that are not broadcast.

    Keys are deduplicated per block, so frequent words do not create hot pages.
    """
    order, n_pages = model.order, model.counts.n_pages
    schema = "block bigint, shelf bigint, grams array<bigint>"
    to_batch = make_batch_builder(schema)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            for start, stop in pairwise([*find_run_starts(block_ids), len(batch)]):
                keys = _NgramBatch(batch["text"][start:stop], order).needed_keys()
                yield to_batch(
                    build_lookup_requests(
                        block_ids[start],
                        keys[keys % n_pages >= n_broadcast_pages],
                        n_pages,
                    )
                )

    n_blocks = blocks.select("block").distinct().count()
    return model.counts.answer(
        blocks.select("block", "text").mapInArrow(build_requests, schema), n_blocks
    )


def _score_blocks(
    blocks: DataFrame, lookup_results: DataFrame, score_batch: Callable[..., dict]
) -> DataFrame:
    """Cogroup each block with its looked-up counts and score its texts."""
    to_batch = make_batch_builder(_SCORES_SCHEMA)

    def score_block(texts: pa.Table, block_counts: pa.Table) -> pa.Table:
        keys, counts = (
            pc.list_flatten(block_counts[name]).to_numpy()
            for name in ("grams", "counts")
        )
        sort_idx = np.argsort(keys)
        shuffled_counts = keys[sort_idx], counts[sort_idx]
        scores = [
            to_batch(score_batch(batch, shuffled_counts))
            for batch in slice_batches(texts.to_batches())
        ]
        return pa.Table.from_batches(scores)

    cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
    return cogrouped.applyInArrow(score_block, _SCORES_SCHEMA)


def _add_rare_token_counts(scored: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Adjust ``n_known`` and ``base_score`` with the exact counts of the non-broadcast tokens."""
    rare_totals = (
        join_lookup(
            scored.select("row", explode("rare").alias("gram")), vocabulary, ["gram"]
        )
        .groupBy("row")
        .agg(count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("gain"))
    )
    return scored.join(rare_totals, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(n_rare, 0) AS n_known",
        "base_score + coalesce(gain, 0) AS base_score",
        "score",
    )
