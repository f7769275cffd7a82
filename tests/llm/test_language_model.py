from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tillhouse.llm import queries
from tillhouse.llm.count_filter import (
    PAGE_BYTES,
    PAGES_PER_GROUP,
    build_count_filter,
    probe_counts,
    build_lookup_requests,
)
from tillhouse.llm.language_model import fit_ngram_model, score_texts


def quantise_count(count):
    level = count.bit_length()
    return math.sqrt(2 ** (level - 1) * (2**level - 1))


def absolute_discounting_score(train_texts, text, order):
    """Compute the reference log10 probability using absolute discounting with a discount of 1."""

    def tokenise_with_boundaries(doc):
        return [None, *brute_force.lowercase_words(doc), None]

    counts = Counter(
        (token,) for doc in train_texts for token in tokenise_with_boundaries(doc)[1:]
    )
    total = counts.total() + len(counts) + 1
    discounted_totals = Counter()
    for length in range(2, order + 1):
        counts.update(
            ngram
            for doc in train_texts
            for ngram in brute_force.windows(tokenise_with_boundaries(doc), length)
        )
    for ngram, count in counts.items():
        discounted_totals[ngram[:-1]] += count - 1

    score = 0.0
    tokens = tokenise_with_boundaries(text)
    for end in range(2, len(tokens) + 1):
        prob = (quantise_count(counts[tokens[end - 1],]) + 1) / total
        for ngram in (
            tuple(tokens[end - length : end])
            for length in range(2, min(order, end) + 1)
        ):
            if context_total := discounted_totals[ngram[:-1]]:
                backoff_mass = quantise_count(counts[ngram[:-1]] - context_total)
                discounted_count = quantise_count(max(counts[ngram] - 1, 0))
                prob = (discounted_count + backoff_mass * prob) / (
                    quantise_count(context_total) + backoff_mass
                )
        score += math.log10(prob)
    return score


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force_with_broadcast_or_joined_counts(spark, order):
    rng = random.Random(order)
    vocabulary = ["a", "A", "é", "É", "b", "c", *"defghijklmnop"]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    texts = {
        n: "\n".join(rng.choices(vocabulary, weights, k=n % 30)) for n in range(60)
    }
    train_texts = [texts[n] for n in range(40)]
    texts[60] = "never seen"
    model = fit_ngram_model(documents(spark, enumerate(train_texts)), order)
    expected = [
        (
            doc_id,
            *unigram_stats,
            absolute_discounting_score(train_texts, texts[doc_id], order),
        )
        for doc_id, unigram_stats in brute_force.compute_unigram_scores(
            train_texts, texts
        ).items()
    ]
    for limits in (
        {},
        {"broadcast_bytes": 0, "broadcast_tokens": 3, "block_bytes": 2000},
    ):
        scores = score_texts(documents(spark, texts), model, **limits)
        assert np.allclose(sorted(scores.collect()), expected)


def test_count_filter_never_undercounts_and_rarely_overcounts(spark):
    counts_df = spark.range(60_000).selectExpr(
        "id - 500 AS gram", "id % 100 + 1 AS count"
    )
    count_filter = build_count_filter(counts_df)
    keys = np.arange(120_000) - 500
    expected = [quantise_count(n % 100 + 1) for n in range(60_000)]
    errors = probe_counts(
        count_filter.first_pages(99), keys % count_filter.n_pages, keys
    ) - [*expected, *[0] * 60_000]
    assert (
        count_filter.n_pages > 1
        and errors.min() > -1e-9
        and (errors > 1e-9).mean() < 0.02
    )


def test_page_group_lookups_match_full_filter_for_each_block(spark):
    count_filter = build_count_filter(
        spark.range(400_000).selectExpr("id - 500 AS gram", "id + 1 AS count")
    )
    keys_by_block = {
        block: np.arange(-900, 800_000, 997 + block) for block in range(30)
    }
    requests = [
        pa.table(build_lookup_requests(block, keys, count_filter.n_pages))
        for block, keys in keys_by_block.items()
    ]
    responses = count_filter.answer(
        spark.createDataFrame(pa.concat_tables(requests)), len(keys_by_block)
    )
    pages = count_filter.first_pages(count_filter.n_pages)
    expected = [
        (block, key, count)
        for block, keys in keys_by_block.items()
        for key, count in zip(
            keys.tolist(),
            probe_counts(pages, keys % count_filter.n_pages, keys).tolist(),
        )
        if count
    ]
    assert count_filter.n_pages > 2 * PAGES_PER_GROUP
    assert_same_rows(
        responses.selectExpr("block", "inline(arrays_zip(grams, counts))"), expected
    )


def test_ngram_model_beats_unigram_baseline_on_held_out_texts(spark, medium_data):
    held_out = (
        queries.language_model_scores(spark, medium_data).where("held_out").toPandas()
    )
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    model = fit_ngram_model(odd_docs)
    texts = [row[1] for row in EDGE_CASE_ROWS]
    unigram_stats = brute_force.compute_unigram_scores(texts, dict(enumerate(texts)))
    scores = score_texts(odd_docs, model)
    assert_same_rows(
        scores.drop("score"),
        [(row[0], *unigram_stats[n]) for n, row in enumerate(EDGE_CASE_ROWS)],
    )
    assert model.counts.n_pages > 1
    assert_same_rows(score_texts(odd_docs, model, broadcast_bytes=PAGE_BYTES), scores)
    assert score_texts(no_docs, model).isEmpty()
    assert score_texts(no_docs, model, broadcast_bytes=0).isEmpty()
    untrained_scores = score_texts(odd_docs, fit_ngram_model(no_docs))
    assert_same_rows(
        untrained_scores.select("n_known", "base_score", "score"), [(0, 0, 0)] * 9
    )
