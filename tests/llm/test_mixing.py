from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import expr

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tillhouse.llm import queries
from tillhouse.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from tillhouse.runtime.literals import create_local_df


def test_capped_targets_are_met_with_full_epochs_plus_a_partial_epoch(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    counts = {"B": 300, "a": 4, "b": 40, "é": 60, None: 45}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "word " * rng.randrange(20), "en", source)
        for n, source in enumerate(sources)
    ]
    docs = documents(spark, rows)
    weights = assign_round_robin_weights(docs)
    assert_same_rows(weights, zip(counts, [1, 2, 3, 1, 2]))

    plan = plan_mix(docs, weights).collect()
    by_source = {
        source: [row for row in plan if row.source == source] for source in counts
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    targets = brute_force.allocate_capped_targets(
        sizes, dict(weights.collect()), sum(sizes.values()), 3
    )
    for source, source_rows in by_source.items():
        assert source_rows[0][-3:-1] == (sizes[source], pytest.approx(targets[source]))
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - targets[source])
            <= 19 / 2
        )
        assert {
            row.copies - source_rows[0].target // sizes[source] for row in source_rows
        } <= {0, 1}
    reordered = documents(spark, rows[::-1]).repartition(3)
    assert_same_rows(plan_mix(reordered, weights).collect(), plan)


def test_sampling_favours_higher_quality_and_excludes_unweighted_sources(spark):
    docs = documents(
        spark, [*((n, "word") for n in range(4000)), (-1, "word", "en", "other")]
    )
    weights = create_local_df(spark, [("web", 1.0)], "source string, weight double")
    quality = expr("IF(doc_id % 2 = 0, 4, 1)")
    sampled = apply_mix(
        docs, plan_mix(docs, weights, budget_share=0.1, quality=quality)
    )
    by_quality = dict(sampled.groupBy(quality).count().collect())
    assert sum(by_quality.values()) == 400 and 3 < by_quality[4] / by_quality[1] < 5
    assert sampled.where("source = 'other'").isEmpty()


def test_query_approximately_preserves_total_word_count(spark, small_data):
    mix = queries.source_mix(spark, small_data).toPandas()
    assert mix.taken.sum() == pytest.approx(mix["size"].sum(), rel=0.05)
    assert (mix.taken <= 3 * mix["size"]).all()


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    plan = plan_mix(odd_docs, assign_round_robin_weights(odd_docs))
    sizes = [(row[0], len(brute_force.words(row[1]))) for row in EDGE_CASE_ROWS]
    assert_same_rows(plan.select("doc_id", "size"), sizes)
    assert plan.where("doc_id = 5").first()[-3:] == (60, 180, 3)
    mixed = apply_mix(odd_docs, plan)
    assert mixed.dtypes == odd_docs.dtypes
    expected_ids = [(row.doc_id,) for row in plan.collect() for _ in range(row.copies)]
    assert_same_rows(mixed.select("doc_id"), expected_ids)
    assert apply_mix(
        no_docs, plan_mix(no_docs, assign_round_robin_weights(no_docs))
    ).isEmpty()
