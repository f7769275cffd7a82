from __future__ import annotations

import random

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from tillhouse.llm import quality, queries
from tillhouse.llm.corpus import read_table

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

VALID_TEXT = random_text(0, 40)

# Each text is constructed to fail only the named rule.
FAILING_TEXTS_BY_RULE = {
    "too_short": random_text(0, 19),
    "repeated_phrases": f"{VALID_TEXT} {VALID_TEXT}",
    "symbols": VALID_TEXT.replace(" ", "# "),
    "repeated_lines": VALID_TEXT + "\nmenu" * 4,
    "echoed_words": " ".join(f"{word} {word}" for word in VALID_TEXT.split()),
    "shouting": VALID_TEXT.upper(),
    "mostly_digits": " ".join(map(str, range(1000, 1040))),
    "odd_word_length": " ".join(word * 6 for word in VALID_TEXT.split()),
}


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "bb",
        "above-eight",
        "<é>",
        "🌿",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\v",
    ]
    texts = [
        "".join(rng.choices(fragments, k=size)) * rng.randint(1, 3)
        for size in range(150)
    ]
    metrics = quality.write_quality_metrics(documents(spark, enumerate(texts)))
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(metrics.select("doc_id", *METRIC_COLUMNS), expected)


def test_each_rule_sets_a_distinct_bit_and_policies_use_only_stored_metrics(
    spark, tmp_path
):
    docs = documents(
        spark,
        enumerate([*FAILING_TEXTS_BY_RULE.values(), VALID_TEXT, random_text(0, 20)]),
    )
    quality.write_quality_metrics(docs, str(tmp_path / "ledger"))
    metrics = spark.read.parquet(str(tmp_path / "ledger"))
    expected_masks = [*map(quality.rule_bit, FAILING_TEXTS_BY_RULE), 0, 0]
    assert_same_rows(metrics.select("doc_id", "failed"), enumerate(expected_masks))
    for policy, first_passing_id in [
        (quality.BASE_POLICY, 2),
        (quality.PROSE_POLICY, 8),
    ]:
        filtered = quality.apply_policy(docs, metrics, policy)
        assert_same_rows(filtered, docs.where(f"doc_id >= {first_passing_id}"))


def test_ablation_counts_documents_decided_by_a_single_rule(spark):
    texts = [VALID_TEXT, VALID_TEXT.upper(), "short one", "SHORT AND LOUD"]
    metrics = quality.write_quality_metrics(documents(spark, enumerate(texts)))
    report = quality.compute_rule_ablations(metrics, quality.BASE_POLICY)
    expected = [("too_short", True, 2, 2, 5), ("shouting", False, 2, 1, 40)]
    assert_same_rows(report.where("n_failed > 0"), expected)


def test_filter_decisions_agree_with_labels(spark, medium_data):
    decisions = queries.quality_verdicts(spark, medium_data).where("NOT base_failed")
    labelled = decisions.join(
        read_table(spark, medium_data, "labels"), "doc_id"
    ).toPandas()
    assert (labelled.kept == (labelled.quality == 1)).mean() >= 0.99


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    metrics = quality.write_quality_metrics(odd_docs)
    expected = [
        (row[0], *brute_force.compute_quality_metrics(row[1])) for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(metrics.select("doc_id", *METRIC_COLUMNS), expected)
    filtered = quality.apply_policy(odd_docs, metrics)
    assert filtered.dtypes == odd_docs.dtypes
    assert_same_rows(filtered.select("doc_id"), zip([4, 4, 5, None, 6]))
    assert quality.apply_policy(
        no_docs, quality.write_quality_metrics(no_docs)
    ).isEmpty()
