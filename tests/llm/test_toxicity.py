from __future__ import annotations

import pytest

from tests.llm.corpora import documents, random_text
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tillhouse.runtime.literals import create_local_df


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a sample of a corpus where every fourth text contains a fake insult."""
    texts = {n: random_text(n, 30) + " snollygoster" * (n % 4 == 0) for n in range(200)}
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in texts])
    return fit_toxicity(
        documents(spark, texts), labels_df, TrainingConfig(max_examples=60)
    )


def test_unseen_misspelling_is_scored_as_toxic(spark, model):
    suffixes = ["", "SNOLLYGOSTER!", "snolygosterr snollyg0ster"]
    docs = documents(
        spark, enumerate(f"{random_text('new', 30)} {suffix}" for suffix in suffixes)
    )
    clean, exact, misspelt = (
        row.score for row in sorted(score_toxicity(docs, model).collect())
    )
    assert clean < 0.2 and exact > 0.8 and misspelt > 0.5


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark, medium_data):
    scored_df = queries.toxicity_scores(spark, medium_data).where("held_out")
    labelled_pdf = scored_df.join(
        read_table(spark, medium_data, "labels"), "doc_id"
    ).toPandas()
    positive_rate = labelled_pdf.groupby("toxic").predicted.mean()
    assert positive_rate[1] >= 0.8 and positive_rate[0] <= 0.05


def test_toxicity_model_handles_edge_cases_and_empty_input(
    spark, model, odd_docs, no_docs
):
    scores = score_toxicity(odd_docs, model).collect()
    assert len(scores) == 9 and all(0 <= row.score < 0.3 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (1, 2, 3)}) == 1
    assert score_toxicity(no_docs, model).isEmpty()

    edge_case_labels = labels(
        spark, [(1, 1), (2, 0), (4, 1), (4, 1), (5, None), (None, 1), (6, 0)]
    )
    scores = score_toxicity(
        odd_docs, fit_toxicity(odd_docs, edge_case_labels)
    ).collect()
    assert all(0 <= row.score <= 1 for row in scores)


def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, odd_docs, no_docs
):
    for docs, prior in [(no_docs, 0.1), (odd_docs, 0.05)]:
        scores = score_toxicity(
            odd_docs, fit_toxicity(docs, labels(spark, [(4, 0)]))
        ).collect()
        assert [row.score for row in scores] == pytest.approx([prior] * 9)
