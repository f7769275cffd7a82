from __future__ import annotations

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, random_text
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.language import fit_language_models, identify_languages


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_brute_force(spark, order):
    train_texts = [random_text(0, 80), "Abracadabra, ÉCLAIR"]
    texts = [*train_texts, random_text(1, 30), "never seen: 字 🌿", "a"]
    models = fit_language_models(documents(spark, enumerate(train_texts)), order)
    predictions = identify_languages(documents(spark, enumerate(texts)), models)
    expected = [brute_force.ppm_code_length(train_texts, text, order) for text in texts]
    assert [row.code_bits for row in sorted(predictions.collect())] == pytest.approx(
        expected
    )


@pytest.mark.parametrize("order, max_grams", [(0, 10), (3, 200), (6, 200)])
def test_models_over_broadcast_limit_keep_all_counts(
    spark, monkeypatch, order, max_grams
):
    monkeypatch.setattr("tillhouse.llm.language._SLICE_BYTES", 256)
    train_texts = {"de": random_text(0, 80), "en": random_text(1, 90), "stray": "zzz"}
    texts = [*train_texts.values(), random_text(2, 30), "never seen: 字 🌿", "a"]
    train_docs = documents(
        spark, [(0, text, lang) for lang, text in train_texts.items()]
    )
    docs = documents(spark, enumerate([*texts, "", None]))
    predictions = sorted(
        identify_languages(
            docs, fit_language_models(train_docs, order, max_grams)
        ).collect()
    )
    for row, text in zip(predictions, texts):
        bits = {
            lang: brute_force.ppm_code_length([sample], text, order)
            for lang, sample in train_texts.items()
        }
        assert row.lang_pred == min(bits, key=bits.get)
        assert row.code_bits == pytest.approx(min(bits.values()))
    assert predictions == sorted(
        identify_languages(docs, fit_language_models(train_docs, order)).collect()
    )


def test_conditional_probabilities_sum_to_one_for_model_over_broadcast_limit(spark):
    tree = fit_language_models(
        documents(spark, {1: random_text(0, 300)}), max_grams=200
    ).trees["en"]
    for context in (b"   ", b"a a", b"abc", b"\xff\xff\xff"):
        ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_identifies_language_of_held_out_documents(spark, medium_data):
    predictions = queries.document_languages(spark, medium_data).where("held_out")
    labelled = predictions.join(
        read_table(spark, medium_data, "documents"), "doc_id"
    ).toPandas()
    assert (labelled.lang_pred == labelled.lang).mean() >= 0.98


def test_ties_break_alphabetically_and_digits_are_undetermined(spark):
    models = fit_language_models(
        documents(spark, [(1, "same", "fr"), (2, "same", "de")])
    )
    predictions = identify_languages(documents(spark, {1: "same", 2: "12 + 3"}), models)
    assert_same_rows(predictions.drop("code_bits"), [(1, "de", 0.5), (2, "und", 0.0)])


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    models = fit_language_models(odd_docs)
    assert_same_rows(
        identify_languages(odd_docs, models).drop("code_bits"),
        [
            *((n, "und", 0.0) for n in (1, 2, 3)),
            *((n, "en", 1.0) for n in (4, 4, 5, None, 6, 7)),
        ],
    )
    assert identify_languages(no_docs, models).isEmpty()
    untrained_predictions = identify_languages(odd_docs, fit_language_models(no_docs))
    assert_same_rows(
        untrained_predictions.select("lang_pred", "score"), [("und", 0.0)] * 9
    )
