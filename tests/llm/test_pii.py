"""PII detection and redaction tests. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm import brute_force
from tests.llm.corpora import documents, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.corpus import doc_key, read_table, sanitised_text
from tillhouse.llm.pii.candidates import generate_candidates
from tillhouse.llm.pii.detector import find_personal_data, fit_span_model, redact
from tillhouse.llm.pii.examples import generate_training_examples


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_training_examples(spark))


def collect_certain_spans(docs, model):
    detections = sorted(find_personal_data(docs, model).collect())
    return [
        [(s.kind, s.start, s.end) for s in row.spans if s.certain] for row in detections
    ]


def test_certain_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "🌿",
        "\n",
        "1",
        "0",
        "255",
        "256",
        "0007",
    ]
    fragments += ["10.0.0.", "4111 1111 1111 1111", "000000000000", "+49 30 555", "٣"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    expected = list(map(brute_force.base_spans, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == set(
        brute_force.BASE_PATTERNS
    )
    assert collect_certain_spans(documents(spark, enumerate(texts)), model) == expected


def test_classifies_ambiguous_values_by_context(spark, model):
    redactions = {
        "call 202-555-0143 today": "call [PHONE] today",
        "order 202-555-0143 today": None,
        "my card: 4111 1111 1111 1112.": "my card: [CARD].",
        "words 4111111111111112 words": None,
        'so token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" ok': 'so token = "[SECRET]" ok',
        "in commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 ok": None,
        "🌿 write jo [at] mail [dot] example or jo@mail.example": "🌿 write [EMAIL] or [EMAIL]",
        "ring +1 (202) 555-0143 from 10.0.0.1": "ring [PHONE] from [IP]",
        "Licensed under Version 2.0. Since 2021-05-17, 1 250 000 copies.": None,
    }
    redacted = redact(documents(spark, enumerate(redactions)), model).select("text")
    assert_same_rows(
        redacted, [(after or before,) for before, after in redactions.items()]
    )


def test_span_precision_and_recall_on_unseen_examples(spark, model):
    examples = generate_training_examples(spark, per_template=60, seed=1)

    def collect_spans(df):
        return {
            (row.doc_id, s.kind, s.start, s.end)
            for row in df.collect()
            for s in row.spans
        }

    expected = collect_spans(examples)
    predicted = collect_spans(find_personal_data(examples, model))
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_query_lists_and_hashes_spans_without_python_udfs(spark, small_data):
    docs = read_table(spark, small_data, "documents")
    texts = dict(docs.select("doc_id", "text").collect())
    result = queries.personal_data(spark, small_data)
    for row in result.collect():
        expected_spans = [
            "{}:{}:{}".format(*span)
            for span in brute_force.base_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert sum(row[1:5]) == len(expected_spans) and set(expected_spans) <= set(
            row.spans.split(",")
        )
    plans = get_executed_plan(result) + get_executed_plan(
        generate_candidates(docs.select(doc_key(), sanitised_text()))
    )
    assert not re.search("Python|Arrow|Pandas", plans)


def test_long_repetitive_inputs_avoid_quadratic_time_and_stack_overflow(spark, model):
    long_texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@" + "b." * 100_000,
    ]
    docs = documents(spark, enumerate([*long_texts, "a@b.c " * 20_000]))
    assert list(map(len, collect_certain_spans(docs, model))) == [0, 0, 0, 1, 20_000]


def test_redacts_long_text_with_many_spans_and_preserves_surrounding_text(spark, model):
    line = "\ufeff🌿é\0 {}\n"
    docs = documents(
        spark, {1: line.format("a@b.c"), 2: "a@b.c", 3: "+1 202 555 0143@b.c ok"}
    )
    docs = docs.selectExpr("doc_id", "repeat(text, IF(doc_id = 1, 100000, 1)) AS text")
    redacted = dict(redact(docs, model).collect())
    assert redacted == {
        1: line.format("[EMAIL]") * 100_000,
        2: "[EMAIL]",
        3: "[PHONE] ok",
    }


def test_handles_edge_cases_and_empty_input(spark, model, odd_docs, no_docs):
    rows = [(8, "a@b.c"), (8, "a@b.c"), (8, "plain"), (None, "to a@b.c")]
    docs = odd_docs.union(with_conflicting_columns(documents(spark, rows)))
    span_counts = find_personal_data(docs, model).selectExpr("doc_id", "size(spans)")
    expected = [
        *((row.doc_id, 0) for row in odd_docs.collect()),
        (8, 1),
        (8, 1),
        (8, 0),
        (None, 1),
    ]
    assert_same_rows(span_counts, expected)
    redacted = redact(odd_docs, model)
    assert redacted.dtypes == odd_docs.dtypes
    assert_same_rows(
        redacted.select("doc_id", "text"), odd_docs.select("doc_id", "text")
    )
    assert find_personal_data(no_docs, model).isEmpty()
