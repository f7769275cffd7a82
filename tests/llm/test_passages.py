from __future__ import annotations

import random

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, get_executed_plan
from tests.llm import brute_force
from tests.llm.corpora import documents
from tillhouse.llm import duckdb_sql, queries
from tillhouse.llm.passages import remove_repeated_passages


@pytest.mark.parametrize("window", [1, 7])
def test_removal_matches_brute_force_across_lanes_and_automata(spark, window):
    rng = random.Random(window)
    fragments = ["a ", "aa\n", "A\t\t", "é\xa0b \r\n"]
    texts = {
        n * 3 - 90: "".join(rng.choices(fragments, k=rng.randrange(70)))
        for n in range(90)
    }
    texts |= {500: "a " * 700, 501: "b " + "a " * 1500}
    docs = documents(spark, rng.sample(list(texts.items()), len(texts)))
    cleaned = remove_repeated_passages(docs, window, lane_size=8, automaton_bytes=2000)
    expected = brute_force.strip_repeated_passages(texts, window)
    assert_same_rows(
        cleaned.drop("removed"), [(n, *result) for n, result in expected.items()]
    )


def test_removes_all_occurrences_from_later_documents_only(spark):
    docs = documents(spark, {1: "x y z - x y z", 2: "keep x y z and\nx  y z xy z"})
    assert_same_rows(
        remove_repeated_passages(docs, 3).selectExpr("string(removed)", "kept_text"),
        [("[]", "x y z - x y z"), ("[{1, 4}, {5, 8}]", "keep and xy z")],
    )


def test_query_matches_sql_and_shuffles_texts_once(spark, configure, small_data):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = queries.repeated_passages(spark, small_data)
    assert_matches_sql(result, duckdb_sql.REPEATED_PASSAGES, small_data)
    shuffles = [
        node
        for node in get_executed_plan(result).splitlines()
        if "REPARTITION_BY_COL" in node
    ]
    assert sum("ReusedExchange" not in node for node in shuffles) == 1


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_same_rows(
        remove_repeated_passages(odd_docs).select("doc_id", "n_words", "n_removed"),
        [*((n, 0, 0) for n in (1, 2, 3)), *((n, 60, 0) for n in (4, 4, None))]
        + [(5, 60, 60), (6, 120_000, 0), (7, 3, 0)],
    )
    assert remove_repeated_passages(no_docs).isEmpty()
