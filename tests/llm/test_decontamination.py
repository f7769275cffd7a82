from __future__ import annotations

import random

import pytest

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import LONG_TEXT, SHARED_TEXT, documents, random_text
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import (
    LeakSearchConfig,
    summarise_contamination,
    drop_contaminated,
    find_leaks,
)
from tillhouse.runtime.literals import create_local_df


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("hits_at_once", [300, 10**6])
def test_finds_all_matches_within_edit_distance_threshold(
    spark, monkeypatch, hits_at_once
):
    monkeypatch.setattr("tillhouse.llm.decontamination._HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)

    def random_letters(count):
        return "".join(rng.choices("abcdé", k=count))

    def apply_random_edits(text):
        for _ in range(rng.randrange(10)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + random_letters(rng.randrange(2))
                + text[pos + rng.randrange(2) :]
            )
        return (
            random_letters(rng.choice([0, 30]))
            + text
            + random_letters(rng.choice([0, 30]))
        )

    items = [random_letters(size) for size in (4, 12, 20, 33, 40, 40)]
    texts = [apply_random_edits(rng.choice(items)) for _ in range(150)]
    config = LeakSearchConfig(passage_chars=40, edit_percent=15, q=4)
    docs = documents(spark, enumerate(texts))
    leaks = find_leaks(
        docs, benchmark(spark, enumerate(items)), config, block_passages=4
    )
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := brute_force.fewest_edits(item, text)) <= len(item) * 15 // 100
    ]
    assert_same_rows(leaks.select("key.doc_id", "item_id", "edits"), expected)


def test_detects_reformatted_and_partial_quotes_but_not_short_phrases(spark):
    item = random_text(0, 100)
    short_item = random_text(1, 8)
    reformatted = f"🌿 Q: {short_item.upper().replace(' ', ' ** ')}"
    texts = [f"{reformatted}! and more", f"see {item[200:420]}", f"see {item[200:260]}"]
    items = benchmark(spark, [(7, item), (8, short_item)])
    leaks = find_leaks(documents(spark, enumerate(texts)), items)
    assert_same_rows(leaks.select("key.doc_id", "item_id").distinct(), [(0, 8), (1, 7)])
    assert leaks.where("item_id = 8").first()[-2:] == (0, len(reformatted))


def test_detects_13_word_or_128_char_quotes_at_every_offset(spark):
    words = random_text(2, 70).split()
    unspaced = random_text(3, 60).replace(" ", "")
    quotes = [(1, " ".join(window)) for window in brute_force.windows(words, 13)]
    quotes += [(2, "".join(window)) for window in brute_force.windows(unspaced, 128)]
    texts = [
        f"{random_text(n, 3)} {quote} {random_text(-n, n % 3)}"
        for n, (_, quote) in enumerate(quotes, 9)
    ]
    docs = documents(spark, enumerate(texts))
    leaks = find_leaks(docs, benchmark(spark, [(1, " ".join(words)), (2, unspaced)]))
    assert_same_rows(
        summarise_contamination(docs, leaks).select("doc_id", "items", "fewest_edits"),
        [(n, str(item_id), 0) for n, (item_id, _) in enumerate(quotes)],
    )


def test_edited_partial_quotes_match_brute_force(spark):
    rng, item = random.Random(0), random_text(4, 20)
    ngrams = map(" ".join, brute_force.windows(item.split(), 4))
    passages = [
        *map("".join, brute_force.windows(item, 40)),
        *(g for g in ngrams if len(g) <= 40),
    ]

    def make_noisy_quote():
        # Inject synthetic typos into a random substring of the item.
        start = rng.randrange(len(item) - 20)
        text = item[start : start + rng.randint(20, 60)]
        for _ in range(rng.randrange(8)):
            pos = rng.randint(0, len(text))
            text = text[:pos] + "z" * rng.randrange(2) + text[pos + rng.randrange(2) :]
        return " ".join(text.split())

    def min_edits(text):
        edits = (
            (brute_force.fewest_edits(passage, text), len(passage))
            for passage in passages
        )
        return min(
            (count for count, length in edits if count <= length // 10), default=None
        )

    texts = [make_noisy_quote() for _ in range(60)]
    docs = documents(spark, enumerate(texts))
    config = LeakSearchConfig(passage_chars=40, q=6, passage_words=4)
    leaks = find_leaks(docs, benchmark(spark, [(1, item)]), config)
    assert_same_rows(
        summarise_contamination(docs, leaks).select("doc_id", "fewest_edits"),
        enumerate(map(min_edits, texts)),
    )


def test_query_flags_documents_containing_benchmark_items(spark, medium_data):
    items = [
        row.text.lower()
        for row in read_table(spark, medium_data, "benchmark").collect()
    ]
    texts = read_table(spark, medium_data, "documents").selectExpr(
        "doc_id", "lower(text)"
    )
    assert_same_rows(
        queries.benchmark_leaks(spark, medium_data).select("doc_id", "contaminated"),
        [
            (doc_id, any(item in text for item in items))
            for doc_id, text in texts.collect()
        ],
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    items = benchmark(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "x"),
            *[(4, SHARED_TEXT)] * 2,
            (None, LONG_TEXT[-90:]),
        ],
    )
    leaks = find_leaks(odd_docs, items)
    assert_same_rows(
        summarise_contamination(odd_docs, leaks).select(
            "doc_id", "contaminated", "items"
        ),
        [
            *((n, False, "") for n in (1, 2, 3, 7)),
            *((n, True, "4") for n in (4, 4, 5, None)),
        ]
        + [(6, True, "")],
    )
    clean_docs = drop_contaminated(odd_docs, leaks)
    assert clean_docs.dtypes == odd_docs.dtypes
    assert_same_rows(clean_docs.select("doc_id"), zip([1, 2, 3, 7]))
    assert find_leaks(no_docs, items).isEmpty()
    assert find_leaks(odd_docs, benchmark(spark, [])).isEmpty()
