from __future__ import annotations

import random
from collections import Counter
from itertools import chain, product

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, random_text
from tillhouse.llm import duckdb_sql, queries, similarity
from tillhouse.llm.corpus import doc_key, sanitised_text
from tillhouse.llm.shingles import summarise_shingle_sets
from tillhouse.llm.similarity import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)


def generate_near_duplicates(seed):
    """Generate clusters of slightly edited texts, many close to the similarity threshold."""
    rng, texts = random.Random(seed), []
    for size in (1, 3, 6, 12, 25, 50, 90):
        cluster = [random_text(size, size).split()]
        for _ in range(30):
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 2)):
                pos = rng.randint(0, len(words))
                words[pos : pos + rng.randint(0, 2)] = rng.choices(["É", "é", "A", "a"])
            cluster.append(words)
        texts += map(" ".join, cluster)
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "broadcast_bytes"), [(4, 85, "10m"), (2, 70, "-1")]
)
def test_groups_match_brute_force(spark, configure, width, percent, broadcast_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    texts = generate_near_duplicates(width)
    groups = find_similar_groups(
        documents(spark, texts), SimilarityConfig(width, percent), tile_size=4
    )
    expected = brute_force.find_jaccard_groups(texts, width, percent)
    assert_same_rows(groups, [(doc_id, *group) for doc_id, group in expected.items()])


def test_pairs_classes_and_link_counts_match_brute_force(spark):
    texts = generate_near_duplicates("pairs")
    shingle_sets = brute_force.build_shingle_sets(texts, 3)
    min_id_by_set = {
        shingle_sets[doc_id]: doc_id for doc_id in sorted(texts, reverse=True)
    }
    class_ids = {
        doc_id: min_id_by_set[shingles] if shingles else doc_id
        for doc_id, shingles in shingle_sets.items()
    }
    links = brute_force.find_jaccard_pairs(shingle_sets, 75)
    link_counts = Counter(chain.from_iterable(links))

    result = find_similar_pairs(
        documents(spark, texts), SimilarityConfig(3, 75), tile_size=4
    )
    assert_same_rows(
        result.links.selectExpr(
            "least(class_a, class_b)", "greatest(class_a, class_b)"
        ),
        [
            (min(link), max(link))
            for link in links
            if all(class_ids[node] == node for node in link)
        ],
    )
    assert_same_rows(
        result.members.drop("set_id"),
        [(doc_id, class_ids[doc_id], link_counts[doc_id]) for doc_id in texts],
    )


def test_find_similar_pairs_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    links, members = find_similar_pairs(odd_docs)
    assert links.isEmpty()
    assert_same_rows(
        members.drop("set_id"),
        [*((n, n, 0) for n in (1, 2, 3, 6, 7)), *((n, 4, 3) for n in (4, 4, 5, None))],
    )
    assert all(df.isEmpty() for df in find_similar_pairs(no_docs))


@pytest.mark.parametrize("percent", [85, 95])
def test_duplicate_text_is_grouped_with_extended_copy_within_threshold(spark, percent):
    texts = []
    for size, suffix_size in product([*range(15, 42), 100], range(1, 20)):
        original = random_text(f"{size} {suffix_size}", size)
        texts += [original] * 3 + [
            f"{original} {random_text(f'{suffix_size} after {size}', suffix_size)}"
        ]
    groups = find_similar_groups(
        documents(spark, enumerate(texts)), SimilarityConfig(2, percent)
    ).collect()
    for start in range(0, len(texts), 4):
        cluster = {n: texts[n] for n in range(start, start + 4)}
        expected = brute_force.find_jaccard_groups(cluster, 2, percent)
        assert {row[0]: row[1:] for row in groups if row[0] in cluster} == expected


def test_large_near_duplicate_group_is_connected_without_all_pairs(spark, monkeypatch):
    original_verified = similarity._verified
    link_counts = []

    def spy_verified(*args):
        link_counts.append((links_df := original_verified(*args)).count())
        return links_df

    monkeypatch.setattr(similarity, "_verified", spy_verified)
    near_duplicates = {n: f"{random_text(0, 60)} number{n}" for n in range(2000)}
    # Jaccard similarity to document -1 is exactly 80% for -2 and just below that for -3.
    borderline = {-1: random_text(1, 24), -2: " ".join(random_text(1, 24).split()[:20])}
    borderline[-3] = " ".join(random_text(1, 24).split()[5:])
    groups = (
        find_similar_groups(documents(spark, near_duplicates | borderline))
        .groupBy("component_id")
        .count()
    )
    assert_same_rows(groups, [(0, 2000), (-2, 2), (-3, 1)])
    assert sum(link_counts) == 2000


def test_templated_texts_below_threshold_produce_no_candidate_pairs(spark, monkeypatch):
    original_across_labels = similarity._across_labels
    candidate_counts = []

    def spy_across_labels(*args):
        candidate_counts.append(
            (candidates_df := original_across_labels(*args)).count()
        )
        return candidates_df

    monkeypatch.setattr(similarity, "_across_labels", spy_across_labels)
    texts = {
        n: f"{random_text('template', 88)} {random_text(n, 16)}" for n in range(1000)
    }
    assert (
        find_similar_groups(documents(spark, texts))
        .where("doc_id != component_id")
        .isEmpty()
    )
    assert candidate_counts == [0]


def test_adaptive_prefix_extends_over_rare_tokens_but_not_frequent_tokens(spark):
    common = random_text("common", 80)
    rare = random_text("rare", 100)
    texts = [f"{common} {random_text(n // 2, 21)} own{n}" for n in range(200)] + [
        rare,
        f"{rare} own",
    ]
    sets_df = summarise_shingle_sets(
        documents(spark, enumerate(texts)).select(doc_key(), sanitised_text()), 1, 80
    )
    prefixes_df = similarity.adaptive_prefixes(sets_df, 80).join(
        sets_df.select("set_id", "key"), "set_id"
    )
    required_matches = dict(
        prefixes_df.selectExpr("key.doc_id", "n - unseen - n DIV 5").collect()
    )
    assert required_matches[0] <= 2 and required_matches[200] >= 8


def test_jaccard_groups_query_matches_reference_sql(spark, small_data):
    groups = queries.jaccard_groups(spark, small_data)
    assert_matches_sql(groups, duckdb_sql.JACCARD_GROUPS, small_data)


def test_grouping_and_deduplication_handle_edge_cases_and_empty_input(
    odd_docs, no_docs
):
    assert_same_rows(
        find_similar_groups(odd_docs),
        [*((n, 0, n) for n in (1, 2, 3)), *((n, 56, 4) for n in (4, 4, 5, None))]
        + [(6, 119_996, 6), (7, 1, 7)],
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_same_rows(deduplicated_df.select("doc_id"), zip([1, 2, 3, 4, 6, 7]))
    assert drop_near_duplicates(no_docs).isEmpty()
