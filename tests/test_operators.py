from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    least,
    lit,
    spark_partition_id,
    when,
)

from tests.comparing import assert_same_rows, to_multiset, get_executed_plan
from tillhouse.operators.bloom import split_by_keys
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import ItemGroups
from tillhouse.operators.copies import with_stable_id
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import (
    with_row_numbers,
    sort_globally,
    with_running_max,
    with_running_sums,
)
from tillhouse.runtime.literals import create_local_df


@pytest.fixture
def many_ranges(configure):
    """Disable AQE partition coalescing so small test inputs span multiple tasks."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_row_numbers_are_consecutive_across_range_partitions(spark, many_ranges):
    values = random.Random(0).choices([None, *range(40)], k=500)
    df = create_local_df(spark, zip(values), "v int")
    numbered_df = with_row_numbers(df, [asc_nulls_last("v")], "n", first=7)
    assert_same_rows(
        numbered_df, enumerate(sorted(values, key=lambda v: (v is None, v)), 7)
    )


def test_global_sort_spreads_duplicate_rows_across_partitions(spark, many_ranges):
    duplicates_df = spark.range(8000, numPartitions=1).select(
        least("id", lit(0)).alias("v")
    )
    partition_sizes = (
        sort_globally(duplicates_df, ["v"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) <= 2000


def test_stable_ids_are_independent_of_row_order_within_partition(spark):
    rows = [("a", None), (None, "a"), ("a", "a"), ("b", "")] * 5

    def shuffle_and_assign_ids(seed):
        shuffled_df = create_local_df(
            spark, random.Random(seed).sample(rows, 20), "x string, y string"
        )
        return with_stable_id(shuffled_df.coalesce(1), "id")

    assert_same_rows(shuffle_and_assign_ids(1), shuffle_and_assign_ids(2))
    assert_same_rows(shuffle_and_assign_ids(1).select("id"), zip(range(20)))


def test_running_sums_carry_across_partitions_of_skewed_group(spark, many_ranges):
    rng = random.Random(1)
    values = {
        "a": rng.choices(range(-5, 9), k=9),
        None: rng.choices(range(-5, 9), k=400),
    }
    rows = [
        (group, *item) for group, items in values.items() for item in enumerate(items)
    ]
    df = create_local_df(spark, rng.sample(rows, len(rows)), "g string, i int, v int")
    sums_df = with_running_sums(df, ["g"], ["i"], {"run": col("v")}, {"all": col("v")})
    assert_same_rows(
        sums_df.drop("v"),
        [
            (g, i, cumsum, sum(vs))
            for g, vs in values.items()
            for i, cumsum in enumerate(accumulate(vs))
        ],
    )


def test_running_max_carries_across_all_null_partitions(spark, many_ranges):
    df = spark.range(400).withColumn("g", col("id") < 0)
    marker = when(col("id").isin(10, 390), col("id"))
    running_max_df = with_running_max(df, ["g"], ["id"], {"last": marker}).drop("g")
    assert_same_rows(
        running_max_df,
        [(n, None if n < 10 else 10 if n < 390 else 390) for n in range(400)],
    )


@pytest.mark.parametrize("nulls_match", [False, True])
def test_join_spreads_duplicate_rows_across_partitions(
    spark, configure, many_ranges, nulls_match
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_df = spark.range(200_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, id, 7) AS k"
    )
    lookup_df = spark.range(5000).groupBy(expr("id div 5").alias("k")).count()
    joined_df = join_lookup(
        skewed_df, lookup_df, ["k"], "left", nulls_match=nulls_match
    )
    partition_sizes = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("count"))
        .collect()
    )
    assert sum(size for _, size, _ in partition_sizes) == 200_000
    assert max(size for _, size, _ in partition_sizes) < 60_000


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, configure, how, nulls_match):
    keys = [None] * 2000 + [7] * 2000 + [8] * 1000 + list(range(50))
    skewed_df = create_local_df(spark, enumerate(keys), "n int, k int")
    lookup_df = create_local_df(
        spark, [(7, "a"), (7, "b"), (None, "c"), (3, "d")], "k bigint, v string"
    )
    broadcast_rows = to_multiset(
        join_lookup(skewed_df, lookup_df, ["k"], how, nulls_match=nulls_match)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    salted_df = join_lookup(skewed_df, lookup_df, ["k"], how, nulls_match=nulls_match)
    assert to_multiset(salted_df) == broadcast_rows
    assert "Broadcast" not in get_executed_plan(salted_df)


@pytest.mark.parametrize(
    ("min_groups", "large_group"), [(1, 4), (2, 1), (3, 4), (6, 4), (3, 99)]
)
def test_frequent_pairs_match_brute_force(spark, min_groups, large_group):
    rng = random.Random(min_groups)
    sizes = [1, 2, 3, 4, 5, 9, 9]
    groups = {
        (scope, f"g{number}"): sorted(rng.sample(range(16), rng.choice(sizes)))
        for scope in (1, 2)
        for number in range(30)
    }
    occurrences = [
        (*group, *pair)
        for group, items in groups.items()
        for pair in combinations(items, 2)
    ]
    pair_counts = Counter((scope, a, b) for scope, _, a, b in occurrences)
    members = [(*group, item) for group, items in groups.items() for item in items]

    members_df = create_local_df(
        spark, members + members[::7], "s int, group string, item bigint"
    )
    actual = ItemGroups(members_df, ["s"], large_group).frequent_pairs(min_groups)
    assert_same_rows(
        actual.counts, [(*p, n) for p, n in pair_counts.items() if n >= min_groups]
    )
    assert_same_rows(
        actual.occurrences.select("s", "group", "item_a", "item_b"),
        [
            (s, group, a, b)
            for s, group, a, b in occurrences
            if pair_counts[s, a, b] >= min_groups
        ],
    )


def test_frequent_pairs_counts_large_groups_without_pair_explosion(spark):
    # Generating all item pairs for these two groups would produce ten billion rows.
    large_df = spark.range(100_000).selectExpr(
        "explode(array('x', 'y')) AS group", "id AS item"
    )
    small_df = create_local_df(
        spark, [("a", 5), ("a", 77), ("a", -1)], "group string, item bigint"
    )
    assert_same_rows(
        ItemGroups(large_df.union(small_df)).frequent_pairs(3).counts, [(5, 77, 3)]
    )


@pytest.mark.parametrize("seed", range(3))
def test_connecting_pairs_preserve_connected_components(spark, seed):
    rng = random.Random(seed)
    groups = [rng.sample(range(120), 2) for _ in range(150)]
    for start in range(0, 120, 24):
        groups += [
            rng.sample(range(start, start + 26), size) for size in (3, 18, 22, 25, 26)
        ]
    groups_by_item = [
        {n for n, group in enumerate(groups) if item in group} for item in range(122)
    ]
    all_edges = [
        (a, b)
        for (a, groups_a), (b, groups_b) in combinations(enumerate(groups_by_item), 2)
        if len(groups_a & groups_b) >= max(3, len(groups_a | groups_b) / 2)
    ]
    members = [(n, item) for n, group in enumerate(groups) for item in group]
    baskets = ItemGroups(
        create_local_df(spark, members, "group int, item int"), large_group=4
    )
    actual_edges = [
        tuple(pair) for pair in baskets.connecting_pairs(3, Fraction(1, 2)).collect()
    ]

    def label_components(edges):
        labels = list(range(122))
        for a, b in edges:
            labels = [
                min(labels[a], labels[b]) if n in (labels[a], labels[b]) else n
                for n in labels
            ]
        return labels

    assert set(actual_edges) < set(all_edges) and label_components(
        actual_edges
    ) == label_components(all_edges)


def test_bloom_split_has_no_false_negatives_when_filter_is_saturated(spark):
    df = spark.range(5000)
    keys_df = spark.range(0, 9000, 3).selectExpr("int(id) AS id")
    absent_df, candidates_df = split_by_keys(df, keys_df, words=128)
    assert_same_rows(absent_df.union(candidates_df), df)
    assert not absent_df.isEmpty() and absent_df.where("id % 3 = 0").isEmpty()


def test_connected_components_handles_long_chain_star_and_isolated_node(spark):
    chain = [(n, n + 1) for n in range(100, 400)]
    star = [(9, n) for n in range(-3, 20)]
    nodes = [*range(100, 401), *range(-3, 20), 50]
    components_df = connected_components(
        create_local_df(spark, zip(nodes), "n bigint"),
        create_local_df(spark, chain + star + star, "a bigint, b bigint"),
    )
    expected = [(n, 100, 301) for n in range(100, 401)] + [
        (n, -3, 23) for n in range(-3, 20)
    ]
    assert_same_rows(components_df, [*expected, (50, 50, 1)])
