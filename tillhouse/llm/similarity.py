"""Exact Jaccard self-join on word shingles with adaptive prefix filtering (Wang, Li and Feng 2012).

Two similar sets share at least one token in their prefixes. If both prefixes are extended by ``k``
tokens, they share ``k`` more. Each set extends its prefix while the savings from pruned candidates
outweigh the cost of the extra tokens, and a pair is verified only if its prefix overlap reaches the
minimum implied by the two prefix lengths.

Identical sets are deduplicated, and :func:`find_similar_pairs` returns every link (similar pair)
between distinct sets. When only connected components are needed, pairs within a cluster of
near-duplicates are skipped too: each set is compared with the centre of its candidate block, and
pairs are generated only for sets not yet known to be connected. The components are still exact.

Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than the
shingle width has a single shingle containing all of them. Null or blank text has no shingles and
matches nothing. A row with a null id is matched like any other, but never supplies a group's id.
Duplicate rows get identical results, and empty input produces an empty result. Texts are never
truncated, and extra columns are ignored whatever their names.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    first,
    greatest,
    lead,
    least,
    min_by,
    row_number,
    size,
    struct,
    when,
)

from tillhouse.llm.corpus import doc_key, row_struct, sanitised_text
from tillhouse.llm.shingles import PARITY_WORDS, exact_shingles, summarise_shingle_sets
from tillhouse.operators.bloom import split_by_keys
from tillhouse.operators.components import component_roots
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.runtime.scratch import frees_scratch, materialize

# Cost of comparing one shingle, relative to scanning one entry of a token's posting list.
VERIFY_COST = 0.1

# Number of passes that pick a centre among a block's unlabelled sets before the rest are paired.
CENTRE_PASSES = 2

# Large candidate blocks are self-joined in tiles of about TILE_SIZE by TILE_SIZE sets.
TILE_SIZE = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``width``-word shingles reaches ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")


class SimilarPairs(NamedTuple):
    """The full join result, with identical shingle sets collapsed into equivalence classes.

    A class is keyed by ``set_id`` and represented by its smallest document id, ``class_id``.
    ``links`` has one row per pair of similar classes, with ``set_a``, ``set_b``, ``class_a`` and
    ``class_b``. ``members`` has each input row's ``doc_id``, ``set_id``, ``class_id`` and
    ``n_links``, the number of other rows it matches, including its duplicates.
    """

    links: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_size: int = TILE_SIZE,
) -> SimilarPairs:
    """Return all links between distinct sets, and each document's class and link count.

    The number of links in a near-duplicate cluster is quadratic in its size. The work is tiled
    across tasks, but :func:`find_similar_groups` is far cheaper if only the groups are needed.
    """
    texts = docs.select(doc_key(), sanitised_text())
    summaries = materialize(
        summarise_shingle_sets(texts, similarity.width, similarity.percent), "sets"
    )
    non_empty_df = summaries.where("n > 0")
    classes = non_empty_df.groupBy("set_id").agg(F.min("key.doc_id"), F.count("*"))
    classes = materialize(classes.toDF("set_id", "class_id", "copies"), "classes")

    links = _all_links(non_empty_df, texts, similarity, tile_size)
    for side in "ab":
        side_classes = classes.toDF(f"set_{side}", f"class_{side}", f"copies_{side}")
        links = materialize(join_lookup(links, side_classes, [f"set_{side}"]), "links")
    partial_counts = union_all(
        [
            classes.selectExpr("set_id", "class_id", "copies - 1 AS n_links"),
            links.selectExpr("set_a AS set_id", "copies_b AS n_links"),
            links.selectExpr("set_b AS set_id", "copies_a AS n_links"),
        ]
    )
    link_counts = partial_counts.groupBy("set_id").agg(
        F.min("class_id").alias("class_id"), F.sum("n_links").alias("n_links")
    )
    members = join_lookup(
        non_empty_df.select("key.doc_id", "set_id"), link_counts, ["set_id"]
    )
    empty_sets = summaries.where("n = 0").selectExpr(
        "key.doc_id", "set_id", "key.doc_id AS class_id", "0L AS n_links"
    )
    return SimilarPairs(
        links.select("set_a", "set_b", "class_a", "class_b"),
        empty_sets.unionByName(members),
    )


def find_similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the connected component's smallest id."""
    grouped = _with_first_of_group(docs, similarity, tile_size)
    return grouped.selectExpr(
        "key.doc_id", "n AS n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group. Duplicate rows collapse to one."""
    key_counts = (
        _with_first_of_group(docs, similarity, TILE_SIZE)
        .groupBy("key", "first")
        .count()
    )
    duplicates = materialize(key_counts.where("key != first OR count > 1"), "surplus")
    unique_df, possible_duplicates = split_by_keys(
        docs.select(doc_key(), row_struct()), duplicates.select("key")
    )
    deduped_df = possible_duplicates.dropDuplicates(["key"]).join(
        duplicates.where("key != first"), "key", "left_anti"
    )
    return unique_df.unionByName(deduped_df).select("row.*")


@frees_scratch
def _with_first_of_group(
    docs: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> DataFrame:
    """Return each row's ``key``, set size ``n`` and ``first``, the key of its group's representative."""
    texts = docs.select(doc_key(), sanitised_text())
    summaries = materialize(
        summarise_shingle_sets(texts, similarity.width, similarity.percent), "sets"
    )
    non_empty_df = summaries.where("n > 0")
    entries = _build_candidate_blocks(
        _deduplicate_sets(non_empty_df), similarity.percent
    )
    links = _find_spanning_links(
        entries, _texts_of(entries, texts), similarity, tile_size
    )

    roots = component_roots(links).toDF("set_id", "root")
    with_roots = join_lookup(
        non_empty_df.select("key", "n", "set_id"), roots, ["set_id"], "left"
    )
    with_roots = materialize(
        with_roots.selectExpr("key", "n", "coalesce(root, set_id) AS root"), "rooted"
    )
    representatives = with_roots.groupBy("root").agg(
        expr("min(struct(key.doc_id IS NULL, key)).key AS first")
    )
    empty_sets = summaries.where("n = 0").selectExpr("key", "n", "key AS first")
    return (
        join_lookup(with_roots, representatives, ["root"])
        .drop("root")
        .unionByName(empty_sets)
    )


@frees_scratch
def _all_links(
    rows: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> DataFrame:
    """Return ``set_a`` and ``set_b`` for every similar pair of distinct sets."""
    entries = _build_candidate_blocks(_deduplicate_sets(rows), similarity.percent)
    self_labelled = _with_close_flag(
        entries.withColumn("label", col("set_id")), similarity.percent
    )
    links = _verified(
        _across_labels(self_labelled, tile_size), _texts_of(entries, texts), similarity
    )
    return links.selectExpr("a.set_id AS set_a", "b.set_id AS set_b")


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Deduplicate by ``set_id``, shuffling only the rows that may be duplicates."""
    duplicate_ids = rows.groupBy("set_id").count().where("count > 1").select("set_id")
    unique_df, possible_duplicates = split_by_keys(rows, duplicate_ids)
    return unique_df.unionByName(
        materialize(possible_duplicates.dropDuplicates(["set_id"]), "repeated_sets")
    )


@frees_scratch
def adaptive_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return the tokens in each set's lowest-cost prefix that also occur in another set.

    A prefix that requires ``k`` matches has at most ``postings / k`` candidates, where ``postings``
    counts its tokens' occurrences in other sets, and none if fewer than ``k`` tokens are shared.
    ``unseen`` counts the tokens after the chosen prefix, and ``novel`` is a lower bound on the
    number of tokens missing from any similar set.
    """
    tokens = sets.selectExpr(
        "set_id", "n", "size(prefix) AS longest", "posexplode(prefix) AS (index, token)"
    )
    shared_tokens = (
        tokens.groupBy("token").agg(expr("count(*) - 1 AS others")).where("others > 0")
    )
    shared_tokens = materialize(shared_tokens, "shared_tokens")
    tokens = materialize(
        split_by_keys(tokens, shared_tokens.select("token")).possible, "tokens"
    )

    set_window = Window.partitionBy("set_id")
    ordered_window = set_window.orderBy("index")
    max_missing = expr(f"n * {100 - percent} DIV 100")
    # Unshared tokens add no cost, so a prefix is only ever cut just before a shared token.
    prefix_length = coalesce(lead("index").over(ordered_window), "longest")
    required_matches = prefix_length - max_missing
    postings = F.sum("others").over(ordered_window)
    cost = when(
        required_matches > 0,
        postings + postings / required_matches * col("n") * VERIFY_COST,
    )
    shared_rank = row_number().over(ordered_window)
    unshared_count = when(
        shared_rank == col("longest") - max_missing, col("index") + 1 - shared_rank
    )
    return (
        join_lookup(tokens, shared_tokens, ["token"])
        .withColumns(
            {"length": prefix_length, "cost": cost, "passed_over": unshared_count}
        )
        .withColumn("novel", F.max("passed_over").over(set_window))
        .withColumn("chosen", min_by("length", "cost").over(set_window))
        .where("novel IS NOT NULL AND index < chosen")
        .selectExpr("set_id", "n", "n - chosen AS unseen", "novel", "token")
    )


def _build_candidate_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Group prefix tokens into candidate blocks, with one ``entry`` per block and set.

    A token's blocking key, ``bundle``, is the set with the lowest ``novel / n`` that contains it.
    Near-duplicates are then paired once per block rather than once per token.
    """
    prefixes = adaptive_prefixes(sets, percent)
    rank = expr("struct(novel / n AS novelty, set_id)")
    token_blocks = (
        prefixes.groupBy("token")
        .agg(F.min(rank)["set_id"].alias("bundle"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    entry = struct(
        rank.alias("rank"), "set_id", "n", "unseen", "novel", "parity", "tokens"
    )
    return materialize(
        join_lookup(prefixes, token_blocks, ["token"])
        .groupBy("bundle", "set_id", "n", "unseen", "novel")
        .agg(collect_list("token").alias("tokens"))
        .join(sets.select("set_id", "key", "parity"), "set_id")
        .select("bundle", "set_id", "key", entry.alias("entry")),
        "entries",
    )


@frees_scratch
def _texts_of(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one ``text`` for each ``set_id`` that has a candidate."""
    prefiltered_texts = split_by_keys(texts, entries.select("key")).possible
    grouped_by_key = union_all(
        [entries.select("key", "set_id"), prefiltered_texts]
    ).groupBy("key")
    matched_df = grouped_by_key.agg(
        *(first(name, ignorenulls=True) for name in ("set_id", "text"))
    )
    return matched_df.drop("key").toDF("set_id", "text").dropna()


def _find_spanning_links(
    entries: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> DataFrame:
    """Return a subset of links that yields the same connected components as the full join."""
    links, labels, unlabelled = [], [], entries
    for _ in range(CENTRE_PASSES):
        centres = unlabelled.groupBy("bundle").agg(
            min_by("entry", "entry.rank").alias("other")
        )
        centres = materialize(centres, "centres")
        links.append(
            _verified(join_lookup(unlabelled, centres, ["bundle"]), texts, similarity)
        )
        matched_centres = (
            links[-1]
            .selectExpr("b.set_id", "a AS centre")
            .unionByName(centres.selectExpr("other.set_id", "other.rank AS centre"))
        )
        new_labels = matched_centres.groupBy("set_id").agg(
            F.min("centre")["set_id"].alias("label")
        )
        labels.append(materialize(new_labels, "labels"))
        unlabelled = materialize(
            unlabelled.join(labels[-1], "set_id", "left_anti"), "unlabelled"
        )

    labelled = entries.join(union_all(labels), "set_id", "left")
    labelled = labelled.withColumn("label", coalesce("label", "set_id"))
    labelled = _with_close_flag(labelled, similarity.percent)
    remaining_pairs = _across_labels(materialize(labelled, "labelled"), tile_size)
    links.append(_verified(remaining_pairs, texts, similarity))
    return union_all(links).selectExpr("a.set_id AS a", "b.set_id AS b")


def _with_close_flag(labelled: DataFrame, percent: int) -> DataFrame:
    """Flag as ``close`` the sets with few enough novel tokens to be the smaller of a similar pair."""
    is_close = f"{100 + percent} * entry.novel <= {100 - percent} * entry.n"
    return labelled.selectExpr("bundle", "entry", "label", f"{is_close} AS close")


def _across_labels(labelled: DataFrame, tile_size: int) -> DataFrame:
    """Generate each pair in a block once, if its labels differ and at least one entry is ``close``.

    This skips pairs within a block's most common label, and pairs of texts that share a template
    but add too much to it to be similar. The rest are joined in two tiled grids: close entries
    outside the most common label against all entries, and the other outside entries against the
    close entries inside it.
    """
    block_stats = (
        labelled.groupBy("bundle", "label")
        .agg(F.count("*").alias("n"), count_if("close").alias("n_close"))
        .groupBy("bundle")
        .agg(
            F.max(struct("n", "label", "n_close")).alias("inside"),
            *(F.sum(name).alias(name) for name in ("n", "n_close")),
        )
        .where("n > inside.n AND n_close > 0")
    )
    with_stats = join_lookup(labelled, materialize(block_stats, "shapes"), ["bundle"])
    with_stats = with_stats.withColumn("outside", expr("label != inside.label"))

    # Each grid has a (filter, entry count) pair of SQL expressions for its rows and its columns.
    n_close_outside = "(n_close - inside.n_close)"
    grids = [
        (("outside AND close", n_close_outside), ("true", "n")),
        (
            ("outside AND NOT close", f"(n - inside.n - {n_close_outside})"),
            ("close AND NOT outside", "inside.n_close"),
        ),
    ]

    def replicate_to_tiles(
        grid: int, side: tuple[str, str], other_side: tuple[str, str]
    ) -> DataFrame:
        bucket_counts = [
            f"greatest(ceil({count} / {tile_size}), 1)"
            for _, count in (side, other_side)
        ]
        return with_stats.where(f"{side[0]} AND {other_side[1]} > 0").selectExpr(
            "bundle",
            f"{grid} AS grid",
            f"pmod(xxhash64(entry.set_id), {bucket_counts[0]}) AS own_lane",
            f"explode(sequence(0, {bucket_counts[1]} - 1)) AS every_lane",
            "entry",
            "label",
            "outside AND close AS in_both",
        )

    left_df = union_all(
        replicate_to_tiles(grid, *sides) for grid, sides in enumerate(grids)
    )
    right_df = union_all(
        replicate_to_tiles(grid, *sides[::-1]) for grid, sides in enumerate(grids)
    )
    join_keys = ["bundle", "grid", "every_lane", "own_lane"]
    right_df = right_df.toDF(*join_keys, "other", "other_label", "other_in_both")
    return left_df.join(right_df.hint("merge"), join_keys).where(
        "label != other_label AND (NOT other_in_both OR entry.set_id < other.set_id)"
    )


@frees_scratch
def _verified(
    meetings: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate (``entry``, ``other``) pairs and return each match as ranks ``a`` < ``b``."""
    percent = similarity.percent
    min_overlap = (
        f"({percent} * (entry.n + other.n) + {99 + percent}) DIV {100 + percent}"
    )
    candidates = (
        meetings.where(_within_reach(percent))
        .groupBy(
            least("entry.rank", "other.rank").alias("a"),
            greatest("entry.rank", "other.rank").alias("b"),
            expr(f"{min_overlap} - greatest(entry.unseen, other.unseen) AS promised"),
        )
        .agg(
            F.sum(size(array_intersect("entry.tokens", "other.tokens"))).alias(
                "matches"
            )
        )
        .where("matches >= greatest(promised, 1)")
        .selectExpr("a", "b", "a.set_id AS set_a", "b.set_id AS set_b")
    )
    pairs = materialize(candidates, "candidates")
    for side in "ba":
        pairs = join_lookup(
            pairs, texts.toDF(f"set_{side}", f"text_{side}"), [f"set_{side}"]
        )
    return pairs.where(_meets_jaccard_threshold(similarity)).select("a", "b")


def _within_reach(percent: int) -> Column:
    """Return a predicate for pairs of distinct sets that pass the length and parity filters."""
    hamming_distance = " + ".join(
        f"bit_count(entry.parity[{word}] ^ other.parity[{word}])"
        for word in range(PARITY_WORDS)
    )
    return expr(
        f"100 * least(entry.n, other.n) >= {percent} * greatest(entry.n, other.n)"
        f" AND {100 + percent} * ({hamming_distance}) <= {100 - percent} * (entry.n + other.n)"
        " AND entry.set_id != other.set_id"
    )


def _meets_jaccard_threshold(similarity: SimilarityConfig) -> Column:
    """Return a predicate that checks the exact Jaccard similarity of ``text_a`` and ``text_b``."""

    def compare_texts(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        get_shingles = functools.lru_cache(4)(
            lambda text: exact_shingles(text, similarity.width)
        )
        is_similar = []
        for text_a, text_b in zip(texts_a, texts_b):
            a = get_shingles(text_a.as_py())
            b = get_shingles(text_b.as_py())
            overlap = len(a & b)
            is_similar.append(
                100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)
            )
        return pa.array(is_similar, pa.bool_())

    return arrow_udf(compare_texts, "boolean")(
        expr("binary(text_a)"), expr("binary(text_b)")
    )
