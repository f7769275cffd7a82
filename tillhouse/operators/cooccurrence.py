"""Exact co-occurrence counts for frequent item pairs, without self-joining the largest groups.

A group of n items yields n * (n - 1) / 2 pairs, so a single huge group can dominate the job.
However, a pair that shares at least ``t`` groups is still generated if each item skips its
``t - 1`` largest groups, because neither item skips the smallest group they share. This is the
prefix filter of set-similarity joins (Chaudhuri, Ganti and Kaushik, ICDE 2006). The skipped groups
are then probed for the candidate pairs that could still reach ``t``, so the counts are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import hot_key_sql, join_lookup, union_all
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.tasks import at_least_tasks

# Groups with more rows than this are large: they are never collected into an array, the prefix
# filter may skip them, and their self-join is salted across tasks.
LARGE_GROUP_THRESHOLD = 1024

# Target number of pairs per task. Each takes about 200 bytes in the task's hash tables.
TASK_PAIRS = 1_000_000


class FrequentPairs(NamedTuple):
    """Pairs ``item_a`` < ``item_b``, with their counts (``together``) and each shared ``group``."""

    counts: DataFrame
    met: DataFrame

    @property
    def occurrences(self) -> DataFrame:
        """The rows of ``met`` for frequent pairs. Planning this join may trigger a scan of them."""
        return join_lookup(
            self.met, self.counts, self.counts.drop("together").columns, "left_semi"
        )


class ItemGroups:
    """Materialized item sets, with one row per small group and one row per item of a large group.

    ``members`` has ``group`` and ``item`` columns and may contain duplicates but no nulls. Each
    combination of ``scope`` column values is processed independently. ``members`` is scanned
    several times unless ``all_small`` guarantees that there are no large groups.
    """

    def __init__(
        self,
        members: DataFrame,
        scope: Sequence[str] = (),
        large_group: int = LARGE_GROUP_THRESHOLD,
        all_small: bool = False,
    ):
        self._scope = list(scope)
        self._lane_size = large_group
        self._group = [*scope, "group"]
        self._pair = [*scope, "item_a", "item_b"]
        self._large_count, self._large = 0, None
        if not all_small:
            sizes = members.groupBy(*self._group).agg(F.count("*").alias("size"))
            large_groups = materialize(
                sizes.where(col("size") > large_group), "large_groups"
            )
            self._large_count = large_groups.count()
        if self._large_count:
            large_members = join_lookup(members, large_groups, self._group)
            self._large = materialize(large_members.distinct(), "large_members")
            members = join_lookup(members, large_groups, self._group, "left_anti")
        items = sort_array(collect_set("item")).alias("items")
        self._small = materialize(
            members.groupBy(*self._group).agg(items), "small_groups"
        )

    def count(self) -> int:
        return self._small_totals.groups + self._large_count

    def members(self) -> DataFrame:
        """Return the distinct ``group`` and ``item`` rows."""
        exploded = self._small.select(*self._group, explode("items").alias("item"))
        return (
            exploded
            if self._large is None
            else exploded.unionByName(self._large.drop("size"))
        )

    def popularity(self) -> DataFrame:
        """Materialize and return the number of ``groups`` that contain each ``item``."""
        counts = (
            self.members()
            .groupBy(*self._scope, "item")
            .agg(F.count("*").alias("groups"))
        )
        return materialize(counts, "popularity")

    def frequent_pairs(self, min_groups: int) -> FrequentPairs:
        """Find the pairs of items that share at least ``min_groups`` groups."""
        with at_least_tasks(
            self._small, math.ceil(self._small_totals.pairs / TASK_PAIRS)
        ):
            pairs = self._pairs_in_small_groups()
            if self._large is None:
                return self._reaching(min_groups, self._counts_in_small_groups(), pairs)

            prefix, skipped = self._skipping(self._large, min_groups - 1)
            pairs = pairs.unionByName(
                self._pairs_in_lanes(prefix, prefix).where("item_a < item_b")
            )
            candidates = self._within_reach(self._counted(pairs), skipped, min_groups)
            matches = candidates.select(*self._pair, explode("skipped").alias("group"))
            matches = self._holding(self._holding(matches, "item_a"), "item_b")
            counts = self._added(
                candidates.select(*self._pair, "together"), self._counted(matches)
            )
            return self._reaching(min_groups, counts, pairs.unionByName(matches))

    def given_first_item(self, pairs: FrequentPairs, name: str) -> ItemGroups:
        """Return conditional groups, scoped by each pair's first item (renamed to ``name``).

        Each group keeps only the items that form a frequent pair with that first item.
        """
        members = pairs.occurrences.withColumnsRenamed(
            {"item_a": name, "item_b": "item"}
        )
        if self._large is not None:
            members = materialize(members, "occurrences")
        return ItemGroups(
            members, [*self._scope, name], self._lane_size, self._large is None
        )

    def connecting_pairs(self, min_groups: int, min_overlap: Fraction) -> DataFrame:
        """Return enough edges of the item similarity graph to preserve its connected components.

        Two items are linked if they share at least ``min_groups`` groups and have a Jaccard
        similarity of at least ``min_overlap``. All pairs that share a small group are checked. For
        the others see :meth:`_pairs_with_stand_ins`, which avoids a full self-join of large groups.
        """
        numerator, denominator = min_overlap.as_integer_ratio()

        def is_linked_sql(count_sql: str) -> str:
            overlap_sql = f"({count_sql}) * {numerator + denominator} >= (groups_a + groups_b) * {numerator}"
            return f"({count_sql}) >= {min_groups} AND {overlap_sql}"

        counts = self._counted(self._pairs_in_small_groups())
        items = self.popularity()
        if self._large is None:
            counts = materialize(counts.where(col("together") >= min_groups), "pairs")
            return (
                self._with_both(counts, items)
                .where(is_linked_sql("together"))
                .select(*self._pair)
            )

        items = self._with_large_groups(items)
        eligible = items.where(
            f"large >= {min_groups} AND large * {denominator} >= groups * {numerator}"
        )
        candidates = self._pairs_with_stand_ins(eligible, min_groups)
        counts = self._added(counts, candidates.withColumn("together", lit(0)))
        counts = self._with_both(materialize(counts, "pairs"), items.drop("signature"))
        counts = materialize(
            counts.where(is_linked_sql("together + least(large_a, large_b)")), "pairs"
        )

        # Expand only the item with fewer large groups, then probe each group for the other item.
        probes = counts.where(f"NOT ({is_linked_sql('together')})").selectExpr(
            *self._pair,
            "IF(large_a <= large_b, item_a, item_b) AS item",
            "IF(large_a <= large_b, item_b, item_a) AS other",
        )
        shared = self._holding(
            join_lookup(probes, self._large, [*self._scope, "item"]), "other"
        )
        shared = self._counted(shared).withColumnRenamed("together", "in_large")
        joined = counts.join(shared, self._pair, "left")
        return joined.where(is_linked_sql("together + coalesce(in_large, 0)")).select(
            *self._pair
        )

    def leading_pairs(self, min_groups: int, count: int) -> DataFrame:
        """Return a superset of each item's top ``count`` pairs that share ``min_groups`` groups.

        Paired items are ranked by exact co-occurrence count (``together``), then by popularity,
        then by value. Items in the same set of large groups get the same count from them, so only
        the most popular of those can rank at the top without also sharing a small group.
        """
        counts = self._counted(self._pairs_in_small_groups())
        if self._large is None:
            return materialize(counts.where(col("together") >= min_groups), "pairs")

        item_key = [*self._scope, "item"]
        items = self._with_large_groups(self.popularity())
        eligible = items.where(col("large") >= min_groups)
        signature_key = [*self._scope, "signature"]
        rank_order = [desc("groups"), "item"]
        top_items = materialize(
            top_n_per_group(eligible, signature_key, rank_order, count + 1), "items"
        )
        members = join_lookup(self._large, eligible, item_key, "left_semi")
        prefix = materialize(self._skipping(members, min_groups - 1)[0], "paired")
        pairs = self._pairs_in_lanes(
            join_lookup(prefix, top_items, item_key, "left_semi"), prefix
        )
        ordered = [func("item_a", "item_b") for func in (least, greatest)]
        candidates = pairs.where("item_a != item_b").select(
            *self._scope, *ordered, lit(0)
        )
        counts = materialize(
            self._added(counts, candidates.toDF(*counts.columns)), "pairs"
        )

        large_counts = items.where("large > 0").select(*item_key, "large")
        probes = self._with_both(counts, large_counts).selectExpr(
            *self._pair,
            "IF(large_a <= large_b, item_a, item_b) AS item",
            "IF(large_a <= large_b, item_b, item_a) AS other",
        )
        shared = self._holding(join_lookup(probes, self._large, item_key), "other")
        counts = self._added(counts, self._counted(shared))
        return materialize(counts.where(col("together") >= min_groups), "pairs")

    @cached_property
    def _small_totals(self) -> Row:
        """The number of small ``groups`` and the total number of ``pairs`` in them."""
        pairs_sql = "coalesce(sum(size(items) * (size(items) - 1L) div 2), 0) AS pairs"
        return self._small.selectExpr("count(*) AS groups", pairs_sql).first()

    def _with_large_groups(self, items: DataFrame) -> DataFrame:
        """Add each item's number of ``large`` groups and a 128-bit ``signature`` of that set."""
        item_key = [*self._scope, "item"]
        signature = array(*(bit_xor(xxhash64(lit(seed), "group")) for seed in (1, 2)))
        stats = self._large.groupBy(*item_key).agg(
            F.count("*").alias("large"), signature.alias("signature")
        )
        return materialize(
            items.join(stats, item_key, "left").fillna(0, "large"), "items"
        )

    def _pairs_with_stand_ins(self, items: DataFrame, min_groups: int) -> DataFrame:
        """Return candidate pairs that preserve connectivity through large groups alone.

        Items in the same set of large groups are represented by the least frequent one. If those
        groups link two items, they also link each to the other's representative, and the two
        representatives to each other.
        """
        rarest = min_by("item", struct("groups", "item")).alias("item")
        representatives = items.groupBy(*self._scope, "signature").agg(rarest)
        item_key = [*self._scope, "item"]
        members = join_lookup(self._large, items, item_key, "left_semi")
        prefix = materialize(self._skipping(members, min_groups - 1)[0], "paired")
        pairs = self._pairs_in_lanes(
            join_lookup(prefix, representatives, item_key, "left_semi"), prefix
        )
        ordered = [func("item_a", "item_b") for func in (least, greatest)]
        return (
            pairs.where("item_a != item_b")
            .select(*self._scope, *ordered)
            .toDF(*self._pair)
        )

    def _counted(self, occurrences: DataFrame) -> DataFrame:
        return occurrences.groupBy(*self._pair).agg(F.count("*").alias("together"))

    def _added(self, counts: DataFrame, other_counts: DataFrame) -> DataFrame:
        grouped = counts.unionByName(other_counts).groupBy(*self._pair)
        return grouped.agg(F.sum("together").alias("together"))

    def _reaching(
        self, min_groups: int, counts: DataFrame, pairs: DataFrame
    ) -> FrequentPairs:
        counts = materialize(counts.where(col("together") >= min_groups), "pairs")
        return FrequentPairs(counts, pairs)

    def _with_both(
        self, pairs: DataFrame, items: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``items`` to both sides of each pair, suffixing its columns ``_a`` and ``_b``."""
        item_columns = [name for name in items.columns if name not in self._scope]
        for side in "ab":
            renamed = items.withColumnsRenamed(
                {name: f"{name}_{side}" for name in item_columns}
            )
            pairs = join_lookup(pairs, renamed, [*self._scope, f"item_{side}"], how)
        return pairs

    def _holding(self, df: DataFrame, item_column: str) -> DataFrame:
        """Keep the rows whose large ``group`` contains the item in ``item_column``."""
        large_members = self._large.withColumnRenamed("item", item_column)
        return df.join(large_members, [*self._group, item_column], "left_semi")

    def _skipping(self, members: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
        """Split members into ``(prefix, skipped)``, skipping each item's ``count`` largest groups."""
        skipped = top_n_per_group(
            members, [*self._scope, "item"], [desc("size"), "group"], count
        )
        skipped = materialize(skipped, "skipped")
        return members.join(skipped, [*self._group, "item"], "left_anti"), skipped

    def _pairs_in_small_groups(self) -> DataFrame:
        """Generate pairs within each row. The group size limit bounds row size and pair count."""
        return self._paired(self._firsts())

    def _counts_in_small_groups(self) -> DataFrame:
        """Count pairs, partitioning by first item so that they are exploded after the shuffle.

        A hot item would skew its partition, so its pairs are pre-aggregated map-side instead.
        """
        first_items = self._firsts()
        partition_key = [*self._scope, "item_a"]
        parts = [first_items.repartition(*partition_key)]
        if is_hot := hot_key_sql(first_items, partition_key):
            parts = [
                first_items.where(f"NOT {is_hot}").repartition(*partition_key),
                first_items.where(is_hot),
            ]
        return union_all(self._counted(self._paired(part)) for part in parts)

    def _firsts(self) -> DataFrame:
        """Return each ``item_a`` of a small group except the last, with its ``later`` items."""
        exploded = self._small.select("*", posexplode("items").alias("index", "item_a"))
        later = F.slice("items", col("index") + 2, size("items")).alias("later")
        return exploded.where("index + 1 < size(items)").select(
            *self._group, "item_a", later
        )

    def _paired(self, first_items: DataFrame) -> DataFrame:
        return first_items.select(
            *self._group, "item_a", explode("later").alias("item_b")
        )

    def _pairs_in_lanes(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Pair members of large groups with a join salted on ``lane`` to spread it across tasks."""
        num_salts = ceil(col("size") / self._lane_size)
        all_salts = explode(sequence(lit(0), num_salts - 1)).alias("lane")
        item_salt = pmod(xxhash64("item"), num_salts).alias("lane")
        left = left.select(*self._group, col("item").alias("item_a"), all_salts)
        right = right.select(*self._group, col("item").alias("item_b"), item_salt)
        return left.join(right, [*self._group, "lane"]).drop("lane")

    def _within_reach(
        self, counts: DataFrame, skipped: DataFrame, min_groups: int
    ) -> DataFrame:
        """Return the candidate pairs that could reach ``min_groups``, with their skipped groups.

        Each item skips only its largest groups, so the length of the shorter of the two skipped
        lists is an upper bound on how much a pair's count can increase.
        """
        skipped_lists = skipped.groupBy(*self._scope, "item").agg(
            collect_list("group").alias("skipped")
        )
        max_gain = least(
            *(coalesce(array_size(f"skipped_{side}"), lit(0)) for side in "ab")
        )
        return materialize(
            self._with_both(
                materialize(counts, "pairs"),
                materialize(skipped_lists, "lists"),
                "left",
            )
            .where(col("together") + max_gain >= min_groups)
            .withColumn("skipped", array_union("skipped_a", "skipped_b"))
            .drop("skipped_a", "skipped_b"),
            "candidates",
        )
