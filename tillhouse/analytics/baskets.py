"""Market basket analysis. All counts are exact, for baskets of any size."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_join, col, lit

from tillhouse.functions.numbers import parse_integer
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import ItemGroups
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.runtime.scratch import frees_scratch, materialize
from tillhouse.runtime.tasks import small_tasks


def get_basket_items(sales: DataFrame) -> DataFrame:
    """Return the receipt (``group``) and product (``item``) of each line, excluding returns."""
    purchases = sales.where(col("quantity") > 0)
    basket_items = purchases.select("check_nm", parse_integer("material")).toDF(
        "group", "item"
    )
    return basket_items.dropna()


def pairs_with_lift(sales: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    with small_tasks(sales):
        return _pairs_with_lift(sales, min_baskets)


@frees_scratch
def _pairs_with_lift(sales: DataFrame, min_baskets: int) -> DataFrame:
    baskets = ItemGroups(get_basket_items(sales))
    pairs = baskets.frequent_pairs(min_baskets).counts
    item_counts = baskets.popularity()
    for side in "ab":
        side_counts = item_counts.toDF(f"item_{side}", f"baskets_{side}")
        pairs = join_lookup(pairs, side_counts, [f"item_{side}"])
    return pairs.selectExpr(
        "item_a AS material_a",
        "item_b AS material_b",
        "together",
        "baskets_a",
        "baskets_b",
        f"double(together) * {baskets.count()} / (double(baskets_a) * baskets_b) AS lift",
    )


@frees_scratch
def frequent_sets(
    sales: DataFrame, min_baskets: int = 10, max_size: int = 4
) -> DataFrame:
    """Return itemsets of two to ``max_size`` products found in at least ``min_baskets`` baskets.

    A larger itemset is a frequent pair among the baskets that contain its prefix (its other,
    lower-numbered products). Each size therefore reuses the same pair search, restricted to the
    occurrences of the previous size's frequent itemsets.
    """
    basket_items = get_basket_items(sales)
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .where(col("count") >= min_baskets)
        .select("item")
    )
    baskets = ItemGroups(
        join_lookup(
            basket_items, materialize(frequent_items, "common"), ["item"], "left_semi"
        )
    )
    pairs = baskets.frequent_pairs(min_baskets)
    prefix = []
    itemset_dfs = []
    for size in range(2, max_size + 1):
        if size > 2:
            prefix = [*prefix, f"item_{size - 2}"]
            baskets = baskets.given_first_item(pairs, prefix[-1])
            pairs = baskets.frequent_pairs(min_baskets)
        products = array(*prefix, "item_a", "item_b").cast("array<string>")
        itemset_dfs.append(
            pairs.counts.select(
                array_join(products, ",").alias("materials"),
                lit(size).alias("set_size"),
                col("together").alias("baskets"),
            )
        )
    return union_all(itemset_dfs)


@frees_scratch
def affinity_groups(
    sales: DataFrame, min_baskets: int = 3, min_overlap: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Assign each product to its connected component in the co-occurrence graph.

    Two products are linked if they share at least ``min_baskets`` baskets and their Jaccard
    similarity is at least ``min_overlap``. The group ID is the smallest product ID in the group.
    """
    baskets = ItemGroups(get_basket_items(sales))
    products = baskets.members().select("item").distinct()
    groups = connected_components(
        products, baskets.connecting_pairs(min_baskets, min_overlap)
    )
    return groups.withColumnRenamed("node", "material")
