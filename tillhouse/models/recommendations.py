"""Item-to-item product recommendations based on basket co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, explode, lit

from tillhouse.analytics.baskets import get_basket_items
from tillhouse.operators.cooccurrence import ItemGroups
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.runtime.scratch import frees_scratch, materialize

# A single co-occurrence of two products is treated as noise.
MIN_COOCCURRENCES = 2


@frees_scratch
def suggest_products(
    sales: DataFrame, count: int = 5, skip_popular: int = 10
) -> DataFrame:
    """Return the top ``count`` ``suggested`` products for each product, with ``place`` 1 the best.

    Candidates are ranked by the number of shared baskets, then by popularity. Popular products
    are the fallback when there are too few co-occurring ones. The ``skip_popular`` most popular
    products need no promotion, so they neither get suggestions nor are suggested.
    """
    basket_items = materialize(get_basket_items(sales).distinct(), "baskets")
    popularity = materialize(
        basket_items.groupBy("item").agg(F.count("*").alias("baskets")), "items"
    )
    top_items = popularity.orderBy(desc("baskets"), "item").take(
        skip_popular + count + 1
    )
    excluded = [row.item for row in top_items[:skip_popular]]
    eligible = popularity.where(~col("item").isin(excluded))

    baskets = ItemGroups(basket_items.where(~col("item").isin(excluded)))
    pairs = baskets.leading_pairs(MIN_COOCCURRENCES, count)
    symmetric_sql = "stack(2, item_a, item_b, item_b, item_a) AS (material, suggested)"
    cooccurrences = pairs.selectExpr(symmetric_sql, "together")
    # Every product gets the same fallbacks. Inline them as literals to avoid hot keys in a join.
    fallbacks = lit(list(map(list, top_items[skip_popular:]))).cast(
        "array<array<bigint>>"
    )
    with_fallbacks = eligible.select("item", explode(fallbacks).alias("filler"))
    candidates = (
        union_all(
            [
                join_lookup(
                    cooccurrences, eligible.toDF("suggested", "baskets"), ["suggested"]
                ),
                with_fallbacks.selectExpr(
                    "item AS material", "filler[0] AS suggested", "filler[1] AS baskets"
                ),
            ]
        )
        .where("material != suggested")
        .groupBy("material", "suggested", "baskets")
        .agg(F.max("together").alias("together"))
    )
    rank_order = [desc_nulls_last("together"), desc("baskets"), "suggested"]
    ranked = top_n_per_group(candidates, ["material"], rank_order, count)
    return ranked.select("material", "place", "suggested")


@frees_scratch
def with_hits(suggestions: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``test_hits``: the number of test baskets with both a product and its suggestion."""
    basket_items = materialize(get_basket_items(sales).distinct(), "baskets")
    hits = (
        join_lookup(basket_items.toDF("group", "material"), suggestions, ["material"])
        .join(
            basket_items.toDF("group", "suggested"), ["group", "suggested"], "left_semi"
        )
        .groupBy("material", "place")
        .agg(F.count("*").alias("test_hits"))
    )
    return suggestions.join(hits, ["material", "place"], "left").fillna(
        0, ["test_hits"]
    )
