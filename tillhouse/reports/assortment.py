"""Assortment reports: top products, ABC classification, unsold listings and price ranges."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    collect_list,
    datediff,
    desc_nulls_first,
    explode,
    lit,
    when,
)

from tillhouse.functions.numbers import to_decimal, parse_integer
from tillhouse.functions.periods import Month, in_year, month_start, to_period
from tillhouse.marts.products import (
    aggregate_listed_sales,
    aggregate_product_totals,
    bestseller_sort_key,
)
from tillhouse.marts.trailing import get_trailing_window
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.operators.ordering import top_n_per_group, with_running_sums
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.tasks import materialize_in_small_tasks, small_tasks

# A product qualifies for a class if higher-ranked products total less than this percent of units.
CLASS_A_CUMULATIVE_PCT = 80
CLASS_B_CUMULATIVE_PCT = 95

_RANK_GROUP_KEYS = ["month", "region"]


def monthly_top_products(
    sales: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` listed products per region and month, with the prior month's rank.

    As in the mart, a null total ranks first and ties go to the smaller product code. The prior
    rank may exceed ``count``. It is computed by counting higher-ranked products, which avoids a
    full sort of each region's products.
    """
    lines = sales.dropna(subset="sale_date").withColumn(
        "month", month_start("sale_date")
    )
    totals = aggregate_product_totals(
        aggregate_listed_sales(lines, products, _RANK_GROUP_KEYS), _RANK_GROUP_KEYS
    )
    rank_order = [desc_nulls_first("total_qty"), "material"]
    with small_tasks(totals):
        totals = materialize(totals, "totals")
        top = materialize(
            top_n_per_group(totals, _RANK_GROUP_KEYS, rank_order, count, "sales_rank"),
            "top",
        )
        prior_month_keys = top.select(
            add_months("month", -1).alias("month"), "region", "material"
        )
        ranks = materialize_in_small_tasks(
            _lookup_ranks(prior_month_keys, totals), "ranks"
        )
    prior_ranks = ranks.withColumn("month", add_months("month", 1))
    return join_lookup(
        top, prior_ranks, [*_RANK_GROUP_KEYS, "material"], "left", nulls_match=True
    ).select(
        to_period("month").alias("period"),
        "region",
        "sales_rank",
        "material",
        "total_qty",
        col("rank").cast("int").alias("previous_rank"),
    )


def abc_by_region(sales: DataFrame, year: int) -> DataFrame:
    """Assign ABC classes to each region's products by cumulative share of units in ``year``.

    In descending order of units, class A covers the products needed to reach 80% and class B those
    needed to reach 95%. Products are keyed by the integer value of their code, whether or not they
    are in the product dimension. Products without a positive total are excluded.
    """
    total_qty = col("total_qty")
    totals = (
        sales.where(in_year("sale_date", year) & col("region").isNotNull())
        .groupBy("region", parse_integer("material").alias("material"))
        .agg(F.sum("quantity").alias("total_qty"))
        .where(col("material").isNotNull() & (total_qty > 0))
    )
    running_totals = with_running_sums(
        totals,
        ["region"],
        [total_qty.desc(), "material"],
        running={"cum_qty": total_qty},
        overall={"region_qty": total_qty},
    )
    preceding_qty_x100 = to_decimal(col("cum_qty") - total_qty) * 100
    region_qty = to_decimal("region_qty")
    abc_class = when(
        preceding_qty_x100 < region_qty * CLASS_A_CUMULATIVE_PCT, "A"
    ).when(preceding_qty_x100 < region_qty * CLASS_B_CUMULATIVE_PCT, "B")
    return running_totals.withColumn("abc_class", abc_class.otherwise("C")).drop(
        "region_qty"
    )


def idle_listings(prices: DataFrame, sales: DataFrame, month: Month | str) -> DataFrame:
    """Return priced products unsold in their region and channel in the month's trailing window.

    ``last_sold`` is the latest sale date before the window, and ``idle_days`` is the number of days
    from that date to the window's last day. Returns do not count as sales.
    """
    window = get_trailing_window(month)
    listing_keys = ["material", "region", "distr_chan"]
    listings = prices.select(*listing_keys, lit(True).alias("listed"))
    purchases = sales.where(
        (col("quantity") > 0) & (col("sale_date") < window.end)
    ).select(
        parse_integer("material").alias("material"), "region", "distr_chan", "sale_date"
    )
    last_sold = col("last_sold")
    idle_days = datediff(lit(window.end - timedelta(days=1)), last_sold)
    return (
        union_all([listings, purchases])
        .groupBy(*listing_keys)
        .agg(bool_or("listed").alias("listed"), F.max("sale_date").alias("last_sold"))
        .where(col("listed") & (last_sold.isNull() | (last_sold < window.start)))
        .select(*listing_keys, last_sold, idle_days.alias("idle_days"))
    )


def compute_price_ranges(
    prices: DataFrame, products: DataFrame, regions: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return the price count, min and max per listed region, channel and product direction.

    ``channels`` has integer codes. Each price counts once per matching combination of dimension
    rows. Prices are pre-aggregated before the region and channel joins, whose low-cardinality
    keys would otherwise cause skew.
    """
    directions = products.groupBy("material", "matdirec").agg(
        F.count("*").alias("listings")
    )
    direction_stats = (
        join_lookup(prices, directions, ["material"])
        .groupBy("region", "distr_chan", "matdirec")
        .agg(
            F.sum("listings").alias("price_rows"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .withColumn("channel", parse_integer("distr_chan", "int"))
    )
    return (
        direction_stats.join(regions.select("region"), "region")
        .join(channels.select(col("distr_chan").alias("channel")), "channel")
        .groupBy("region", "channel", "matdirec")
        .agg(
            F.sum("price_rows").alias("price_rows"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
    )


def _lookup_ranks(lookup_keys: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute the ``rank`` within ``totals`` for a small set of products per month and region."""
    matched_totals = join_lookup(
        totals, lookup_keys, lookup_keys.columns, "left_semi", nulls_match=True
    )
    sort_keys = matched_totals.groupBy(*_RANK_GROUP_KEYS).agg(
        collect_list(bestseller_sort_key()).alias("marks"),
        F.max(bestseller_sort_key()).alias("last_mark"),
    )
    return (
        join_lookup(
            totals, materialize(sort_keys, "marks"), _RANK_GROUP_KEYS, nulls_match=True
        )
        .where(bestseller_sort_key() <= col("last_mark"))
        .withColumn("mark", explode("marks"))
        .where(bestseller_sort_key() <= col("mark"))
        .groupBy(*_RANK_GROUP_KEYS, "mark.material")
        .agg(F.count("*").alias("rank"))
    )
