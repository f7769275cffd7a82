from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.shop import create_df, line, create_mart_inputs
from tillhouse import Month, retail
from tillhouse.analytics.baskets import affinity_groups
from tillhouse.functions.duckdb_sql import parse_integer_sql
from tillhouse.models import queries as models
from tillhouse.models.anomalies import unusual_days
from tillhouse.models.directions import suggest_directions
from tillhouse.models.forecast import forecast_month
from tillhouse.models.plan_risk import miss_risk
from tillhouse.models.recommendations import suggest_products
from tillhouse.models.seasons import cluster_by_season
from tillhouse.sources.extracts import read_extract, read_sales_plan_products

SALES_WITH_DIRECTION_SQL = f"""
SELECT s.*, direction, strftime(sale_date, '%Y%m') AS period FROM receipt_lines AS s
JOIN (SELECT material, min(matdirec) AS direction FROM products GROUP BY 1) AS p
  ON p.material = {parse_integer_sql("s.material")}
WHERE direction IS NOT NULL AND region IS NOT NULL
"""

PURCHASES_SQL = f"""
SELECT *, {parse_integer_sql("material")} AS product FROM receipt_lines
WHERE quantity > 0 AND product IS NOT NULL AND sale_date IS NOT NULL
"""


@pytest.mark.parametrize(
    "model",
    [
        models.demand_forecast,
        models.plan_miss_risk,
        models.product_direction_model,
        models.season_clusters,
        models.basket_recommendations,
        models.sales_anomalies,
    ],
)
def test_model_returns_no_rows_for_empty_input(spark, empty_data, model):
    assert model(spark, empty_data).collect() == []


def test_forecast_beats_last_month_baseline(spark, large_data):
    forecast_pdf = models.demand_forecast(spark, large_data).toPandas()
    abs_error = (forecast_pdf.forecast_qty - forecast_pdf.actual_qty).abs().sum()
    assert (
        abs_error < 0.9 * (forecast_pdf.last_qty - forecast_pdf.actual_qty).abs().sum()
    )


def test_forecast_covers_expected_groups_without_target_month_leakage(spark, odd_data):
    forecast_df = models.demand_forecast(spark, odd_data)
    expected_sql = f"""
        SELECT region, direction,
               coalesce(sum(quantity) FILTER (period = '202111'), 0)::BIGINT AS last_qty,
               coalesce(sum(quantity) FILTER (period = '202112'), 0)::BIGINT AS actual_qty
        FROM ({SALES_WITH_DIRECTION_SQL}) GROUP BY ALL HAVING bool_or(period BETWEEN '202101' AND '202111')
    """
    assert_matches_sql(forecast_df.drop("forecast_qty"), expected_sql, odd_data)
    assert all(0 <= row.forecast_qty < float("inf") for row in forecast_df.collect())

    sales, _, products = read_sales_plan_products(spark, odd_data)
    history_only_df = forecast_month(
        sales.where("sale_date < '2021-12-01'"), products, "202112"
    )
    assert_same_rows(history_only_df.drop("actual_qty"), forecast_df.drop("actual_qty"))


def test_forecast_keeps_steady_high_volume_and_ignores_outlier(spark):
    steady_sales = [
        line(f"2021-{month:02d}-09", quantity=5000) for month in range(1, 12)
    ]
    sales, _, products = create_mart_inputs(
        spark, [*steady_sales, line("2021-03-01", quantity=2_000_000_000)]
    )
    assert forecast_month(
        sales, products, "202112"
    ).first().forecast_qty == pytest.approx(5000)


def test_miss_risk_ranks_holdout_misses_higher(spark, medium_data):
    scored_pdf = models.plan_miss_risk(spark, medium_data).toPandas()
    missed_risk = scored_pdf.risk[scored_pdf.missed].to_numpy()
    met_risk = scored_pdf.risk[~scored_pdf.missed].to_numpy()
    assert scored_pdf.risk.between(0, 1).all()
    assert (missed_risk[:, None] > met_risk).mean() >= 0.75


def test_miss_risk_covers_expected_groups_without_leakage_after_mid_month(
    spark, odd_data
):
    scored_df = models.plan_miss_risk(spark, odd_data)
    expected_sql = f"""
        SELECT period, region, direction, distr_chan, plan_qty,
               coalesce(sum(quantity), 0) < plan_qty AS missed
        FROM (
            SELECT strftime(plan_date, '%Y%m') AS period, region, distr_chan,
                   {parse_integer_sql("matdirec")} AS direction, sum(quantity)::BIGINT AS plan_qty
            FROM plan_lines GROUP BY ALL
        ) LEFT JOIN ({SALES_WITH_DIRECTION_SQL}) USING (period, region, direction, distr_chan)
        WHERE plan_qty > 0 AND period BETWEEN '202110' AND '202112'
          AND region IS NOT NULL AND direction IS NOT NULL AND distr_chan IS NOT NULL
        GROUP BY 1, 2, 3, 4, 5
    """
    assert_matches_sql(scored_df.drop("risk"), expected_sql, odd_data)

    sales, plan, products = read_sales_plan_products(spark, odd_data)
    months = Month(2021, 1), Month(2021, 10), Month(2021, 11)
    history_only_df = miss_risk(
        sales.where("sale_date <= '2021-11-15'"), plan, products, *months
    )
    assert_same_rows(
        history_only_df.drop("missed"),
        scored_df.where("period < '202112'").drop("missed"),
    )


def test_direction_model_meets_holdout_accuracy_threshold(spark, medium_data):
    holdout_pdf = models.product_direction_model(spark, medium_data).dropna().toPandas()
    assert (
        holdout_pdf.known_direction == holdout_pdf.predicted_direction
    ).mean() >= 0.6


def test_holdout_labels_do_not_leak_into_direction_predictions(spark, small_data):
    products = read_extract(spark, small_data, "products")
    is_holdout = col("material") % 5 == 0
    relabeled_df = products.withColumn(
        "matdirec", when(is_holdout, 77).otherwise(col("matdirec"))
    )
    assert_same_rows(
        suggest_directions(relabeled_df, is_holdout).drop("known_direction"),
        suggest_directions(products, is_holdout).drop("known_direction"),
    )


def test_product_without_features_gets_most_common_direction_or_null(spark):
    blank_row = (1, None, None, None, None, None)
    labeled_rows = [
        (code, 1, 1, "a", direction, "x")
        for code, direction in [(2, 8), (3, 9), (4, 9)]
    ]
    for rows, direction in [([blank_row, *labeled_rows], 9), ([blank_row], None)]:
        predictions_df = suggest_directions(create_df(spark, rows, retail.PRODUCTS))
        assert_same_rows(predictions_df, [(1, None, direction)])


def test_season_clusters_have_low_inertia_and_exact_centroid_distances(
    spark, medium_data
):
    monthly_counts = defaultdict(lambda: np.zeros(12))
    query = f"SELECT product, month(sale_date) FROM ({PURCHASES_SQL}) WHERE year(sale_date) = 2021"
    for product, month in connect_duckdb(medium_data).sql(query).fetchall():
        monthly_counts[product][month - 1] += 1
    clusters_pdf = models.season_clusters(spark, medium_data).toPandas()
    assert dict(zip(clusters_pdf.material, clusters_pdf.line_count)) == {
        product: counts.sum()
        for product, counts in monthly_counts.items()
        if counts.sum() >= 24
    }

    shares = np.array(
        [
            monthly_counts[product] / monthly_counts[product].sum()
            for product in clusters_pdf.material
        ]
    )
    centroids = np.array(
        [
            shares[clusters_pdf.cluster_id == cluster].mean(axis=0)
            for cluster in range(4)
        ]
    )
    assert np.allclose(
        clusters_pdf.distance,
        ((shares - centroids[clusters_pdf.cluster_id]) ** 2).sum(axis=1),
    )
    assert (
        clusters_pdf.distance.sum()
        <= 0.65 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )


def test_clustering_handles_fewer_products_than_clusters(spark):
    clusters_df = cluster_by_season(create_df(spark, [line("2021-05-01")] * 24), 2021)
    assert_same_rows(clusters_df, [(100, 24, 0, 0.0)])


def test_recommendations_beat_popularity_baseline_on_holdout_baskets(
    spark, medium_data
):
    train_baskets = defaultdict(set)
    test_baskets = defaultdict(set)
    query = f"SELECT product, check_nm, sale_date < '2021-11-01' FROM ({PURCHASES_SQL})"
    for product, receipt, is_train in connect_duckdb(medium_data).sql(query).fetchall():
        (train_baskets if is_train else test_baskets)[product].add(receipt)
    eligible = sorted(
        train_baskets, key=lambda product: (-len(train_baskets[product]), product)
    )[10:]

    actual = models.basket_recommendations(spark, medium_data).collect()
    assert_same_rows(
        [row[:2] for row in actual], [(p, n) for p in eligible for n in range(1, 6)]
    )
    suggested_pairs = {
        (row.material, row.suggested) for row in actual if row.material != row.suggested
    }
    assert len(suggested_pairs) == len(actual) and {
        row.suggested for row in actual
    } <= set(eligible)
    assert all(
        row.test_hits == len(test_baskets[row.material] & test_baskets[row.suggested])
        for row in actual
    )
    baseline_hits = sum(
        len(test_baskets[product] & test_baskets[popular])
        for product in eligible
        for popular in [other for other in eligible[:6] if other != product][:5]
    )
    assert sum(row.test_hits for row in actual) >= 1.5 * baseline_hits


def test_suggests_all_other_products_for_small_catalog(spark):
    baskets = {
        "a": ["1", "3", "x"],
        "b": ["01", "3", None],
        "c": ["2"],
        "d": ["2"],
        "e": ["2"],
    }
    sales = [
        line(None, name, material=code)
        for name, codes in baskets.items()
        for code in codes
    ]
    assert_same_rows(
        suggest_products(create_df(spark, sales), skip_popular=0),
        [(1, 1, 3), (1, 2, 2), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)],
    )


def test_suggestions_match_brute_force_for_any_basket_size(spark):
    rng = random.Random(0)
    baskets_by_item = defaultdict(set)
    sizes = [1200, 1150, 1100, 320, 320, *[6] * 100]
    rows = [
        (n, item)
        for n, size in enumerate(sizes)
        for item in rng.sample(range(1300), size)
    ]
    for basket, item in rows:
        baskets_by_item[item].add(basket)
    eligible = sorted(
        baskets_by_item, key=lambda item: (-len(baskets_by_item[item]), item)
    )[10:]
    expected = []
    for item in eligible:
        pair_counts = {
            other: len(baskets_by_item[item] & baskets_by_item[other])
            for other in eligible
            if other != item
        }
        top_items = sorted(pair_counts, key=lambda other: -max(pair_counts[other], 1))[
            :5
        ]
        expected += [(item, rank, other) for rank, other in enumerate(top_items, 1)]
    sales = spark.createDataFrame(
        rows + rows[-12:] * 40, "basket int, item int"
    ).selectExpr(
        "string(basket) AS check_nm", "string(item) AS material", "1 AS quantity"
    )
    assert_same_rows(suggest_products(sales), expected)


def test_large_identical_receipts_are_processed_without_truncation_or_pair_explosion(
    spark,
):
    # Generating all item pairs for any of these three receipts would produce over a billion rows.
    sales = spark.range(50_000).selectExpr(
        "explode(array('a', 'b', 'c', string(id))) AS check_nm",
        "string(id) AS material",
        "1 AS quantity",
    )
    assert_same_rows(affinity_groups(sales).groupBy("group_id").count(), [(0, 50_000)])
    assert suggest_products(sales, skip_popular=0).count() == 5 * 50_000


def test_flags_injected_load_errors_but_not_weekend_peaks(spark):
    rng, sales = random.Random(0), []
    injected_errors = {
        20: "missing",
        41: "doubled",
        60: "mis_keyed",
        72: "surge",
        89: "missing",
    }
    for region in ("R001", "R002"):
        for offset in range(90):
            day = date(2021, 1, 1) + timedelta(offset)
            error = injected_errors.get(offset) if region == "R001" else None
            receipt_count = rng.randint(27, 33) * (3 if day.weekday() > 4 else 1)
            receipt_count *= {"missing": 0, "surge": 4}.get(error, 1)
            lines = [
                line(str(day), f"{day}/{n}", region=region)
                for n in range(receipt_count)
            ]
            if error == "mis_keyed":
                lines.append(line(str(day), quantity=2_000_000_000))
            sales += lines * (2 if error == "doubled" else 1)
    sales += [line("1970-01-01"), line(None), line("2021-01-05", region=None)]

    flagged_df = unusual_days(create_df(spark, sales)).select(
        "region", "sale_date", "problem"
    )
    expected = [
        ("R001", date(2021, 1, 1) + timedelta(n), error)
        for n, error in injected_errors.items()
    ]
    assert_same_rows(flagged_df, [*expected, ("R001", date(1970, 1, 1), "stray_date")])


@pytest.mark.parametrize("lost_months", [{3}, {3, 4}])
def test_flags_every_day_of_missing_months_even_in_low_volume_region(
    spark, lost_months
):
    days = [date(2021, 1, 1) + timedelta(offset) for offset in range(181)]
    sales = [
        line(str(day), f"{day}/{number}", region=region)
        for day in days
        for region, receipt_count in (("busy", 20), ("quiet", 1))
        for number in range(receipt_count * (day.month not in lost_months))
    ]
    missing_days = [day for day in days if day.month in lost_months]
    assert_same_rows(
        unusual_days(create_df(spark, sales)).select("region", "sale_date", "problem"),
        [
            (region, day, "missing")
            for region in ("busy", "quiet")
            for day in missing_days
        ],
    )


def test_anomaly_detection_meets_recall_and_precision_thresholds_on_replica(
    spark, large_data
):
    replica_df = spark.read.parquet(f"{large_data}/receipt_replica.parquet")
    source_df = read_extract(spark, large_data, "receipt_lines")
    year_filter = "year(sale_date) = 2021 AND region IS NOT NULL"

    def collect_daily_totals(sales):
        grouped = sales.where(year_filter).groupBy("region", "sale_date")
        return set(grouped.agg(count("*"), F.sum("quantity")).collect())

    faulty_days = {
        row[:2]
        for row in collect_daily_totals(source_df) ^ collect_daily_totals(replica_df)
    }
    flagged_days = {
        row[:2] for row in unusual_days(replica_df).where(year_filter).collect()
    }
    assert len(flagged_days & faulty_days) >= 0.7 * len(faulty_days)
    assert len(flagged_days & faulty_days) >= 0.9 * len(flagged_days)
