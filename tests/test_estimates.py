"""Check that approximate results stay within their error bounds against exact baselines."""

from __future__ import annotations

import math

import pytest

from tests.comparing import assert_same_rows, connect_duckdb
from tillhouse.analytics import queries as analytics
from tillhouse.analytics.sampling import sample_receipts
from tillhouse.marts.duckdb_sql import LINES_IN_TRAILING_WINDOWS
from tillhouse.quality.queries import approx_hot_keys, skew_report
from tillhouse.quality.skew import find_hot_keys
from tillhouse.reports.duckdb_sql import AUGUST_PLAN, RECENT_SALES
from tillhouse.reports.queries import plan_balancing
from tillhouse.sources.extracts import read_extract


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def value_counts(data, column):
    query = f"SELECT {column}, count(*) FROM receipt_lines GROUP BY 1"
    return dict(connect_duckdb(data).sql(query).fetchall())


def test_approx_trailing_receipts_are_within_five_percent(spark, data):
    exact = connect_duckdb(data).sql(
        f"""SELECT period, region, count(*), count(DISTINCT check_nm)
            FROM ({LINES_IN_TRAILING_WINDOWS}) GROUP BY ALL"""
    )
    actual = {
        row[:2]: row
        for row in analytics.approx_trailing_receipts(spark, data).collect()
    }
    for period, region, line_count, receipt_count in exact.fetchall():
        row = actual.pop((period, region))
        assert row.line_count == line_count
        assert row.approx_receipts == pytest.approx(receipt_count, rel=0.05, abs=2)
    assert not actual


def test_approx_receipt_quantiles_are_within_half_percent_rank_error(spark, data):
    exact = connect_duckdb(data).sql(
        """SELECT region, distr_chan, list(units ORDER BY units) FROM (
               SELECT region, distr_chan, check_nm, coalesce(sum(quantity), 0) AS units
               FROM receipt_lines GROUP BY ALL
           ) GROUP BY ALL"""
    )
    actual = {
        row[:2]: row
        for row in analytics.approx_receipt_quantiles(spark, data).collect()
    }
    for region, channel, sizes in exact.fetchall():
        row, n = actual.pop((region, channel)), len(sizes)
        assert row.receipt_count == n and row.p50 <= row.p90 <= row.p99
        for estimate, q in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            min_rank = max(1, math.floor((q - 0.005) * n))
            max_rank = math.ceil((q + 0.005) * n)
            assert estimate in sizes[min_rank - 1 : max_rank]
    assert not actual


def test_hot_keys_include_all_heavy_hitters_and_exclude_rare_values(spark, data):
    hot_keys = approx_hot_keys(spark, data).collect()
    for column in ("material", "region", "check_nm"):
        counts = value_counts(data, column)
        total = sum(counts.values())
        actual = {row.key_value: row for row in hot_keys if row.key_column == column}
        assert {
            value for value, count in counts.items() if count >= total / 100
        } <= actual.keys()
        for value, row in actual.items():
            assert counts[value] >= total / 200 and row.total_rows == total
            assert abs(row.approx_rows - counts[value]) <= math.ceil(total / 400)


def test_detects_hot_key_spread_across_partitions(spark):
    df = spark.range(400_000, numPartitions=16).selectExpr(
        "if(id % 100 = 0, NULL, id) AS k"
    )
    [hot_key] = find_hot_keys(df, ["k"]).collect()
    assert hot_key.key_value is None and abs(hot_key.approx_rows - 4000) <= 1000


def test_skew_report_key_counts_are_exact(spark, data):
    report = skew_report(spark, data).collect()
    assert len(report) == 5
    for row in report:
        counts = value_counts(data, row.key_column).values()
        assert row[1:4] == (sum(counts), len(counts), max(counts, default=0))
        assert (
            row.min_segment_rows
            <= row.total_rows / 8
            <= row.max_segment_rows
            <= row.total_rows
        )
        assert row.max_segment_rows >= row.top_key_rows
        assert row.key_count >= 8 or row.min_segment_rows == 0


def test_sample_keeps_ten_percent_of_receipts_with_all_their_lines(spark, data):
    query = "SELECT check_nm, count(*), coalesce(sum(quantity), 0) FROM receipt_lines GROUP BY 1"
    receipts = set(connect_duckdb(data).sql(query).fetchall())
    sampled = set(map(tuple, analytics.receipt_sample(spark, data).collect()))
    assert sampled <= receipts
    assert abs(len(sampled) - len(receipts) / 10) <= 1.5 * math.sqrt(len(receipts)) + 2


def test_sampling_a_receipt_is_independent_of_other_receipts(spark, small_data):
    sales = read_extract(spark, small_data, "receipt_lines")
    subset_sample = sample_receipts(sales.where("region = 'R001'").repartition(5), 0.3)
    full_sample = sample_receipts(sales, 0.3).collect()
    assert_same_rows(
        subset_sample, [row for row in full_sample if row.region == "R001"]
    )


def test_plan_balancing_matches_product_level_iterative_proportional_fitting(
    spark, data
):
    connection = connect_duckdb(data)
    valid_filter = "quantity > 0 AND region IS NOT NULL"
    plan = (
        connection.sql(f"FROM ({AUGUST_PLAN}) WHERE {valid_filter}")
        .df()
        .astype({"quantity": float})
    )
    expected = connection.sql(
        f"""SELECT region, material, direction, sum(quantity)::BIGINT AS base_qty
            FROM ({RECENT_SALES}) WHERE {valid_filter} GROUP BY ALL"""
    ).df()
    values = expected.base_qty.astype(float)
    for dimension in ["region", "direction"] * 20:
        factors = (
            plan.groupby(dimension).quantity.sum()
            / values.groupby(expected[dimension]).sum()
        )
        values = values * expected[dimension].map(factors).astype(float).fillna(1)

    actual = {
        row[:4]: row.balanced_qty for row in plan_balancing(spark, data).collect()
    }
    assert actual == pytest.approx(
        dict(zip(expected.itertuples(index=False, name=None), values))
    )
