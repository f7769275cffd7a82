"""Check the physical plan properties that keep the jobs fast on large datasets."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, get_executed_plan
from tests.shop import SALES, populate_warehouse
from tillhouse.loads.gate import with_rejection_reasons
from tillhouse.marts import queries as marts
from tillhouse.marts.plan_fact import plan_fact
from tillhouse.marts.table_function import call_mart_function, register_mart_function
from tillhouse.operators.bloom import bloom_anti_join, split_by_keys
from tillhouse.plans.reporting import REPORTS, write_report
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.reports.sales import write_ordered_extract
from tillhouse.runtime.sizing import can_broadcast
from tillhouse.sources.extracts import (
    read_extract,
    read_extracts,
    read_sales_plan_products,
)


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def find_sales_scans(plan):
    return [
        node
        for node in plan.splitlines()
        if "FileScan" in node and "receipt_lines" in node
    ]


@pytest.mark.parametrize("through_sql", [False, True])
def test_mart_scans_sales_once_with_predicate_pushdown_and_column_pruning(
    spark, medium_data, through_sql
):
    inputs = read_sales_plan_products(spark, medium_data)
    register_mart_function(*inputs)
    mart = (
        call_mart_function(spark, "202105")
        if through_sql
        else plan_fact(*inputs, ["202105"])
    )
    [scan] = find_sales_scans(get_executed_plan(mart))
    assert (
        "GreaterThanOrEqual(sale_date,2021-05-01), LessThan(sale_date,2021-06-01)"
        in scan
    )
    assert "check_nm" not in scan and "check_pos" not in scan


@pytest.mark.parametrize(
    "query",
    [
        marts.plan_fact_keep_unmatched,
        marts.plan_fact_month_of_year,
        marts.trailing_sales_all_months,
        quality.dedupe_receipt_lines,
        quality.excess_returns,
        quality.mart_coverage,
        quality.orphan_keys_report,
        quality.reload_diff,
        quality.skew_report,
        reports.bestseller_history,
        reports.direction_sales_stats,
        reports.join_star,
        reports.like_for_like_growth,
        reports.plan_accuracy,
        reports.plan_fact_rollup,
        reports.plan_fact_year_to_date,
        reports.plan_pace_daily,
        reports.revenue_mart,
        reports.sales_calendar,
        reports.suspected_stock_outs,
        reports.unsold_listings,
        reports.xyz_classes,
    ],
)
def test_query_scans_sales_once_and_stays_distributed_with_broadcast_disabled(
    spark, configure, small_data, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(query(spark, small_data))
    assert len(find_sales_scans(plan)) == 1
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_small_dimensions_are_broadcast_without_shuffling_sales(spark, medium_data):
    plan = get_executed_plan(reports.join_star(spark, medium_data))
    assert plan.count("BroadcastHashJoin") == 3 and "ShuffleQueryStage" not in plan


def test_view_semi_joins_large_dimensions_to_bestsellers(spark, configure, medium_data):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    view = marts.plan_fact_view(spark, medium_data)
    assert get_executed_plan(view).count("LeftSemi, BuildRight") == 2


def test_validation_does_not_shuffle_lines_when_products_are_too_large_to_broadcast(
    spark, configure, medium_data
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    table_names = ("receipt_lines", "sales_regions", "channels", "products")
    lines, *dimensions, products = read_extracts(spark, medium_data, *table_names)
    assert not can_broadcast(products.select("material"))
    plan = get_executed_plan(with_rejection_reasons(lines, *dimensions, products))
    assert "Exchange" not in plan[: plan.index("FileScan")]


def test_sql_partition_filter_is_pushed_down_to_catalog(warehouse):
    populate_warehouse(warehouse, "receipt_lines").register_all()
    plan = get_executed_plan(
        warehouse.read_view("receipt_lines").where("part_id = '202102'")
    )
    assert "(1 paths)" in plan and "part_id=202102" in plan


@pytest.mark.parametrize(
    ("first", "last", "partitions"),
    [
        ("2021-05-01", "2021-05-31", {"202105"}),
        ("2021-02-01", "2021-05-01", {"202102", "202105"}),
        ("2020-05-15", "2021-01-31", {"202101", "default"}),
    ],
)
def test_sql_date_range_prunes_partitions(warehouse, first, last, partitions):
    populate_warehouse(warehouse, "receipt_lines")
    df = warehouse.sql(f"FROM {{receipt_lines}}(DATE '{first}', DATE '{last}')").drop(
        "part_id"
    )
    assert_same_rows(df, [row for row in SALES if first <= str(row[0]) <= last])
    assert set(re.findall(r"/part_id=(\w+)", get_executed_plan(df))) == partitions


def test_monthly_report_prunes_partitions_outside_its_window(warehouse, monkeypatch):
    def list_input_files(sales, *other_inputs):
        return warehouse.spark.sql(
            "SELECT :files AS files", {"files": str(sales.inputFiles())}
        )

    monkeypatch.setitem(
        REPORTS, "allocation", REPORTS["allocation"]._replace(build=list_input_files)
    )
    files = (
        write_report(populate_warehouse(warehouse), "allocation", "202106")
        .read()
        .first()
        .files
    )
    assert set(re.findall(r"/part_id=(\w+)", files)) == {"202105"}


def test_bloom_filter_avoids_shuffling_non_matching_rows(spark, configure, medium_data):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sales, changes = read_extracts(
        spark, medium_data, "receipt_lines", "receipt_changes"
    )
    keys = changes.select("check_nm", "check_pos")
    unmatched, candidates = split_by_keys(sales, keys)
    assert "Exchange hashpartitioning" not in get_executed_plan(unmatched)
    assert (
        candidates.count() < 1.01 * sales.join(keys, keys.columns, "left_semi").count()
    )
    expected = sales.join(keys, keys.columns, "left_anti").select(*sales.columns)
    assert_same_rows(bloom_anti_join(sales, keys), expected)


def test_ordered_extract_is_globally_sorted_across_files(
    spark, configure, odd_data, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sales = read_extract(spark, odd_data, "receipt_lines")
    expected = (
        write_ordered_extract(sales, str(tmp_path / "out"))
        .orderBy("row_no")
        .drop("row_no")
    )
    files = sorted((tmp_path / "out").glob("*.parquet"))
    assert len(files) > 4
    assert [row for file in files for row in pq.read_table(file).to_pylist()] == [
        row.asDict() for row in expected.collect()
    ]
