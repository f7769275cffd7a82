from __future__ import annotations

from decimal import Decimal

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.shop import (
    PRODUCTS,
    SALES,
    day,
    create_df,
    line,
    create_mart_inputs,
    populate_warehouse,
)
from tillhouse import retail
from tillhouse.audit.log import AuditLog
from tillhouse.marts.duckdb_sql import FEBRUARY_MART
from tillhouse.marts.labels import MART_LABELS
from tillhouse.marts.plan_fact import PLAN_FACT, plan_fact, build_plan_fact_across_years
from tillhouse.marts.queries import sharded_extract
from tillhouse.marts.serving import (
    write_serving_table,
    write_sharded_table,
    read_serving_table,
    read_shards,
)
from tillhouse.marts.stored import rebuild_marts, write_marts
from tillhouse.marts.table_function import call_mart_function, register_mart_function
from tillhouse.marts.trailing import write_trailing_sales, trailing_sales
from tillhouse.marts.view import publish_view

EXPECTED_MAY_ROWS = [
    ("R001", "01", "1", 80, 23, Decimal("28.8"), "100"),
    ("R001", "02", "1", 10, 0, Decimal("0.0"), "100"),
    ("R002", "01", "1", 4, 5, Decimal("125.0"), "200"),
]


def build_may_mart(spark, keep_unmatched=False, **tables):
    return plan_fact(
        *create_mart_inputs(spark, **tables), ["202105"], keep_unmatched
    ).drop("period")


def test_mart_returns_expected_rows_for_sample_data(spark):
    assert_same_rows(build_may_mart(spark), EXPECTED_MAY_ROWS)


def test_keep_unmatched_retains_unmatched_sales_and_regions(spark):
    unmatched_rows = [
        ("R001", "2", "2", 0, 4, None, "100"),
        ("R002", "2", "1", 0, 5, None, "200"),
        ("R003", "01", "1", 9, 0, Decimal("0.0"), "Отсутствует"),
    ]
    assert_same_rows(
        build_may_mart(spark, keep_unmatched=True), EXPECTED_MAY_ROWS + unmatched_rows
    )


def test_aggregating_across_years_can_change_bestseller(spark):
    df = build_plan_fact_across_years(*create_mart_inputs(spark), 5).where(
        "region = 'R001' AND matdirec = '01'"
    )
    assert_same_rows(df, [("R001", "01", "1", 80, 40, Decimal("50.0"), "200")])


def test_percentage_is_null_for_zero_or_null_plan(spark):
    plan = [
        (day("2021-05-01"), "R002", "1", 0, "1"),
        (day("2021-05-01"), "R002", "01", None, "1"),
    ]
    assert_same_rows(
        build_may_mart(spark, plan=plan).select("fact_qty", "pct"), [(5, None)] * 2
    )


def test_null_total_ranks_first_for_bestseller(spark):
    sales = [*SALES, line("2021-05-02", quantity=None, material="0300")]
    assert (
        build_may_mart(spark, sales=sales).where("region = 'R001'").first().bestseller
        == "0300"
    )


def test_duplicate_product_row_double_counts_sales(spark):
    df = build_may_mart(spark, products=[*PRODUCTS, PRODUCTS[1]]).where("plan_qty = 80")
    assert_same_rows(df.select("fact_qty", "bestseller"), [(33, "200")])


def test_rebuilding_month_overwrites_table_and_logs_both_runs(spark, warehouse):
    log = AuditLog(warehouse)
    for _ in range(2):
        assert write_marts(log, ["202105"], *create_mart_inputs(spark)) == {
            "plan_fact_202105": 3
        }
    mart = warehouse.table("plan_fact_202105").read()
    assert_same_rows(mart, EXPECTED_MAY_ROWS)
    assert all(file.endswith(".zstd.parquet") for file in mart.inputFiles())
    messages = [row.log_msg for row in log.table.read().orderBy("log_id").collect()]
    expected_per_run = [
        "Start build plan_fact_202105",
        "3 rows inserted",
        "End build plan_fact_202105",
    ]
    assert messages == expected_per_run * 2


def test_malformed_month_creates_no_mart_table(spark, warehouse):
    with pytest.raises(ValueError, match="yyyyMM"):
        write_marts(AuditLog(warehouse), ["2021-5"], *create_mart_inputs(spark))
    assert warehouse.table_names() == ["load_logs"]


def test_view_reflects_reloaded_prices_and_can_be_repointed_to_another_month(
    spark, warehouse
):
    rebuild_marts(AuditLog(populate_warehouse(warehouse)), ["202105", "202106"])

    def read_prices():
        return sorted(row.price for row in warehouse.read_view("v_plan_fact").collect())

    publish_view(warehouse, "202105")
    assert read_prices() == [50, 50, 55, 55, 72]
    publish_view(warehouse, "202105", price_by_channel=True)
    assert read_prices() == [50, 50, 72]
    warehouse.table("prices").overwrite(
        create_df(spark, [(200, "R002", "1", 9)], retail.PRICES)
    )
    assert read_prices() == [9]
    publish_view(warehouse, "202106")
    assert read_prices() == []


def test_sql_table_function_returns_mart_and_rejects_malformed_month(spark):
    register_mart_function(*create_mart_inputs(spark))
    assert_same_rows(
        call_mart_function(spark, "202105"),
        [("202105", *row) for row in EXPECTED_MAY_ROWS],
    )
    assert call_mart_function(spark, "202102").collect() == []
    for month in ("202113", "202105' OR '1' = '1"):
        with pytest.raises(Exception, match="must be written as yyyyMM"):
            call_mart_function(spark, month).collect()


def test_trailing_window_includes_first_day_by_default(spark, warehouse):
    assert (
        write_trailing_sales(populate_warehouse(warehouse, "receipt_lines"), "202105")
        == 2
    )
    assert_same_rows(
        warehouse.table("trailing_sales").read(),
        [("R001", "100", "1", 18, 2), ("R001", "200", "1", 10, 1)],
    )
    full_month_sales = trailing_sales(
        create_df(spark, SALES), "202105", include_first_day=False
    )
    assert_same_rows(full_month_sales, [("R001", "100", "1", 5, 1)])


def test_serving_table_is_cast_sorted_and_labelled(spark, warehouse):
    rows = [
        ("R9", None, "1", 3, 2, Decimal("66.7"), "1"),
        ("R10", "01", "1", 200, -1, Decimal("-0.5"), "1"),
        ("R5", "01", "1", 1, 2**31, Decimal(100 * 2**31), "1"),
    ]
    mart = warehouse.store("mart", PLAN_FACT, create_df(spark, rows, PLAN_FACT))
    write_serving_table(mart)
    serving_table = write_serving_table(mart)
    assert spark.read.parquet(
        warehouse.folder / serving_table.release().folders[0]
    ).columns == list(MART_LABELS.values())
    assert read_serving_table(serving_table).collect() == [
        ("R10", "01", "1", 200, -1, 0, "1"),
        ("R5", "01", "1", 1, None, None, "1"),
        ("R9", None, "1", 3, 2, 66, "1"),
    ]


def test_shards_are_balanced_and_deterministic_across_retries(spark, warehouse):
    rows = [(f"R{n // 12}", str(n % 12), None, 1, 1, None, "1") for n in range(400)]
    mart = warehouse.store("mart", PLAN_FACT, create_df(spark, rows, PLAN_FACT))
    first_run = read_shards(write_sharded_table(mart))
    assert_same_rows(read_shards(write_sharded_table(mart)), first_run)
    shard_sizes = dict(first_run.groupBy("shard").count().collect())
    assert all(60 <= shard_sizes[shard] <= 140 for shard in range(4))


def test_union_of_shards_equals_mart(spark, odd_data):
    assert_matches_sql(
        sharded_extract(spark, odd_data).drop("shard"), FEBRUARY_MART, odd_data
    )
