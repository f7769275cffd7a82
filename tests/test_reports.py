"""Test reports on the sample shop dataset against hand-calculated results."""

from __future__ import annotations

import hashlib

from tests.comparing import assert_same_rows
from tests.odd_extracts import write_extracts
from tests.shop import (
    PRODUCTS,
    SALES,
    TABLES,
    day,
    create_df,
    line,
    create_mart_inputs,
    populate_warehouse,
)
from tillhouse import retail
from tillhouse.loads.gate import PLACEHOLDER_NAME, append_placeholder_products
from tillhouse.loads.history import build_history_spec
from tillhouse.quality.duplicates import fingerprint_receipts
from tillhouse.quality.profile import profile_columns
from tillhouse.quality.queries import mart_restatement
from tillhouse.reports.assortment import abc_by_region, monthly_top_products
from tillhouse.reports.attainment import planning_errors
from tillhouse.reports.queries import price_change_effect
from tillhouse.reports.sales import compute_reclassified_sales
from tillhouse.reports.targets import allocate_plan, balance_plan


def make_plan_line(month, quantity, direction="01", region="R001"):
    return (day(f"2021-{month}-01"), region, direction, quantity, "1")


def test_planning_errors_sum_absolute_deviations_when_annual_total_is_on_plan(spark):
    sales = [line("2021-01-05", quantity=4), line("2021-02-05", quantity=16)]
    inputs = create_mart_inputs(
        spark, sales, [make_plan_line("01", 10), make_plan_line("02", 10)]
    )
    assert_same_rows(
        planning_errors(*inputs, 2021), [("R001", 1, 20, 20, 1, 1, 12, 60)]
    )


def test_plan_is_allocated_in_whole_units_by_largest_remainder(spark):
    sales = [
        line("2021-05-01", quantity=1),
        line("2021-07-31", quantity=2, material="200"),
    ]
    allocated_df = allocate_plan(
        *create_mart_inputs(spark, sales, [make_plan_line("08", 10)]), "202108"
    )
    assert_same_rows(
        allocated_df.select("material", "allocated_qty"), [(100, 3), (200, 7)]
    )


def test_balancing_uniform_baseline_yields_product_of_marginal_shares(spark):
    region_products = [
        (region, code) for region in ("R001", "R002") for code in ("100", "300")
    ]
    sales = [
        line("2021-06-01", material=code, region=region)
        for region, code in region_products
    ]
    plan = [make_plan_line("08", 30), make_plan_line("08", 10, "02", "R002")]
    targets_df = balance_plan(
        *create_mart_inputs(spark, sales, plan), "202108", passes=6
    )
    assert_same_rows(
        targets_df.select("region", "material", "balanced_qty"),
        [
            ("R001", 100, 22.5),
            ("R001", 300, 7.5),
            ("R002", 100, 7.5),
            ("R002", 300, 2.5),
        ],
    )


def test_abc_class_includes_product_that_reaches_cumulative_threshold(spark):
    units = {"1": 70, "2": 10, "3": 10, "4": 5, "5": 5}
    sales = [line("2021-05-01", quantity=n, material=code) for code, n in units.items()]
    classes_df = abc_by_region(create_df(spark, sales), 2021).select(
        "material", "abc_class"
    )
    assert_same_rows(classes_df, zip(range(1, 6), "AABBC"))


def test_previous_month_rank_is_reported_even_outside_top_n(spark):
    april_sales = [
        line("2021-04-01", quantity=4 - n, material=f"{n}00") for n in (1, 2, 3)
    ]
    sales, _, products = create_mart_inputs(
        spark, [*april_sales, line("2021-05-01", material="300")]
    )
    assert_same_rows(
        monthly_top_products(sales, products, count=1),
        [("202104", "R001", 1, "100", 3, None), ("202105", "R001", 1, "300", 1, 3)],
    )


def test_sales_before_first_product_version_are_reported_as_unlisted(spark):
    versions = [
        (100, 1, 1, "A", 1, "Tea", day("2021-03-01"), day("2021-05-10")),
        (100, 1, 1, "A", 2, "Tea", day("2021-05-10"), None),
    ]
    sales = [
        line(sale_date, quantity=3)
        for sale_date in ("2021-02-28", "2021-05-09", "2021-05-10")
    ]
    expected = [("202102", False, None), ("202105", True, 1), ("202105", True, 2)]
    assert_same_rows(
        compute_reclassified_sales(
            create_df(spark, sales),
            create_df(spark, versions, build_history_spec(retail.PRODUCTS)),
        ),
        [(*as_of_values, 2, 1, 3) for as_of_values in expected],
    )


def test_receipt_fingerprint_is_independent_of_line_order(spark):
    receipts = {"a": ["9", "10", "10"], "b": ["10", "9", "10"], "c": ["10", None]}
    sales = [
        line(None, name, material=code)
        for name, codes in receipts.items()
        for code in codes
    ]
    expected = [
        *((name, "10:1, 10:1, 9:1", 3, 2) for name in "ab"),
        ("c", "10:1, :1", 2, 1),
    ]
    assert_same_rows(
        fingerprint_receipts(create_df(spark, sales)),
        [
            (name, text, hashlib.md5(text.encode()).hexdigest(), *counts)
            for name, text, *counts in expected
        ],
    )


def test_profile_computes_numeric_min_max_and_counts_nulls(spark):
    sales = create_df(spark, [line(None, quantity=n) for n in (9, 10, -100, None)])
    assert_same_rows(
        profile_columns(sales.select("quantity", "sale_date")),
        [("quantity", 4, 1, "-100", "10", 4), ("sale_date", 4, 4, None, None, None)],
    )


def test_unknown_product_gets_one_placeholder_regardless_of_code_format(
    spark, warehouse
):
    products = populate_warehouse(warehouse, "products").table("products")
    sales = create_df(
        spark,
        [line(None, material=code) for code in ("100", "999", " 0999", "x", None)],
    )
    assert [append_placeholder_products(products, sales) for _ in range(2)] == [1, 0]
    assert_same_rows(
        products.read(), [*PRODUCTS, (999, None, None, None, None, PLACEHOLDER_NAME)]
    )


def test_recent_sales_are_valued_at_old_and_new_prices(spark, tmp_path):
    price_csv_rows = [("new.csv", day("2021-07-01"), 2, "100;R001;1;60")]
    tables = {
        "receipt_lines": SALES,
        "prices": TABLES["prices"][:1],
        "price_csv": price_csv_rows,
    }
    effect_df = price_change_effect(spark, write_extracts(tmp_path, tables))
    assert_same_rows(
        effect_df.drop("change_kind"), [("R001", "1", 1, 13, 13 * 50, 13 * 60)]
    )


def test_reload_restates_only_changed_mart_rows(spark, tmp_path):
    may_sales = [row for row in SALES if str(row[0]).startswith("2021-05")]
    reload_tables = {
        "receipt_reload": [
            *may_sales,
            line("2021-05-11", "late", "1", 2, "200", "R002"),
        ]
    }
    restated_df = mart_restatement(
        spark, write_extracts(tmp_path, TABLES | reload_tables)
    )
    expected = ("202105", "R002", "01", "1", "changed", 5, 7, 125, 175, "200", "200")
    assert_same_rows(restated_df, [expected])
