from __future__ import annotations

from tests.comparing import assert_same_rows
from tests.shop import day, create_df, line, create_mart_inputs
from tillhouse import retail
from tillhouse.quality.plausibility import outlying_prices, uncovered_returns
from tillhouse.reports.trends import (
    bestseller_spells,
    growth_bridge,
    stock_outs,
    xyz_by_region,
)


def test_growth_is_split_into_new_lost_and_continuing_products(spark):
    sales = [
        line("2020-02-29", quantity=10),
        line("2021-02-01", quantity=15, material=" 0100"),
        line("2020-02-03", quantity=4, material="200"),
        line("2021-02-28", quantity=7, material="300"),
        line("2021-03-01", quantity=99),
        line("2021-02-02", quantity=-1),
    ]
    bridge = growth_bridge(create_df(spark, sales), "202102")
    assert_same_rows(bridge, [("202102", "R001", 14, 7, 4, 5, 22, 50)])


def test_growth_is_null_without_prior_year_month_but_defined_for_new_region(spark):
    sales = [line("2021-01-05"), line("2020-02-05"), line("2021-02-05", region="R002")]
    assert_same_rows(
        growth_bridge(create_df(spark, sales), "202102").select(
            "period", "region", "new_qty"
        ),
        [("202101", "R001", None), ("202102", "R001", 0), ("202102", "R002", 1)],
    )


def test_xyz_variation_thresholds_are_inclusive_upper_bounds(spark):
    monthly_units = {"1": [1, 3] * 6, "2": [5] * 6, "3": [5] * 5}
    sales = [
        line(f"2021-{month:02d}-01", quantity=quantity, material=material)
        for material, units in monthly_units.items()
        for month, quantity in enumerate(units, 1)
    ]
    classes = xyz_by_region(create_df(spark, sales), 2021).select(
        "material", "xyz_class"
    )
    assert_same_rows(classes, [(1, "X"), (2, "Y"), (3, "Z")])


def test_ten_day_sales_gap_is_stock_out_only_for_daily_seller(spark):
    daily = [
        line(f"2021-05-{day_of_month:02d}")
        for day_of_month in [*range(1, 9), *range(19, 23)]
    ]
    monthly = [line(f"2021-{month:02d}-01", material="200") for month in range(1, 13)]
    sales = create_df(
        spark, [*daily, *daily, *monthly, line("2021-05-12", quantity=-1)]
    )
    closed_gap = ("R001", 100, day("2021-05-09"), day("2021-05-18"), 10, False, 10)
    open_gap = (
        "R001",
        100,
        day("2021-05-23"),
        day("2021-12-01"),
        193,
        True,
        193 * 12 // 22,
    )
    assert_same_rows(stock_outs(sales, 2021), [closed_gap, open_gap])


def test_bestseller_streak_ends_on_new_bestseller_or_month_without_sales(spark):
    months = ("2020-12", "2021-01", "2021-02", "2021-03", "2021-05")
    sales = [line(f"{month}-09") for month in months] + [
        line("2021-02-01", "c", "2", 2, "200")
    ]
    sales, _, products = create_mart_inputs(spark, sales)
    assert_same_rows(
        bestseller_spells(sales, products).select(
            "bestseller", "first_period", "months"
        ),
        [
            ("100", "202012", 2),
            ("200", "202102", 1),
            ("100", "202103", 1),
            ("100", "202105", 1),
        ],
    )


def test_duplicate_outlier_prices_do_not_shift_baseline(spark):
    prices = [
        (1, f"R{n}", "1", price) for n, price in enumerate([0, 90, 100, 100, 300, None])
    ]
    prices_df = create_df(spark, prices + [(1, "typo", "1", 1000)] * 9, retail.PRICES)
    assert_same_rows(
        outlying_prices(prices_df),
        [(1, "R0", "1", 0, 100), (1, "typo", "1", 1000, 100)],
    )


def test_returns_are_covered_only_by_same_day_or_earlier_sales(spark):
    units_by_date = {
        "2021-05-01": (-2, 2),
        "2021-05-02": (-1,),
        "2021-05-03": (-2,),
        "2021-05-04": (9,),
    }
    sales = [
        line(sale_date, quantity=quantity)
        for sale_date, units in units_by_date.items()
        for quantity in units
    ]
    assert_same_rows(
        uncovered_returns(create_df(spark, sales)),
        [("R001", 100, day("2021-05-02"), 3)],
    )
