"""Build reports and model outputs from warehouse data and persist them as tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from tillhouse.analytics import baskets
from tillhouse.analytics.sketches import receipt_size_quantiles
from tillhouse.audit.log import LOG_TABLE, AuditLog, Step
from tillhouse.audit.runs import days_without_finish, job_runs
from tillhouse.functions.periods import Month, months_in_year
from tillhouse.marts.stored import INPUT_TABLES
from tillhouse.marts.trailing import TRAILING_MONTHS
from tillhouse.models import (
    anomalies,
    directions,
    forecast,
    plan_risk,
    recommendations,
    seasons,
)
from tillhouse.quality import duplicates, integrity, plausibility
from tillhouse.reports import assortment, attainment, sales, targets, trends
from tillhouse.runtime.scratch import scratch_scope
from tillhouse.warehouse import Range, Table, TableSpec, Warehouse

SALES_TABLE = "receipt_lines"


class ReportSpec(NamedTuple):
    """A report's build function, input tables and optional reporting period.

    ``build`` receives the input tables, followed by the year or month if ``covers`` is set.
    ``earlier_months`` is the lookback for monthly reports; None reads the full history.
    """

    build: Callable[..., DataFrame]
    tables: tuple[str, ...]
    covers: Literal["year", "month"] | None = None
    earlier_months: int | None = None


def _predict_miss_risk(
    sales: DataFrame, plan: DataFrame, products: DataFrame, month: Month
) -> DataFrame:
    """Predict the risk of missing the plan in a month, training on the previous twelve months."""
    return plan_risk.miss_risk(sales, plan, products, month.shift(-12), month, month)


REPORTS = {
    "year_to_date": ReportSpec(attainment.year_to_date, INPUT_TABLES, "year"),
    "subtotals": ReportSpec(attainment.subtotals, INPUT_TABLES, "year"),
    "daily_pace": ReportSpec(
        attainment.daily_pace, (SALES_TABLE, "plan_lines"), "year"
    ),
    "plan_accuracy": ReportSpec(attainment.planning_errors, INPUT_TABLES, "year"),
    "coverage": ReportSpec(integrity.coverage, INPUT_TABLES, "year"),
    "calendar": ReportSpec(
        sales.daily_calendar, (SALES_TABLE, "sales_regions"), "year"
    ),
    "abc_classes": ReportSpec(assortment.abc_by_region, (SALES_TABLE,), "year"),
    "xyz_classes": ReportSpec(trends.xyz_by_region, (SALES_TABLE,), "year"),
    "stock_outs": ReportSpec(trends.stock_outs, (SALES_TABLE,), "year"),
    "seasons": ReportSpec(seasons.cluster_by_season, (SALES_TABLE,), "year"),
    "idle_listings": ReportSpec(
        assortment.idle_listings, ("prices", SALES_TABLE), "month"
    ),
    "allocation": ReportSpec(
        targets.allocate_plan, INPUT_TABLES, "month", TRAILING_MONTHS
    ),
    "balanced_targets": ReportSpec(
        targets.balance_plan, INPUT_TABLES, "month", TRAILING_MONTHS
    ),
    "forecast": ReportSpec(
        forecast.forecast_month,
        (SALES_TABLE, "products"),
        "month",
        forecast.LOOKBACK_MONTHS,
    ),
    "miss_risk": ReportSpec(
        _predict_miss_risk, INPUT_TABLES, "month", 12 + plan_risk.HISTORY_MONTHS
    ),
    "growth": ReportSpec(trends.growth_bridge, (SALES_TABLE,), "month", 23),
    "bestsellers": ReportSpec(trends.bestseller_spells, (SALES_TABLE, "products")),
    "revenue": ReportSpec(sales.revenue, (SALES_TABLE, "prices")),
    "direction_stats": ReportSpec(sales.direction_stats, (SALES_TABLE, "products")),
    "top_ten": ReportSpec(
        partial(assortment.monthly_top_products, count=10), (SALES_TABLE, "products")
    ),
    "largest_receipts": ReportSpec(
        partial(sales.top_receipts, count=100), (SALES_TABLE,)
    ),
    "receipt_sizes": ReportSpec(receipt_size_quantiles, (SALES_TABLE,)),
    "basket_pairs": ReportSpec(baskets.pairs_with_lift, (SALES_TABLE,)),
    "frequent_sets": ReportSpec(baskets.frequent_sets, (SALES_TABLE,)),
    "affinity_groups": ReportSpec(baskets.affinity_groups, (SALES_TABLE,)),
    "suggestions": ReportSpec(recommendations.suggest_products, (SALES_TABLE,)),
    "suggested_directions": ReportSpec(directions.suggest_directions, ("products",)),
    "unusual_days": ReportSpec(anomalies.unusual_days, (SALES_TABLE,)),
    "fingerprints": ReportSpec(duplicates.fingerprint_receipts, (SALES_TABLE,)),
    "price_outliers": ReportSpec(plausibility.outlying_prices, ("prices",)),
    "excess_returns": ReportSpec(plausibility.uncovered_returns, (SALES_TABLE,)),
    "orphan_codes": ReportSpec(
        integrity.orphan_codes,
        (SALES_TABLE, "plan_lines", "prices", "sales_regions", "channels", "products"),
    ),
    "job_runs": ReportSpec(job_runs, (LOG_TABLE,)),
    "stale_spells": ReportSpec(days_without_finish, (LOG_TABLE,)),
}


def write_report(
    warehouse: Warehouse, name: str, month: Month | str | None = None
) -> Table:
    """Build a report from :data:`REPORTS` as a logged step and overwrite its table.

    The table is named ``report_<name>``, with a month or year suffix for monthly or yearly reports.
    These use partition pruning to list and read only the months they need.
    """
    report, date_ranges, period_args = REPORTS[name], None, ()
    if report.covers:
        month = Month.of(month)
        lookback_months = report.earlier_months
        start_date = (
            date.min if lookback_months is None else month.shift(-lookback_months).start
        )
        date_ranges, period_args = [Range(name, start_date, month.end)], (month,)
    if report.covers == "year":
        date_ranges, period_args = [
            Range.of_month(m) for m in months_in_year(month.year)
        ], (month.year,)
    table = warehouse.table("_".join(["report", name, *map(str, period_args)]))

    def build_report() -> int:
        sources = map(warehouse.table, report.tables)
        input_dfs = (
            source.read_covering(date_ranges) if date_ranges else source.read()
            for source in sources
        )
        with scratch_scope(warehouse.spark):
            report_df = report.build(*input_dfs, *period_args)
            spec = TableSpec.of(**dict(report_df.dtypes))
            return warehouse.create_table(table.name, spec).overwrite(
                report_df, spec=spec
            )

    AuditLog(warehouse).run_step(
        Step(f"build {table.name}", f"{table.name} build"), build_report
    )
    return table
