"""The trailing sales mart: units and receipt counts for the three months before a given month."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, explode, expr

from tillhouse.audit.log import AuditLog, Step
from tillhouse.functions.periods import Month, distinct_months, in_range
from tillhouse.runtime.literals import sql_value
from tillhouse.runtime.tasks import materialize_in_small_tasks
from tillhouse.warehouse import Range, TableSpec, Warehouse

TRAILING_MONTHS = 3
TRAILING_TABLE = "trailing_sales"
TRAILING = TableSpec.of(
    region="string",
    material="string",
    distr_chan="string",
    qnt="bigint",
    chk_cnt="bigint",
)

_GRAIN = ("region", "material", "distr_chan")


def get_trailing_window(month: Month | str, include_first_day: bool = True) -> Range:
    """Return the range of the three full months before ``month`` and, by default, its first day."""
    month = Month.of(month)
    end = month.start + timedelta(days=1 if include_first_day else 0)
    return Range(str(month), month.shift(-TRAILING_MONTHS).start, end)


def trailing_sales(
    sales: DataFrame, month: Month | str, include_first_day: bool = True
) -> DataFrame:
    """Return units (``qnt``) and distinct receipts (``chk_cnt``) per region, product and channel.

    Rows are grouped by raw product code without a lookup, so unknown products are included.
    """
    window = get_trailing_window(month, include_first_day)
    # Spark computes the distinct count in two stages, the first of which is partitioned by receipt.
    return (
        sales.where(in_range("sale_date", window.start, window.end))
        .groupBy(*_GRAIN)
        .agg(
            F.sum("quantity").alias("qnt"), count_distinct("check_nm").alias("chk_cnt")
        )
    )


def compute_trailing_sales_by_month(
    sales: DataFrame, months: Iterable[Month | str]
) -> DataFrame:
    """Compute :func:`trailing_sales` for several months in one scan, with ``period`` first.

    A line can fall in up to four windows. Each window is aggregated as a pair of columns and
    unpivoted at the end, so each line is shuffled once rather than once per window.
    """
    windows = [get_trailing_window(month) for month in distinct_months(months)]
    receipt_aggs = []
    product_aggs = []
    window_structs = []
    for window in windows:
        in_window_sql = window.holds_sql("sale_date")
        qty_col = f"qnt_{window.name}"
        receipt_col = f"in_{window.name}"
        receipt_aggs += [
            f"sum(IF({in_window_sql}, quantity, NULL)) AS {qty_col}",
            f"bool_or({in_window_sql}) AS {receipt_col}",
        ]
        product_aggs += [
            f"sum({qty_col}) AS {qty_col}",
            f"count_if({receipt_col}) AS {receipt_col}",
        ]
        window_structs += [
            f"struct('{window.name}' AS period, {qty_col} AS qnt, {receipt_col} AS chk_cnt)"
        ]
    totals = (
        sales.where(in_range("sale_date", windows[0].start, windows[-1].end))
        .groupBy(*_GRAIN, "check_nm")
        .agg(*map(expr, receipt_aggs))
        .groupBy(*_GRAIN)
        .agg(*map(expr, product_aggs))
    )
    return (
        materialize_in_small_tasks(totals, "trailing")
        .selectExpr(*_GRAIN, f"inline(array({', '.join(window_structs)}))")
        .where("chk_cnt > 0")
        .select("period", *TRAILING.names)
    )


def explode_trailing_windows(df: DataFrame, months: Iterable[Month | str]) -> DataFrame:
    """Emit each row once per ``month`` whose window contains its ``sale_date`` (at most four)."""
    windows = {
        month.start: get_trailing_window(month) for month in distinct_months(months)
    }
    start = min(w.start for w in windows.values())
    end = max(w.end for w in windows.values())
    matching_months_sql = ", ".join(
        f"IF({window.holds_sql('sale_date')}, {sql_value(first_day)}, NULL)"
        for first_day, window in windows.items()
    )
    return (
        df.where(in_range("sale_date", start, end))
        .withColumn("month", explode(expr(f"array({matching_months_sql})")))
        .dropna(subset="month")
    )


def write_trailing_sales(
    warehouse: Warehouse, month: Month | str, sales: DataFrame | None = None
) -> int:
    """Overwrite the table with the mart for ``month``, log the run and return the row count.

    ``sales`` defaults to the warehouse's receipt lines, pruned to the window's partitions.
    """
    window = get_trailing_window(month)
    if sales is None:
        sales = warehouse.table("receipt_lines").read_covering([window])
    table = warehouse.create_table(TRAILING_TABLE, TRAILING)
    step = Step(f"build {TRAILING_TABLE} for {window.name}", "trailing mart build")
    return AuditLog(warehouse).run_step(
        step, lambda: table.overwrite(trailing_sales(sales, month))
    )
