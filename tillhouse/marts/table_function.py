"""The plan-versus-actual mart as a SQL table function, for months that are not materialized."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.numbers import parse_integer_expr, percent_expr
from tillhouse.functions.periods import PERIOD_FORMAT, PERIOD_PATTERN
from tillhouse.warehouse.names import validate_sql_name

FUNCTION_NAME = "plan_fact_for"


def register_mart_function(
    sales: DataFrame, plan: DataFrame, products: DataFrame, name: str = FUNCTION_NAME
) -> None:
    """Register a session-scoped table function, called as ``SELECT * FROM plan_fact_for(:month)``.

    It returns the same rows as :func:`tillhouse.marts.plan_fact.plan_fact` and raises an error for
    a malformed month. Spark inlines the body into the calling query, where the month is
    constant-folded into a date range and pushed down to the scans.
    """
    validate_sql_name(name)
    for suffix, df in {"sales": sales, "plan": plan, "products": products}.items():
        df.createOrReplaceTempView(f"{name}_{suffix}")
    month_start_sql = f"""
        CASE WHEN wanted RLIKE r'\\A{PERIOD_PATTERN}\\z' THEN to_date(wanted, '{PERIOD_FORMAT}')
             ELSE raise_error('a month must be written as {PERIOD_FORMAT}') END
    """
    sales.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(wanted STRING) RETURNS TABLE RETURN
        WITH totals AS (
            SELECT region, distr_chan, material, sum(quantity) AS quantity
            FROM {name}_sales
            WHERE sale_date >= {month_start_sql} AND sale_date < add_months({month_start_sql}, 1)
            GROUP BY region, distr_chan, material
        ), listed AS (
            SELECT material AS product, matdirec AS direction, count(*) AS listings
            FROM {name}_products GROUP BY material, matdirec
        ), sold AS (
            SELECT region, distr_chan, material, direction, quantity * listings AS quantity
            FROM totals JOIN listed ON product = {parse_integer_expr("material")}
        ), actual AS (
            SELECT region, direction, distr_chan, sum(quantity) AS quantity FROM sold GROUP BY ALL
        ), best AS (
            SELECT region, min_by(material, (total IS NOT NULL, -total, material)) AS bestseller
            FROM (SELECT region, material, sum(quantity) AS total FROM sold GROUP BY ALL)
            GROUP BY region
        ), planned AS (
            SELECT region, matdirec, distr_chan, coalesce(sum(quantity), 0) AS plan_qty
            FROM {name}_plan
            WHERE plan_date >= {month_start_sql} AND plan_date < add_months({month_start_sql}, 1)
              AND region IS NOT NULL
            GROUP BY region, matdirec, distr_chan
        ), aligned AS (
            SELECT planned.*, coalesce(actual.quantity, 0) AS fact_qty, best.bestseller
            FROM planned
            JOIN best ON best.region <=> planned.region
            LEFT JOIN actual
              ON actual.region <=> planned.region
             AND actual.distr_chan <=> planned.distr_chan AND planned.distr_chan IS NOT NULL
             AND actual.direction = {parse_integer_expr("planned.matdirec")}
        )
        SELECT wanted AS period, region, matdirec, distr_chan, plan_qty, fact_qty,
               {percent_expr("fact_qty", "plan_qty")} AS pct, bestseller
        FROM aligned
    """)


def call_mart_function(
    spark: SparkSession, month: str, name: str = FUNCTION_NAME
) -> DataFrame:
    """Call the registered function with the month as a bound parameter."""
    validate_sql_name(name)
    return spark.sql(f"SELECT * FROM {name}(:month)", args={"month": month})
