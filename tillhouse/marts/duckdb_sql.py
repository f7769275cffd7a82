"""Independent DuckDB SQL reference implementations of the marts, used by the tests."""

from tillhouse.functions.duckdb_sql import parse_integer_sql, percentage_sql, period_sql
from tillhouse.marts.labels import VIEW_LABELS


def listed_sales_sql(sales_table: str = "receipt_lines") -> str:
    """Return SQL for one row per receipt line and matching product row, with its ``direction``."""
    return f"""
    SELECT s.*, p.matdirec AS direction
    FROM {sales_table} AS s JOIN products AS p ON p.material = {parse_integer_sql("s.material")}
    """


def _mart_ctes_sql(sales_table: str, period_format: str) -> str:
    return f"""
    sold AS (
        SELECT *, strftime(sale_date, '{period_format}') AS period FROM ({listed_sales_sql(sales_table)})
    ),
    actual AS (
        SELECT period, region, direction, distr_chan, sum(quantity) AS qty FROM sold GROUP BY ALL
    ),
    planned AS (
        SELECT strftime(plan_date, '{period_format}') AS period, region, matdirec, distr_chan,
               {parse_integer_sql("matdirec")} AS direction, sum(quantity) AS qty
        FROM plan_lines GROUP BY ALL
    ),
    best AS (
        SELECT period, region, material FROM sold GROUP BY period, region, material
        QUALIFY row_number() OVER (
            PARTITION BY period, region ORDER BY sum(quantity) DESC NULLS FIRST, material
        ) = 1
    )
    """


_MEASURES = f"""
coalesce(planned.qty, 0)::BIGINT AS plan_qty, coalesce(actual.qty, 0)::BIGINT AS fact_qty,
{percentage_sql("coalesce(actual.qty, 0)", "planned.qty")} AS pct
"""


def monthly_marts_sql(
    sales_table: str = "receipt_lines", period_format: str = "%Y%m"
) -> str:
    """Return SQL for the plan-versus-actual mart across all periods."""
    return f"""
    WITH {_mart_ctes_sql(sales_table, period_format)}
    SELECT period, region, matdirec, distr_chan, {_MEASURES}, best.material AS bestseller
    FROM planned
    LEFT JOIN actual USING (period, region, direction, distr_chan)
    JOIN best USING (period, region)
    """


def _period_mart_sql(period: str, period_format: str = "%Y%m") -> str:
    marts_sql = monthly_marts_sql(period_format=period_format)
    return f"SELECT * EXCLUDE (period) FROM ({marts_sql}) WHERE period = '{period}'"


PLAN_FACT_MART = _period_mart_sql("202105")

PLAN_FACT_MONTH_OF_YEAR = _period_mart_sql("05", "%m")

PLAN_FACT_KEEP_UNMATCHED = f"""
WITH {_mart_ctes_sql("receipt_lines", "%Y%m")}
SELECT region, coalesce(matdirec, actual.direction::VARCHAR) AS matdirec, distr_chan, {_MEASURES},
       coalesce(best.material, 'Отсутствует') AS bestseller
FROM planned
FULL JOIN actual USING (period, region, direction, distr_chan)
LEFT JOIN best USING (period, region)
WHERE period = '202105'
"""

MART_TABLE_FUNCTION = (
    f"SELECT * FROM ({monthly_marts_sql()}) WHERE period IN ('202102', '202112')"
)

PLAN_FACT_VIEW = f"""
SELECT m.region, r.txt AS region_name, m.matdirec, m.distr_chan, c.txtsh AS channel_name, m.pct,
       m.bestseller, p.brand, p.txt AS bestseller_name, prices.price
FROM ({PLAN_FACT_MART}) AS m
JOIN sales_regions AS r ON r.region = m.region
JOIN channels AS c ON c.distr_chan = m.distr_chan
JOIN products AS p ON p.material = {parse_integer_sql("m.bestseller")}
JOIN prices ON prices.material = p.material AND prices.region = m.region
"""

PLAN_FACT_VIEW_BY_CHANNEL = f"{PLAN_FACT_VIEW} WHERE prices.distr_chan = m.distr_chan"

PLAN_FACT_VIEW_LABELLED = "SELECT {} FROM ({})".format(
    ", ".join(f'{name} AS "{label}"' for name, label in VIEW_LABELS.items()),
    PLAN_FACT_VIEW,
)

FEBRUARY_MART = _period_mart_sql("202102")

SERVING_EXTRACT = f"""
SELECT * REPLACE (
    try_cast(plan_qty AS INTEGER) AS plan_qty,
    try_cast(fact_qty AS INTEGER) AS fact_qty,
    try_cast(trunc(pct) AS INTEGER) AS pct
) FROM ({FEBRUARY_MART})
"""

PUBLISH_SERVING_LAYER = f"""
SELECT m.region, r.txt AS region_name, m.matdirec, m.distr_chan, c.txtsh AS channel_name, m.pct,
       m.bestseller, p.brand, p.txt AS bestseller_name, prices.price
FROM ({SERVING_EXTRACT}) AS m
JOIN sales_regions AS r ON r.region = m.region
JOIN channels AS c
  ON {parse_integer_sql("c.distr_chan", "INTEGER")} = {parse_integer_sql("m.distr_chan", "INTEGER")}
JOIN products AS p ON p.material = {parse_integer_sql("m.bestseller")}
JOIN prices ON prices.material = p.material AND prices.region = m.region
"""

LINES_IN_TRAILING_WINDOWS = f"""
SELECT {period_sql("first_day")} AS period, s.*
FROM (SELECT make_date(2021, unnest(range(1, 13)), 1) AS first_day)
JOIN receipt_lines AS s ON sale_date BETWEEN first_day - INTERVAL 3 MONTH AND first_day
"""

TRAILING_SALES_ALL_MONTHS = f"""
SELECT period, region, material, distr_chan, sum(quantity)::BIGINT AS qnt,
       count(DISTINCT check_nm) AS chk_cnt
FROM ({LINES_IN_TRAILING_WINDOWS}) GROUP BY ALL
"""

TRAILING_SALES_MART = f"""
SELECT * EXCLUDE (period) FROM ({TRAILING_SALES_ALL_MONTHS}) WHERE period = '202108'
"""

RECEIPT_HEADERS = """
SELECT check_nm, min(region) AS region, min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(*) AS line_count, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS sold_qty,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS returned_qty
FROM receipt_lines GROUP BY check_nm
"""

CORRECTION_RATES = f"""
SELECT {period_sql("first_date")} AS period, h.region, count(DISTINCT h.check_nm) AS receipts,
       count(DISTINCT c.check_nm) AS corrected_receipts, count(DISTINCT change_id) AS changes,
       max(arrived_at::DATE - first_date)::INTEGER AS longest_delay_days
FROM ({RECEIPT_HEADERS}) AS h LEFT JOIN receipt_changes AS c ON c.check_nm = h.check_nm
GROUP BY 1, 2
"""
