"""Independent DuckDB SQL reference implementations of the data quality reports, used in tests."""

from tillhouse import retail
from tillhouse.functions.duckdb_sql import parse_integer_sql, period_sql
from tillhouse.marts.duckdb_sql import monthly_marts_sql
from tillhouse.sources.duckdb_sql import PARSED_PRICES_SQL

FILTER_PREDICATES = """
SELECT * FROM receipt_lines
WHERE year(sale_date) = 2021 AND (
    quantity IS NULL OR (quantity > 10 AND distr_chan != '4') OR (quantity < 0 AND region = 'R001')
    OR distr_chan NOT IN ('1', '2', '3', '4')
)
"""


def _orphan_keys_sql(table: str, column: str) -> str:
    dimension = {"region": "sales_regions", "distr_chan": "channels"}.get(
        column, "products"
    )
    code = f"t.{column}::VARCHAR"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {code} AS code, count(*) AS row_count
    FROM {table} AS t
    ANTI JOIN {dimension} AS d
      ON d.{column} = {parse_integer_sql(code) if dimension == "products" else code}
    GROUP BY code
    """


ORPHAN_KEYS_REPORT = " UNION ALL ".join(
    _orphan_keys_sql(table, column)
    for table in ("receipt_lines", "plan_lines", "prices")
    for column in (
        "region",
        "distr_chan",
        "matdirec" if table == "plan_lines" else "material",
    )
)

MART_COVERAGE = f"""
WITH lines AS (
    SELECT *, {period_sql("sale_date")} AS period, {parse_integer_sql("material")} AS product
    FROM receipt_lines WHERE year(sale_date) = 2021
), cells AS (
    SELECT {period_sql("plan_date")} AS period, region, distr_chan,
           list({parse_integer_sql("matdirec")}) AS planned
    FROM plan_lines GROUP BY ALL
), listed AS (
    SELECT material AS product, list(matdirec) AS directions, count(matdirec) AS known
    FROM products GROUP BY ALL
)
SELECT period,
       CASE WHEN known IS NULL THEN 'unknown_product'
            WHEN region IS NULL OR distr_chan IS NULL OR known = 0 THEN 'null_key'
            WHEN list_has_any(planned, directions) THEN 'in_mart' ELSE 'unplanned' END AS outcome,
       count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS total_qty
FROM lines LEFT JOIN listed USING (product) LEFT JOIN cells USING (period, region, distr_chan)
GROUP BY 1, 2
"""

DEDUPE_RECEIPT_LINES = """
SELECT *, count(*) OVER same_key AS copies,
       count(DISTINCT (sale_date, region, material, distr_chan, quantity)) OVER same_key AS versions
FROM receipt_lines
WINDOW same_key AS (PARTITION BY check_nm, check_pos)
QUALIFY row_number() OVER (
    PARTITION BY check_nm, check_pos
    ORDER BY sale_date DESC NULLS LAST, quantity DESC NULLS LAST, region DESC NULLS LAST,
             material DESC NULLS LAST, distr_chan DESC NULLS LAST
) = 1
"""

RECEIPT_FINGERPRINTS = """
SELECT check_nm, basket, md5(basket) AS fingerprint, line_count,
       count(*) OVER (PARTITION BY basket) AS same_basket
FROM (
    SELECT check_nm, string_agg(entry, ', ' ORDER BY entry) AS basket, count(*) AS line_count
    FROM (SELECT check_nm, concat(material, ':', quantity) AS entry FROM receipt_lines)
    GROUP BY check_nm
)
"""


def _compare_extracts_sql(group_by: str) -> str:
    """Return SQL that compares the sorted May and June rows of both extracts per group."""
    return f"""
    SELECT {group_by}, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
           (sum(quantity) FILTER (NOT is_new))::BIGINT AS old_qty,
           (sum(quantity) FILTER (is_new))::BIGINT AS new_qty,
           list(line ORDER BY line) FILTER (NOT is_new)
               IS NOT DISTINCT FROM list(line ORDER BY line) FILTER (is_new) AS in_sync
    FROM (
        SELECT *, r AS line, false AS is_new FROM receipt_lines AS r
        UNION ALL SELECT *, r, true FROM receipt_reload AS r
    )
    WHERE sale_date BETWEEN '2021-05-01' AND '2021-06-30' GROUP BY {group_by}
    """


RELOAD_RECONCILIATION = f"""
SELECT sale_date, region, old_rows AS stored_rows, new_rows AS source_rows,
       coalesce(old_qty, 0) AS stored_qty, coalesce(new_qty, 0) AS source_qty, in_sync
FROM ({_compare_extracts_sql("sale_date, region")})
"""

RELOAD_DIFF = f"""
SELECT check_nm, check_pos,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END
           AS change_kind,
       old_rows, new_rows, old_qty, new_qty
FROM ({_compare_extracts_sql("check_nm, check_pos")}) WHERE NOT in_sync
"""

PRICE_LIST_CHANGES = f"""
WITH stored AS (
    SELECT material, region, distr_chan, max(price) AS price FROM prices GROUP BY ALL
), delivered AS (
    SELECT material, region, distr_chan, max(price) AS price FROM ({PARSED_PRICES_SQL})
    WHERE reason IS NULL AND delivered_on = (SELECT max(delivered_on) FROM price_csv) GROUP BY ALL
)
SELECT material, region, distr_chan,
       CASE WHEN o.material IS NULL THEN 'added' WHEN n.material IS NULL THEN 'removed'
            WHEN o.price IS DISTINCT FROM n.price THEN 'changed' END AS change_kind,
       o.price AS old_price, n.price AS new_price, n.price::BIGINT - o.price AS price_delta
FROM stored AS o FULL JOIN delivered AS n USING (material, region, distr_chan)
WHERE change_kind IS NOT NULL
"""

MART_RESTATEMENT = f"""
WITH o AS (SELECT *, [period, region, matdirec, distr_chan] AS cell FROM ({monthly_marts_sql()})),
n AS (
    SELECT *, [period, region, matdirec, distr_chan] AS cell
    FROM ({monthly_marts_sql("receipt_reload")})
)
SELECT cell[1] AS period, cell[2] AS region, cell[3] AS matdirec, cell[4] AS distr_chan,
       CASE WHEN o.period IS NULL THEN 'added' WHEN n.period IS NULL THEN 'removed'
            WHEN o.fact_qty != n.fact_qty OR o.bestseller != n.bestseller THEN 'changed' END
           AS change_kind,
       o.fact_qty AS old_fact_qty, n.fact_qty AS new_fact_qty, o.pct AS old_pct, n.pct AS new_pct,
       o.bestseller AS old_bestseller, n.bestseller AS new_bestseller
FROM o FULL JOIN n USING (cell)
WHERE change_kind IS NOT NULL AND cell[1] IN ('202105', '202106')
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, min({column})::VARCHAR AS min_value,
           max({column})::VARCHAR AS max_value,
           max(length({column}::VARCHAR))::INTEGER AS max_length
    FROM {table}
    """ for table, spec in retail.TABLES.items() for column in spec.names)

PRICE_OUTLIERS = """
WITH listed AS (SELECT material, region, distr_chan, max(price) AS price FROM prices GROUP BY ALL),
usual AS (
    SELECT material, list_sort(list(price))[(count(*) + 1) // 2] AS usual_price
    FROM listed WHERE price > 0 GROUP BY material
)
FROM listed JOIN usual USING (material)
WHERE price > 3 * usual_price::BIGINT OR 3 * price::BIGINT < usual_price
"""

EXCESS_RETURNS = f"""
SELECT region, product AS material, min(sale_date) AS first_date, max(-held)::BIGINT AS deficit_qty
FROM (
    SELECT *, sum(quantity) OVER (PARTITION BY region, product ORDER BY sale_date) AS held
    FROM (SELECT *, {parse_integer_sql("material")} AS product FROM receipt_lines)
    WHERE region IS NOT NULL AND product IS NOT NULL AND sale_date IS NOT NULL
) WHERE held < 0 GROUP BY 1, 2
"""
