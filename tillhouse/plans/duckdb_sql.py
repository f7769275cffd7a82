"""Independent DuckDB SQL reference implementation of the incremental refresh, used in tests."""

from tillhouse.functions.duckdb_sql import period_sql
from tillhouse.loads.duckdb_sql import MERGED_RECEIPTS, LATEST_CHANGES
from tillhouse.marts.duckdb_sql import monthly_marts_sql

INCREMENTAL_MART_REFRESH = f"""
WITH touched AS (
    SELECT sale_date FROM ({LATEST_CHANGES})
    UNION SELECT sale_date FROM receipt_lines SEMI JOIN receipt_changes USING (check_nm, check_pos)
)
SELECT *, EXISTS (FROM touched WHERE {period_sql("sale_date")} = period) AS rebuilt
FROM ({monthly_marts_sql(f"({MERGED_RECEIPTS})")}) WHERE period LIKE '2021__'
"""
