"""Independent DuckDB SQL reference implementations of the source and sink queries, used in tests."""

from tillhouse import retail
from tillhouse.functions.duckdb_sql import parse_integer_sql, period_sql
from tillhouse.warehouse import TableSpec

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^";]*)'


def _parse_records_sql(lines_table: str, spec: TableSpec) -> str:
    """Build a query that parses non-header lines into typed fields, with a ``reason`` if invalid."""
    record_pattern = ";".join([_FIELD_PATTERN] * len(spec.fields))
    text_exprs, value_exprs, error_cases = [], [], []
    for position, field in enumerate(spec.fields, 1):
        raw_field = f"regexp_extract(raw_line, '^{record_pattern}$', {position})"
        text_col = f"t{position}"
        text_exprs.append(
            f"""CASE WHEN {raw_field} LIKE '"%' THEN replace({raw_field}[2:-2], '""', '"')
                              ELSE nullif({raw_field}, '') END AS {text_col}"""
        )
        value = (
            text_col
            if field.data_type == "string"
            else parse_integer_sql(text_col, field.data_type)
        )
        value_exprs.append(f"{value} AS {field.name}")
        error_cases.append(
            f"""
            WHEN {field.required} AND {text_col} IS NULL THEN ['missing', '{field.name}']
            WHEN {text_col} IS NOT NULL AND {value} IS NULL THEN ['not_integer', '{field.name}']
            WHEN length({text_col}) > {field.width or "NULL"} THEN ['too_long', '{field.name}']"""
        )
    return f"""
    SELECT *, fault[1] AS reason, fault[2] AS column_name FROM (
        SELECT file_name, delivered_on, line_no, raw_line, {", ".join(value_exprs)},
               CASE WHEN NOT regexp_full_match(raw_line, '{_FIELD_PATTERN}(;{_FIELD_PATTERN})*') THEN ['quoting']
                    WHEN NOT regexp_full_match(raw_line, '{record_pattern}') THEN ['field_count']
                    {" ".join(error_cases)} END AS fault
        FROM (SELECT *, {", ".join(text_exprs)} FROM {lines_table} WHERE line_no != 1)
    )
    """


def _format_record_sql(spec: TableSpec) -> str:
    return " || ';' || ".join(
        f"""coalesce(CASE WHEN regexp_matches({name}::VARCHAR, '^$|[;"\\r\\n]')
                          THEN '"' || replace({name}::VARCHAR, '"', '""') || '"'
                          ELSE {name}::VARCHAR END, '')""" for name in spec.names
    )


PARSED_PRODUCTS_SQL = _parse_records_sql("product_csv", retail.DELIVERED_PRODUCTS)

PARSED_PRICES_SQL = _parse_records_sql("price_csv", retail.DELIVERED_PRICES)

CSV_EXPORT = f"""
SELECT 'prices' AS table_name, {_format_record_sql(retail.PRICES)} AS record FROM prices
UNION ALL SELECT 'products', {_format_record_sql(retail.PRODUCTS)} FROM products
"""

JDBC_PARTITIONED_SCAN = f"""
SELECT slice_name, count(check_nm) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS total_qty,
       min(sale_date) AS min_date, max(sale_date) AS max_date
FROM (
    SELECT unnest(range(202101, 202113)::VARCHAR[] || ['below', 'above', 'undated']) AS slice_name
)
LEFT JOIN receipt_lines ON slice_name = CASE
    WHEN sale_date IS NULL THEN 'undated' WHEN year(sale_date) < 2021 THEN 'below'
    WHEN year(sale_date) > 2021 THEN 'above' ELSE {period_sql("sale_date")} END
GROUP BY slice_name
"""

FEDERATED_TABLE = f"""
SELECT prices.region, {parse_integer_sql("c.distr_chan", "INTEGER")} AS channel, products.matdirec,
       count(*) AS price_rows, min(price) AS min_price, max(price) AS max_price
FROM prices
JOIN sales_regions USING (region)
JOIN products USING (material)
JOIN channels AS c ON {parse_integer_sql("c.distr_chan", "INTEGER")} = {parse_integer_sql("prices.distr_chan")}
GROUP BY ALL
"""
