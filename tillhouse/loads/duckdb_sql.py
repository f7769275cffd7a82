"""Independent DuckDB reference queries that give the expected result of each load in tests."""

import string

from tillhouse.functions.duckdb_sql import parse_integer_sql, partition_id_sql
from tillhouse.sources.duckdb_sql import PARSED_PRICES_SQL, PARSED_PRODUCTS_SQL
from tillhouse.warehouse.duckdb_sql import FACT_PARTITIONS

_PART_ID = partition_id_sql("sale_date")

LOAD_FULL_JDBC = f"SELECT *, {_PART_ID} AS part_id FROM receipt_lines"


def _partition_reload_sql(periods: str) -> str:
    return f"""
    SELECT *, {_PART_ID} AS part_id FROM receipt_lines WHERE part_id NOT IN ({periods})
    UNION ALL SELECT *, {_PART_ID} AS part_id FROM receipt_reload WHERE part_id IN ({periods})
    """


LOAD_DELTA_PARTITION = _partition_reload_sql("'202105'")

_MAY_TO_JULY = "'202105', '202106', '202107'"

LOAD_DELTA_MONTH_RANGE = f"""
SELECT part_id, part_id IN ({_MAY_TO_JULY}) AS replaced,
       (SELECT count(*) FROM receipt_lines WHERE {_PART_ID} = p.part_id) AS rows_before,
       count(check_nm) AS rows_after, coalesce(sum(quantity), 0)::BIGINT AS qty_after
FROM ({FACT_PARTITIONS}) AS p LEFT JOIN ({_partition_reload_sql(_MAY_TO_JULY)}) USING (part_id)
GROUP BY p.part_id
"""

LOAD_DIFFERING_MONTHS = f"""
WITH old AS ({LOAD_FULL_JDBC}), new AS ({_partition_reload_sql("'202105', '202106'")}),
differing AS ((FROM old EXCEPT ALL FROM new) UNION ALL (FROM new EXCEPT ALL FROM old))
SELECT part_id, part_id IN (SELECT part_id FROM differing) AS replaced,
       count(check_nm) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS total_qty
FROM ({FACT_PARTITIONS}) LEFT JOIN new USING (part_id) GROUP BY part_id
"""

LATEST_CHANGES = """
SELECT * EXCLUDE (change_id, arrived_at), change_id AS last_change_id
FROM receipt_changes WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY check_nm, check_pos ORDER BY change_id DESC) = 1
"""

MERGED_RECEIPTS = f"""
SELECT * FROM ({LATEST_CHANGES})
UNION ALL
SELECT *, NULL FROM receipt_lines ANTI JOIN receipt_changes USING (check_nm, check_pos)
"""

LOAD_DELTA_UPSERT = f"""
SELECT * EXCLUDE (last_change_id), {_PART_ID} AS part_id FROM ({MERGED_RECEIPTS})
"""

CONFORM_SCHEMA = f"""
SELECT file_name, line_no, raw_line, reason, column_name
FROM ({PARSED_PRICES_SQL}) WHERE reason IS NOT NULL
"""

VALIDATED_APPEND = f"""
SELECT * FROM (
    SELECT *, concat_ws(',',
        CASE WHEN sale_date IS NULL THEN 'no_date' END,
        CASE WHEN quantity IS NULL THEN 'no_quantity' END,
        CASE WHEN NOT EXISTS (FROM sales_regions AS r WHERE r.region = s.region)
             THEN 'unknown_region' END,
        CASE WHEN NOT EXISTS (FROM channels AS c WHERE c.distr_chan = s.distr_chan)
             THEN 'unknown_channel' END,
        CASE WHEN NOT EXISTS (FROM products AS p WHERE p.material = {parse_integer_sql("s.material")})
             THEN 'unknown_product' END) AS reasons
    FROM receipt_lines AS s
) WHERE reasons != ''
"""

PLACEHOLDER_PRODUCTS = f"""
FROM products
UNION ALL BY NAME
SELECT DISTINCT material, '(not listed yet)' AS txt
FROM (SELECT {parse_integer_sql("material")} AS material FROM receipt_lines)
ANTI JOIN products USING (material)
WHERE material IS NOT NULL
"""

PRODUCT_HISTORY = f"""
WITH deliveries AS (
    SELECT delivered_on, row_number() OVER (ORDER BY delivered_on) AS number,
           lead(delivered_on) OVER (ORDER BY delivered_on) AS next_day
    FROM (SELECT DISTINCT delivered_on FROM product_csv)
), sightings AS (
    SELECT * FROM ({PARSED_PRODUCTS_SQL}) JOIN deliveries USING (delivered_on)
    WHERE reason IS NULL AND material IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY material, delivered_on ORDER BY file_name DESC, line_no DESC
    ) = 1
), runs AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY material, asgrp, brand, matcateg, matdirec, txt ORDER BY number
    ) AS run
    FROM sightings
)
SELECT material, asgrp, brand, matcateg, matdirec, txt, min(delivered_on) AS valid_from,
       last(next_day ORDER BY number) AS valid_to
FROM runs GROUP BY material, asgrp, brand, matcateg, matdirec, txt, run
"""

_NORMALIZED_REGION = f"translate(trim(region, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"

REPAIR_FACT_CODES = f"""
WITH listed AS (SELECT region FROM sales_regions WHERE region IS NOT NULL), facts AS (
    SELECT 'receipt_lines' AS table_name, sale_date AS fact_date, region, material AS code,
           distr_chan, quantity, check_nm, check_pos FROM receipt_lines
    UNION ALL
    SELECT 'plan_lines', plan_date, region, matdirec, distr_chan, quantity, NULL, NULL
    FROM plan_lines
)
SELECT * EXCLUDE (number) REPLACE (
    if(region NOT IN (FROM listed) AND {_NORMALIZED_REGION} IN (FROM listed), {_NORMALIZED_REGION}, region) AS region,
    CASE WHEN table_name = 'plan_lines' AND number BETWEEN 0 AND 9 THEN '0' || number
         ELSE coalesce(number::VARCHAR, code) END AS code
) FROM (SELECT *, {parse_integer_sql("code")} AS number FROM facts)
"""
