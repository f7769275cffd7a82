"""Independent DuckDB SQL versions of the partitioning and constraint queries, used in tests."""

from tillhouse.functions.duckdb_sql import partition_id_sql, period_sql

_MONTHS = "range(202101, 202113)::VARCHAR[]"

FACT_PARTITIONS = f"SELECT unnest({_MONTHS} || ['default']) AS part_id"

TABLE_LIFECYCLE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, stage::INTEGER AS stage,
           if(stage BETWEEN 2 AND 4, n, 0) AS table_rows,
           CASE WHEN stage = 3 THEN 0 WHEN stage IN (4, 5) THEN n END AS twin_rows,
           (SELECT string_agg(column_name, ',') FROM (DESCRIBE {name})) AS column_names
    FROM (SELECT count(*) AS n, unnest(range(1, 7)) AS stage FROM {name})
    """
    for name in (
        "receipt_lines",
        "plan_lines",
        "products",
        "prices",
        "sales_regions",
        "channels",
    )
)

PARTITION_BY_MONTH = f"""
WITH routed AS (
    SELECT replace({partition_id_sql("plan_date")}, 'default', 'refused') AS part_id, quantity, 1 AS one
    FROM plan_lines
), appended AS (
    SELECT * FROM routed
    UNION ALL SELECT * FROM routed WHERE 'refused' NOT IN (SELECT part_id FROM routed)
)
SELECT part_id, count(one) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS total_qty
FROM (SELECT unnest({_MONTHS} || ['refused']) AS part_id) LEFT JOIN appended USING (part_id)
GROUP BY part_id
"""

PARTITION_BY_INT_RANGE = """
SELECT *, CASE WHEN price BETWEEN 0 AND 999 THEN (price // 100 * 100)::VARCHAR ELSE 'default' END
          AS part_id
FROM prices
"""

PARTITION_BY_LIST = """
SELECT *, CASE region WHEN 'R001' THEN 'm' WHEN 'R002' THEN 'sp' WHEN 'R003' THEN 's'
                      WHEN 'R004' THEN 'k' ELSE 'other' END AS part_id
FROM prices
"""

PARTITION_SCAN = f"SELECT * FROM plan_lines WHERE {period_sql('plan_date')} = '202105'"

DEFAULT_PARTITION_SCAN = (
    "SELECT * FROM receipt_lines WHERE year(sale_date) IS DISTINCT FROM 2021"
)

_SPLIT_PART_ID = f"if({period_sql('sale_date')} = '202201', '202201', {partition_id_sql('sale_date')})"

SPLIT_DEFAULT_PARTITION = f"""
WITH placed AS (
    SELECT {partition_id_sql("sale_date")} AS part_id, 'before' AS step FROM receipt_lines
    UNION ALL SELECT {_SPLIT_PART_ID}, 'split' FROM receipt_lines
    UNION ALL SELECT {_SPLIT_PART_ID}, 'appended' FROM receipt_changes
    WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL
)
SELECT part_id, count(*) FILTER (step = 'before') AS rows_before,
       count(*) FILTER (step = 'split') AS rows_after_split,
       count(*) FILTER (step != 'before') AS rows_after_append
FROM ({FACT_PARTITIONS} UNION ALL SELECT '202201') LEFT JOIN placed USING (part_id)
GROUP BY part_id
"""

ROLL_PARTITIONS = f"""
WITH busy AS (
    SELECT {period_sql("sale_date")} AS part_id FROM receipt_lines
    WHERE year(sale_date) NOT IN (2021, 9999)
    GROUP BY 1 HAVING count(DISTINCT sale_date) >= 2
), placed AS (
    SELECT coalesce(busy.part_id, {partition_id_sql("sale_date")}) AS part_id, quantity, 1 AS one
    FROM receipt_lines LEFT JOIN busy ON busy.part_id = {period_sql("sale_date")}
)
SELECT part_id, part_id IN (FROM busy) AS added, count(one) AS row_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_qty
FROM ({FACT_PARTITIONS} UNION ALL FROM busy) LEFT JOIN placed USING (part_id) GROUP BY part_id
"""

PARTITION_INVENTORY = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, part_id, try_strptime(part_id, '%Y%m')::DATE AS range_start,
           (range_start + INTERVAL 1 MONTH)::DATE AS range_end, count(one) AS row_count,
           min({date_column}) AS min_date, max({date_column}) AS max_date
    FROM ({FACT_PARTITIONS})
    LEFT JOIN (SELECT *, 1 AS one FROM {name}) ON part_id = {partition_id_sql(date_column)}
    GROUP BY part_id
    """
    for name, date_column in [
        ("receipt_lines", "sale_date"),
        ("receipt_reload", "sale_date"),
        ("plan_lines", "plan_date"),
    ]
)

CHECK_NOT_NULL = """
SELECT change_id, 'check_nm' AS column_name, check_nm, check_pos
FROM receipt_changes WHERE check_nm IS NULL
UNION ALL
SELECT change_id, 'check_pos', check_nm, check_pos FROM receipt_changes WHERE check_pos IS NULL
"""

CHECK_PRIMARY_KEY = """
SELECT check_nm, check_pos,
       CASE WHEN check_nm IS NULL OR check_pos IS NULL THEN 'null_key'
            WHEN s.n > 0 THEN 'already_stored' WHEN b.n > 1 THEN 'repeated' END AS reason,
       b.n AS batch_rows, coalesce(s.n, 0) AS stored_rows
FROM (SELECT check_nm, check_pos, count(*) AS n FROM receipt_changes GROUP BY ALL) AS b
LEFT JOIN (SELECT check_nm, check_pos, count(*) AS n FROM receipt_lines GROUP BY ALL) AS s
USING (check_nm, check_pos)
WHERE reason IS NOT NULL
"""

CHECK_PREDICATE = "SELECT * FROM prices WHERE price <= 10"

SEQUENCE_IDS = """
SELECT check_nm, row_number() OVER (ORDER BY min(batch), check_nm) AS receipt_id,
       min(batch) AS batch
FROM (
    SELECT check_nm, 1 AS batch FROM receipt_lines UNION ALL SELECT check_nm, 2 FROM receipt_changes
)
WHERE check_nm IS NOT NULL GROUP BY check_nm
"""

SQL_DATE_RANGE_SCAN = """
SELECT range_name, receipt_lines.* FROM receipt_lines JOIN (
    VALUES ('month', DATE '2021-05-01', DATE '2021-05-31'),
           ('trailing', DATE '2021-05-01', DATE '2021-08-01'),
           ('year_turn', DATE '2020-11-01', DATE '2021-02-01')
) AS ranges(range_name, first_day, last_day) ON sale_date BETWEEN first_day AND last_day
"""

ARCHIVE_OLD_MONTHS = f"""
SELECT if(sale_date < DATE '2021-04-01', 'archive', 'live') AS holder,
       if(holder = 'archive', {period_sql("sale_date")}, {partition_id_sql("sale_date")}) AS part_id, *
FROM receipt_lines
"""
