"""Independent DuckDB SQL reference implementations of the reports, used by the tests."""

from tillhouse.functions.duckdb_sql import parse_integer_sql, percentage_sql, period_sql
from tillhouse.loads.duckdb_sql import PRODUCT_HISTORY
from tillhouse.marts.duckdb_sql import listed_sales_sql
from tillhouse.quality.duckdb_sql import PRICE_LIST_CHANGES

_PRODUCT = parse_integer_sql("s.material")

_CELL_ENTRIES = f"""
SELECT * FROM (
    SELECT plan_date AS day, region, {parse_integer_sql("matdirec")} AS direction, distr_chan,
           coalesce(quantity, 0) AS planned, 0 AS sold
    FROM plan_lines
    UNION ALL
    SELECT sale_date, region, direction, distr_chan, 0, coalesce(quantity, 0) FROM ({listed_sales_sql()})
) WHERE year(day) = 2021 AND region IS NOT NULL AND direction IS NOT NULL AND distr_chan IS NOT NULL
"""

PLAN_FACT_YEAR_TO_DATE = f"""
SELECT *, {percentage_sql("fact_ytd", "plan_ytd")} AS pct_ytd FROM (
    SELECT (202100 + m)::VARCHAR AS period, region, direction, distr_chan,
           sum(if(month(day) = m, planned, 0))::BIGINT AS plan_qty,
           sum(if(month(day) = m, sold, 0))::BIGINT AS fact_qty,
           sum(if(month(day) <= m, planned, 0))::BIGINT AS plan_ytd,
           sum(if(month(day) <= m, sold, 0))::BIGINT AS fact_ytd
    FROM (SELECT *, unnest(range(1, 13)) AS m FROM ({_CELL_ENTRIES})) GROUP BY 1, 2, 3, 4
)
"""

PLAN_FACT_ROLLUP = f"""
SELECT *, {percentage_sql("fact_qty", "plan_qty")} AS pct FROM (
    SELECT region, direction, distr_chan, coalesce(sum(planned), 0)::BIGINT AS plan_qty,
           coalesce(sum(sold), 0)::BIGINT AS fact_qty
    FROM ({_CELL_ENTRIES}) GROUP BY CUBE (region, direction, distr_chan)
)
"""

PLAN_PACE_DAILY = """
WITH months AS (
    SELECT region, date_trunc('month', plan_date)::DATE AS first_day,
           coalesce(sum(quantity), 0)::BIGINT AS month_plan
    FROM plan_lines WHERE year(plan_date) = 2021 AND region IS NOT NULL GROUP BY ALL
), days AS (
    SELECT region, sale_date, month_plan, coalesce(sum(quantity), 0)::BIGINT AS day_qty
    FROM (
        SELECT *, first_day + unnest(range(day(last_day(first_day))))::INTEGER AS sale_date
        FROM months
    )
    LEFT JOIN receipt_lines USING (region, sale_date) GROUP BY ALL
)
SELECT *,
       sum(day_qty) OVER (PARTITION BY region, month(sale_date) ORDER BY sale_date)::BIGINT
           AS mtd_qty,
       mtd_qty::HUGEINT * day(last_day(sale_date)) >= month_plan::HUGEINT * day(sale_date)
           AS on_pace
FROM days
"""

JOIN_STAR = f"""
SELECT s.*, r.txt AS region_name, c.txtsh AS channel_name, p.brand, p.matdirec
FROM receipt_lines AS s
JOIN sales_regions AS r ON r.region = s.region
JOIN channels AS c ON c.distr_chan = s.distr_chan
JOIN products AS p ON p.material = {_PRODUCT}
"""

DIRECTION_SALES_STATS = f"""
SELECT {period_sql("sale_date")} AS period, region, direction AS matdirec, distr_chan,
       sum(quantity)::BIGINT AS sum_fact, max(quantity) AS max_fact, count(*) AS line_count,
       count(DISTINCT check_nm) AS receipt_count
FROM ({listed_sales_sql()}) WHERE sale_date IS NOT NULL GROUP BY ALL
"""

LARGEST_RECEIPTS = """
SELECT row_number() OVER (ORDER BY total_qty DESC, check_nm)::INTEGER AS place, * FROM (
    SELECT check_nm, coalesce(sum(quantity), 0)::BIGINT AS total_qty, count(*) AS line_count,
           min(sale_date) AS first_date
    FROM receipt_lines GROUP BY check_nm
) QUALIFY place <= 100
"""

SALES_CALENDAR = """
SELECT region, day_no, sale_date, count(check_nm) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_qty
FROM (
    SELECT DISTINCT region, day_no, DATE '2020-12-31' + day_no AS sale_date
    FROM (SELECT region, unnest(range(1, 366))::INTEGER AS day_no FROM sales_regions)
    WHERE region IS NOT NULL
) LEFT JOIN receipt_lines USING (region, sale_date)
GROUP BY ALL
"""

REVENUE_MART = f"""
SELECT {period_sql("sale_date")} AS period, s.region, s.distr_chan, count(*) AS line_count,
       count(*) FILTER (price IS NULL) AS unpriced_lines,
       coalesce(sum(quantity) FILTER (price IS NULL), 0)::BIGINT AS unpriced_qty,
       coalesce(sum(quantity::HUGEINT * price), 0)::DECIMAL(38,0) AS revenue
FROM receipt_lines AS s
LEFT JOIN (SELECT material, region, distr_chan, max(price) AS price FROM prices GROUP BY ALL) AS p
  ON p.material = {_PRODUCT} AND p.region = s.region AND p.distr_chan = s.distr_chan
GROUP BY ALL
"""

SORT_MULTI_KEY = """
SELECT row_number() OVER (
    ORDER BY region NULLS LAST, material NULLS LAST, distr_chan NULLS LAST, sale_date NULLS LAST,
             check_nm, check_pos, quantity NULLS LAST
) AS row_no, * FROM receipt_lines
"""

RANK_IN_GROUP = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY first_day, region ORDER BY total_qty DESC NULLS FIRST, material
    )::INTEGER AS sales_rank
    FROM (
        SELECT date_trunc('month', sale_date) AS first_day, region, material,
               sum(quantity)::BIGINT AS total_qty
        FROM ({listed_sales_sql()}) WHERE sale_date IS NOT NULL GROUP BY ALL
    )
)
SELECT {period_sql("n.first_day")} AS period, n.region, n.sales_rank, n.material, n.total_qty,
       o.sales_rank AS previous_rank
FROM ranked AS n
LEFT JOIN ranked AS o ON o.first_day + INTERVAL 1 MONTH = n.first_day AND o.material = n.material
                     AND o.region IS NOT DISTINCT FROM n.region
WHERE n.sales_rank <= 10
"""

ABC_CLASSES = f"""
WITH totals AS (
    SELECT region, {_PRODUCT} AS material, sum(quantity)::BIGINT AS total_qty
    FROM receipt_lines AS s WHERE year(sale_date) = 2021 GROUP BY 1, 2
), cumulated AS (
    SELECT *, sum(total_qty) OVER (PARTITION BY region ORDER BY total_qty DESC, material) AS so_far,
           sum(total_qty) OVER (PARTITION BY region) AS whole
    FROM totals WHERE region IS NOT NULL AND material IS NOT NULL AND total_qty > 0
)
SELECT region, material, total_qty, so_far::BIGINT AS cum_qty,
       CASE WHEN (so_far - total_qty) * 5 < whole * 4 THEN 'A'
            WHEN (so_far - total_qty) * 20 < whole * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM cumulated
"""

UNSOLD_LISTINGS = f"""
SELECT p.material, p.region, p.distr_chan,
       max(sale_date) FILTER (sale_date < '2021-05-01') AS last_sold,
       (DATE '2021-08-01' - last_sold)::INTEGER AS idle_days
FROM (SELECT DISTINCT material, region, distr_chan FROM prices) AS p
LEFT JOIN (FROM receipt_lines WHERE quantity > 0) AS s
  ON p.material = {_PRODUCT} AND p.region = s.region AND p.distr_chan = s.distr_chan
GROUP BY 1, 2, 3 HAVING count(*) FILTER (sale_date BETWEEN '2021-05-01' AND '2021-08-01') = 0
"""

RECENT_SALES = f"""
SELECT s.region, p.direction, s.distr_chan, p.material, s.quantity
FROM receipt_lines AS s
JOIN (SELECT material, min(matdirec) AS direction FROM products GROUP BY ALL) AS p
  ON p.material = {_PRODUCT}
WHERE sale_date BETWEEN '2021-05-01' AND '2021-07-31' AND p.direction IS NOT NULL
"""

AUGUST_PLAN = f"""
SELECT region, {parse_integer_sql("matdirec")} AS direction, distr_chan, quantity
FROM plan_lines WHERE {period_sql("plan_date")} = '202108' AND direction IS NOT NULL
"""

PLAN_ALLOCATION = f"""
WITH base AS (
    SELECT region, direction, distr_chan, material, sum(quantity) AS base_qty
    FROM ({RECENT_SALES}) GROUP BY ALL HAVING base_qty > 0
), planned AS (
    SELECT region, direction, distr_chan, sum(quantity) AS plan_qty
    FROM ({AUGUST_PLAN}) GROUP BY ALL HAVING plan_qty > 0
), shares AS (
    SELECT *, plan_qty * base_qty // sum(base_qty) OVER cell AS units,
           plan_qty * base_qty % sum(base_qty) OVER cell AS rest
    FROM base JOIN planned USING (region, direction, distr_chan)
    WINDOW cell AS (PARTITION BY region, direction, distr_chan)
)
SELECT region, direction::INTEGER AS direction, distr_chan, material, base_qty::BIGINT AS base_qty,
       (units + (row_number() OVER (cell ORDER BY rest DESC, material)
                 <= plan_qty - sum(units) OVER cell)::INTEGER)::BIGINT AS allocated_qty
FROM shares WINDOW cell AS (PARTITION BY region, direction, distr_chan)
"""

PRICE_CHANGE_EFFECT = f"""
SELECT c.region, c.distr_chan, change_kind, count(DISTINCT c.material) AS listings,
       coalesce(sum(quantity), 0)::BIGINT AS total_qty,
       coalesce(sum(quantity::HUGEINT * old_price), 0)::DECIMAL(38,0) AS old_revenue,
       coalesce(sum(quantity::HUGEINT * new_price), 0)::DECIMAL(38,0) AS new_revenue
FROM ({PRICE_LIST_CHANGES}) AS c
LEFT JOIN (FROM receipt_lines WHERE sale_date BETWEEN '2021-03-01' AND '2021-05-31') AS s
  ON c.material = {_PRODUCT} AND c.region = s.region AND c.distr_chan = s.distr_chan
GROUP BY ALL
"""

RECLASSIFIED_SALES = f"""
WITH history AS ({PRODUCT_HISTORY})
SELECT {period_sql("sale_date")} AS period, past.valid_from IS NOT NULL AS listed_then,
       past.matdirec AS direction_then, present.matdirec AS direction_now, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_qty
FROM receipt_lines AS s
LEFT JOIN history AS past ON past.material = {_PRODUCT} AND sale_date >= past.valid_from
 AND sale_date < coalesce(past.valid_to, 'infinity')
LEFT JOIN (FROM history WHERE valid_to IS NULL) AS present ON present.material = {_PRODUCT}
GROUP BY ALL
"""

PLAN_ACCURACY = f"""
SELECT *, {percentage_sql("error_qty", "fact_qty")} AS error_pct FROM (
    SELECT region, direction, sum(p)::BIGINT AS plan_qty, sum(s)::BIGINT AS fact_qty,
           count(*) FILTER (p > s) AS overplanned_cells,
           count(*) FILTER (p < s) AS underplanned_cells, sum(abs(p - s))::BIGINT AS error_qty
    FROM (
        SELECT region, direction, sum(planned) AS p, sum(sold) AS s
        FROM ({_CELL_ENTRIES}) GROUP BY region, direction, distr_chan, month(day)
    ) GROUP BY region, direction
)
"""

_PURCHASES = f"""
SELECT sale_date, region, {_PRODUCT} AS material, quantity FROM receipt_lines AS s
WHERE quantity > 0 AND region IS NOT NULL AND {_PRODUCT} IS NOT NULL
"""

LIKE_FOR_LIKE_GROWTH = f"""
WITH monthly AS (
    SELECT year(sale_date) AS y, month(sale_date) AS m, region, material, sum(quantity) AS qty
    FROM ({_PURCHASES}) GROUP BY ALL
), paired AS (
    SELECT m, region, coalesce(a.qty, 0) AS was, coalesce(b.qty, 0) AS now, was * now > 0 AS stays,
           m IN (SELECT m FROM monthly WHERE y = 2020) AS known
    FROM (FROM monthly WHERE y = 2020) AS a
    FULL JOIN (FROM monthly WHERE y = 2021) AS b USING (m, region, material)
)
SELECT * EXCLUDE (base), {percentage_sql("like_for_like_change", "base")} AS like_for_like_pct FROM (
    SELECT (202100 + m)::VARCHAR AS period, region, sum(was) FILTER (known)::BIGINT AS prior_qty,
           sum(if(stays, 0, now)) FILTER (known)::BIGINT AS new_qty,
           sum(if(stays, 0, was)) FILTER (known)::BIGINT AS lost_qty,
           sum(if(stays, now - was, 0)) FILTER (known)::BIGINT AS like_for_like_change,
           sum(now)::BIGINT AS current_qty, sum(if(stays, was, 0)) AS base
    FROM paired GROUP BY m, region
)
"""

XYZ_CLASSES = f"""
WITH monthly AS (
    SELECT region, material, m, sum(if(month(sale_date) = m, quantity, 0)) AS qty
    FROM (SELECT *, unnest(range(1, 13)) AS m FROM ({_PURCHASES}) WHERE year(sale_date) = 2021)
    GROUP BY region, material, m
), deviations AS (
    SELECT *, sum(qty) OVER (PARTITION BY region, material) AS total, 12 * qty - total AS away
    FROM monthly
)
SELECT region, material, total::BIGINT AS total_qty, count(*) FILTER (qty > 0) AS selling_months,
       CASE WHEN sum(away * away) <= 3 * total * total THEN 'X'
            WHEN sum(away * away) <= 12 * total * total THEN 'Y' ELSE 'Z' END AS xyz_class
FROM deviations GROUP BY region, material, total
"""

SUSPECTED_STOCK_OUTS = f"""
WITH sellers AS (
    SELECT region, material, list_sort(list(DISTINCT sale_date)) AS sold
    FROM ({_PURCHASES}) WHERE year(sale_date) = 2021 GROUP BY ALL HAVING len(sold) >= 10
)
SELECT region, material, sold[i] + 1 AS gap_start, coalesce(sold[i + 1] - 1, last_day) AS gap_end,
       (gap_end - gap_start + 1)::INTEGER AS gap_days, i = len(sold) AS is_open,
       gap_days * len(sold) // (sold[-1] - sold[1] + 1 - if(is_open, 0, gap_days)) AS missed_days
FROM (SELECT *, unnest(range(1, len(sold) + 1)) AS i FROM sellers)
JOIN (
    SELECT region, max(sale_date) AS last_day
    FROM ({_PURCHASES}) WHERE year(sale_date) = 2021 GROUP BY ALL
) USING (region)
WHERE missed_days >= 10
"""

BESTSELLER_HISTORY = f"""
WITH best AS (
    SELECT region, date_trunc('month', sale_date) AS first_day, material, sum(quantity) AS qty
    FROM ({listed_sales_sql()}) WHERE region IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY region, first_day ORDER BY qty DESC NULLS FIRST, material
    ) = 1
), marked AS (
    SELECT *, lag(first_day) OVER (PARTITION BY region, material ORDER BY first_day)
              IS DISTINCT FROM first_day - INTERVAL 1 MONTH AS takes_over
    FROM best
), dated AS (
    SELECT *, max(first_day) FILTER (takes_over) OVER (PARTITION BY region ORDER BY first_day) since
    FROM marked
)
SELECT region, material AS bestseller, {period_sql("since")} AS first_period,
       {period_sql("max(first_day)")} AS last_period, count(*) AS months,
       coalesce(sum(qty), 0)::BIGINT AS total_qty
FROM dated GROUP BY 1, 2, 3
"""
