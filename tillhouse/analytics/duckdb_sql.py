"""Brute-force DuckDB reference SQL for the basket queries, used by the tests."""

from tillhouse.functions.duckdb_sql import parse_integer_sql

_BASKET_PAIR_CTES = f"""
baskets AS (
    SELECT DISTINCT check_nm, {parse_integer_sql("material")} AS product
    FROM receipt_lines WHERE quantity > 0 AND product IS NOT NULL
), members AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM baskets
), pairs AS (
    SELECT a.product AS material_a, b.product AS material_b, count(*) AS together,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM members AS a JOIN members AS b ON a.check_nm = b.check_nm AND a.product < b.product
    GROUP BY ALL
)
"""

BASKET_PAIRS = f"""
WITH {_BASKET_PAIR_CTES}
SELECT *,
       together * (SELECT count(DISTINCT check_nm) FROM baskets) / (baskets_a * baskets_b) AS lift
FROM pairs WHERE together >= 5
"""

_ITEMSET_CTES = ", ".join(f"""
    sets_{size} AS (
        SELECT s.check_nm, b.product, s.materials || ',' || b.product AS materials
        FROM sets_{size - 1} AS s
        JOIN baskets AS b ON b.check_nm = s.check_nm AND b.product > s.product
        QUALIFY count(*) OVER (PARTITION BY s.materials, b.product) >= 10
    )
    """ for size in (2, 3, 4))

FREQUENT_BASKETS = f"""
WITH {_BASKET_PAIR_CTES}, sets_1 AS (SELECT *, product::VARCHAR AS materials FROM baskets),
{_ITEMSET_CTES}
SELECT materials, len(string_split(materials, ','))::INTEGER AS set_size, count(*) AS baskets
FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4) GROUP BY materials
"""

PRODUCT_AFFINITY_GROUPS = f"""
WITH RECURSIVE {_BASKET_PAIR_CTES}, links AS (
    SELECT unnest([material_a, material_b]) AS one, unnest([material_b, material_a]) AS other
    FROM pairs WHERE together >= 3 AND together * 10 >= baskets_a + baskets_b - together
), reached AS (
    SELECT DISTINCT product AS material, product AS member FROM baskets
    UNION SELECT material, other FROM reached JOIN links ON one = member
)
SELECT material, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY material
"""
