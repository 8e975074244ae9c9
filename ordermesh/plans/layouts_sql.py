"""DuckDB reference queries for the plans in ``layouts``."""

from ordermesh.plans.shared_sql import RANGE_ID

LAYOUT_SORTED = """
SELECT * FROM order_headers WHERE order_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
"""

LAYOUT_FILTERED = "SELECT id, ship_date FROM order_headers WHERE ship_date IS NOT NULL"

LAYOUT_PROJECTION = "SELECT sales, profit, quantity FROM order_products"

LAYOUT_RECOMPRESS = "SELECT * FROM order_products"

LAYOUT_BUCKETED = """
SELECT 'order' AS join_key, o.id AS parent_id, order_date::VARCHAR AS parent_value,
       count(*) AS children
FROM order_headers o JOIN order_products ON order_id = o.id GROUP BY ALL
UNION ALL
SELECT 'product', p.id, name, count(*)
FROM products p JOIN order_products ON product_id = p.id GROUP BY ALL
UNION ALL
SELECT 'customer', c.id, name, count(*)
FROM customers c JOIN order_headers ON customer_id = c.id GROUP BY ALL
"""

RANGE_PARTITION_ID = f"""
SELECT range_id::INTEGER AS range_id,
       if(range_id > 1, make_date(2018 + range_id, 1, 1), NULL) AS lower_bound,
       if(range_id < 13, make_date(2019 + range_id, 1, 1), NULL) AS upper_bound,
       count(id) AS orders, min(order_date) AS first_date, max(order_date) AS last_date
FROM range(1, 14) ranges (range_id) LEFT JOIN order_headers ON range_id = {RANGE_ID}
GROUP BY ranges.range_id
"""

LAYOUT_PARTITIONED = f"""
SELECT *, {RANGE_ID} AS range_id FROM order_headers
WHERE order_date BETWEEN DATE '2023-07-01' AND DATE '2024-12-31'
"""

PARTITION_ARCHIVE = f"""
SELECT {RANGE_ID} AS range_id, if(year(order_date) < 2022, 'archive', 'live') AS location,
       count(DISTINCT o.id) AS orders, count(l.id) AS lines,
       round(coalesce(sum(sales), 0), 2) AS sales
FROM order_headers o LEFT JOIN order_products l ON l.order_id = o.id GROUP BY ALL
"""

PARTITION_REBUILD = f"""
WITH merged AS (
    SELECT order_date, false AS late FROM order_headers
    UNION ALL
    SELECT arg_min(order_date, seq), true FROM staged_rows
    WHERE table_name = 'orders' AND order_date IS NOT NULL AND id IS NOT NULL
      AND id NOT IN (SELECT id FROM order_headers)
    GROUP BY id
)
SELECT {RANGE_ID} AS range_id, count(*) FILTER (NOT late) AS orders_before,
       count(*) AS orders_after, max(order_date) AS last_date, bool_or(late) AS rebuilt
FROM merged GROUP BY ALL
"""

LAYOUT_NODES = """
SELECT node_id, label,
       CASE label WHEN 'student' THEN 'first_name' WHEN 'lecturer' THEN 'last_name' ELSE 'name' END
           AS property,
       CASE label WHEN 'student' THEN first_name WHEN 'lecturer' THEN last_name ELSE name END
           AS lookup_value
FROM (FROM graph_nodes UNION ALL BY NAME FROM graph_units)
WHERE label IN ('student', 'lecturer', 'course', 'programme', 'faculty')
"""

LAYOUT_CURVE = f"""
SELECT 'date' AS read_by, * FROM ({LAYOUT_SORTED})
UNION ALL
SELECT 'customer', * FROM order_headers WHERE customer_id = (
    SELECT customer_id FROM order_headers GROUP BY ALL ORDER BY count(*) DESC, customer_id LIMIT 1
)
"""
