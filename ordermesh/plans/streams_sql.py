"""DuckDB reference queries for the plans in ``streams``, computed as one batch over all rows."""

from ordermesh.plans.ingestion_sql import LOADED_ORDERS
from ordermesh.plans.shared_sql import (
    CUSTOMER_SEGMENTS_CTE,
    CLASSMATES_CTE,
    ITEMS_CTE,
    NEW_FEED_ROWS_CTES,
    edges,
    rounded_mean,
)

STREAM_INGEST_ORDERS = f"""
WITH {LOADED_ORDERS}
SELECT seq, 'accepted' AS outcome, len(items) AS lines, c.name AS customer_name,
       ci.name AS city_name
FROM new_orders o
JOIN customers_after c ON c.id = o.customer_id JOIN cities_after ci ON ci.id = o.cities_id
UNION ALL SELECT seq, reason, 0, NULL, NULL FROM verdicts WHERE reason IS NOT NULL
"""

STREAM_CUSTOMERS_WITH_ORDERS = f"""
WITH {CUSTOMER_SEGMENTS_CTE}
SELECT customer_id, customer_name, segment, count(*) AS orders_count,
       max(order_date) AS last_order_date
FROM order_headers JOIN buyers USING (customer_id) GROUP BY ALL
"""

STREAM_MONTH_SALES = """
SELECT date_trunc('month', order_date)::DATE AS order_month, product_id, name AS product_name,
       count(*) AS lines, sum(quantity)::BIGINT AS quantity, round(sum(sales), 2) AS sales
FROM order_products JOIN order_headers o ON o.id = order_id JOIN products p ON p.id = product_id
GROUP BY ALL
"""

STREAM_ORDERS_WITH_LINES = """
SELECT coalesce(o.id, l.order_id) AS order_id,
       CASE WHEN o.id IS NULL THEN 'waiting' WHEN l.id IS NULL THEN 'no_lines' ELSE 'matched' END
           AS status,
       order_date, c.name AS customer_name, ci.name AS city_name, count(l.id) AS lines,
       round(sum(sales), 2) AS total_sales, round(sum(profit), 2) AS total_profit
FROM order_headers o FULL JOIN order_products l ON l.order_id = o.id
LEFT JOIN customers c ON c.id = customer_id LEFT JOIN cities ci ON ci.id = city_id
GROUP BY ALL
"""

STREAM_INTAKE_HOURLY = f"""
WITH {ITEMS_CTE}
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
       count(DISTINCT seq) AS requests, count(*) - count(position) AS empty_requests,
       count(position) AS item_count, count(*) FILTER (quantity < 0 OR discount > 90) AS bad_items
FROM order_requests LEFT JOIN all_items USING (seq) GROUP BY ALL
"""

STREAM_MERGE_EDGES = f"""
WITH {NEW_FEED_ROWS_CTES}
SELECT rel_type, src, dst, make_timestamp(epoch_us(min(seen_at))) AS first_seen, count(*) AS offers
FROM new_feed_rows GROUP BY ALL
"""

STREAM_STUDENT_AVERAGE = f"""
WITH {NEW_FEED_ROWS_CTES},
earned AS (
    SELECT *, false AS is_new FROM {edges("earned")}
    UNION ALL SELECT DISTINCT src, dst, true FROM new_feed_rows WHERE rel_type = 'earned'
)
SELECT s.node_id, count(*) FILTER (is_new) AS added, count(g.grade_value) AS grades,
       coalesce({rounded_mean("g.grade_value")}, any_value(s.carried_avg)) AS avg_grade
FROM graph_nodes s LEFT JOIN earned ON src = s.node_id LEFT JOIN graph_nodes g ON g.node_id = dst
WHERE s.label = 'student' GROUP BY ALL
"""

STREAM_CLASSMATES = f"""
WITH {NEW_FEED_ROWS_CTES}, {CLASSMATES_CTE},
attends AS (
    FROM {edges("attends")} UNION SELECT src, dst FROM new_feed_rows WHERE rel_type = 'attends'
)
SELECT a.src, b.src AS dst FROM attends a JOIN attends b ON a.dst = b.dst AND a.src < b.src
EXCEPT FROM classmates
"""
