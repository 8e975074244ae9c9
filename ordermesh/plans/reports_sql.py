"""DuckDB reference queries for the plans in ``reports``."""

from ordermesh.plans.shared_sql import (
    CUSTOMER_SEGMENTS_CTE,
    CATALOGUE_CTE,
    GEOGRAPHY_CTE,
    key,
)

ORDER_SUMMARY = """
SELECT o.id AS order_id, o.order_date, c.name AS customer_name, ci.name AS city_name,
       round(sum(l.sales), 2) AS total_sales, round(sum(l.profit), 2) AS total_profit
FROM order_headers o
JOIN order_products l ON l.order_id = o.id
JOIN customers c ON c.id = o.customer_id
JOIN cities ci ON ci.id = o.city_id
GROUP BY ALL
"""

ORDERS_BY_SUBCATEGORY_COUNTRY = f"""
WITH {GEOGRAPHY_CTE}, {CATALOGUE_CTE}
SELECT order_id, order_date, ship_date, product_name, sales, quantity, profit
FROM order_products l JOIN catalogue USING (product_id)
JOIN order_headers o ON o.id = l.order_id JOIN places USING (city_id)
WHERE {key("sub_category_name")} = 'accessories' AND {key("country_name")} = 'velmoria'
"""

_CONSUMER_LINES = f"""
WITH {CUSTOMER_SEGMENTS_CTE}
SELECT order_id, order_date, p.name AS product_name, sales, customer_name
FROM order_headers o JOIN buyers USING (customer_id)
JOIN order_products l ON l.order_id = o.id JOIN products p ON p.id = l.product_id
WHERE {key("segment")} = 'consumer'
"""

LATEST_LINES_PER_CUSTOMER = f"""{_CONSUMER_LINES}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, o.id, l.id) <= 2
"""

LATEST_ORDERS_PER_CUSTOMER = f"""{_CONSUMER_LINES}
QUALIFY dense_rank() OVER (PARTITION BY customer_id ORDER BY order_date DESC, o.id) <= 2
"""


def monthly_lines_sql(year: int, month: int) -> str:
    """Build a query for the order lines of one calendar month."""
    return f"""
SELECT order_id, order_date, p.name AS product_name, sales, quantity
FROM order_products l JOIN order_headers o ON o.id = l.order_id JOIN products p ON p.id = product_id
WHERE year(order_date) = {year} AND month(order_date) = {month}
"""


MONTH_ORDERS = monthly_lines_sql(2024, 12)

CUSTOMERS_WITH_ORDERS = f"""
WITH {CUSTOMER_SEGMENTS_CTE}
SELECT customer_id, customer_name, segment, count(*) AS orders_count
FROM order_headers JOIN buyers USING (customer_id) GROUP BY ALL
"""

CUSTOMERS_WITH_ORDERS_REFRESH = f"""
WITH {CUSTOMER_SEGMENTS_CTE}
SELECT customer_id, customer_name, segment,
       count(*) FILTER (order_date < DATE '2025-01-01') AS previous_count, count(*) AS orders_count
FROM order_headers JOIN buyers USING (customer_id) GROUP BY ALL
"""

SALES_BY_PRODUCT_HIERARCHY = f"""
WITH {CATALOGUE_CTE}
SELECT CASE WHEN grouping(product_id) = 0 THEN 'product'
            WHEN grouping(sub_category_id) = 0 THEN 'sub_category'
            WHEN grouping(category_id) = 0 THEN 'category' ELSE 'total' END AS level,
       coalesce(product_id, sub_category_id, category_id) AS id,
       coalesce(product_name, sub_category_name, category_name) AS name,
       count(*) AS lines, sum(quantity)::BIGINT AS quantity, round(sum(l.sales), 2) AS sales,
       round(sum(profit), 2) AS profit, avg(l.sales) AS avg_sales
FROM order_products l JOIN catalogue USING (product_id)
GROUP BY GROUPING SETS (
    (product_id, product_name), (sub_category_id, sub_category_name),
    (category_id, category_name), ()
)
"""

SALES_BY_GEOGRAPHY_YEAR = f"""
WITH {GEOGRAPHY_CTE},
years AS (
    SELECT country_name AS country, year(order_date)::INTEGER AS order_year, market_name AS market,
           count(DISTINCT o.id) AS orders, count(DISTINCT customer_id) AS customers,
           coalesce(sum(sales), 0) AS sales, coalesce(sum(profit), 0) AS profit
    FROM order_headers o JOIN places USING (city_id) JOIN order_products l ON l.order_id = o.id
    WHERE country_id IS NOT NULL GROUP BY ALL
)
SELECT y.* REPLACE (round(y.sales, 2) AS sales, round(y.profit, 2) AS profit),
       round(p.sales, 2) AS previous_sales,
       round(sum(y.sales) OVER (PARTITION BY y.market, y.order_year), 2) AS market_sales
FROM years y LEFT JOIN years p ON p.country = y.country AND p.order_year = y.order_year - 1
"""

SHIPPING_DELAY_BY_MODE = """
SELECT m.name AS ship_mode, date_trunc('month', order_date)::DATE AS order_month,
       count(*) AS orders, count(*) FILTER (ship_date IS NULL) AS unshipped,
       count(*) FILTER (ship_date < order_date) AS shipped_early,
       avg(delay) AS avg_days, median(delay) AS median_days, max(delay)::INTEGER AS max_days
FROM (
    SELECT *, if(ship_date >= order_date, ship_date - order_date, NULL) AS delay FROM order_headers
) o JOIN order_lookups m ON m.table_name = 'ship_modes' AND m.id = o.ship_mode_id
GROUP BY ALL
"""

PRODUCT_PAIR_RULES = """
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM order_products)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       count(*) / a.orders AS confidence_ab, count(*) / b.orders AS confidence_ba,
       count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.orders * b.orders) AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 3
"""
