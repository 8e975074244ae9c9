"""DuckDB reference queries for the plans in ``order_listings``."""

from ordermesh.plans.shared_sql import (
    CATALOGUE_CTE,
    ITEMS_CTE,
    GEOGRAPHY_CTE,
    key,
    new_id,
)

STORED_TABLE = "SELECT * FROM order_headers"

ORDERS_BY_LOAD_BATCH = """
SELECT *, if(year(order_date) < 2025, 'older', 'recent') AS batch_id FROM order_headers
"""

NAME_DIRECTORY = """
SELECT 'customer' AS kind, id, name FROM customers
UNION ALL SELECT 'product', id, name FROM products
"""

LIST_PRICE_SALES = """
SELECT id AS line_id, product_id, sales AS list_price
FROM order_products WHERE quantity = 1 AND discount = 0
"""

ORDERS_IN_PERIOD = "SELECT * FROM order_headers WHERE year(order_date) = 2024"

LINES_MISSING_PROFIT = """
SELECT id AS line_id, order_id, sales FROM order_products WHERE sales IS NOT NULL AND profit IS NULL
"""

ORDER_FREQUENCY = """
WITH per_customer AS (SELECT count(*) AS orders FROM order_headers GROUP BY customer_id)
SELECT orders, count(*) AS customers FROM per_customer GROUP BY ALL
"""

LINE_DETAILS = f"""
WITH {GEOGRAPHY_CTE}, {CATALOGUE_CTE}
SELECT l.id AS line_id, order_date, product_name, sub_category_name, city_name, country_name, sales
FROM order_products l JOIN catalogue USING (product_id)
JOIN order_headers o ON o.id = order_id JOIN places USING (city_id)
"""

ITEMS_IN_KNOWN_SUBCATEGORIES = f"""
WITH {ITEMS_CTE}
SELECT seq, position, s.id AS sub_category_id
FROM all_items
JOIN order_lookups c ON c.table_name = 'categories' AND {key("c.name")} = {key("category_name")}
JOIN order_lookups s ON s.table_name = 'sub_categories' AND s.parent_id = c.id
                    AND {key("s.name")} = {key("sub_category_name")}
"""

UNSOLD_PRODUCTS = """
SELECT id AS product_id, name AS product_name, sub_category_id
FROM products WHERE id NOT IN (SELECT l.product_id FROM order_products l)
"""

REQUESTS_OF_KNOWN_CUSTOMERS = """
SELECT seq, customer_id FROM order_requests WHERE customer_id IN (SELECT id FROM customers)
"""

REQUESTED_SHIP_MODES = f"""
SELECT seq, ship_mode_name, (
    SELECT id FROM order_lookups
    WHERE table_name = 'ship_modes' AND {key("name")} = {key("ship_mode_name")}
) AS ship_mode_id FROM order_requests
"""

REPEAT_ORDERS = """
SELECT id AS order_id, customer_id,
       (order_date - min(order_date) OVER (PARTITION BY customer_id))::INTEGER AS days
FROM order_headers QUALIFY days > 0
"""

SALES_BY_DISCOUNT = """
SELECT product_id, discount, round(sum(sales), 2) AS sales, round(sum(profit), 2) AS profit
FROM order_products GROUP BY ALL
"""

SHIPMENTS_PER_CITY = """
SELECT city_id, count(*) AS orders, count(ship_date) AS shipped FROM order_headers GROUP BY ALL
"""

REQUESTED_CATEGORY_SPELLINGS = f"""
WITH {ITEMS_CTE} SELECT DISTINCT category_name, sub_category_name FROM all_items
"""

NEWEST_ORDERS_PER_CITY = """
SELECT city_id, id AS order_id, order_date,
       row_number() OVER (PARTITION BY city_id ORDER BY order_date DESC, id)::INTEGER AS place
FROM order_headers QUALIFY place <= 3
"""

SHIPPING_BACKLOG = """
SELECT ship_mode_id, order_date, id AS order_id FROM order_headers WHERE ship_date IS NULL
"""

BEST_SELLING_PRODUCTS = """
SELECT row_number() OVER (ORDER BY sum(l.quantity) DESC, product_id)::INTEGER AS position,
       product_id, sum(l.quantity)::BIGINT AS quantity
FROM order_products l GROUP BY product_id QUALIFY position <= 10
"""

ASSIGNED_IDS = f"""
SELECT seq, coalesce(order_id, {new_id("order_id", "'requests'", "seq")}) AS order_id,
       coalesce(customer_id, {new_id("customer_id", "'requests'", "seq")}) AS customer_id
FROM order_requests
"""

EFFECTIVE_DISCOUNTS = (
    "SELECT id AS line_id, coalesce(discount, 0) AS discount FROM order_products"
)

BILLING_PERIODS = """
SELECT id AS order_id, date_trunc('month', order_date)::DATE AS month_start,
       last_day(order_date) + 1 AS next_month_start
FROM order_headers
"""
