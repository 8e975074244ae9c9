"""DuckDB reference queries for the plans in ``ingestion``.

Sequential and monthly loading have no reference query; the tests compare them against a plain
loop over the requests instead.
"""

from ordermesh.model.orders import TABLES
from ordermesh.plans import shared_sql as shared
from ordermesh.plans.shared_sql import (
    CUSTOMER_SEGMENTS_CTE,
    CATALOGUE_CTE,
    ITEMS_CTE,
    GEOGRAPHY_CTE,
    REQUEST_VALIDATION_CTES,
    key,
    new_id,
)
from ordermesh.sources.inputs import OWN_DATASETS


def _column_profile(table: str, column: str) -> str:
    source = OWN_DATASETS.get(table)
    source_column = column
    if source is None:
        source = f"order_lookups WHERE order_lookups.table_name = '{table}'"
        source_column = TABLES[table].shared_name(column)
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name,
       CASE typeof(min({source_column})) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double' END AS data_type,
       count(*) AS row_count, count(*) - count({source_column}) AS null_count
FROM {source}"""


CREATE_ORDER_STORE = " UNION ALL ".join(
    _column_profile(table.name, column)
    for table in TABLES.values()
    for column in table.columns
)

STORE_HISTORY = f"""
WITH {shared.STORED_ROWS_CTE}, model AS (SELECT unnest({list(TABLES)}) AS table_name)
SELECT 'initial-load' AS batch_id, table_name, count(id) AS rows_added, count(id) AS rows_after
FROM model LEFT JOIN stored USING (table_name) GROUP BY ALL
UNION ALL SELECT 'create-tables', table_name, 0, 0 FROM model
"""

SCAN_ORDER_ITEMS = f"WITH {ITEMS_CTE} SELECT * FROM all_items"

INGEST_REJECTS = f"""
WITH {REQUEST_VALIDATION_CTES} SELECT seq, order_id, reason FROM verdicts WHERE reason IS NOT NULL
"""

# CTEs for the newly loaded orders and the post-load state of the dimension and customer tables.
LOADED_ORDERS = f"""{shared.STORED_ROWS_CTE}, {REQUEST_VALIDATION_CTES},
{shared.geography_upsert_ctes("accepted")},
{shared.upsert_ctes("segments", "segment_name", "cities_found")},
{shared.upsert_ctes("ship_modes", "ship_mode_name", "segments_found")},
new_orders AS (
    SELECT * REPLACE (
        coalesce(order_id, {new_id("order_id", "'requests'", "seq")}) AS order_id,
        coalesce(customer_id, {new_id("customer_id", "'requests'", "seq")}) AS customer_id
    ) FROM ship_modes_found
),
customers_after AS (
    SELECT id, name, segment_id FROM customers
    UNION ALL
    SELECT customer_id, arg_min(customer_name, seq), arg_min(segments_id, seq) FROM new_orders
    WHERE customer_id NOT IN (SELECT id FROM customers) GROUP BY customer_id
)"""

INGEST_ORDERS = f"""
WITH {LOADED_ORDERS}
SELECT o.seq, o.order_id, order_date, c.name AS customer_name, ci.name AS city_name,
       round(sum(sales), 2) AS total_sales, round(sum(profit), 2) AS total_profit
FROM new_orders o JOIN accepted_items i ON i.seq = o.seq
JOIN customers_after c ON c.id = o.customer_id JOIN cities_after ci ON ci.id = o.cities_id
GROUP BY ALL
"""

INGEST_ORDER_HEADERS = f"""
WITH {LOADED_ORDERS}
SELECT seq, order_id, order_date, ship_date, sm.name AS ship_mode_name, c.name AS customer_name,
       se.name AS segment_name, ci.name AS city_name, st.name AS state_name,
       co.name AS country_name, ma.name AS market_name
FROM new_orders o JOIN ship_modes_after sm ON sm.id = o.ship_modes_id
JOIN customers_after c ON c.id = o.customer_id JOIN segments_after se ON se.id = c.segment_id
JOIN cities_after ci ON ci.id = o.cities_id JOIN states_after st ON st.id = ci.parent_id
LEFT JOIN countries_after co ON co.id = st.parent_id
LEFT JOIN markets_after ma ON ma.id = co.parent_id
"""

INGEST_ORDER_LINES = f"""
WITH {shared.STORED_ROWS_CTE}, {REQUEST_VALIDATION_CTES},
{shared.catalogue_upsert_ctes(shared.items("accepted_items"))},
new_lines AS (
    SELECT * REPLACE (coalesce(order_id, {new_id("order_id", "'requests'", "seq")}) AS order_id)
    FROM products_found
)
SELECT seq, position, printf('%.28s%08x', {new_id("line_id", "order_id")}, position) AS line_id,
       p.name AS product_name, s.name AS sub_category_name, c.name AS category_name,
       quantity, coalesce(discount, 0) AS discount, sales, profit, shipping_cost
FROM new_lines l JOIN products_after p ON p.id = l.products_id
JOIN sub_categories_after s ON s.id = p.parent_id
LEFT JOIN categories_after c ON c.id = s.parent_id
"""

LOAD_AND_REPORT = f"""
WITH {LOADED_ORDERS},
orders_after AS (
    SELECT id AS order_id, order_date, customer_id FROM order_headers
    UNION ALL SELECT order_id, order_date, customer_id FROM new_orders
),
lines_after AS (
    SELECT order_id, sales FROM order_products
    UNION ALL SELECT o.order_id, sales FROM accepted_items JOIN new_orders o USING (seq)
)
SELECT s.name AS segment, count(DISTINCT c.id) AS customers,
       count(DISTINCT o.order_id) AS orders_count, count(l.order_id) AS month_lines,
       round(coalesce(sum(sales), 0), 2) AS month_sales
FROM orders_after o
JOIN customers_after c ON c.id = o.customer_id JOIN segments_after s ON s.id = c.segment_id
LEFT JOIN lines_after l
  ON l.order_id = if(strftime(order_date, '%Y-%m') = '2025-12', o.order_id, NULL)
GROUP BY ALL
"""

INGEST_OVERRIDES = f"""
WITH {GEOGRAPHY_CTE}, {CUSTOMER_SEGMENTS_CTE},
compared AS (
    SELECT seq,
           unnest(['state_name', 'country_name', 'market_name', 'customer_name', 'segment_name'])
               AS field,
           unnest([r.state_name, r.country_name, r.market_name, r.customer_name, r.segment_name])
               AS supplied,
           unnest([p.state_name, p.country_name, p.market_name, b.customer_name, b.segment])
               AS stored
    FROM order_requests r
    LEFT JOIN places p ON {key("p.city_name")} = {key("r.city_name")}
    LEFT JOIN buyers b USING (customer_id)
)
SELECT * FROM compared WHERE {key("supplied")} <> {key("stored")}
"""

EXPORT_ORDER_REQUESTS = f"""
WITH {GEOGRAPHY_CTE}, {CUSTOMER_SEGMENTS_CTE}, {CATALOGUE_CTE},
lists AS (
    SELECT order_id, list(struct_pack(
        category_name, sub_category_name, product_name,
        quantity, discount, sales, profit, shipping_cost
    ) ORDER BY id) AS items
    FROM order_products JOIN catalogue USING (product_id) GROUP BY order_id
)
SELECT o.id AS order_id, order_date, ship_date, m.name AS ship_mode_name, customer_id,
       customer_name, segment AS segment_name, market_name, country_name, state_name, city_name,
       postal_code, coalesce(items, []) AS items
FROM order_headers o JOIN buyers USING (customer_id) JOIN places USING (city_id)
JOIN order_lookups m ON m.table_name = 'ship_modes' AND m.id = o.ship_mode_id
LEFT JOIN lists ON lists.order_id = o.id
"""
