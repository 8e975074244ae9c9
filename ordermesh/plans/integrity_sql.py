"""DuckDB reference queries for the plans in ``integrity``."""

from ordermesh.model.orders import TABLES
from ordermesh.plans.shared_sql import STORED_ROWS_CTE, key

_IS_DIMENSION_TABLE = "table_name NOT IN ('orders', 'order_products')"

CHECK_NOT_NULL = f"""
SELECT seq, column_name, table_name FROM (
    SELECT seq, table_name, unnest(
        [if(id IS NULL, 'id', NULL), if({_IS_DIMENSION_TABLE} AND name IS NULL, 'name', NULL)] || CASE
            WHEN table_name = 'orders' THEN [
                if(order_date IS NULL, 'order_date', NULL),
                if(ship_mode_id IS NULL, 'ship_mode_id', NULL),
                if(customer_id IS NULL, 'customer_id', NULL),
                if(city_id IS NULL, 'city_id', NULL)]
            WHEN table_name = 'order_products' THEN [
                if(order_id IS NULL, 'order_id', NULL),
                if(product_id IS NULL, 'product_id', NULL),
                if(quantity IS NULL, 'quantity', NULL),
                if(shipping_cost IS NULL, 'shipping_cost', NULL)]
            WHEN table_name IN ('markets', 'segments', 'ship_modes', 'categories') THEN []
            ELSE [if(parent_id IS NULL, 'parent_id', NULL)]
        END) AS column_name
    FROM staged_rows
) WHERE column_name IS NOT NULL
"""

CHECK_LENGTH = f"""
SELECT seq, 'name' AS column_name, table_name, length(name)::INTEGER AS actual_length
FROM staged_rows WHERE {_IS_DIMENSION_TABLE} AND length(name) > 100
UNION ALL
SELECT seq, 'postal_code', table_name, length(postal_code)::INTEGER
FROM staged_rows WHERE table_name = 'cities' AND length(postal_code) > 100
"""

CHECK_PREDICATE = """
SELECT seq, 'quantity' AS rule, id, quantity::DOUBLE AS bad_value
FROM staged_rows WHERE table_name = 'order_products' AND quantity < 0
UNION ALL
SELECT seq, 'discount', id, discount
FROM staged_rows WHERE table_name = 'order_products' AND discount > 90
"""

CHECK_PRIMARY_KEY = f"""
WITH {STORED_ROWS_CTE}
SELECT table_name, id, if(id IS NULL, 'null', 'repeated') AS problem,
       count(*) - count(seq) AS stored_count, count(seq) AS staged_count, min(seq) AS first_seq
FROM (SELECT table_name, id, seq FROM staged_rows UNION ALL SELECT table_name, id, NULL FROM stored)
GROUP BY table_name, id HAVING id IS NULL OR count(*) > 1
"""

CHECK_UNIQUE = f"""
SELECT {key("name")} AS name_key, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       min(stored_id) AS stored_id
FROM (
    SELECT name, id, id AS stored_id FROM products
    UNION ALL SELECT name, id, NULL FROM staged_rows WHERE table_name = 'products'
) WHERE name IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

_FOREIGN_KEY_CTES = """
relationships (table_name, column_name, parent_table) AS (VALUES
    ('countries', 'parent_id', 'markets'), ('states', 'parent_id', 'countries'),
    ('cities', 'parent_id', 'states'), ('customers', 'parent_id', 'segments'),
    ('sub_categories', 'parent_id', 'categories'), ('products', 'parent_id', 'sub_categories'),
    ('orders', 'ship_mode_id', 'ship_modes'), ('orders', 'customer_id', 'customers'),
    ('orders', 'city_id', 'cities'), ('order_products', 'order_id', 'orders'),
    ('order_products', 'product_id', 'products')
),
refs AS (
    SELECT seq, column_name, table_name, parent_table, target
    FROM (
        FROM staged_rows UNPIVOT (target FOR column_name IN (
            parent_id, ship_mode_id, customer_id, city_id, order_id, product_id
        ))
    ) JOIN relationships USING (table_name, column_name)
)"""

CHECK_FOREIGN_KEY = f"""
WITH {STORED_ROWS_CTE}, {_FOREIGN_KEY_CTES},
offered AS (SELECT table_name, id FROM stored UNION ALL SELECT table_name, id FROM staged_rows)
SELECT seq, column_name, r.table_name, parent_table, target AS missing_id
FROM refs r ANTI JOIN offered o ON o.table_name = parent_table AND o.id = target
"""

CHECK_NONEMPTY_ORDER = """
SELECT 'request' AS origin, seq, order_id FROM order_requests WHERE coalesce(len(items), 0) = 0
UNION ALL
SELECT 'store', NULL, id FROM order_headers WHERE id NOT IN (SELECT order_id FROM order_products)
"""


def _outcome_ctes(table: str) -> str:
    parent_keys_sql = "SELECT table_name, id FROM stored" + "".join(
        f" UNION ALL SELECT table_name, id FROM {parent}_judged WHERE outcome = 'appended'"
        for parent in TABLES[table].references.values()
    )
    return f"""
{table}_screened AS (
    SELECT seq, table_name, id, name, CASE
        WHEN seq IN (SELECT seq FROM missing) THEN 'missing_value'
        WHEN seq IN (SELECT seq FROM overlong) THEN 'too_long'
        WHEN seq IN (SELECT seq FROM out_of_range) THEN 'bad_value'
        WHEN seq IN (
            SELECT seq FROM refs r
            ANTI JOIN ({parent_keys_sql}) p ON p.table_name = parent_table AND p.id = target
        ) THEN 'orphan'
    END AS fault
    FROM staged_rows WHERE table_name = '{table}'
),
{table}_keyed AS (
    SELECT *, coalesce(fault, CASE
        WHEN id IN (SELECT id FROM stored WHERE table_name = '{table}')
          OR seq > min(seq) FILTER (fault IS NULL) OVER (PARTITION BY id) THEN 'duplicate_id'
    END) AS refusal
    FROM {table}_screened
),
{table}_judged AS MATERIALIZED (
    SELECT seq, table_name, id, coalesce(refusal, CASE WHEN table_name = 'products' AND (
        {key("name")} IN (SELECT {key("name")} FROM products)
        OR seq > min(seq) FILTER (refusal IS NULL) OVER (PARTITION BY {key("name")})
    ) THEN 'duplicate_name' ELSE 'appended' END) AS outcome
    FROM {table}_keyed
)"""


APPEND_STAGED_ROWS = f"""
WITH {STORED_ROWS_CTE}, {_FOREIGN_KEY_CTES},
missing AS ({CHECK_NOT_NULL}), overlong AS ({CHECK_LENGTH}), out_of_range AS ({CHECK_PREDICATE}),
{",".join(map(_outcome_ctes, TABLES))}
{" UNION ALL ".join(f"SELECT seq, table_name, outcome FROM {table}_judged" for table in TABLES)}
"""
