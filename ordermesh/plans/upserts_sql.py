"""DuckDB reference queries for the plans in ``upserts``."""

from ordermesh.plans.shared_sql import (
    ITEMS_CTE,
    STORED_ROWS_CTE,
    request_headers_sql,
    items,
    new_id,
    upsert_ctes,
    catalogue_upsert_ctes,
    geography_upsert_ctes,
)


def _mention_count_sql(table: str) -> str:
    return f"(SELECT count(*) FROM {table}_found WHERE {table}_id = t.id)"


_FLAT_TABLES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, name, id, is_new, {_mention_count_sql(table)} AS mentions"
    f" FROM {table}_after t"
    for table in ("markets", "segments", "ship_modes", "categories")
)

DIM_GET_OR_CREATE = f"""
WITH {STORED_ROWS_CTE}, {ITEMS_CTE},
{upsert_ctes("markets", "market_name", request_headers_sql("order_requests", "market_name"))},
{upsert_ctes("segments", "segment_name", request_headers_sql("order_requests", "segment_name"))},
{upsert_ctes("ship_modes", "ship_mode_name", request_headers_sql("order_requests", "ship_mode_name"))},
{upsert_ctes("categories", "category_name", items("all_items", "category_name"))}
{_FLAT_TABLES}
"""

_GEOGRAPHY_WITH_PARENTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, t.name, t.id, p.name AS parent_name, t.postal_code, t.is_new"
    f" FROM {table}_after t LEFT JOIN {parent}_after p ON p.id = t.parent_id"
    for table, parent in (
        ("countries", "markets"),
        ("states", "countries"),
        ("cities", "states"),
    )
)

GEO_GET_OR_CREATE = f"""
WITH {STORED_ROWS_CTE}, {geography_upsert_ctes("order_requests")}
{_GEOGRAPHY_WITH_PARENTS}
"""

GEO_GET_OR_CREATE_SCOPED = f"""
WITH {STORED_ROWS_CTE}, {geography_upsert_ctes("order_requests", scoped=True)}
SELECT ma.name AS market_name, co.name AS country_name, st.name AS state_name, t.name AS city_name,
       t.postal_code, t.is_new, {_mention_count_sql("cities")} AS requests
FROM cities_after t JOIN states_after st ON st.id = t.parent_id
LEFT JOIN countries_after co ON co.id = st.parent_id
LEFT JOIN markets_after ma ON ma.id = co.parent_id
"""

SUBCATEGORY_GET_OR_CREATE = f"""
WITH {STORED_ROWS_CTE}, {ITEMS_CTE},
{catalogue_upsert_ctes(items("all_items", "category_name", "sub_category_name"))}
SELECT c.name AS category_name, t.name, t.id, t.is_new, {_mention_count_sql("sub_categories")} AS mentions
FROM sub_categories_after t LEFT JOIN categories_after c ON c.id = t.parent_id
"""

PRODUCT_GET_OR_CREATE = f"""
WITH {STORED_ROWS_CTE}, {ITEMS_CTE},
{catalogue_upsert_ctes(items("all_items", "category_name", "sub_category_name", "product_name"))}
SELECT p.name, p.id, s.name AS sub_category_name, c.name AS category_name, p.is_new
FROM products_after p
JOIN sub_categories_after s ON s.id = p.parent_id
LEFT JOIN categories_after c ON c.id = s.parent_id
"""

CUSTOMER_GET_OR_CREATE = f"""
WITH {STORED_ROWS_CTE},
{upsert_ctes("segments", "segment_name", request_headers_sql("order_requests", "customer_name", "segment_name"))},
everyone AS (
    SELECT id AS given_id, NULL AS first_seq, name, segment_id FROM customers
    UNION ALL
    SELECT customer_id, seq, customer_name, segments_id
    FROM segments_found ANTI JOIN customers ON id = customer_id
    QUALIFY customer_id IS NULL OR seq = min(seq) OVER (PARTITION BY customer_id)
)
SELECT given_id, first_seq,
       coalesce(given_id, {new_id("customer_id", "'requests'", "first_seq")}) AS id,
       e.name, s.name AS segment_name
FROM everyone e JOIN segments_after s ON s.id = e.segment_id
"""
