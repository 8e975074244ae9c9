"""DuckDB SQL equivalents of the plans in ``workflows``.

The individual report queries are reused by shadowing their input views with CTEs of updated rows.
"""

from ordermesh.model.orders import TABLES
from ordermesh.plans import graph_reports_sql as on_graph
from ordermesh.plans import reports_sql as on_store
from ordermesh.plans import shared_sql as shared
from ordermesh.plans.graph_building_sql import GRAPH_CLASSMATES
from ordermesh.plans.ingestion_sql import LOADED_ORDERS
from ordermesh.plans.integrity_sql import APPEND_STAGED_ROWS
from ordermesh.sources.inputs import OWN_DATASETS

# Union of all twelve tables, using the staged-row schema.
_INPUT_ROWS = """
FROM order_lookups
UNION ALL BY NAME SELECT 'cities' AS table_name, * RENAME (state_id AS parent_id) FROM cities
UNION ALL BY NAME
SELECT 'customers' AS table_name, * RENAME (segment_id AS parent_id) FROM customers
UNION ALL BY NAME
SELECT 'products' AS table_name, * RENAME (sub_category_id AS parent_id) FROM products
UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM order_headers
UNION ALL BY NAME SELECT 'order_products' AS table_name, * FROM order_products
"""

_NEW_DIMENSION_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{table}' AS table_name, * EXCLUDE is_new FROM {table}_after WHERE is_new"
    for table in TABLES
    if table not in ("customers", "orders", "order_products")
)

# The same union after the order requests have been loaded.
_LOADED_ROWS = f"""
WITH {LOADED_ORDERS}, {shared.catalogue_upsert_ctes(shared.items("accepted_items"))}
{_INPUT_ROWS}
UNION ALL BY NAME {_NEW_DIMENSION_ROWS}
UNION ALL BY NAME
SELECT 'customers' AS table_name, * RENAME (segment_id AS parent_id)
FROM customers_after ANTI JOIN customers USING (id)
UNION ALL BY NAME
SELECT 'orders' AS table_name, order_id AS id, order_date, ship_date, customer_id,
       ship_modes_id AS ship_mode_id, cities_id AS city_id
FROM new_orders
UNION ALL BY NAME
SELECT 'order_products' AS table_name, o.order_id, products_id AS product_id, quantity, sales,
       profit, printf('%.28s%08x', {shared.new_id("line_id", "o.order_id")}, i.position) AS id
FROM products_found i JOIN new_orders o USING (seq)
"""


def _dataset_ctes(rows: str) -> str:
    """Build CTEs that shadow the six stored datasets using the unioned relation ``rows``."""
    ctes = [
        f"order_lookups AS (SELECT id, table_name, name, parent_id FROM {rows}"
        f" WHERE table_name NOT IN {tuple(OWN_DATASETS)})"
    ]
    for name, dataset in OWN_DATASETS.items():
        table = TABLES[name]
        columns = ", ".join(
            f"{table.shared_name(column)} AS {column}" for column in table.columns
        )
        ctes.append(
            f"{dataset} AS (SELECT {columns} FROM {rows} WHERE table_name = '{name}')"
        )
    return ", ".join(ctes)


STORE_REPORTS = f"""
WITH loaded AS MATERIALIZED ({_LOADED_ROWS})
SELECT report, order_id, order_date, ship_date, product_name, sales, quantity, profit,
       latest_product, latest_sales, customer_id, customer_name, segment, orders_count
FROM (
    WITH {_dataset_ctes("loaded")}
    SELECT 'orders_by_subcategory_country' AS report, *
    FROM ({on_store.ORDERS_BY_SUBCATEGORY_COUNTRY})
    UNION ALL BY NAME
    SELECT 'latest_lines_per_customer' AS report,
           * RENAME (product_name AS latest_product, sales AS latest_sales)
    FROM ({on_store.LATEST_LINES_PER_CUSTOMER})
    UNION ALL BY NAME
    SELECT 'month_orders' AS report, * FROM ({on_store.monthly_lines_sql(2025, 10)})
    UNION ALL BY NAME
    SELECT 'customers_with_orders' AS report, * FROM ({on_store.CUSTOMERS_WITH_ORDERS})
)
"""

GRAPH_REPORTS = f"""
WITH {shared.NEW_FEED_ROWS_CTES},
merged_edges AS MATERIALIZED (
    SELECT src, dst, rel_type FROM graph_edges
    UNION ALL SELECT DISTINCT src, dst, rel_type FROM new_feed_rows
)
SELECT report, kind, position, name, first_name, last_name, n, avg_grade, titles
FROM (
    WITH graph_edges AS (FROM merged_edges)
    SELECT 'graph_course_average' AS report, * RENAME (course AS name)
    FROM ({on_graph.GRAPH_COURSE_AVERAGE})
    UNION ALL BY NAME
    SELECT 'graph_top_students' AS report, * RENAME (ranking AS kind)
    FROM ({on_graph.GRAPH_TOP_STUDENTS})
    UNION ALL BY NAME
    SELECT 'graph_lecturer_reach' AS report, * RENAME (students AS n)
    FROM ({on_graph.GRAPH_LECTURER_REACH})
    UNION ALL BY NAME
    SELECT 'graph_enrolment_union' AS report, * FROM ({on_graph.GRAPH_ENROLMENT_UNION})
    UNION ALL BY NAME
    SELECT 'graph_programme_books' AS report, programme AS name, books AS n
    FROM ({on_graph.GRAPH_PROGRAMME_BOOKS})
    UNION ALL BY NAME
    SELECT 'graph_own_books' AS report, * FROM ({on_graph.GRAPH_OWN_BOOKS})
    UNION ALL BY NAME
    SELECT 'graph_book_activity_union' AS report, * FROM ({on_graph.GRAPH_BOOK_ACTIVITY_UNION})
    UNION ALL BY NAME
    SELECT 'graph_classmates' AS report, count(*) AS n FROM ({GRAPH_CLASSMATES})
)
"""

ARCHIVE_LATE_DELIVERY = f"""
WITH appended AS MATERIALIZED (
    FROM staged_rows
    WHERE seq IN (SELECT seq FROM ({APPEND_STAGED_ROWS}) WHERE outcome = 'appended')
),
all_orders AS (
    SELECT id, order_date, false AS added FROM order_headers
    UNION ALL SELECT id, order_date, true FROM appended WHERE table_name = 'orders'
),
all_lines AS (
    SELECT id, order_id, sales, false AS added FROM order_products
    UNION ALL SELECT id, order_id, sales, true FROM appended WHERE table_name = 'order_products'
)
SELECT cutoff, {shared.RANGE_ID} AS range_id,
       if(order_date < cutoff, 'archive', 'live') AS location,
       count(DISTINCT o.id) AS orders, count(l.id) AS lines,
       count(DISTINCT o.id) FILTER (o.added) AS orders_added,
       count(l.id) FILTER (l.added) AS lines_added, round(coalesce(sum(sales), 0), 2) AS sales
FROM (SELECT *, unnest([DATE '2024-01-01', DATE '2025-01-01']) AS cutoff FROM all_orders) o
LEFT JOIN all_lines l ON l.order_id = o.id
GROUP BY ALL
"""

STORE_LIFECYCLE = f"""
WITH received AS MATERIALIZED (
    SELECT *, epoch_us(received_at) < epoch_us(TIMESTAMP '2025-11-01') AS early FROM order_requests
),
created AS MATERIALIZED ({_INPUT_ROWS}),
loaded AS MATERIALIZED (
    WITH order_requests AS (FROM received WHERE early) FROM ({_LOADED_ROWS})
),
streamed AS MATERIALIZED (
    WITH {_dataset_ctes("loaded")}, order_requests AS (FROM received WHERE NOT early)
    FROM ({_LOADED_ROWS})
),
appended AS MATERIALIZED (
    WITH {_dataset_ctes("streamed")}
    FROM streamed UNION ALL BY NAME
    FROM staged_rows
    WHERE seq IN (SELECT seq FROM ({APPEND_STAGED_ROWS}) WHERE outcome = 'appended')
),
stages (stage, content, has_archive) AS (VALUES
    ('created', 1, false), ('loaded', 2, false), ('archived', 2, true),
    ('streamed', 3, true), ('appended', 4, true), ('compacted', 4, true)
),
contents AS (
    SELECT 1 AS content, * FROM created UNION ALL BY NAME SELECT 2 AS content, * FROM loaded
    UNION ALL BY NAME SELECT 3 AS content, * FROM streamed
    UNION ALL BY NAME SELECT 4 AS content, * FROM appended
),
counted AS (
    SELECT r.content, r.table_name, count(*) AS row_count, sum(r.sales) AS sales,
           count(*) FILTER (o.order_date < DATE '2025-01-01') AS old_rows
    FROM contents r LEFT JOIN (FROM contents WHERE table_name = 'orders') o
      ON o.content = r.content
     AND o.id = CASE r.table_name WHEN 'orders' THEN r.id WHEN 'order_products' THEN r.order_id END
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT content, 'customers_with_orders' AS table_name,
           count(DISTINCT customer_id) AS row_count, count(*) AS orders_count
    FROM contents c WHERE c.table_name = 'orders' GROUP BY content
)
SELECT stage, table_name, coalesce(row_count, 0) AS row_count,
       if(has_archive, coalesce(old_rows, 0), 0) AS archived_rows,
       if(table_name = 'order_products', round(coalesce(sales, 0), 2), NULL) AS sales,
       if(table_name = 'customers_with_orders', coalesce(orders_count, 0), NULL) AS orders_count
FROM (SELECT *, unnest({[*TABLES, "customers_with_orders"]}) AS table_name FROM stages)
LEFT JOIN counted USING (content, table_name)
"""

STORE_LOOKUPS = f"""
WITH loaded AS MATERIALIZED ({_LOADED_ROWS}), {shared.ITEMS_CTE},
asked (kind, lookup_key) AS (
    SELECT 'order', order_id FROM order_requests
    UNION SELECT 'customer', customer_id FROM order_requests
    UNION SELECT 'day', order_date::VARCHAR FROM order_requests
    UNION SELECT 'product', {shared.key("product_name")} FROM all_items
),
findable AS (
    WITH {_dataset_ctes("loaded")}
    SELECT o.id AS order_id, l.id AS line_id, order_date, sales, profit,
           unnest(['order', 'customer', 'day', 'product']) AS kind,
           unnest([o.id, customer_id, order_date::VARCHAR, {shared.key("p.name")}]) AS lookup_key
    FROM order_headers o
    LEFT JOIN order_products l ON l.order_id = o.id LEFT JOIN products p ON p.id = product_id
)
SELECT kind, lookup_key, count(DISTINCT order_id) AS orders, count(line_id) AS lines,
       max(order_date) AS last_order_date,
       round(sum(sales), 2) AS total_sales, round(sum(profit), 2) AS total_profit
FROM asked LEFT JOIN findable USING (kind, lookup_key) WHERE lookup_key IS NOT NULL GROUP BY ALL
"""

# Average grade and link count per student and lecturer in a fully rebuilt graph.
_GRAPH_METRICS = f"""
WITH {shared.STUDENT_AVERAGES_CTE}, {shared.AUTHOR_LINKS_CTE}, {shared.CLASSMATES_CTE},
links AS (
    SELECT unnest([src, dst]) AS node_id FROM classmates
    WHERE src IN (SELECT node_id FROM students) AND dst IN (SELECT node_id FROM students)
    UNION ALL SELECT src FROM author_links
)
SELECT n.node_id, label, avg_grade, count(links.node_id) AS links
FROM graph_nodes n LEFT JOIN students USING (node_id) LEFT JOIN links ON links.node_id = n.node_id
WHERE label IN ('student', 'lecturer') GROUP BY ALL
"""

GRAPH_RETRACT = f"""
WITH annulled AS (
    SELECT node_id FROM graph_nodes WHERE label = 'exam' AND exam_date >= DATE '2025-06-24'
),
gone AS (
    FROM annulled UNION
    SELECT node_id FROM graph_nodes
    WHERE label = 'student' AND study_year = 3 OR label = 'class_group' AND semester = 'autumn'
       OR label = 'author' AND node_id NOT IN (SELECT src FROM {shared.edges("wrote")})
       OR label = 'grade'
          AND node_id IN (SELECT src FROM {shared.edges("for_exam")} WHERE dst IN (FROM annulled))
),
nodes_left AS MATERIALIZED (FROM graph_nodes ANTI JOIN gone USING (node_id)),
edges_left AS MATERIALIZED (
    FROM graph_edges WHERE src NOT IN (FROM gone) AND dst NOT IN (FROM gone)
)
SELECT node_id, label, b.avg_grade AS avg_before, a.avg_grade AS avg_after,
       b.links AS links_before, a.links AS links_after
FROM ({_GRAPH_METRICS}) b
JOIN (
    WITH graph_nodes AS (FROM nodes_left), graph_edges AS (FROM edges_left) FROM ({_GRAPH_METRICS})
) a USING (node_id, label)
"""

STORE_CONVERSION = f"""
SELECT {shared.RANGE_ID} AS range_id, if(year(order_date) < 2023, 'archive', 'live') AS location,
       count(DISTINCT o.id) AS orders, count(l.id) AS lines,
       round(coalesce(sum(sales), 0), 2) AS sales,
       count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products
FROM order_headers o LEFT JOIN order_products l ON l.order_id = o.id GROUP BY ALL
"""
