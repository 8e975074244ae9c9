"""DuckDB SQL fragments shared by the plans' reference queries.

The queries read the input datasets as views of the same names. They favour simplicity over
scalability, so that they verify the Spark jobs independently instead of mirroring their logic.
"""


def key(column: str) -> str:
    """Build an expression that normalizes a name column of the order model for matching."""
    return f"lower(rtrim({column}, ' '))"


def new_id(namespace: str, *key_parts: str) -> str:
    """Build an expression that generates a deterministic UUID for a new row."""
    parts = ", ".join(f"length({part}::VARCHAR), {part}" for part in key_parts)
    digest = f"md5(concat_ws(':', '{namespace}', {parts}))"
    return rf"regexp_replace({digest}, '^(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})', '\1-\2-3\3-8\4-')"


def rounded_mean(grade_column: str) -> str:
    """Build SQL for the mean grade, rounded half up to two decimals using integer arithmetic."""
    doubled_total = f"sum((2 * {grade_column})::BIGINT)"
    count = f"count({grade_column})"
    return f"((100 * {doubled_total} + {count}) // (2 * {count}))::DOUBLE / 100"


# The ID of an order's yearly range partition.
RANGE_ID = "least(13, greatest(1, year(order_date) - 2018))::INTEGER"

# The union of all existing rows in the twelve model tables.
STORED_ROWS_CTE = """
stored AS (
    SELECT table_name, id, name, parent_id, NULL AS postal_code FROM order_lookups
    UNION ALL SELECT 'cities', id, name, state_id, postal_code FROM cities
    UNION ALL SELECT 'customers', id, name, segment_id, NULL FROM customers
    UNION ALL SELECT 'products', id, name, sub_category_id, NULL FROM products
    UNION ALL SELECT 'orders', id, NULL, NULL, NULL FROM order_headers
    UNION ALL SELECT 'order_products', id, NULL, NULL, NULL FROM order_products
)"""

GEOGRAPHY_CTE = """
places AS (
    SELECT ci.id AS city_id, ci.name AS city_name, ci.postal_code, st.name AS state_name,
           co.id AS country_id, co.name AS country_name, ma.name AS market_name
    FROM cities ci
    JOIN order_lookups st ON st.table_name = 'states' AND st.id = ci.state_id
    LEFT JOIN order_lookups co ON co.table_name = 'countries' AND co.id = st.parent_id
    LEFT JOIN order_lookups ma ON ma.table_name = 'markets' AND ma.id = co.parent_id
)"""

CATALOGUE_CTE = """
catalogue AS (
    SELECT p.id AS product_id, p.name AS product_name, s.id AS sub_category_id,
           s.name AS sub_category_name, c.id AS category_id, c.name AS category_name
    FROM products p
    JOIN order_lookups s ON s.table_name = 'sub_categories' AND s.id = p.sub_category_id
    LEFT JOIN order_lookups c ON c.table_name = 'categories' AND c.id = s.parent_id
)"""

CUSTOMER_SEGMENTS_CTE = """
buyers AS (
    SELECT c.id AS customer_id, c.name AS customer_name, s.name AS segment
    FROM customers c JOIN order_lookups s ON s.table_name = 'segments' AND s.id = c.segment_id
)"""

ITEMS_CTE = """
all_items AS (
    SELECT seq, position::INTEGER AS position, order_id, item.*
    FROM (
        SELECT seq, order_id, unnest(range(len(items))) AS position, unnest(items) AS item
        FROM order_requests
    )
)"""

# Tag each request with its rejection reason, if any, and select the accepted requests.
REQUEST_VALIDATION_CTES = f"""{ITEMS_CTE},
screened AS (
    SELECT r.*, CASE
        WHEN coalesce(len(items), 0) = 0 THEN 'empty_items'
        WHEN order_date IS NULL OR (c.id IS NULL AND customer_name IS NULL)
          OR (ship_mode_name || segment_name || market_name || country_name || state_name
              || city_name) IS NULL
          OR seq IN (
              SELECT seq FROM all_items
              WHERE (category_name || sub_category_name || product_name) IS NULL
                 OR quantity IS NULL OR sales IS NULL OR shipping_cost IS NULL
          ) THEN 'missing_value'
        WHEN length(postal_code) > 20 OR length(customer_name) > if(c.id IS NULL, 100, 200)
          OR greatest(length(ship_mode_name), length(segment_name), length(market_name),
                      length(country_name), length(state_name), length(city_name)) > 100
          OR seq IN (
              SELECT seq FROM all_items
              WHERE greatest(length(category_name), length(sub_category_name),
                             length(product_name)) > 100
          ) THEN 'too_long'
        WHEN seq IN (SELECT seq FROM all_items WHERE quantity < 0) THEN 'bad_quantity'
        WHEN seq IN (SELECT seq FROM all_items WHERE discount > 90) THEN 'bad_discount'
        WHEN seq IN (
            SELECT seq FROM all_items
            WHERE {key("product_name")} NOT IN (SELECT {key("name")} FROM products)
            GROUP BY seq, {key("product_name")}
            HAVING count(DISTINCT [{key("category_name")}, {key("sub_category_name")}]) > 1
        ) THEN 'product_conflict'
    END AS fault
    FROM order_requests r LEFT JOIN customers c ON c.id = r.customer_id
),
verdicts AS (
    SELECT *, coalesce(fault, CASE WHEN order_id IS NOT NULL AND (
        order_id IN (SELECT id FROM order_headers)
        OR seq > min(seq) FILTER (fault IS NULL) OVER (PARTITION BY order_id)
    ) THEN 'duplicate_order' END) AS reason
    FROM screened
),
accepted AS (SELECT * FROM verdicts WHERE reason IS NULL),
accepted_items AS (SELECT * FROM all_items WHERE seq IN (SELECT seq FROM accepted))"""


def upsert_ctes(
    table: str,
    name_column: str,
    source: str,
    parent: str | None = None,
    scoped: bool = False,
) -> str:
    """Build two CTEs: the table after a get-or-create, and the source rows with resolved IDs.

    ``<table>_after`` has ``id``, ``name``, ``parent_id``, ``postal_code`` and ``is_new``, and
    ``<table>_found`` has the source's columns and ``<table>_id``. Requires ``STORED_ROWS_CTE``.

    Args:
        source: a relation with ``seq``, ``position``, ``postal_code`` and the column specified by
            ``name_column``.
        parent: the parent table; the source must include its ``<parent>_id`` column.
        scoped: whether a name matches only under the same parent.
    """
    parent_id = f"o.{parent}_id" if parent else "NULL::VARCHAR"
    scope = parent_id if scoped else "NULL"
    scope_condition = f"AND t.parent_id = {parent_id}" if scoped else ""
    join_condition = f"{key('t.name')} = {key(f'o.{name_column}')} {scope_condition}"
    key_path = f"length({parent}_path) || ':' || {parent}_path || " if scoped else ""
    key_path = f"({key_path}{key(name_column)})"
    return f"""
{table}_after AS (
    SELECT id, name, parent_id, postal_code, false AS is_new
    FROM stored WHERE table_name = '{table}'
    UNION ALL
    SELECT {new_id("dimension", repr(table), key_path)}, {name_column}, {parent_id},
           if('{table}' = 'cities', postal_code, NULL), true
    FROM {source} o
    WHERE NOT EXISTS (SELECT 1 FROM stored t WHERE t.table_name = '{table}' AND {join_condition})
    QUALIFY row_number() OVER (PARTITION BY {key(name_column)}, {scope} ORDER BY seq, position) = 1
),
{table}_found AS (
    SELECT o.*, t.id AS {table}_id, {key_path} AS {table}_path
    FROM {source} o JOIN {table}_after t ON {join_condition}
)"""


def request_headers_sql(source: str, *required_columns: str) -> str:
    """Build an ``upsert_ctes`` source from requests whose required columns are non-null."""
    return f"(SELECT *, 0 AS position FROM {source} WHERE {_not_null_predicate(required_columns)})"


def items(source: str, *required_columns: str) -> str:
    """Build an ``upsert_ctes`` source from items whose required columns are non-null."""
    return f"(SELECT *, NULL::VARCHAR AS postal_code FROM {source} WHERE {_not_null_predicate(required_columns)})"


def geography_upsert_ctes(requests: str, scoped: bool = False) -> str:
    """Build the upsert CTEs for markets, countries, states and cities."""
    source = request_headers_sql(
        requests, "market_name", "country_name", "state_name", "city_name"
    )
    return ",".join(
        [
            upsert_ctes("markets", "market_name", source),
            upsert_ctes(
                "countries", "country_name", "markets_found", "markets", scoped
            ),
            upsert_ctes("states", "state_name", "countries_found", "countries", scoped),
            upsert_ctes("cities", "city_name", "states_found", "states", scoped),
        ]
    )


def catalogue_upsert_ctes(source: str) -> str:
    """Build the upsert CTEs for categories, sub-categories and products."""
    return ",".join(
        [
            upsert_ctes("categories", "category_name", source),
            upsert_ctes(
                "sub_categories",
                "sub_category_name",
                "categories_found",
                "categories",
                True,
            ),
            upsert_ctes(
                "products", "product_name", "sub_categories_found", "sub_categories"
            ),
        ]
    )


def _not_null_predicate(columns: tuple[str, ...]) -> str:
    return " AND ".join(["true", *(f"{column} IS NOT NULL" for column in columns)])


def edges(rel_type: str) -> str:
    """Build a subquery for the stored edges of one relationship type."""
    return f"(SELECT src, dst FROM graph_edges WHERE rel_type = '{rel_type}')"


ALL_NODES_CTE = """
all_nodes AS (
    SELECT node_id, label FROM graph_nodes UNION ALL SELECT node_id, label FROM graph_units
)"""

EDGE_TYPES_CTE = """
edge_types (rel_type, src_label, dst_label) AS (VALUES
    ('belongs_to', 'programme', 'faculty'), ('studies', 'student', 'programme'),
    ('teaches', 'lecturer', 'course'), ('group_of', 'class_group', 'course'),
    ('attends', 'student', 'class_group'), ('exam_of', 'exam', 'course'),
    ('for_exam', 'grade', 'exam'), ('earned', 'student', 'grade'), ('wrote', 'author', 'book'),
    ('published', 'publisher', 'book'), ('held_at', 'book', 'library'),
    ('borrowed', 'student', 'book'), ('recommended_for', 'book', 'course')
)"""

# Valid feed rows whose edge does not yet exist in the graph.
NEW_FEED_ROWS_CTES = f"""{ALL_NODES_CTE}, {EDGE_TYPES_CTE},
new_feed_rows AS (
    SELECT f.* FROM graph_edge_feed f
    JOIN edge_types t ON t.rel_type = f.rel_type
    JOIN all_nodes s ON s.node_id = f.src AND s.label = t.src_label
    JOIN all_nodes d ON d.node_id = f.dst AND d.label = t.dst_label
    ANTI JOIN graph_edges e ON (e.rel_type, e.src, e.dst) = (f.rel_type, f.src, f.dst)
)"""

STUDENT_AVERAGES_CTE = f"""
students AS (
    SELECT s.node_id, s.first_name, s.last_name, s.study_year, count(g.grade_value) AS grades,
           coalesce({rounded_mean("g.grade_value")}, any_value(s.carried_avg)) AS avg_grade
    FROM graph_nodes s
    LEFT JOIN {edges("earned")} e ON e.src = s.node_id
    LEFT JOIN graph_nodes g ON g.node_id = e.dst
    WHERE s.label = 'student'
    GROUP BY ALL
)"""

AUTHOR_LINKS_CTE = """
author_links AS (
    SELECT l.node_id AS src, a.node_id AS dst
    FROM graph_nodes l JOIN graph_nodes a USING (last_name)
    WHERE l.label = 'lecturer' AND a.label = 'author'
)"""

CLASSMATES_CTE = f"""
classmates AS (
    SELECT DISTINCT a.src, b.src AS dst
    FROM {edges("attends")} a JOIN {edges("attends")} b ON a.dst = b.dst AND a.src < b.src
)"""

COURSES_TAKEN_CTE = f"""
courses_taken AS (
    SELECT DISTINCT a.src AS student_id, g.dst AS course_id
    FROM {edges("attends")} a JOIN {edges("group_of")} g ON g.src = a.dst
)"""
