"""DuckDB reference queries for the non-random plans in ``graph_building``."""

from ordermesh.plans.shared_sql import (
    ALL_NODES_CTE,
    AUTHOR_LINKS_CTE,
    CLASSMATES_CTE,
    EDGE_TYPES_CTE,
    ITEMS_CTE,
    NEW_FEED_ROWS_CTES,
    STUDENT_AVERAGES_CTE,
)

_LABELS = f"""{ALL_NODES_CTE}, {EDGE_TYPES_CTE},
node_labels (label) AS (
    SELECT src_label FROM edge_types UNION SELECT dst_label FROM edge_types
    UNION SELECT 'publication'
)"""

GRAPH_BUILD = f"""
WITH {_LABELS}, {STUDENT_AVERAGES_CTE}, {AUTHOR_LINKS_CTE}, {CLASSMATES_CTE}
SELECT 'node' AS kind, label AS name, count(node_id) AS n
FROM node_labels LEFT JOIN all_nodes USING (label) GROUP BY ALL
UNION ALL
SELECT 'edge', rel_type, count(src) FROM edge_types LEFT JOIN graph_edges USING (rel_type)
GROUP BY ALL
UNION ALL SELECT 'edge', 'is_author', count(*) FROM author_links
UNION ALL SELECT 'edge', 'classmate', count(*) FROM classmates
UNION ALL SELECT 'property', 'avg_grade', count(avg_grade) FROM students
"""

GRAPH_STUDENT_AVERAGE = (
    f"WITH {STUDENT_AVERAGES_CTE} SELECT node_id, grades, avg_grade FROM students"
)

GRAPH_LINK_AUTHORS = f"WITH {AUTHOR_LINKS_CTE} SELECT * FROM author_links"

GRAPH_CLASSMATES = f"WITH {CLASSMATES_CTE} SELECT * FROM classmates"

GRAPH_MERGE_EDGES = f"""
WITH {NEW_FEED_ROWS_CTES}
SELECT rel_type, src, dst, count(*) AS copies, false AS is_new FROM graph_edges GROUP BY ALL
UNION ALL SELECT DISTINCT rel_type, src, dst, 1, true FROM new_feed_rows
"""

GRAPH_DETACH_DELETE = f"""
WITH {_LABELS},
deleted AS (
    SELECT node_id FROM graph_nodes
    WHERE (label = 'student' AND study_year = 3) OR (label = 'book' AND pub_year < 2005)
),
fates AS (
    SELECT 'node' AS kind, label AS name, node_id AS present, node_id IN (FROM deleted) AS gone
    FROM node_labels LEFT JOIN all_nodes USING (label)
    UNION ALL
    SELECT 'edge', rel_type, src, src IN (FROM deleted) OR dst IN (FROM deleted)
    FROM edge_types LEFT JOIN graph_edges USING (rel_type)
)
SELECT kind, name, count(present) FILTER (gone) AS removed,
       count(present) FILTER (NOT gone) AS remaining
FROM fates GROUP BY ALL
"""

GRAPH_NODES_FROM_LIST = f"""
WITH {ITEMS_CTE}
SELECT row_number() OVER (ORDER BY seq, position) AS id, seq, product_name AS name,
       category_name || ' / ' || sub_category_name AS category_path
FROM all_items
"""
