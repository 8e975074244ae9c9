"""DuckDB reference queries for the plans in ``graph_reports``.

Connected components and shortest paths iterate until convergence and have no query here; the tests
compare them with a plain graph search instead.
"""

from ordermesh.plans.shared_sql import (
    ALL_NODES_CTE,
    AUTHOR_LINKS_CTE,
    CLASSMATES_CTE,
    COURSES_TAKEN_CTE,
    EDGE_TYPES_CTE,
    STUDENT_AVERAGES_CTE,
    edges,
    rounded_mean,
)

GRAPH_COURSE_AVERAGE = f"""
SELECT row_number() OVER (ORDER BY avg_grade DESC NULLS FIRST, course NULLS LAST)::INTEGER
           AS position, *
FROM (
    SELECT c.name AS course, {rounded_mean("g.grade_value")} AS avg_grade
    FROM graph_nodes g JOIN {edges("for_exam")} f ON f.src = g.node_id
    JOIN {edges("exam_of")} e ON e.src = f.dst JOIN graph_nodes c ON c.node_id = e.dst
    GROUP BY ALL
) QUALIFY position <= 10
"""

GRAPH_TOP_STUDENTS = f"""
WITH {STUDENT_AVERAGES_CTE}
SELECT ranking, row_number() OVER (
           PARTITION BY ranking
           ORDER BY avg_grade DESC NULLS FIRST, first_name NULLS LAST, last_name NULLS LAST
       )::INTEGER AS position, first_name, last_name, avg_grade
FROM (
    SELECT 'all' AS ranking, * FROM students
    UNION ALL SELECT 'graded', * FROM students WHERE avg_grade IS NOT NULL
) QUALIFY position <= 10
"""

GRAPH_PROGRAMME_RANKING = f"""
WITH {STUDENT_AVERAGES_CTE}
SELECT dst AS programme_id, src AS student_id, study_year, avg_grade,
       rank() OVER (PARTITION BY dst, study_year ORDER BY avg_grade DESC)::INTEGER AS place,
       count(*) OVER (PARTITION BY dst, study_year) AS cohort_size
FROM (SELECT DISTINCT * FROM {edges("studies")}) JOIN students ON node_id = src
WHERE avg_grade IS NOT NULL QUALIFY place <= 10
"""

GRAPH_LECTURER_REACH = f"""
WITH {COURSES_TAKEN_CTE}
SELECT row_number() OVER (
           ORDER BY students DESC, first_name NULLS LAST, last_name NULLS LAST
       )::INTEGER AS position, *
FROM (
    SELECT first_name, last_name, count(DISTINCT student_id) AS students
    FROM graph_nodes JOIN {edges("teaches")} ON src = node_id JOIN courses_taken ON course_id = dst
    GROUP BY ALL
) QUALIFY position <= 10
"""

GRAPH_ENROLMENT_UNION = f"""
SELECT 'programme' AS kind, name, count(*) AS n
FROM {edges("studies")} JOIN graph_units ON node_id = dst GROUP BY ALL
UNION ALL
SELECT 'faculty', name, count(*)
FROM {edges("studies")} s JOIN {edges("belongs_to")} b ON b.src = s.dst
JOIN graph_units ON node_id = b.dst GROUP BY ALL
"""

GRAPH_PROGRAMME_BOOKS = f"""
SELECT name AS programme, count(DISTINCT b.dst) AS books
FROM graph_units JOIN {edges("studies")} s ON s.dst = node_id
JOIN {edges("borrowed")} b ON b.src = s.src
WHERE name = 'Informatics' GROUP BY name
"""

GRAPH_OWN_BOOKS = f"""
WITH {AUTHOR_LINKS_CTE}
SELECT l.first_name, l.last_name, list_sort(list_distinct(list(b.title))) AS titles
FROM graph_nodes l JOIN author_links a ON a.src = l.node_id
JOIN {edges("wrote")} w ON w.src = a.dst JOIN graph_nodes b ON b.node_id = w.dst
JOIN {edges("recommended_for")} r ON r.src = b.node_id
JOIN {edges("teaches")} t ON t.src = l.node_id AND t.dst = r.dst
GROUP BY ALL
"""

GRAPH_BOOK_ACTIVITY_UNION = f"""
WITH {AUTHOR_LINKS_CTE}
SELECT kind, first_name || ' ' || last_name AS name, count(*) AS n
FROM (
    SELECT 'student' AS kind, src FROM {edges("borrowed")}
    UNION ALL SELECT 'lecturer', a.src FROM author_links a JOIN {edges("wrote")} w ON w.src = a.dst
) JOIN graph_nodes ON node_id = src AND label = kind GROUP BY 1, 2
"""

GRAPH_BOOK_DEMAND = f"""
WITH {COURSES_TAKEN_CTE},
books AS (
    SELECT node_id AS book_id, title, copies,
           (SELECT count(DISTINCT dst) FROM {edges("held_at")} WHERE src = node_id) AS libraries,
           (SELECT count(*) FROM {edges("borrowed")} WHERE dst = node_id) AS loans,
           (SELECT count(DISTINCT src) FROM {edges("borrowed")} WHERE dst = node_id) AS borrowers,
           (SELECT count(DISTINCT student_id)
            FROM {edges("recommended_for")} JOIN courses_taken ON course_id = dst
            WHERE src = node_id) AS assigned_students
    FROM graph_nodes WHERE label = 'book'
)
SELECT *, if(copies > 0, assigned_students / copies, NULL) AS students_per_copy FROM books
"""

GRAPH_READING_GAPS = f"""
WITH {COURSES_TAKEN_CTE}
SELECT student_id, course_id, count(DISTINCT r.src) AS recommended,
       list_sort(list(DISTINCT r.src) FILTER (b.src IS NULL)) AS missing_books
FROM courses_taken JOIN {edges("recommended_for")} r ON r.dst = course_id
LEFT JOIN {edges("borrowed")} b ON b.src = student_id AND b.dst = r.src
GROUP BY ALL HAVING bool_or(b.src IS NULL)
"""

_EDGE_ENDPOINTS = f"""{ALL_NODES_CTE},
edge_ends AS (
    SELECT src AS node_id, 'out' AS direction, rel_type, dst AS neighbour_id FROM graph_edges
    UNION ALL SELECT dst, 'in', rel_type, src FROM graph_edges
)"""

GRAPH_NEIGHBOURS = f"""
WITH {_EDGE_ENDPOINTS}
SELECT e.*, n.label AS neighbour_label, count(*) AS edges
FROM edge_ends e JOIN graph_nodes b USING (node_id) JOIN all_nodes n ON n.node_id = neighbour_id
WHERE b.label = 'book' AND b.pub_year = 2024 GROUP BY ALL
"""

GRAPH_DEGREE_PROFILE = f"""
WITH {_EDGE_ENDPOINTS}, {EDGE_TYPES_CTE},
roles AS (
    SELECT rel_type, 'out' AS direction, src_label AS label FROM edge_types
    UNION ALL SELECT rel_type, 'in', dst_label FROM edge_types
),
degrees AS (
    SELECT rel_type, direction, node_id, count(DISTINCT neighbour_id) AS degree,
           count(neighbour_id) AS edges
    FROM roles JOIN all_nodes USING (label) LEFT JOIN edge_ends USING (rel_type, direction, node_id)
    GROUP BY ALL
)
SELECT rel_type, direction, degree, count(*) AS nodes, sum(edges)::BIGINT AS edges
FROM degrees GROUP BY ALL
"""

GRAPH_EDGE_DENSITY = f"""
WITH {ALL_NODES_CTE}, {EDGE_TYPES_CTE}
SELECT *, linked_pairs / nullif(sources * targets, 0) AS density FROM (
    SELECT rel_type,
           (SELECT count(*) FROM all_nodes WHERE label = src_label) AS sources,
           (SELECT count(*) FROM all_nodes WHERE label = dst_label) AS targets,
           (SELECT count(DISTINCT (src, dst)) FROM graph_edges e WHERE e.rel_type = t.rel_type)
               AS linked_pairs
    FROM edge_types t
)
"""

_LABEL_PROPAGATION_CTES = ",".join(f"""
labels_{iteration + 1} AS MATERIALIZED (
    SELECT src AS node_id, community FROM voters JOIN labels_{iteration} l ON l.node_id = dst
    GROUP BY src, community
    QUALIFY row_number() OVER (PARTITION BY src ORDER BY count(*) DESC, community) = 1
)""" for iteration in range(5))

CLASSMATE_COMMUNITIES = f"""
WITH {CLASSMATES_CTE},
labels_0 AS (SELECT node_id, node_id AS community FROM graph_nodes WHERE label = 'student'),
voters AS MATERIALIZED (
    FROM (FROM classmates UNION ALL SELECT dst, src FROM classmates UNION ALL FROM labels_0)
    WHERE src IN (SELECT node_id FROM labels_0)
), {_LABEL_PROPAGATION_CTES}
SELECT *, count(*) OVER (PARTITION BY community) AS size FROM labels_5
"""

_PAGERANK_CTES = ",".join(f"""
scores_{iteration + 1} AS MATERIALIZED (
    SELECT src AS node_id, count(*) AS links, 0.15 + 0.85 * sum(s.score / s.links) AS score
    FROM network JOIN scores_{iteration} s ON s.node_id = dst GROUP BY src
)""" for iteration in range(20))

BOOK_PAGERANK = f"""
WITH directed AS (
    SELECT src, dst FROM graph_edges WHERE rel_type IN ('borrowed', 'wrote', 'recommended_for')
),
network AS MATERIALIZED (FROM directed UNION SELECT dst, src FROM directed),
scores_0 AS (
    SELECT src AS node_id, count(*) AS links, 1::DOUBLE AS score FROM network GROUP BY src
), {_PAGERANK_CTES}
SELECT node_id AS book_id, title, coalesce(links, 0) AS links, coalesce(score, 0.15) AS score
FROM graph_nodes LEFT JOIN scores_20 USING (node_id) WHERE label = 'book'
"""

GRAPH_STUDENT_TRANSCRIPTS = f"""
WITH results AS (
    SELECT s.node_id AS student_id, c.node_id AS course_id, c.name AS course, c.ects,
           count(DISTINCT g.node_id) AS grades, max(g.grade_value) AS best_grade,
           max(x.exam_date) AS last_exam_date, max(g.grade_value) >= 3 AS passed
    FROM graph_nodes s
    JOIN {edges("earned")} e ON e.src = s.node_id JOIN graph_nodes g ON g.node_id = e.dst
    JOIN {edges("for_exam")} f ON f.src = g.node_id JOIN graph_nodes x ON x.node_id = f.dst
    JOIN {edges("exam_of")} o ON o.src = x.node_id JOIN graph_nodes c ON c.node_id = o.dst
    WHERE [s.label, g.label, x.label, c.label] = ['student', 'grade', 'exam', 'course']
      AND g.grade_value IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(sum(ects) FILTER (passed) OVER own, 0)::BIGINT AS student_ects,
       sum(best_grade * ects) FILTER (ects > 0) OVER own / sum(ects) FILTER (ects > 0) OVER own
           AS student_avg
FROM results WINDOW own AS (PARTITION BY student_id)
"""
