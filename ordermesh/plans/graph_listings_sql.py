"""DuckDB reference queries for the plans in ``graph_listings``."""

from ordermesh.plans.shared_sql import COURSES_TAKEN_CTE, edges, rounded_mean

STUDENTS_OF_YEAR = """
SELECT node_id, first_name, last_name, study_year, carried_avg
FROM graph_nodes WHERE label = 'student' AND study_year = 1
"""

LOANS_BY_BOOK = f"SELECT b.dst AS src, b.src AS dst FROM {edges('borrowed')} b"

STUDENT_FACULTIES = f"""
SELECT s.src AS student_id, s.dst AS programme_id, b.dst AS faculty_id
FROM {edges("studies")} s JOIN {edges("belongs_to")} b ON b.src = s.dst
"""

COURSE_READING = f"""
WITH {COURSES_TAKEN_CTE}
SELECT DISTINCT student_id, course_id, b.dst AS book_id
FROM courses_taken JOIN {edges("borrowed")} b ON b.src = student_id
JOIN {edges("recommended_for")} r ON r.src = b.dst AND r.dst = course_id
"""

EXAM_AVERAGES = f"""
SELECT dst AS exam_id, avg(grade_value) AS avg_grade
FROM {edges("for_exam")} JOIN graph_nodes ON node_id = src GROUP BY ALL
"""

EXAM_DAY_AVERAGES = f"""
SELECT e.exam_date, {rounded_mean("g.grade_value")} AS avg_grade
FROM {edges("for_exam")} JOIN graph_nodes g ON g.node_id = src JOIN graph_nodes e ON e.node_id = dst
GROUP BY ALL
"""

GROUP_SIZES = f"""
SELECT dst AS class_group_id, count(DISTINCT src) AS students FROM {edges("attends")} GROUP BY ALL
"""

BOOK_LOCATIONS = f"""
SELECT src AS book_id, list_sort(list(DISTINCT dst)) AS libraries
FROM {edges("held_at")} GROUP BY ALL
"""

BOOKS_IN_USE = f"""
SELECT dst AS book_id FROM {edges("borrowed")} UNION SELECT src FROM {edges("recommended_for")}
"""

STUDENT_CAPTIONS = """
SELECT node_id, first_name || ' ' || last_name || ', year ' || study_year AS caption
FROM graph_nodes WHERE label = 'student'
"""

STUDY_STAGES = """
SELECT node_id, CASE study_year
    WHEN 1 THEN 'first year' WHEN 2 THEN 'second year' WHEN 3 THEN 'final year'
END AS stage FROM graph_nodes WHERE label = 'student'
"""

MARKING_DEADLINES = """
SELECT node_id AS exam_id, exam_date, exam_date + 14 AS deadline
FROM graph_nodes WHERE label = 'exam'
"""

BOOK_DECADES = """
SELECT node_id AS book_id, pub_year, pub_year // 10 * 10 AS first_year, first_year + 9 AS last_year
FROM graph_nodes WHERE label = 'book'
"""

BOOK_COPIES = """
SELECT node_id AS book_id, unnest(generate_series(1, copies)) AS copy_number
FROM graph_nodes WHERE label = 'book'
"""
