"""Student transcripts: per-course results, credits and a weighted average."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.model.graph import PASS_MARK, Graph
from ordermesh.operators.joins import join_aggregate
from ordermesh.sources.scratch import Scratch


def course_results(graph: Graph) -> DataFrame:
    """Aggregate non-null exam grades per student and course.

    ``grades`` counts distinct grade nodes, ``best_grade`` determines ``passed``, and
    ``last_exam_date`` is the student's latest exam date in the course. Grades are deduplicated per
    course before joining to students, so multiple exams or parallel edges do not inflate counts.
    """
    exam_dates = graph.properties("exam", "exam_date")
    course_exams = graph.hop("exam_of").distinct().join(exam_dates, "exam_id")
    course_grades = (
        graph.hop("for_exam")
        .join(course_exams, "exam_id")
        .groupBy("grade_id", "course_id")
        .agg(F.max("exam_date").alias("exam_date"))
        .join(graph.properties("grade", "grade_value").dropna(), "grade_id")
    )
    return (
        graph.hop("earned")
        .distinct()
        .join(course_grades, "grade_id")
        .groupBy("student_id", "course_id")
        .agg(
            F.count("*").alias("grades"),
            F.max("grade_value").alias("best_grade"),
            F.max("exam_date").alias("last_exam_date"),
        )
        .join(graph.properties("student"), "student_id", "left_semi")
        .join(graph.properties("course", "name AS course", "ects"), "course_id")
        .select(
            *("student_id", "course_id", "course", "ects"),
            *("grades", "best_grade", "last_exam_date"),
            (F.col("best_grade") >= PASS_MARK).alias("passed"),
        )
    )


def transcripts(graph: Graph, scratch: Scratch) -> DataFrame:
    """Return ``course_results`` with two student-level aggregates added to every row.

    ``student_ects`` sums the credits of passed courses. ``student_avg`` is the unrounded,
    credit-weighted mean of the best grades, including failed courses, or null if none has credits.
    """
    results = scratch.keep(course_results(graph))
    ects = F.col("ects")
    earned_ects = F.when(F.col("passed"), ects)
    weight = F.when(ects > 0, ects)
    totals = results.groupBy("student_id").agg(
        F.coalesce(F.sum(earned_ects), F.lit(0)).alias("student_ects"),
        (F.sum(weight * F.col("best_grade")) / F.sum(weight)).alias("student_avg"),
    )
    return join_aggregate(results, totals, "student_id")
