"""Reports on students, courses and lecturers.

Unless a report says "distinct", it counts paths, so parallel edges multiply the count. Grouping by
name merges entities with the same name and treats null as its own group. Counts are aggregated at
each hop, so paths are never materialized.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.frames import union_all
from ordermesh.functions.numbers import rounded_mean
from ordermesh.functions.sketches import distinct_sketch, merged_estimate
from ordermesh.model.graph import Graph
from ordermesh.operators.graph.enrich import students_with_avg_grade
from ordermesh.operators.joins import join_aggregate
from ordermesh.operators.numbering import top_k
from ordermesh.operators.set_unions import union_sizes
from ordermesh.sources.scratch import Scratch


def course_students(graph: Graph) -> DataFrame:
    """Return distinct (``course_id``, ``student_id``) pairs for students attending a course."""
    return (
        graph.hop("attends")
        .join(graph.hop("group_of").distinct(), "class_group_id")
        .select("course_id", "student_id")
        .distinct()
    )


def course_averages(graph: Graph, k: int = 10) -> DataFrame:
    """Return the top ``k`` course names by average exam grade, with null averages first."""
    per_exam = (
        graph.hop("for_exam")
        .join(graph.properties("grade", "grade_value"), "grade_id")
        .groupBy("exam_id")
        .agg(
            F.sum("grade_value").alias("total"), F.count("grade_value").alias("grades")
        )
    )
    per_course = (
        join_aggregate(graph.hop("exam_of"), per_exam, "exam_id")
        .join(graph.properties("course", "name"), "course_id")
        .groupBy(F.col("name").alias("course"))
        .agg(rounded_mean(F.sum("total"), F.sum("grades")).alias("avg_grade"))
    )
    return top_k(
        per_course, k, [F.desc_nulls_first("avg_grade"), F.asc_nulls_last("course")]
    )


def top_students(graph: Graph, k: int = 10) -> DataFrame:
    """Return two rankings of the top ``k`` students by average grade, labelled by ``ranking``.

    ``all`` sorts null averages first; ``graded`` excludes them.
    """
    students = students_with_avg_grade(graph).select(
        "first_name", "last_name", "avg_grade"
    )
    rankings = {"all": students, "graded": students.filter(F.isnotnull("avg_grade"))}
    order = [F.desc_nulls_first("avg_grade"), *_name_sort_order()]
    return union_all(
        top_k(candidates, k, order).select(F.lit(ranking).alias("ranking"), "*")
        for ranking, candidates in rankings.items()
    )


def programme_ranking(graph: Graph, scratch: Scratch, max_rank: int = 10) -> DataFrame:
    """Return students ranked up to ``max_rank`` in each programme and year; ties share a rank.

    Cohorts are few and very large, and ties are unbounded. Ranks are therefore computed from
    student counts per average grade, then joined back to the students.
    """
    students = students_with_avg_grade(graph).filter(F.isnotnull("avg_grade"))
    cohort_students = scratch.keep(
        graph.hop("studies")
        .distinct()
        .join(students.withColumnRenamed("node_id", "student_id"), "student_id")
        .select(
            F.struct("programme_id", "study_year").alias("cohort"),
            "student_id",
            "avg_grade",
        )
    )
    grade_counts = cohort_students.groupBy("cohort", "avg_grade").agg(
        F.count("*").alias("tied")
    )
    cohort_sizes = grade_counts.groupBy("cohort").agg(
        F.sum("tied").alias("cohort_size")
    )
    rank_window = Window.partitionBy("cohort").orderBy(F.desc("avg_grade"))
    ranked_grades = (
        grade_counts.withColumn("level", F.row_number().over(rank_window))
        .filter(F.col("level") <= max_rank)
        .withColumn("place", F.sum("tied").over(rank_window) - F.col("tied") + 1)
        .filter(F.col("place") <= max_rank)
        .join(cohort_sizes, "cohort")
    )
    return cohort_students.join(ranked_grades, ["cohort", "avg_grade"]).select(
        "cohort.programme_id",
        "student_id",
        "cohort.study_year",
        "avg_grade",
        F.col("place").cast("int"),
        "cohort_size",
    )


def lecturer_reach(graph: Graph, scratch: Scratch, k: int = 10) -> DataFrame:
    """Return the top ``k`` lecturer names by exact count of distinct students in their courses."""
    taught_courses = (
        graph.hop("teaches")
        .join(graph.properties("lecturer", "first_name", "last_name"), "lecturer_id")
        .select(F.struct("first_name", "last_name"), "course_id")
    )
    student_counts = union_sizes(
        taught_courses, scratch.keep(course_students(graph)), scratch
    )
    per_name = student_counts.select("owner.*", F.col("size").alias("students"))
    return top_k(per_name, k, [F.desc("students"), *_name_sort_order()])


def estimated_lecturer_reach(graph: Graph) -> DataFrame:
    """Return the ``courses`` count and ``students_estimate`` for each lecturer with students.

    Distinct students are estimated by building one sketch per course and merging them per lecturer.
    """
    per_course = (
        graph.hop("attends")
        .join(graph.hop("group_of").distinct(), "class_group_id")
        .groupBy("course_id")
        .agg(distinct_sketch("student_id").alias("students"))
    )
    return (
        join_aggregate(graph.hop("teaches").distinct(), per_course, "course_id", "left")
        .groupBy("lecturer_id")
        .agg(
            F.count("*").alias("courses"),
            merged_estimate("students").alias("students_estimate"),
        )
        .filter(F.col("students_estimate") > 0)
    )


def enrolments(graph: Graph) -> DataFrame:
    """Count enrolments per programme name and per faculty name, combined in descending order."""
    per_programme = (
        graph.hop("studies").groupBy("programme_id").agg(F.count("*").alias("n"))
    )
    per_faculty = per_programme.join(graph.hop("belongs_to"), "programme_id")
    return sum_counts_by_kind(
        programme=per_programme.join(
            graph.properties("programme", "name"), "programme_id"
        ),
        faculty=per_faculty.join(graph.properties("faculty", "name"), "faculty_id"),
    )


def sum_counts_by_kind(**counts: DataFrame) -> DataFrame:
    """Union the DataFrames and sum ``n`` by ``kind`` (each one's keyword) and ``name``."""
    return (
        union_all(
            df.select(F.lit(kind).alias("kind"), "name", "n")
            for kind, df in counts.items()
        )
        .groupBy("kind", "name")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "kind", F.asc_nulls_last("name"))
    )


def _name_sort_order() -> list[Column]:
    return [F.asc_nulls_last("first_name"), F.asc_nulls_last("last_name")]
