"""Reports on books, their authors and their readers.

A lecturer matches every author with the same surname. These reports use the surname as the join
key, so a common surname never fans out into all of its lecturer-author pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.model.graph import Graph
from ordermesh.operators.graph.university import course_students, sum_counts_by_kind
from ordermesh.operators.joins import join_aggregate
from ordermesh.operators.set_unions import union_sizes
from ordermesh.operators.triangles import triangle_join
from ordermesh.sources.scratch import Scratch


def programme_students(graph: Graph, programme: str) -> DataFrame:
    """Return each distinct ``student_id`` enrolled in any programme with this exact name."""
    programmes = graph.find("programme", name=programme).selectExpr(
        "node_id AS programme_id"
    )
    enrolled = graph.hop("studies").join(programmes, "programme_id", "left_semi")
    return enrolled.select("student_id").distinct()


def programme_books(graph: Graph, programme: str) -> DataFrame:
    """Count distinct books borrowed by a programme's students; return no rows if there are none."""
    students = programme_students(graph, programme)
    return (
        join_aggregate(graph.hop("borrowed"), students, "student_id", "left_semi")
        .groupBy(F.lit(programme).alias("programme"))
        .agg(F.count_distinct("book_id").alias("books"))
    )


def own_books(graph: Graph) -> DataFrame:
    """Return, per lecturer name, the authored ``titles`` recommended for a course they teach."""
    lecturers, books = _authorship(graph)
    taught_courses = (
        graph.hop("teaches")
        .join(lecturers, "lecturer_id")
        .select("first_name", "last_name", "writer", "course_id")
        .distinct()
    )
    return (
        triangle_join(
            books.distinct(), graph.hop("recommended_for").distinct(), taught_courses
        )
        .join(graph.properties("book", "title"), "book_id")
        .groupBy("first_name", "last_name")
        .agg(F.sort_array(F.collect_set("title")).alias("titles"))
    )


def course_reading(graph: Graph) -> DataFrame:
    """Return the distinct recommended books that each student borrowed, per course they take."""
    borrowed, recommended = (
        graph.hop(name).distinct() for name in ("borrowed", "recommended_for")
    )
    triangles = triangle_join(borrowed, recommended, course_students(graph))
    return triangles.select("student_id", "course_id", "book_id")


def book_activity(graph: Graph) -> DataFrame:
    """Count loans per student name and authored books per lecturer name, in descending order."""
    full_name = F.concat("first_name", F.lit(" "), "last_name")
    students = graph.properties("student", "first_name", "last_name")
    lecturers, books = _authorship(graph)
    loan_counts = (
        graph.hop("borrowed").groupBy("student_id").agg(F.count("*").alias("n"))
    )
    book_counts = books.groupBy("writer").agg(F.count("*").alias("n"))
    return sum_counts_by_kind(
        student=students.withColumn("name", full_name).join(loan_counts, "student_id"),
        lecturer=join_aggregate(
            lecturers.withColumn("name", full_name), book_counts, "writer"
        ),
    )


def book_demand(graph: Graph, scratch: Scratch) -> DataFrame:
    """Return each book's stock, loans and count of distinct students whose courses recommend it."""
    library_counts = (
        graph.hop("held_at")
        .groupBy("book_id")
        .agg(F.count_distinct("library_id").alias("libraries"))
    )
    loan_counts = (
        graph.hop("borrowed")
        .groupBy("book_id")
        .agg(
            F.count("*").alias("loans"),
            F.count_distinct("student_id").alias("borrowers"),
        )
    )
    student_counts = union_sizes(
        graph.hop("recommended_for"), scratch.keep(course_students(graph)), scratch
    ).toDF("book_id", "assigned_students")
    students_per_copy = F.when(
        F.col("copies") > 0, F.col("assigned_students") / F.col("copies")
    )
    return (
        graph.properties("book", "title", "copies")
        .join(library_counts, "book_id", "left")
        .join(loan_counts, "book_id", "left")
        .join(student_counts, "book_id", "left")
        .fillna(0, ["libraries", "loans", "borrowers", "assigned_students"])
        .withColumn("students_per_copy", students_per_copy)
    )


def reading_gaps(graph: Graph) -> DataFrame:
    """Return the recommended books that each student never borrowed, per course they take.

    Books are matched to loans row by row, which avoids building intermediate arrays.
    """
    loans = graph.hop("borrowed").distinct().withColumn("borrowed", F.lit(True))
    missing_book_id = F.when(F.isnull("borrowed"), F.col("book_id"))
    return (
        course_students(graph)
        .join(graph.hop("recommended_for").distinct(), "course_id")
        .join(loans, ["student_id", "book_id"], "left")
        .groupBy("student_id", "course_id")
        .agg(
            F.count("*").alias("recommended"),
            F.sort_array(F.collect_list(missing_book_id)).alias("missing_books"),
        )
        .filter(F.size("missing_books") > 0)
    )


def _authorship(graph: Graph) -> tuple[DataFrame, DataFrame]:
    """Return lecturer names and one ``book_id`` per ``wrote`` edge, both with join key ``writer``.

    In an enriched graph, the key is the author id from the stored ``is_author`` edge. In a raw
    graph it is the surname, which avoids materializing lecturer-author pairs.
    """
    lecturers = graph.properties("lecturer", "first_name", "last_name")
    wrote = graph.hop("wrote")
    if graph.is_enriched:
        lecturers = lecturers.join(graph.hop("is_author"), "lecturer_id")
        join_key = "author_id"
    else:
        wrote = wrote.join(graph.properties("author", "last_name"), "author_id")
        join_key = "last_name"
    books = wrote.select(F.col(join_key).alias("writer"), "book_id")
    return lecturers.withColumn("writer", F.col(join_key)), books
