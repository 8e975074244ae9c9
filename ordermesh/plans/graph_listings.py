"""Simple graph queries written with the DataFrame API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.functions.numbers import rounded_mean
from ordermesh.operators.graph import library
from ordermesh.sources.inputs import read_graph

_STAGES = ["first year", "second year", "final year"]


def students_of_year(
    spark: SparkSession, folder: str, study_year: int = 1
) -> DataFrame:
    """Return the students in the given year of study."""
    return read_graph(spark, folder).find("student", study_year=study_year)


def loans_by_book(spark: SparkSession, folder: str) -> DataFrame:
    """Return every loan as a reversed edge, from book to student."""
    return read_graph(spark, folder).edges("borrowed", reverse=True)


def student_faculties(spark: SparkSession, folder: str) -> DataFrame:
    """Return every student -> programme -> faculty path."""
    graph = read_graph(spark, folder)
    paths = graph.hop("studies").join(graph.hop("belongs_to"), "programme_id")
    return paths.select("student_id", "programme_id", "faculty_id")


def course_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Return the books each student borrowed that are recommended for a course they take."""
    return library.course_reading(read_graph(spark, folder))


def exam_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unrounded average grade per exam."""
    graph = read_graph(spark, folder)
    grades = graph.hop("for_exam").join(
        graph.properties("grade", "grade_value"), "grade_id"
    )
    return grades.groupBy("exam_id").agg(F.avg("grade_value").alias("avg_grade"))


def exam_day_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average grade per exam date, rounded to two decimal places."""
    graph = read_graph(spark, folder)
    return (
        graph.hop("for_exam")
        .join(graph.properties("grade", "grade_value"), "grade_id")
        .join(graph.properties("exam", "exam_date"), "exam_id")
        .groupBy("exam_date")
        .agg(
            rounded_mean(F.sum("grade_value"), F.count("grade_value")).alias(
                "avg_grade"
            )
        )
    )


def group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct students per class group."""
    attends = read_graph(spark, folder).hop("attends")
    return attends.groupBy("class_group_id").agg(
        F.count_distinct("student_id").alias("students")
    )


def book_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Collect the distinct libraries that hold each book into a sorted array."""
    holdings = read_graph(spark, folder).hop("held_at").groupBy("book_id")
    return holdings.agg(F.sort_array(F.collect_set("library_id")).alias("libraries"))


def books_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct ids of books that are borrowed or recommended."""
    graph = read_graph(spark, folder)
    borrowed = graph.hop("borrowed").select("book_id")
    return borrowed.unionByName(
        graph.hop("recommended_for").select("book_id")
    ).distinct()


def student_captions(spark: SparkSession, folder: str) -> DataFrame:
    """Build a caption from each student's name and year of study; null if any part is null."""
    caption = F.concat(
        "first_name", F.lit(" "), "last_name", F.lit(", year "), "study_year"
    )
    return (
        read_graph(spark, folder)
        .nodes["student"]
        .select("node_id", caption.alias("caption"))
    )


def study_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Map each student's year of study to a text label."""
    stage = F.get(F.lit(_STAGES), (F.col("study_year") - 1).try_cast("int"))
    return (
        read_graph(spark, folder)
        .nodes["student"]
        .select("node_id", stage.alias("stage"))
    )


def marking_deadlines(spark: SparkSession, folder: str, days: int = 14) -> DataFrame:
    """Compute each exam's marking deadline as the exam date plus ``days``."""
    exams = read_graph(spark, folder).properties("exam", "exam_date")
    return exams.withColumn("deadline", F.date_add("exam_date", days))


def book_decades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last year of each book's publication decade."""
    first_year = (F.col("pub_year") / 10).cast("long") * 10
    books = read_graph(spark, folder).properties("book", "pub_year")
    return books.withColumns({"first_year": first_year, "last_year": first_year + 9})


def book_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each book into one row per physical copy, numbered from 1."""
    in_stock = (
        read_graph(spark, folder)
        .properties("book", "copies")
        .filter(F.col("copies") > 0)
    )
    copy_numbers = F.sequence(F.lit(1).cast("long"), "copies")
    return in_stock.select("book_id", F.explode(copy_numbers).alias("copy_number"))
