"""Reports on the university and library graph."""

from pyspark.sql import DataFrame, SparkSession

from ordermesh.operators.graph import (
    circles,
    library,
    pagerank,
    structure,
    transcripts,
    university,
)
from ordermesh.sources.inputs import read_graph
from ordermesh.sources.scratch import Scratch, save_result

PROGRAMME = "Informatics"


def graph_course_average(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` courses by average exam grade."""
    return university.course_averages(read_graph(spark, folder), k)


def graph_top_students(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` students by average grade, ranked with and without null averages."""
    return university.top_students(read_graph(spark, folder), k)


def graph_programme_ranking(
    spark: SparkSession, folder: str, places: int = 10
) -> DataFrame:
    """Return the top-ranked students per programme and year of study."""
    with Scratch(spark) as scratch:
        return save_result(
            university.programme_ranking(read_graph(spark, folder), scratch, places)
        )


def graph_student_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's best grade per course, credits earned and credit-weighted average."""
    with Scratch(spark) as scratch:
        return save_result(transcripts.transcripts(read_graph(spark, folder), scratch))


def graph_lecturer_reach(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` lecturers by number of distinct students taught."""
    with Scratch(spark) as scratch:
        return save_result(
            university.lecturer_reach(read_graph(spark, folder), scratch, k)
        )


def graph_enrolment_union(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of programme and faculty enrolment counts."""
    return university.enrolments(read_graph(spark, folder))


def graph_programme_books(
    spark: SparkSession, folder: str, programme: str = PROGRAMME
) -> DataFrame:
    """Count the distinct books borrowed by students in the given programme."""
    return library.programme_books(read_graph(spark, folder), programme)


def graph_own_books(spark: SparkSession, folder: str) -> DataFrame:
    """Find lecturers who wrote books that are recommended for courses they teach."""
    return library.own_books(read_graph(spark, folder))


def graph_book_activity_union(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of students' loan counts and lecturers' authored-book counts."""
    return library.book_activity(read_graph(spark, folder))


def graph_book_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's stock, loan count and number of students whose courses recommend it."""
    with Scratch(spark) as scratch:
        return save_result(library.book_demand(read_graph(spark, folder), scratch))


def graph_reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List the recommended books each student has never borrowed, per course."""
    return library.reading_gaps(read_graph(spark, folder))


def graph_neighbours(
    spark: SparkSession, folder: str, pub_year: int = 2024
) -> DataFrame:
    """Return the incoming and outgoing neighbours of books published in ``pub_year``."""
    return structure.neighbours(read_graph(spark, folder), "book", pub_year=pub_year)


def graph_degree_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the degree distribution per edge type, to identify isolated nodes and hubs."""
    return structure.degree_profile(read_graph(spark, folder))


def graph_edge_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each edge type's density: the fraction of possible node pairs it connects."""
    return structure.edge_density(read_graph(spark, folder))


def classmate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of students linked by shared class groups."""
    with Scratch(spark) as scratch:
        return save_result(
            circles.classmate_components(read_graph(spark, folder), scratch)
        )


def classmate_distance(
    spark: SparkSession, folder: str, programme: str = PROGRAMME
) -> DataFrame:
    """Compute each student's distance in classmate hops to the nearest student in ``programme``."""
    graph = read_graph(spark, folder)
    sources = library.programme_students(graph, programme)
    with Scratch(spark) as scratch:
        return save_result(circles.classmate_distances(graph, sources, scratch))


def classmate_communities(
    spark: SparkSession, folder: str, passes: int = 5
) -> DataFrame:
    """Detect communities of classmates using label propagation."""
    with Scratch(spark) as scratch:
        return save_result(
            circles.classmate_communities(read_graph(spark, folder), scratch, passes)
        )


def book_pagerank(spark: SparkSession, folder: str, passes: int = 20) -> DataFrame:
    """Compute each book's PageRank in the graph of books, readers, authors and courses."""
    with Scratch(spark) as scratch:
        return save_result(
            pagerank.book_pagerank(read_graph(spark, folder), scratch, passes)
        )
