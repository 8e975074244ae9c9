"""Plans that build, enrich, update and generate graphs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.frames import union_all
from ordermesh.model.graph import DERIVED_EDGE_TYPES
from ordermesh.operators.graph import edit, enrich, generate
from ordermesh.operators.graph.structure import census
from ordermesh.sources.graph_store import (
    EDGES,
    append_edges,
    load_graph,
    node_table,
    save_graph,
)
from ordermesh.sources.inputs import read_dataset, read_graph
from ordermesh.sources.scratch import Scratch, create_scratch_folder, save_result
from ordermesh.sources.warehouse import Warehouse

SEED = 42


def graph_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the graph with grade averages, author edges and classmate edges, and return counts."""
    graph = edit.build_graph(spark, folder, create_scratch_folder(spark, "graph").root)
    avg_grade_count = graph.nodes["student"].selectExpr(
        "'property' AS kind", "'avg_grade' AS name", "count(avg_grade) AS n"
    )
    return census(graph).unionByName(avg_grade_count)


def graph_student_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each student's average grade and store it as a node property."""
    warehouse = Warehouse.in_shared_folder(spark, "graph")
    with warehouse.batch("averages") as batch:
        batch.replace(
            node_table("student"), enrich.student_averages(read_graph(spark, folder))
        )
    return warehouse[node_table("student")].select("node_id", "grades", "avg_grade")


def graph_link_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Write an edge from each lecturer to each author with the same surname."""
    return _merge_edges_of_type(
        "is_author", enrich.author_links(read_graph(spark, folder))
    )


def graph_classmates(spark: SparkSession, folder: str) -> DataFrame:
    """Write one edge for each pair of students who share a class group."""
    return _merge_edges_of_type(
        "classmate", enrich.classmates(read_graph(spark, folder))
    )


def graph_merge_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Insert valid feed edges that are not already stored, and return all edges."""
    graph = read_graph(spark, folder)
    warehouse = Warehouse.in_shared_folder(spark, "graph")
    with warehouse.batch("stored") as batch:
        append_edges(batch, graph.all_edges)
    edit.merge_feed(
        warehouse, "feed", read_dataset(spark, folder, "graph_edge_feed"), graph
    )
    return (
        warehouse.read_with_batch_ids(EDGES)
        .groupBy("rel_type", "src", "dst")
        .agg(
            F.count("*").alias("copies"),
            F.bool_or(F.col("batch_id") == "feed").alias("is_new"),
        )
    )


def graph_detach_delete(
    spark: SparkSession, folder: str, study_year: int = 3, published_before: int = 2005
) -> DataFrame:
    """Delete one year's students, old books and their edges; count removed and remaining rows."""
    graph = read_graph(spark, folder)
    delete_conditions = {
        "student": F.col("study_year") == study_year,
        "book": F.col("pub_year") < published_before,
    }
    warehouse = Warehouse.in_shared_folder(spark, "graph")
    save_graph(warehouse, "delete", edit.detach_delete(graph, delete_conditions))
    remaining_counts = census(load_graph(warehouse)).withColumnRenamed("n", "remaining")
    return (
        census(graph)
        .join(remaining_counts, ["kind", "name"])
        .filter(~F.col("name").isin(list(DERIVED_EDGE_TYPES)))
        .selectExpr("kind", "name", "n - remaining AS removed", "remaining")
    )


def graph_nodes_from_range(
    spark: SparkSession, folder: str, seed: int = SEED
) -> DataFrame:
    """Generate random, numbered student, exam, grade and book nodes, matching the input counts."""
    labels = ["student", "exam", "grade", "book"]
    nodes = read_dataset(spark, folder, "graph_nodes")
    node_counts = nodes.agg(
        *(F.count_if(F.col("label") == label) for label in labels)
    ).first()
    generated = [
        generate.nodes_from_range(spark, label, n, seed)
        for label, n in zip(labels, node_counts, strict=True)
    ]
    return union_all(generated, fill_missing=True).select(
        "label",
        "id",
        "name",
        "study_year",
        "exam_date",
        "grade_value",
        "pub_year",
        "copies",
    )


def graph_nodes_from_list(spark: SparkSession, folder: str) -> DataFrame:
    """Generate one node per order request item, with sequential ids."""

    def build_properties(item: Column) -> dict[str, Column]:
        category_path = F.concat(
            item["category_name"], F.lit(" / "), item["sub_category_name"]
        )
        return {"name": item["product_name"], "category_path": category_path}

    requests = read_dataset(spark, folder, "order_requests")
    with Scratch(spark) as scratch:
        return save_result(
            generate.nodes_from_list(
                requests, "items", ["seq"], build_properties, scratch
            )
        )


def graph_sample_edges(
    spark: SparkSession, folder: str, p: float = 0.8, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of book-library pairs as edges."""
    nodes = read_graph(spark, folder).nodes
    return generate.sample_edges(nodes["book"], nodes["library"], p, seed)


def graph_sample_edges_jittered(
    spark: SparkSession,
    folder: str,
    low: float = 0.05,
    high: float = 0.10,
    seed: int = SEED,
) -> DataFrame:
    """Sample student-programme pairs, drawing a separate sampling probability for each pair."""
    nodes = read_graph(spark, folder).nodes
    return generate.sample_edges_jittered(
        nodes["student"], nodes["programme"], low, high, seed
    )


def _merge_edges_of_type(rel_type: str, edges: DataFrame) -> DataFrame:
    warehouse = Warehouse.in_shared_folder(edges.sparkSession, "graph")
    edit.merge_edges(warehouse, rel_type, rel_type, edges)
    return edit.read_stored_edges(warehouse, [rel_type]).select("src", "dst")
