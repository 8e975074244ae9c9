"""Derive grade averages, author links and classmate edges from the stored graph."""

from collections import ChainMap
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.frames import union_all
from ordermesh.functions.numbers import rounded_mean
from ordermesh.model.graph import STORED_EDGE_TYPES, Graph
from ordermesh.operators.joins import join_aggregate, prefilter_unless_broadcast
from ordermesh.operators.pairs import skew_join, shared_group_counts
from ordermesh.sources.scratch import Scratch


def grade_totals(earned: DataFrame, graph: Graph) -> DataFrame:
    """Aggregate ``earned`` edges and their grade values by student (``node_id``).

    ``edges`` counts all edges. ``grades`` and ``grade_total`` count and sum the non-null grades.
    """
    grade_values = graph.nodes["grade"].selectExpr("node_id AS dst", "grade_value")
    return (
        earned.join(grade_values, "dst")
        .groupBy(F.col("src").alias("node_id"))
        .agg(
            F.count("*").alias("edges"),
            F.count("grade_value").alias("grades"),
            F.sum("grade_value").alias("grade_total"),
        )
    )


def average_grade() -> Column:
    """Return the mean from ``grade_totals``, falling back to ``carried_avg`` without grades."""
    return F.coalesce(rounded_mean("grade_total", "grades"), "carried_avg")


def student_averages(graph: Graph) -> DataFrame:
    """Return all students with their grade count (``grades``) and ``avg_grade``."""
    return (
        graph.nodes["student"]
        .join(grade_totals(graph.edges("earned"), graph), "node_id", "left")
        .withColumn("avg_grade", average_grade())
        .fillna({"grades": 0})
        .drop("edges", "grade_total")
    )


def students_with_avg_grade(graph: Graph) -> DataFrame:
    """Return students with ``avg_grade``, computing it only if the graph is not enriched."""
    return graph.nodes["student"] if graph.is_enriched else student_averages(graph)


def recompute_avg_grades(
    students: DataFrame, changed_ids: DataFrame, earned: DataFrame, graph: Graph
) -> DataFrame:
    """Return the enriched ``students`` with ``avg_grade`` recomputed for those in ``changed_ids``.

    Args:
        changed_ids: distinct ``node_id`` values of the students to update.
        earned: all current ``earned`` edges of those students; read several times.
    """
    grades = prefilter_unless_broadcast(
        graph.nodes["grade"], earned.selectExpr("dst AS node_id"), ["node_id"]
    )
    totals = grade_totals(earned, replace(graph, nodes={"grade": grades}))
    changed_totals = changed_ids.join(totals, "node_id", "left").fillna({"edges": 0})
    avg_grade = F.when(F.isnull("edges"), F.col("avg_grade")).otherwise(average_grade())
    updated = students.join(changed_totals, "node_id", "left").withColumn(
        "avg_grade", avg_grade
    )
    return updated.select(*students.columns)


def author_links(graph: Graph) -> DataFrame:
    """Build ``is_author`` edges from lecturers to all authors with exactly the same last name."""
    lecturers = graph.nodes["lecturer"].selectExpr("node_id AS src", "last_name")
    authors = graph.nodes["author"].selectExpr("node_id AS dst", "last_name")
    return as_edges(skew_join(lecturers, authors, "last_name"), "is_author")


def classmates(graph: Graph) -> DataFrame:
    """Build one ``classmate`` edge per pair of students sharing a group, lower id to higher id."""
    pairs = shared_group_counts(graph.edges("attends", reverse=True))
    return as_edges(pairs.selectExpr("a AS src", "b AS dst"), "classmate")


def derive_new_classmate_edges(
    new_attends: DataFrame, existing_attends: DataFrame, scratch: Scratch
) -> DataFrame:
    """Incrementally derive the ``classmate`` edges introduced by new ``attends`` edges.

    Only students joining a group are paired, and only with that group's members. Pairs that already
    shared a group are dropped; that lookup starts from the student who had fewer groups.

    Args:
        new_attends: the deduplicated new edges; read several times.
        existing_attends: the previously stored edges.
    """
    new_members, existing_members = (
        edges.selectExpr("src AS student", "dst AS group")
        for edges in (new_attends, existing_attends)
    )
    affected_members = join_aggregate(
        existing_members, new_members.select("group").distinct(), "group", "left_semi"
    )
    members = scratch.keep(affected_members.distinct().unionByName(new_members))
    prior_memberships = scratch.keep(
        existing_members.join(members, "student", "left_semi").distinct()
    )
    group_counts = prior_memberships.groupBy("student").count()

    def with_group_count(students: DataFrame, alias: str) -> DataFrame:
        return join_aggregate(students, group_counts, "student", "left").selectExpr(
            "group", f"struct(count, student) AS {alias}"
        )

    pairs = (
        skew_join(
            with_group_count(new_members, "a"), with_group_count(members, "b"), "group"
        )
        .filter("a.student != b.student")
        .selectExpr(
            "least(a, b).student AS lighter", "greatest(a, b).student AS busier"
        )
        .distinct()
    )
    existing_pairs = pairs.join(
        prior_memberships.withColumnRenamed("student", "lighter"), "lighter"
    ).join(
        prior_memberships.withColumnRenamed("student", "busier"),
        ["busier", "group"],
        "left_semi",
    )
    new_pairs = pairs.join(
        existing_pairs, ["lighter", "busier"], "left_anti"
    ).selectExpr("least(lighter, busier) AS src", "greatest(lighter, busier) AS dst")
    return as_edges(new_pairs, "classmate")


def enrich_graph(graph: Graph) -> Graph:
    """Return the graph with ``avg_grade`` added to students and all derived edges rebuilt."""
    stored_edges = graph.all_edges.filter(
        F.col("rel_type").isin(list(STORED_EDGE_TYPES))
    )
    return replace(
        graph,
        nodes=ChainMap(
            {"student": student_averages(graph).drop("grades")}, graph.nodes
        ),
        all_edges=union_all([stored_edges, author_links(graph), classmates(graph)]),
    )


def standings(graph: Graph) -> DataFrame:
    """Return ``node_id``, ``label``, ``avg_grade`` and ``links`` for each student and lecturer.

    Requires an enriched graph. ``links`` counts a student's classmates (student nodes only) or a
    lecturer's linked authors.
    """
    students = graph.nodes["student"]
    lecturers = graph.nodes["lecturer"]
    symmetric_edges = graph.edges("classmate").union(
        graph.edges("classmate", reverse=True)
    )
    classmate_edges = symmetric_edges.join(
        students.selectExpr("node_id AS dst"), "dst", "left_semi"
    )

    def with_link_count(nodes: DataFrame, label: str, edges: DataFrame) -> DataFrame:
        link_counts = edges.groupBy(F.col("src").alias("node_id")).agg(
            F.count("*").alias("links")
        )
        return nodes.join(link_counts, "node_id", "left").withColumn(
            "label", F.lit(label)
        )

    dfs = [
        with_link_count(students, "student", classmate_edges),
        with_link_count(lecturers, "lecturer", graph.edges("is_author")),
    ]
    combined = union_all(dfs, fill_missing=True).fillna({"links": 0})
    return combined.select("node_id", "label", "avg_grade", "links")


def as_edges(pairs: DataFrame, rel_type: str) -> DataFrame:
    """Convert (``src``, ``dst``) pairs to edges of the given type."""
    return pairs.select("src", "dst", F.lit(rel_type).alias("rel_type"))
