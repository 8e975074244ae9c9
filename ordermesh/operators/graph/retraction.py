"""Cascading deletion of nodes, their edges and derived data from a stored graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.frames import union_all
from ordermesh.model.graph import EDGE_SCHEMA, Graph
from ordermesh.operators.graph.edit import read_stored_edges
from ordermesh.operators.graph.enrich import as_edges, recompute_avg_grades
from ordermesh.operators.joins import find_matching_rows
from ordermesh.operators.triangles import triangle_join
from ordermesh.sources.graph_store import EDGES, STUDENTS, load_graph, node_table
from ordermesh.sources.scratch import Scratch
from ordermesh.sources.warehouse import Batch, Warehouse

_ENDPOINT_COLUMNS = ("src", "dst")


def withdraw_nodes(warehouse: Warehouse, batch_id: str, nodes: DataFrame) -> None:
    """Delete nodes by ``node_id``, leaving the graph as if it had been built without them.

    Averages are recomputed for students who lose grades, and classmate edges are kept only if both
    students still share a group. Only the affected labels, edge types and student partitions are
    rewritten. The deletion is atomic and idempotent; unknown, null and duplicate ids are ignored.
    """
    if batch_id in warehouse.batches:
        return
    with Scratch(warehouse.spark) as scratch, warehouse.batch(batch_id) as batch:
        graph = load_graph(warehouse)
        deleted_nodes = scratch.keep(
            find_matching_rows(graph.labels, nodes, ["node_id"])
        )
        deleted_ids = deleted_nodes.select("node_id")
        deleted_edges = scratch.keep(
            union_all(
                find_matching_rows(
                    graph.all_edges, deleted_ids.toDF(endpoint), [endpoint]
                )
                for endpoint in _ENDPOINT_COLUMNS
            )
        )
        stale_edges = scratch.keep(
            _find_stale_classmate_edges(graph, deleted_ids, deleted_edges, scratch)
        )

        for label in _collect_distinct(deleted_nodes, "label") - {"student"}:
            batch.replace(
                node_table(label),
                graph.nodes[label].join(deleted_ids, "node_id", "left_anti"),
            )
        _update_students(batch, graph, deleted_nodes, deleted_edges, scratch)
        if rel_types := _collect_distinct(
            deleted_edges.unionByName(stale_edges), "rel_type"
        ):
            remaining = _drop_incident_edges(
                read_stored_edges(warehouse, rel_types), deleted_ids
            )
            remaining = remaining.join(stale_edges, EDGE_SCHEMA.names, "left_anti")
            batch.replace_partitions(
                EDGES, remaining.hint("rebalance", "rel_type"), rel_types
            )


def _find_stale_classmate_edges(
    graph: Graph, deleted_ids: DataFrame, deleted_edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the ``classmate`` edges between remaining nodes that no longer share a group.

    To avoid regenerating pairs, only stored edges whose endpoints both lost a group are checked.
    """
    affected_ids = scratch.keep(
        _source_node_ids(deleted_edges, "attends").join(
            deleted_ids, "node_id", "left_anti"
        )
    )
    candidates = graph.edges("classmate")
    for endpoint in _ENDPOINT_COLUMNS:
        candidates = find_matching_rows(
            candidates, affected_ids.toDF(endpoint), [endpoint]
        )
    candidates = scratch.keep(candidates)
    attends_edges = find_matching_rows(
        graph.edges("attends"), affected_ids.toDF("src"), ["src"]
    )
    memberships = scratch.keep(
        _drop_incident_edges(attends_edges, deleted_ids).distinct()
    )
    valid_pairs = triangle_join(
        candidates, memberships.toDF("dst", "group"), memberships.toDF("src", "group")
    )
    return as_edges(
        candidates.join(valid_pairs, list(_ENDPOINT_COLUMNS), "left_anti"), "classmate"
    )


def _update_students(
    batch: Batch,
    graph: Graph,
    deleted_nodes: DataFrame,
    deleted_edges: DataFrame,
    scratch: Scratch,
) -> None:
    deleted_ids = deleted_nodes.select("node_id")
    affected_ids = deleted_nodes.filter(F.col("label") == "student").select("node_id")
    if graph.is_enriched:
        stale_students = find_matching_rows(
            graph.nodes["student"],
            _source_node_ids(deleted_edges, "earned"),
            ["node_id"],
        )
        affected_ids = scratch.keep(
            affected_ids.union(stale_students.select("node_id")).distinct()
        )

    def apply_deletions(students: DataFrame) -> DataFrame:
        remaining = students.join(deleted_ids, "node_id", "left_anti")
        if not graph.is_enriched:
            return remaining
        earned_edges = find_matching_rows(
            graph.edges("earned"), affected_ids.toDF("src"), ["src"]
        )
        return recompute_avg_grades(
            remaining,
            affected_ids,
            scratch.keep(_drop_incident_edges(earned_edges, deleted_ids)),
            graph,
        )

    STUDENTS.revise(batch, affected_ids, apply_deletions)


def _drop_incident_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    remaining = edges
    for endpoint in _ENDPOINT_COLUMNS:
        remaining = remaining.join(nodes.toDF(endpoint), endpoint, "left_anti")
    return remaining.select(*edges.columns)


def _source_node_ids(edges: DataFrame, rel_type: str) -> DataFrame:
    return (
        edges.filter(F.col("rel_type") == rel_type)
        .selectExpr("src AS node_id")
        .distinct()
    )


def _collect_distinct(df: DataFrame, column: str) -> set[str]:
    return {value for (value,) in df.select(column).distinct().collect()}
