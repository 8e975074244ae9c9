"""Graph updates: full rebuilds, edge merges and node deletion."""

import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.frames import union_all
from ordermesh.functions.rules import first_matching_rule, translate
from ordermesh.model.graph import EDGE_SCHEMA, STORED_EDGE_TYPES, Graph
from ordermesh.operators.graph.enrich import (
    enrich_graph,
    derive_new_classmate_edges,
    recompute_avg_grades,
)
from ordermesh.operators.joins import (
    join_aggregate,
    find_matching_rows,
    prefilter_unless_broadcast,
)
from ordermesh.sources.graph_store import (
    EDGES,
    STUDENTS,
    append_edges,
    load_graph,
    save_graph,
)
from ordermesh.sources.inputs import read_graph
from ordermesh.sources.scratch import Scratch
from ordermesh.sources.warehouse import Batch, Warehouse

# Invalid incoming edges, stored unchanged with a rejection ``reason``.
QUARANTINE_TABLE = "quarantine/edges"


def build_graph(spark: SparkSession, input_dir: str, target: str) -> Graph:
    """Read and enrich the graph in ``input_dir``, then save it, replacing any graph at ``target``.

    Readers see the previous graph until the new one is complete, so an interrupted build can
    simply be rerun.
    """
    warehouse = Warehouse(spark, target)
    graph = enrich_graph(read_graph(spark, input_dir, verify=True))
    save_graph(warehouse, f"build-{uuid.uuid4()}", graph)
    return load_graph(warehouse)


def validate_edges(incoming: DataFrame, graph: Graph) -> DataFrame:
    """Add a rejection ``reason`` column to the incoming edges, null for valid ones.

    The reason is ``unknown_type`` if ``rel_type`` does not exactly match a stored edge type, and
    ``bad_src`` or ``bad_dst`` if that endpoint does not exist or has the wrong label for the type.
    """
    with_labels = incoming
    rules = {
        "unknown_type": ~F.col("rel_type")
        .isin(list(STORED_EDGE_TYPES))
        .eqNullSafe(True)
    }
    for endpoint in ("src", "dst"):
        expected_labels = {
            name: getattr(endpoints, endpoint)
            for name, endpoints in STORED_EDGE_TYPES.items()
        }
        labels = prefilter_unless_broadcast(
            graph.labels.toDF(endpoint, f"{endpoint}_label"), incoming, [endpoint]
        )
        referenced_nodes = labels.join(incoming.select(endpoint).distinct(), endpoint)
        with_labels = join_aggregate(with_labels, referenced_nodes, endpoint, "left")
        rules[f"bad_{endpoint}"] = ~F.col(f"{endpoint}_label").eqNullSafe(
            translate("rel_type", expected_labels)
        )
    return with_labels.select(
        *incoming.columns, first_matching_rule(rules).alias("reason")
    )


def valid_edges_of_type(incoming: DataFrame, rel_type: str, graph: Graph) -> DataFrame:
    """Return the distinct valid edges of one type from the incoming rows."""
    valid = (
        incoming.filter(F.col("rel_type") == rel_type)
        .select(*EDGE_SCHEMA.names)
        .distinct()
    )
    for endpoint, label in STORED_EDGE_TYPES[rel_type]._asdict().items():
        valid = valid.join(
            graph.nodes[label].selectExpr(f"node_id AS {endpoint}"),
            endpoint,
            "left_semi",
        )
    return valid.select(*EDGE_SCHEMA.names)


def find_new_edges(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming edges that are not yet stored. ``incoming`` must be deduplicated.

    Stored edges are first filtered to the incoming ones, so a small batch avoids shuffling them.
    """
    join_keys = EDGE_SCHEMA.names
    candidates = prefilter_unless_broadcast(stored, incoming, join_keys)
    existing = join_aggregate(
        candidates, incoming.select(*join_keys), join_keys, "left_semi"
    ).distinct()
    return incoming.join(existing, join_keys, "left_anti")


def read_stored_edges(warehouse: Warehouse, rel_types: Collection[str]) -> DataFrame:
    """Read edges of the given types from the warehouse, pruning the partitions of other types."""
    return warehouse[EDGES].filter(F.col("rel_type").isin(list(rel_types)))


def merge_edges(
    warehouse: Warehouse, batch_id: str, rel_type: str, edges: DataFrame
) -> None:
    """Deduplicate trusted edges of one type and append those not already in the warehouse."""
    new_edges = edges.distinct()
    if EDGES in warehouse:
        new_edges = new_edges.join(
            read_stored_edges(warehouse, [rel_type]), ["src", "dst"], "left_anti"
        )
    with warehouse.batch(batch_id) as batch:
        append_edges(batch, new_edges)


def merge_feed(
    warehouse: Warehouse, batch_id: str, feed: DataFrame, graph: Graph
) -> None:
    """Validate an edge feed, append its distinct new edges and quarantine the invalid rows.

    For an enriched graph, grade averages and classmate edges are updated in the same batch, so
    readers never see stale values. Author links depend only on nodes and are left unchanged.
    """
    if batch_id in warehouse.batches:
        return
    with Scratch(warehouse.spark) as scratch, warehouse.batch(batch_id) as batch:
        validated = scratch.keep(validate_edges(feed, graph))
        valid = (
            validated.filter(F.isnull("reason")).select(*EDGE_SCHEMA.names).distinct()
        )
        new_edges = find_new_edges(
            valid, read_stored_edges(warehouse, STORED_EDGE_TYPES)
        )
        if graph.is_enriched:
            new_edges = scratch.keep(new_edges)
            _update_derived(batch, new_edges, graph, scratch)
        append_edges(batch, new_edges)
        batch.append(QUARANTINE_TABLE, validated.filter(F.isnotnull("reason")))


def _update_derived(
    batch: Batch, new_edges: DataFrame, graph: Graph, scratch: Scratch
) -> None:
    new_earned, new_attends = (
        new_edges.filter(F.col("rel_type") == name) for name in ("earned", "attends")
    )
    if not new_earned.isEmpty():
        changed_ids = new_earned.selectExpr("src AS node_id").distinct()
        existing_earned = find_matching_rows(graph.edges("earned"), new_earned, ["src"])
        earned = scratch.keep(
            existing_earned.unionByName(new_earned.select("src", "dst"))
        )
        STUDENTS.revise(
            batch,
            changed_ids,
            lambda students: recompute_avg_grades(students, changed_ids, earned, graph),
        )
    if not new_attends.isEmpty():
        append_edges(
            batch,
            derive_new_classmate_edges(new_attends, graph.edges("attends"), scratch),
        )


def detach_delete(
    graph: Graph, conditions: Mapping[str, Column] | None = None
) -> Graph:
    """Return the graph without the nodes matching their label's condition or their incident edges.

    A node is kept if its condition evaluates to null. If ``conditions`` is None, all nodes are
    deleted.
    """
    if conditions is None:
        conditions = dict.fromkeys(graph.nodes, F.lit(True))
    deleted_ids = union_all(
        graph.nodes[label].filter(condition).select("node_id")
        for label, condition in conditions.items()
    )
    remaining_nodes = {
        label: graph.nodes[label].filter(~condition.eqNullSafe(True))
        for label, condition in conditions.items()
    }
    edges = graph.all_edges
    for endpoint in ("src", "dst"):
        edges = edges.join(deleted_ids.toDF(endpoint), endpoint, "left_anti")
    return Graph(
        nodes={**graph.nodes, **remaining_nodes},
        labels=graph.labels.join(deleted_ids, "node_id", "left_anti"),
        all_edges=edges.select(*EDGE_SCHEMA.names),
    )
