"""Structural graph reports: counts, neighbours, degree distribution and density."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.frames import literal_dataframe, union_all
from ordermesh.model.graph import EDGE_TYPES, LABELS, STORED_EDGE_TYPES, Graph


def census(graph: Graph) -> DataFrame:
    """Return ``kind``, ``name`` and count ``n`` per label and edge type, including zero counts."""
    zero_counts = [("node", label, 0) for label in LABELS] + [
        ("edge", name, 0) for name in EDGE_TYPES
    ]
    dfs = [
        literal_dataframe(
            graph.labels.sparkSession, zero_counts, "kind string, name string, n long"
        ),
        graph.labels.selectExpr("'node' AS kind", "label AS name", "1L AS n"),
        graph.all_edges.selectExpr("'edge' AS kind", "rel_type AS name", "1L AS n"),
    ]
    return union_all(dfs).groupBy("kind", "name").agg(F.sum("n").alias("n"))


def neighbours(graph: Graph, label: str, **properties: object) -> DataFrame:
    """Return the incoming and outgoing neighbours of nodes matching the label and properties.

    ``edges`` counts the parallel edges between a node and its neighbour.
    """
    node_ids = graph.find(label, **properties).select("node_id")
    group_keys = ["node_id", "direction", "rel_type", "neighbour_id"]
    return (
        _explode_endpoints(graph.all_edges)
        .join(node_ids, "node_id", "left_semi")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("edges"))
        .join(graph.labels.toDF("neighbour_id", "neighbour_label"), "neighbour_id")
        .select(*group_keys, "neighbour_label", "edges")
    )


def degree_profile(graph: Graph) -> DataFrame:
    """Count ``nodes`` and their ``edges`` per stored edge type, direction and degree.

    Degree is the number of distinct neighbours. Nodes that have the edge type's endpoint label but
    no such neighbours get degree 0.
    """
    endpoint_labels = literal_dataframe(
        graph.labels.sparkSession,
        [
            (rel_type, direction, label)
            for rel_type, endpoints in STORED_EDGE_TYPES.items()
            for direction, label in (("out", endpoints.src), ("in", endpoints.dst))
        ],
        "rel_type string, direction string, label string",
    )
    group_keys = ["rel_type", "direction"]
    edge_counts = graph.all_edges.groupBy("rel_type", "src", "dst").agg(
        F.count("*").alias("edges")
    )
    degrees = (
        _explode_endpoints(edge_counts)
        .groupBy(*group_keys, "node_id")
        .agg(F.count("*").alias("degree"), F.sum("edges").alias("edges"))
    )
    return (
        graph.labels.join(F.broadcast(endpoint_labels), "label")
        .join(degrees, [*group_keys, "node_id"], "left")
        .fillna({"degree": 0, "edges": 0})
        .groupBy(*group_keys, "degree")
        .agg(F.count("*").alias("nodes"), F.sum("edges").alias("edges"))
    )


def edge_density(graph: Graph) -> DataFrame:
    """Compute the fraction of possible source-target pairs connected by each stored edge type.

    The number of possible pairs comes from node counts per label, avoiding a cross join.
    ``density`` is the probability at which ``generate.sample_edges`` would be expected to produce
    the same number of edges.
    """
    edge_types = literal_dataframe(
        graph.labels.sparkSession,
        [(rel_type, *endpoints) for rel_type, endpoints in STORED_EDGE_TYPES.items()],
        "rel_type string, src_label string, dst_label string",
    )
    node_counts = graph.labels.groupBy("label").count()
    pair_counts = (
        graph.all_edges.distinct()
        .groupBy("rel_type")
        .agg(F.count("*").alias("linked_pairs"))
    )
    possible_pairs = F.col("sources").cast("double") * F.col("targets")
    return (
        edge_types.join(node_counts.toDF("src_label", "sources"), "src_label", "left")
        .join(node_counts.toDF("dst_label", "targets"), "dst_label", "left")
        .join(pair_counts, "rel_type", "left")
        .fillna(0)
        .select("rel_type", "sources", "targets", "linked_pairs")
        .withColumn("density", F.try_divide("linked_pairs", possible_pairs))
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    stack_expr = "stack(2, 'out', src, dst, 'in', dst, src) AS (direction, node_id, neighbour_id)"
    return edges.selectExpr("*", stack_expr).drop("src", "dst")
