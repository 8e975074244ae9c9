"""Streaming jobs that update the graph from a stream of unvalidated edges.

Edges are deduplicated against the stored tables, so duplicates may arrive arbitrarily late.
``graph`` is the snapshot from the job's first start; the warehouse holds what the stream has added.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermesh.frames import empty_dataframe
from ordermesh.model.graph import EDGE_SCHEMA, Graph
from ordermesh.operators.graph import edit, enrich
from ordermesh.operators.running_aggregate import RunningAggregate
from ordermesh.sources.graph_store import EDGES, append_edges
from ordermesh.sources.scratch import Scratch
from ordermesh.sources.warehouse import Batch, Warehouse
from ordermesh.streaming.sink import write_batches

# First-seen time and occurrence count for each edge added by the stream.
EDGE_OFFERS = RunningAggregate(
    "edge_offers",
    keys=("rel_type", "src", "dst"),
    merges={"first_seen": F.min, "offers": F.sum},
)

# Per student: the number of edges added by the stream, and the average grade with its inputs.
STUDENT_AVERAGES = RunningAggregate(
    "student_averages",
    keys=("node_id",),
    merges={
        "added": F.sum,
        "grades": F.sum,
        "grade_total": F.sum,
        "carried_avg": F.max,
    },
    derived={"avg_grade": enrich.average_grade},
)

_STORED_GRADES = "stored-grades"


def merge_edge_stream(
    feed: DataFrame, warehouse: Warehouse, graph: Graph
) -> DataStreamWriter:
    """Insert each new valid edge once, update ``EDGE_OFFERS``, and quarantine invalid edges."""

    def merge_edges(df: DataFrame, batch: Batch, scratch: Scratch) -> None:
        validated_edges = scratch.keep(edit.validate_edges(df, graph))
        edge_counts = (
            validated_edges.filter(F.isnull("reason"))
            .groupBy(*EDGE_OFFERS.keys)
            .agg(F.min("seen_at").alias("first_seen"), F.count("*").alias("offers"))
        )
        new_edge_counts = scratch.keep(
            edit.find_new_edges(edge_counts, graph.all_edges)
        )
        edges = new_edge_counts.select(*EDGE_SCHEMA.names)
        append_edges(batch, edit.find_new_edges(edges, _read_streamed_edges(warehouse)))
        EDGE_OFFERS.fold(batch, new_edge_counts, scratch)
        batch.append(
            edit.QUARANTINE_TABLE, validated_edges.filter(F.isnotnull("reason"))
        )

    return write_batches(feed, warehouse, "merge-edges", merge_edges)


def track_student_averages(
    feed: DataFrame, warehouse: Warehouse, graph: Graph
) -> DataStreamWriter:
    """Update ``STUDENT_AVERAGES`` incrementally as ``earned`` edges arrive.

    The first run initializes each student's average from the graph's existing edges. The sum and
    count are stored with it, so a micro-batch can update it without rereading earlier grades.
    """
    if _STORED_GRADES not in warehouse.batches:
        totals = enrich.grade_totals(graph.edges("earned"), graph)
        students = (
            graph.nodes["student"].join(totals, "node_id", "left").fillna({"grades": 0})
        )
        with warehouse.batch(_STORED_GRADES) as batch:
            STUDENT_AVERAGES.start(
                batch, students.withColumn("added", F.lit(0).cast("long"))
            )

    def add_grades(df: DataFrame, batch: Batch, scratch: Scratch) -> None:
        earned_edges = scratch.keep(_filter_new_edges(df, "earned", warehouse, graph))
        append_edges(batch, earned_edges)
        totals = enrich.grade_totals(earned_edges, graph)
        STUDENT_AVERAGES.fold(
            batch, totals.withColumnRenamed("edges", "added"), scratch
        )

    return write_batches(feed, warehouse, "student-averages", add_grades)


def track_classmates(
    feed: DataFrame, warehouse: Warehouse, graph: Graph
) -> DataStreamWriter:
    """Append new ``attends`` edges as they arrive, along with their derived ``classmate`` edges."""

    def add_classmates(df: DataFrame, batch: Batch, scratch: Scratch) -> None:
        attends_edges = scratch.keep(_filter_new_edges(df, "attends", warehouse, graph))
        classmate_edges = enrich.derive_new_classmate_edges(
            attends_edges, _read_existing_edges("attends", warehouse, graph), scratch
        )
        append_edges(batch, attends_edges.unionByName(classmate_edges))

    return write_batches(feed, warehouse, "classmates", add_classmates)


def _read_streamed_edges(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse[EDGES]
        if EDGES in warehouse
        else empty_dataframe(warehouse.spark, EDGE_SCHEMA)
    )


def _read_existing_edges(
    rel_type: str, warehouse: Warehouse, graph: Graph
) -> DataFrame:
    existing_edges = graph.all_edges.unionByName(_read_streamed_edges(warehouse))
    return existing_edges.filter(F.col("rel_type") == rel_type)


def _filter_new_edges(
    df: DataFrame, rel_type: str, warehouse: Warehouse, graph: Graph
) -> DataFrame:
    valid_edges = edit.valid_edges_of_type(df, rel_type, graph)
    return edit.find_new_edges(
        valid_edges, _read_existing_edges(rel_type, warehouse, graph)
    )
