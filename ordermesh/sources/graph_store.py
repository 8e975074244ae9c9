"""Graph storage in a warehouse: one typed node table per label, and edges partitioned by type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.frames import union_all
from ordermesh.model.graph import EDGE_SCHEMA, LABELS, Graph
from ordermesh.sources.keyed_table import KeyedTable
from ordermesh.sources.warehouse import Batch, Warehouse

EDGES = "edges"


def node_table(label: str) -> str:
    """Return the name of the node table for ``label``."""
    return f"nodes/{label}"


# Student rows store the average grade, so every new grade updates one of them.
STUDENTS = KeyedTable(node_table("student"), ("node_id",))


def save_graph(warehouse: Warehouse, batch_id: str, graph: Graph) -> None:
    """Overwrite the stored graph. The previous graph stays readable until the batch commits.

    The previous graph's quarantine, batch ids and stream progress are also cleared, so any feed can
    be merged again. All edge types share a schema, so their partitions are written in one pass.
    """
    if batch_id in warehouse.batches:
        return
    with warehouse.batch(batch_id) as batch:
        batch.clear()
        batch.replace(EDGES, graph.all_edges, partition_by="rel_type")
        for label in LABELS:
            if label != "student":
                batch.replace(node_table(label), graph.nodes[label])
        STUDENTS.start(batch, graph.nodes["student"])


def load_graph(warehouse: Warehouse) -> Graph:
    """Load the stored graph. Querying one label or edge type scans only its table or partition."""
    nodes = {
        label: warehouse[node_table(label)] for label in LABELS if label != "student"
    }
    nodes["student"] = STUDENTS.read(warehouse)
    labels = union_all(
        table.select("node_id", F.lit(label).alias("label"))
        for label, table in nodes.items()
    )
    return Graph(nodes, labels, warehouse[EDGES])


def append_edges(batch: Batch, edges: DataFrame) -> None:
    """Append edges unchanged, partitioned by relationship type."""
    batch.declare(EDGES, EDGE_SCHEMA, partition_by="rel_type")
    batch.append(EDGES, edges)
