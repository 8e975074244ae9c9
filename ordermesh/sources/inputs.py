"""Readers for an input folder, which holds each dataset as ``<name>.parquet``.

The root of a loaded order store or a built graph can also be used as an input folder for its data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from ordermesh.frames import LazyFrames, conform_to_schema, union_all
from ordermesh.model.graph import (
    EDGE_FEED_SCHEMA,
    EDGE_SCHEMA,
    LABELS,
    PROPERTIES,
    Graph,
)
from ordermesh.model.orders import REQUEST_SCHEMA, STAGED_SCHEMA, TABLES, Tables
from ordermesh.sources.graph_store import EDGES, load_graph
from ordermesh.sources.warehouse import Warehouse

_LOOKUP_SCHEMA = (
    StructType()
    .add("id", StringType())
    .add("table_name", StringType())
    .add("name", StringType())
    .add("parent_id", StringType())
)

_NODE_SCHEMA = (
    StructType()
    .add("node_id", LongType())
    .add("label", StringType())
    .add("first_name", StringType())
    .add("last_name", StringType())
    .add("name", StringType())
    .add("title", StringType())
    .add("study_year", LongType())
    .add("carried_avg", DoubleType())
    .add("ects", LongType())
    .add("group_kind", StringType())
    .add("semester", StringType())
    .add("exam_date", DateType())
    .add("room", StringType())
    .add("grade_value", DoubleType())
    .add("pub_year", LongType())
    .add("copies", LongType())
)

_UNIT_SCHEMA = (
    StructType()
    .add("node_id", LongType())
    .add("label", StringType())
    .add("name", StringType())
    .add("address", StringType())
)

DATASETS = {
    "order_lookups": _LOOKUP_SCHEMA,
    "cities": TABLES["cities"].schema,
    "customers": TABLES["customers"].schema,
    "products": TABLES["products"].schema,
    "order_headers": TABLES["orders"].schema,
    "order_products": TABLES["order_products"].schema,
    "order_requests": REQUEST_SCHEMA,
    "staged_rows": STAGED_SCHEMA,
    "graph_nodes": _NODE_SCHEMA,
    "graph_units": _UNIT_SCHEMA,
    "graph_edges": EDGE_SCHEMA,
    "graph_edge_feed": EDGE_FEED_SCHEMA,
}

# Model tables with a dedicated dataset; the other seven share order_lookups.
OWN_DATASETS = {
    "cities": "cities",
    "customers": "customers",
    "products": "products",
    "orders": "order_headers",
    "order_products": "order_products",
}

# Labels stored in graph_units; the other nine are in graph_nodes.
UNIT_LABELS = ("faculty", "programme", "library", "publisher")


def dataset_path(folder: str, name: str) -> str:
    """Return the path of a dataset, which may be one Parquet file or a folder of them."""
    return f"{folder}/{name}.parquet"


def read_dataset(
    spark: SparkSession, folder: str, name: str, verify: bool = False
) -> DataFrame:
    """Read a dataset with its declared schema.

    Spark reads columns missing from the files as nulls. Jobs that persist their input therefore
    pass ``verify``, which raises ``SchemaMismatchError`` if the files do not match the schema.
    """
    for table, dataset in OWN_DATASETS.items():
        if dataset == name and _is_order_store(store := Warehouse(spark, folder)):
            return read_store_tables(store)[table]
    return _read_parquet(spark, folder, name, verify)


def _read_parquet(
    spark: SparkSession, folder: str, name: str, verify: bool
) -> DataFrame:
    path = dataset_path(folder, name)
    if verify:
        return conform_to_schema(spark.read.parquet(path), DATASETS[name], name)
    return spark.read.schema(DATASETS[name]).parquet(path)


def is_date_partitioned(store: Warehouse) -> bool:
    """Return whether orders and lines are stored only in live and archived date partitions."""
    return "live/orders" in store and "orders" not in store


def _is_order_store(store: Warehouse) -> bool:
    return "orders" in store or is_date_partitioned(store)


def read_store_tables(store: Warehouse) -> Tables:
    """Read the twelve model tables from a store, including both live and archived rows."""

    def read_model_table(name: str) -> DataFrame:
        sources = [name] if name in store else [f"live/{name}", f"archive/{name}"]
        df = union_all(store[source] for source in sources if source in store)
        return df.select(*TABLES[name].columns)

    return LazyFrames(TABLES, read_model_table)


def read_order_tables(spark: SparkSession, folder: str, verify: bool = False) -> Tables:
    """Read the twelve model tables from their six source datasets."""
    if _is_order_store(store := Warehouse(spark, folder)):
        return read_store_tables(store)
    datasets = LazyFrames(
        DATASETS, partial(_read_parquet, spark, folder, verify=verify)
    )

    def read_model_table(name: str) -> DataFrame:
        if name in OWN_DATASETS:
            return datasets[OWN_DATASETS[name]]
        return TABLES[name].rows_in(datasets["order_lookups"])

    return LazyFrames(TABLES, read_model_table)


def read_graph(spark: SparkSession, folder: str, verify: bool = False) -> Graph:
    """Read the graph from raw nodes, units and edges. Each label keeps only its own properties."""
    if EDGES in (warehouse := Warehouse(spark, folder)):
        return load_graph(warehouse)
    nodes, units, edges = (
        read_dataset(spark, folder, name, verify)
        for name in ("graph_nodes", "graph_units", "graph_edges")
    )

    def select_nodes(label: str) -> DataFrame:
        source = units if label in UNIT_LABELS else nodes
        return source.filter(F.col("label") == label).select(
            "node_id", *PROPERTIES[label]
        )

    labels = nodes.select("node_id", "label").unionByName(
        units.select("node_id", "label")
    )
    return Graph(LazyFrames(LABELS, select_nodes), labels, edges)
