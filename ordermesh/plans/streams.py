"""Plans that replay a stored dataset through a streaming job and read its output tables.

Rows arrive in multiple batches, and the job stops and resumes between them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.operators.graph.edit import read_stored_edges
from ordermesh.operators.orders import ingest
from ordermesh.operators.orders.customer_counts import CUSTOMER_COUNTS
from ordermesh.operators.orders.hierarchies import entity
from ordermesh.sources.graph_store import EDGES
from ordermesh.sources.inputs import read_dataset, read_graph, read_order_tables
from ordermesh.sources.order_store import create_store_from_input
from ordermesh.sources.scratch import Scratch
from ordermesh.sources.warehouse import Warehouse
from ordermesh.streaming import graph as graph_jobs
from ordermesh.streaming import matching
from ordermesh.streaming import orders as order_jobs
from ordermesh.streaming.replay import (
    Feed,
    replay_feeds,
    assign_batches_by_range,
    replay,
)


def stream_ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the request stream with exactly-once semantics and return each request's outcome."""
    store = create_store_from_input(spark, folder)
    options = ingest.IngestOptions(known=order_jobs.read_pre_stream_tables(store))
    job = partial(order_jobs.ingest_stream, store=store, options=options)
    requests = read_dataset(spark, folder, "order_requests")
    replay(requests, job, assign_batches_by_range(requests, "seq"))

    accepted = (
        ingest.loaded_orders(store)
        .join(entity(store, "customers"), "customer_id")
        .join(entity(store, "cities"), "city_id")
        .select(
            "seq",
            F.lit("accepted").alias("outcome"),
            "lines",
            "customer_name",
            "city_name",
        )
    )
    rejected = store[ingest.REFUSED].selectExpr(
        "seq", "reason AS outcome", "0L AS lines"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def stream_customers_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each customer's order count and latest order date from a stream."""
    tables = read_order_tables(spark, folder)
    warehouse = Warehouse.in_shared_folder(spark, "customer-counts")
    job = partial(order_jobs.count_customer_orders, warehouse=warehouse, tables=tables)
    replay(tables["orders"], job)
    return CUSTOMER_COUNTS.read(warehouse)


def stream_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate monthly sales per product from a stream of order lines."""
    tables = read_order_tables(spark, folder)
    warehouse = Warehouse.in_shared_folder(spark, "month-sales")
    job = partial(order_jobs.sum_month_sales, warehouse=warehouse, tables=tables)
    replay(tables["order_products"], job)
    return order_jobs.read_month_sales(warehouse, tables)


def stream_orders_with_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Join the order and order line streams, buffering each line until its order arrives."""
    tables = read_order_tables(spark, folder)
    warehouse = Warehouse.in_shared_folder(spark, "order-totals")
    job = partial(matching.match_orders_with_lines, warehouse=warehouse, tables=tables)
    with Scratch(spark) as scratch:
        replay_feeds(
            [Feed(tables["orders"]), Feed(tables["order_products"])],
            job,
            scratch.new_url(),
        )
    return matching.read_order_totals(warehouse)


def stream_intake_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly metrics for the request stream: volume, empty orders and invalid items."""
    warehouse = Warehouse.in_shared_folder(spark, "intake")
    job = partial(order_jobs.monitor_intake, warehouse=warehouse)
    replay(read_dataset(spark, folder, "order_requests"), job)
    return order_jobs.HOURLY_INTAKE.read(warehouse)


def stream_merge_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and insert new, valid edges from the feed, with their first-seen timestamps."""
    warehouse = Warehouse.in_shared_folder(spark, "graph")
    graph = read_graph(spark, folder)
    job = partial(graph_jobs.merge_edge_stream, warehouse=warehouse, graph=graph)
    replay(read_dataset(spark, folder, "graph_edge_feed"), job)
    edge_stats = graph_jobs.EDGE_OFFERS
    return warehouse[EDGES].join(edge_stats.read(warehouse), list(edge_stats.keys))


def stream_student_average(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update students' grade averages as new grade edges arrive."""
    warehouse = Warehouse.in_shared_folder(spark, "graph")
    graph = read_graph(spark, folder)
    job = partial(graph_jobs.track_student_averages, warehouse=warehouse, graph=graph)
    replay(read_dataset(spark, folder, "graph_edge_feed"), job)
    students = graph_jobs.STUDENT_AVERAGES.read(warehouse)
    return students.select("node_id", "added", "grades", "avg_grade")


def stream_classmates(spark: SparkSession, folder: str) -> DataFrame:
    """Insert classmate edges as students join class groups, and return the new edges."""
    warehouse = Warehouse.in_shared_folder(spark, "graph")
    graph = read_graph(spark, folder)
    job = partial(graph_jobs.track_classmates, warehouse=warehouse, graph=graph)
    replay(read_dataset(spark, folder, "graph_edge_feed"), job)
    return read_stored_edges(warehouse, ["classmate"]).select("src", "dst")
