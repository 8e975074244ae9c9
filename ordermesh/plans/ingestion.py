"""Plans for creating the order store, ingesting order requests and exporting orders."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.model.orders import NESTED_ORDER_SCHEMA
from ordermesh.operators.orders import daily_load, ingest, reports, serial
from ordermesh.operators.orders.hierarchies import entity, hierarchy
from ordermesh.operators.orders.requests import (
    flatten_items,
    nest_orders,
    overridden_values,
)
from ordermesh.sources import order_store
from ordermesh.sources.inputs import read_dataset, read_order_tables
from ordermesh.sources.scratch import Scratch, create_scratch_folder, save_result
from ordermesh.sources.warehouse import Warehouse

_BATCH = "requests"


def create_order_store(spark: SparkSession, folder: str) -> DataFrame:
    """Create and seed the twelve typed tables, then read them back and profile each column."""
    store = order_store.seed_store(
        spark, folder, create_scratch_folder(spark, "store").root
    )
    return order_store.profile_columns(store)


def store_history(spark: SparkSession, folder: str) -> DataFrame:
    """Create the twelve tables, run the initial load, and return row counts after each batch."""
    return order_store.get_batch_history(
        order_store.create_store_from_input(spark, folder)
    )


def scan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten all requests, including invalid ones, to one row per item."""
    return flatten_items(read_dataset(spark, folder, "order_requests"))


def ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the requests, load the accepted ones, and summarize each new order as written."""
    return reports.order_summary(
        ingest.tables_for_batch(_load_requests(spark, folder), _BATCH), keep=["seq"]
    )


def ingest_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the requests and return each new order's resolved ship mode, customer and location."""
    store = _load_requests(spark, folder)
    return (
        ingest.loaded_orders(store, _BATCH)
        .join(entity(store, "ship_modes"), "ship_mode_id")
        .join(hierarchy(store, "customers"), "customer_id")
        .join(hierarchy(store, "cities"), "city_id")
        .select(
            *("seq", "order_id", "order_date", "ship_date"),
            *("ship_mode_name", "customer_name", "segment_name"),
            *("city_name", "state_name", "country_name", "market_name"),
        )
    )


def ingest_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the requests and return each new order line with its resolved product."""
    store = _load_requests(spark, folder)
    return (
        ingest.loaded_lines(store, _BATCH)
        .join(hierarchy(store, "products"), "product_id")
        .select(
            *("seq", "position", "line_id"),
            *("product_name", "sub_category_name", "category_name"),
            *("quantity", "discount", "sales", "profit", "shipping_cost"),
        )
    )


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid requests and return each with its rejection reason."""
    warehouse = Warehouse.in_shared_folder(spark, "quarantine")
    requests = read_dataset(spark, folder, "order_requests", verify=True)
    ingest.quarantine_requests(
        warehouse, _BATCH, requests, read_order_tables(spark, folder)
    )
    return warehouse[ingest.REFUSED].select("seq", "order_id", "reason")


def ingest_serial_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome each request would have if requests were loaded sequentially."""
    requests = read_dataset(spark, folder, "order_requests")
    tables = read_order_tables(spark, folder)
    with Scratch(spark) as scratch:
        rejections = save_result(serial.serial_refusals(requests, tables, scratch))
    return requests.join(rejections, "seq", "left").select(
        "seq", F.coalesce("reason", F.lit("accepted")).alias("outcome")
    )


def ingest_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Return request values that existing city or customer records would override on load."""
    requests = read_dataset(spark, folder, "order_requests")
    return overridden_values(requests, read_order_tables(spark, folder))


def ingest_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate failure recovery and replay of monthly batches, and return the row counts.

    The first run stops with the last month written to only some tables. The second run reopens
    the store from its path alone, reprocesses every month, then replays the first month again.
    """
    requests = read_dataset(spark, folder, "order_requests", verify=True)
    batches = list(ingest.monthly_batches(requests).items())

    store = order_store.create_store_from_input(spark, folder)
    for month, batch_requests in batches[:-1]:
        ingest.ingest_requests(store, month, batch_requests)
    for month, batch_requests in batches[-1:]:
        _simulate_interrupted_batch(store, month, batch_requests)

    store = Warehouse(spark, store.root)
    for month, batch_requests in batches + batches[:1]:
        ingest.ingest_requests(store, month, batch_requests)

    return (
        order_store.get_batch_history(store)
        .filter(F.col("batch_id").isin([month for month, _ in batches]))
        .selectExpr(
            "date(batch_id) AS batch_month", "table_name", "rows_added", "rows_after"
        )
    )


def load_and_report(
    spark: SparkSession, folder: str, report_date: dt.date = dt.date(2025, 12, 15)
) -> DataFrame:
    """Load requests, refresh order counts, write the monthly report, and summarize by segment."""
    root = create_scratch_folder(spark, "store").root
    return daily_load.load_and_report(spark, folder, root, _BATCH, report_date)


def export_order_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Export each stored order as one nested row in the loader's input format."""
    warehouse = Warehouse.in_shared_folder(spark, "export")
    with warehouse.batch("export") as batch:
        batch.declare("nested_orders", NESTED_ORDER_SCHEMA)
        batch.append("nested_orders", nest_orders(read_order_tables(spark, folder)))
    return warehouse["nested_orders"]


def _load_requests(spark: SparkSession, folder: str) -> Warehouse:
    store = order_store.create_store_from_input(spark, folder)
    requests = read_dataset(spark, folder, "order_requests", verify=True)
    ingest.ingest_requests(store, _BATCH, requests)
    return store


def _simulate_interrupted_batch(
    store: Warehouse, batch_id: str, requests: DataFrame
) -> None:
    """Write a batch's customers and orders but not its order lines, and leave it uncommitted."""
    with Scratch(store.spark) as scratch:
        prepared_tables = ingest.prepare_batch(store, batch_id, requests, scratch)
        batch = store.batch(batch_id)
        for table in ("customers", "orders"):
            batch.append(table, prepared_tables[table])
        batch.flush()
