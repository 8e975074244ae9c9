"""Streaming jobs for requests, orders and order lines. Late rows are never dropped.

Aggregates per customer or product are never finalized and grow with the data, so they are stored in
warehouse tables rather than in executor state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermesh.frames import union_all
from ordermesh.functions.numbers import round_to_cents
from ordermesh.model.orders import MAX_DISCOUNT, MIN_QUANTITY, Tables
from ordermesh.operators.orders import customer_counts, ingest
from ordermesh.operators.orders.dated_store import DatedStore
from ordermesh.operators.orders.hierarchies import entity
from ordermesh.operators.orders.requests import item_count
from ordermesh.operators.orders.sales import monthly_product_sales, order_months
from ordermesh.operators.running_aggregate import RunningAggregate
from ordermesh.sources.inputs import is_date_partitioned, read_store_tables
from ordermesh.sources.parquet_options import DENSE_CODEC
from ordermesh.sources.scratch import Scratch
from ordermesh.sources.warehouse import Batch, Warehouse
from ordermesh.streaming.sink import write_batches
from ordermesh.streaming.waiting import PendingLineBuffer

_INGEST = "ingest"
_SECONDS_PER_WEEK = 7 * 24 * 3600

MONTH_SALES = RunningAggregate(
    "month_sales",
    keys=("order_month", "product_id"),
    merges={"lines": F.sum, "quantity": F.sum, "sales": F.sum},
    section=lambda: F.date_format("order_month", "yyyyMM"),
    codec=DENSE_CODEC,
)
# Lines not yet included in the monthly sales because their order is unknown.
UNDATED_LINES = PendingLineBuffer("undated_lines")

# The stream emits running totals that never decrease, so the maximum is the latest value.
HOURLY_INTAKE = RunningAggregate(
    "hourly_intake",
    keys=("hour_start",),
    merges=dict.fromkeys(
        ("requests", "empty_requests", "item_count", "bad_items"), F.max
    ),
    section=lambda: F.unix_seconds("hour_start") / _SECONDS_PER_WEEK,
)


def ingest_stream(
    requests: DataFrame,
    store: Warehouse,
    options: ingest.IngestOptions = ingest.DEFAULT_OPTIONS,
) -> DataStreamWriter:
    """Ingest a stream of requests into a store, whether or not it is date-partitioned.

    Requests must arrive in ascending ``seq`` order. By default each is validated against the store
    as of the start of its micro-batch. To make results independent of micro-batch boundaries, use
    ``serial`` or set ``options.known``, for example to the result of ``read_pre_stream_tables``.
    """

    def load_requests(df: DataFrame, batch: Batch, scratch: Scratch) -> None:
        # Ingestion reads the rows several times, and column pruning needs a materialized copy.
        staged_df = scratch.keep(df)
        prepared = ingest.prepare_batch(
            read_store_tables(store), batch.id, staged_df, scratch, options
        )
        if is_date_partitioned(store):
            DatedStore(store).add(batch, prepared, scratch)
        else:
            for table, new_rows in prepared.items():
                batch.append(table, new_rows)

    return write_batches(requests, store, _INGEST, load_requests)


def read_pre_stream_tables(store: Warehouse) -> Tables:
    """Read the store's customers and products, excluding those added by ``ingest_stream``."""

    def read_pre_stream(table: str) -> DataFrame:
        batches = [
            name
            for name in store.batches_of(table)
            if not name.startswith(f"{_INGEST}:")
        ]
        return union_all(
            [store[table].limit(0), *(store.read(table, name) for name in batches)]
        )

    return {table: read_pre_stream(table) for table in ("customers", "products")}


def count_customer_orders(
    orders: DataFrame, warehouse: Warehouse, tables: Tables
) -> DataStreamWriter:
    """Update each customer's stored order count as orders arrive."""

    def update_counts(df: DataFrame, batch: Batch, scratch: Scratch) -> None:
        customer_counts.add_orders(batch, df, tables, scratch)

    return write_batches(orders, warehouse, "customer-counts", update_counts)


def sum_month_sales(
    lines: DataFrame, warehouse: Warehouse, tables: Tables
) -> DataStreamWriter:
    """Update ``MONTH_SALES`` as order lines arrive, without shuffling the full orders table.

    Lines whose order is missing from ``tables`` are buffered in ``UNDATED_LINES``. They are retried
    on every start and in every micro-batch, and counted once their order exists.
    """

    def update_sales(df: DataFrame, batch: Batch, scratch: Scratch) -> None:
        pending_lines = UNDATED_LINES.read(warehouse)
        matched_lines = UNDATED_LINES.settle(
            batch, df, pending_lines, order_months(tables), scratch
        )
        MONTH_SALES.fold(batch, monthly_product_sales(matched_lines), scratch)

    if warehouse.partitions(UNDATED_LINES.table):
        batch_id = f"month-sales-retry@{len(warehouse.batches)}"
        with Scratch(warehouse.spark) as scratch, warehouse.batch(batch_id) as batch:
            update_sales(UNDATED_LINES.read(warehouse).limit(0), batch, scratch)

    return write_batches(lines, warehouse, "month-sales", update_sales, DENSE_CODEC)


def read_month_sales(warehouse: Warehouse, tables: Tables) -> DataFrame:
    """Return current sales per month and product, rounded to cents and with product names."""
    return (
        MONTH_SALES.read(warehouse)
        .join(entity(tables, "products"), "product_id")
        .select(
            *MONTH_SALES.keys,
            "product_name",
            "lines",
            "quantity",
            round_to_cents("sales").alias("sales"),
        )
    )


def monitor_intake(requests: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count requests, empty requests, items and invalid items per UTC hour in ``HOURLY_INTAKE``.

    The state is one row per hour, so it needs no watermark, which would drop late requests. Spark
    opens a state store per shuffle partition, so run this job with few shuffle partitions.
    """
    bad_items = F.filter(
        "items",
        lambda item: (item["quantity"] < MIN_QUANTITY)
        | (item["discount"] > MAX_DISCOUNT),
    )
    hourly_counts = (
        requests.groupBy(F.window("received_at", "1 hour"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(item_count() == 0).alias("empty_requests"),
            F.sum(item_count()).alias("item_count"),
            F.sum(F.coalesce(F.array_size(bad_items), F.lit(0))).alias("bad_items"),
        )
        .select(F.col("window.start").alias("hour_start"), *HOURLY_INTAKE.merges)
    )

    def upsert_counts(
        updated_counts: DataFrame, batch: Batch, scratch: Scratch
    ) -> None:
        HOURLY_INTAKE.fold(batch, updated_counts, scratch)

    return write_batches(
        hourly_counts, warehouse, "hourly-intake", upsert_counts
    ).outputMode("update")
