"""Materialized order counts for customers who have placed an order.

Orders are append-only and customers are immutable, so merging each batch's counts into the stored
aggregate is equivalent to a full recompute.
"""

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.errors import ConstraintError
from ordermesh.model.orders import Tables
from ordermesh.operators.joins import prefilter_unless_broadcast
from ordermesh.operators.orders.hierarchies import hierarchy
from ordermesh.operators.running_aggregate import RunningAggregate
from ordermesh.sources.scratch import Scratch
from ordermesh.sources.warehouse import Batch, Warehouse

CUSTOMER_COUNTS = RunningAggregate(
    "customers_with_orders",
    keys=("customer_id", "customer_name", "segment"),
    merges={"orders_count": F.sum, "last_order_date": F.max},
)


def count_orders(orders: DataFrame, tables: Tables) -> DataFrame:
    """Aggregate ``orders`` by customer: name, segment, ``orders_count`` and ``last_order_date``."""
    counts = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders_count"), F.max("order_date").alias("last_order_date")
    )
    return (
        counts.join(hierarchy(tables, "customers"), "customer_id")
        .withColumnRenamed("segment_name", "segment")
        .select(*CUSTOMER_COUNTS.keys, *CUSTOMER_COUNTS.merges)
    )


def add_orders(
    batch: Batch, orders: DataFrame, tables: Tables, scratch: Scratch
) -> None:
    """Merge new orders into the aggregate in ``batch``. Unaffected customers are not shuffled."""
    customers = prefilter_unless_broadcast(
        tables["customers"], orders.selectExpr("customer_id AS id"), ["id"]
    )
    counts = count_orders(orders, ChainMap({"customers": customers}, tables))
    CUSTOMER_COUNTS.fold(batch, counts, scratch)


def rebuild(
    warehouse: Warehouse, batch_id: str, orders: DataFrame, tables: Tables
) -> None:
    """Recompute the aggregate from ``orders``, replacing any previous version.

    Raises:
        ConstraintError: if the written aggregate has a duplicate customer. Nothing is published.
    """
    if batch_id in warehouse.batches:
        return
    with warehouse.batch(batch_id) as batch:
        CUSTOMER_COUNTS.start(batch, count_orders(orders, tables))
        occurrences = (
            batch.preview(CUSTOMER_COUNTS.table).groupBy("customer_id").count()
        )
        if duplicate := occurrences.filter(F.col("count") > 1).first():
            raise ConstraintError(
                f"customer {duplicate.customer_id} is counted more than once"
            )


def refresh(
    warehouse: Warehouse, batch_id: str, new_orders: DataFrame, tables: Tables
) -> None:
    """Idempotently merge a batch of new orders into the aggregate without reading old orders."""
    if batch_id in warehouse.batches:
        return
    with Scratch(warehouse.spark) as scratch, warehouse.batch(batch_id) as batch:
        add_orders(batch, new_orders, tables, scratch)


def catch_up(store: Warehouse) -> None:
    """Update the aggregate with every order batch that it does not yet include.

    The oldest batch triggers a rebuild, so rewriting the orders table does not double-count.
    """
    for index, source_batch_id in enumerate(store.batches_of("orders")):
        batch_id = f"count-orders:{source_batch_id}"
        if batch_id in store.batches:
            continue
        orders = store.read("orders", source_batch_id)
        if index == 0:
            rebuild(store, batch_id, orders, store)
        else:
            refresh(store, batch_id, orders, store)
