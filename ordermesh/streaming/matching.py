"""Join orders and order lines that arrive as two independent streams.

Spark's stream-stream join must either keep every row in executor state or drop late rows using a
watermark. A line may arrive any time before or after its order, so state is stored in tables
instead, and each micro-batch reads only the partitions of the orders it references.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermesh.frames import union_all
from ordermesh.functions.numbers import round_to_cents
from ordermesh.model.orders import ENTITIES, Tables
from ordermesh.operators.joins import prefilter_for_shuffle_join
from ordermesh.operators.orders.hierarchies import entity
from ordermesh.operators.packing import join_packed, shuffle_packed
from ordermesh.operators.running_aggregate import RunningAggregate
from ordermesh.sources.parquet_options import DENSE_CODEC
from ordermesh.sources.scratch import Scratch
from ordermesh.sources.warehouse import Batch, Warehouse
from ordermesh.streaming.sink import write_batches
from ordermesh.streaming.waiting import PendingLineBuffer


def _match_status() -> Column:
    return (
        F.when(~F.col("arrived"), "waiting")
        .when(F.col("lines") == 0, "no_lines")
        .otherwise("matched")
    )


# Per order id in either stream: whether the order has arrived, its header fields, and line totals.
ORDER_TOTALS = RunningAggregate(
    "order_totals",
    keys=("order_id",),
    merges=dict.fromkeys(("arrived", "order_date", "customer_name", "city_name"), F.max)
    | dict.fromkeys(("lines", "sales", "profit"), F.sum),
    derived={"status": _match_status},
    codec=DENSE_CODEC,
)

# Every line is in one of these two tables: pending its order, or matched with its ``order_date``.
EARLY_LINES = PendingLineBuffer("early_lines")
MATCHED_LINES = "matched_lines"


def match_orders_with_lines(
    orders: DataFrame, lines: DataFrame, warehouse: Warehouse, tables: Tables
) -> DataStreamWriter:
    """Update ``ORDER_TOTALS`` and append each matched line to ``MATCHED_LINES`` exactly once.

    The streams share one checkpoint, so a restart resumes both at the same point. Customer and city
    names are looked up in ``tables`` and are null when there is no match.
    """

    def match_lines(df: DataFrame, batch: Batch, scratch: Scratch) -> None:
        new_orders, new_lines = (
            df.filter(F.isnotnull(side)).select(f"{side}.*")
            for side in ("header", "line")
        )
        new_orders = scratch.keep(new_orders)
        headers = _enrich_orders(new_orders.withColumnRenamed("id", "order_id"), tables)
        updates = union_all([headers, _line_totals(new_lines)], fill_missing=True)
        ORDER_TOTALS.fold(batch, shuffle_packed(updates, ORDER_TOTALS.merge), scratch)

        new_order_dates = new_orders.selectExpr("id AS order_id", "order_date")
        order_dates = _get_order_dates(warehouse, new_order_dates, new_lines)
        pending_lines = EARLY_LINES.recall(warehouse, new_order_dates)
        matched_lines = EARLY_LINES.settle(
            batch, new_lines, pending_lines, order_dates, scratch
        )
        batch.append(MATCHED_LINES, matched_lines, DENSE_CODEC)

    sides = orders.select(F.struct("*").alias("header")), lines.select(
        F.struct("*").alias("line")
    )
    combined_stream = union_all(sides, fill_missing=True)
    return write_batches(
        combined_stream, warehouse, "match-orders", match_lines, DENSE_CODEC
    )


def read_order_totals(warehouse: Warehouse) -> DataFrame:
    """Return each order's ``status``, date, names, line count and totals rounded to cents."""
    return ORDER_TOTALS.read(warehouse).select(
        *("order_id", "status", "order_date", "customer_name", "city_name", "lines"),
        round_to_cents("sales").alias("total_sales"),
        round_to_cents("profit").alias("total_profit"),
    )


def _enrich_orders(orders: DataFrame, tables: Tables) -> DataFrame:
    enriched = orders
    for table in ("customers", "cities"):
        join_key = f"{ENTITIES[table]}_id"
        lookup = entity(tables, table).select(join_key, f"{ENTITIES[table]}_name")
        enriched = join_packed(
            enriched,
            prefilter_for_shuffle_join(lookup, orders, [join_key]),
            [join_key],
            "left",
        )
    return enriched.selectExpr(
        "order_id",
        "true AS arrived",
        "order_date",
        "customer_name",
        "city_name",
        "0L AS lines",
    )


def _line_totals(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "order_id", "false AS arrived", "1L AS lines", "sales", "profit"
    )


def _get_order_dates(
    warehouse: Warehouse, new_orders: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """Return the dates of the new orders and of stored orders that the new lines may reference."""
    if ORDER_TOTALS.table in warehouse:
        stored_orders = ORDER_TOTALS.stored.read_near(warehouse, new_lines).filter(
            "arrived"
        )
        new_orders = new_orders.union(stored_orders.select(*new_orders.columns))
    return new_orders.groupBy("order_id").agg(F.max("order_date").alias("order_date"))
