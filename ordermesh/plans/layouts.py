"""Plans for writing tables in read-optimized storage layouts and reading them back."""

import datetime as dt
import zlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.frames import union_all
from ordermesh.functions.dates import Period
from ordermesh.operators.layout import clustering, savings
from ordermesh.operators.layout.bucketing import BucketedPair, store_bucketed
from ordermesh.operators.layout.curves import cluster_by_hilbert_curve
from ordermesh.operators.layout.date_partitions import (
    LIVE_ORDERS,
    PartitionedOrders,
    range_occupancy,
)
from ordermesh.session import run_concurrently
from ordermesh.sources.graph_store import node_table
from ordermesh.sources.inputs import read_dataset, read_graph, read_order_tables
from ordermesh.sources.scratch import create_scratch_folder
from ordermesh.sources.warehouse import Warehouse

_BATCH = "layout"


def layout_sorted(
    spark: SparkSession,
    folder: str,
    start: dt.date = dt.date(2024, 12, 1),
    end: dt.date = dt.date(2025, 1, 1),
) -> DataFrame:
    """Write the orders clustered by date and read a date range from that copy."""
    warehouse = Warehouse.in_shared_folder(spark, "sorted")
    orders = read_dataset(spark, folder, "order_headers")
    clustering.store_extract(
        warehouse, _BATCH, "orders", orders, order=["order_date", "id"]
    )
    return warehouse["orders"].filter(Period(start, end).contains("order_date"))


def layout_curve(
    spark: SparkSession,
    folder: str,
    start: dt.date = dt.date(2024, 12, 1),
    end: dt.date = dt.date(2025, 1, 1),
    files: int = 0,
) -> DataFrame:
    """Write the orders Hilbert-clustered by date and customer, then filter that copy on each.

    ``read_by`` distinguishes orders in the date range from those of the customer with most orders.
    """
    warehouse = Warehouse.in_shared_folder(spark, "curve")
    orders = read_dataset(spark, folder, "order_headers")
    clustered_orders = cluster_by_hilbert_curve(
        orders, ["order_date", "customer_id"], "id", files
    )
    clustering.store_extract(warehouse, _BATCH, "orders", clustered_orders)

    stored_orders = warehouse["orders"]
    ranking = (
        stored_orders.groupBy("customer_id")
        .count()
        .orderBy(F.desc("count"), "customer_id")
    )
    filters = {
        "date": Period(start, end).contains("order_date"),
        "customer": F.col("customer_id").isin(
            [row.customer_id for row in ranking.take(1)]
        ),
    }
    return union_all(
        stored_orders.filter(predicate).select(F.lit(name).alias("read_by"), "*")
        for name, predicate in filters.items()
    )


def layout_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Write a small extract of the shipped orders, clustered by ship date."""
    warehouse = Warehouse.in_shared_folder(spark, "shipped")
    clustering.store_extract(
        warehouse,
        _BATCH,
        "shipped_orders",
        read_dataset(spark, folder, "order_headers"),
        where=F.isnotnull("ship_date"),
        columns=["id", "ship_date"],
        order=["ship_date", "id"],
    )
    return warehouse["shipped_orders"]


def layout_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Write a projection of the order lines containing only the financial measures."""
    warehouse = Warehouse.in_shared_folder(spark, "narrow")
    lines = read_dataset(spark, folder, "order_products")
    clustering.store_extract(
        warehouse, _BATCH, "line_measures", lines, columns=savings.FINANCIAL_MEASURES
    )
    return warehouse["line_measures"]


def layout_recompress(
    spark: SparkSession, folder: str, codec: str = "zstd"
) -> DataFrame:
    """Write an uncompressed working copy of the order lines, then rewrite it with ``codec``."""
    warehouse = Warehouse.in_shared_folder(spark, "recompressed")
    lines = read_dataset(spark, folder, "order_products")
    with warehouse.batch("working-copy") as batch:
        batch.replace("order_products", lines, compression="uncompressed")
    clustering.recompress(warehouse, _BATCH, "order_products", codec)
    return warehouse["order_products"]


def layout_bucketed(spark: SparkSession, folder: str, buckets: int = 0) -> DataFrame:
    """Bucket three table pairs on their join keys and count child rows without a shuffle.

    Catalog table names are derived from the input folder, so a rerun overwrites the same tables.
    """
    tables = read_order_tables(spark, folder)
    root = create_scratch_folder(spark, "bucketed").root

    def count_children(
        name: str, parent_table: str, child_table: str, value_col: str
    ) -> DataFrame:
        pair = BucketedPair(
            f"by_{name}_{zlib.crc32(folder.encode()):08x}", f"{name}_id"
        )
        store_bucketed(tables[parent_table], tables[child_table], pair, root, buckets)
        group_cols = ["parent.id", f"parent.{value_col}"]
        counts = (joined.groupBy(group_cols).count() for joined in pair.joins(spark))
        return union_all(counts).select(
            F.lit(name).alias("join_key"),
            F.col("id").alias("parent_id"),
            F.col(value_col).cast("string").alias("parent_value"),
            F.col("count").alias("children"),
        )

    tasks = [
        partial(
            count_children, "order", "orders", "order_products", value_col="order_date"
        ),
        partial(
            count_children, "product", "products", "order_products", value_col="name"
        ),
        partial(count_children, "customer", "customers", "orders", value_col="name"),
    ]
    return union_all(run_concurrently(spark, tasks))


def range_partition_id(spark: SparkSession, folder: str) -> DataFrame:
    """Assign orders to the thirteen yearly range partitions and return per-partition statistics."""
    return range_occupancy(read_dataset(spark, folder, "order_headers"))


def layout_partitioned(
    spark: SparkSession,
    folder: str,
    start: dt.date = dt.date(2023, 7, 1),
    end: dt.date = dt.date(2025, 1, 1),
) -> DataFrame:
    """Write the orders partitioned by year and read a date range using partition pruning."""
    partitioned = PartitionedOrders(Warehouse.in_shared_folder(spark, "partitioned"))
    partitioned.store(_BATCH, read_dataset(spark, folder, "order_headers"))
    return partitioned.read_period(Period(start, end))


def partition_archive(
    spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2022, 1, 1)
) -> DataFrame:
    """Partition orders and lines by year, archive old partitions, and return the inventory."""
    tables = read_order_tables(spark, folder)
    partitioned = PartitionedOrders(Warehouse.in_shared_folder(spark, "partitioned"))
    partitioned.store(_BATCH, tables["orders"], tables["order_products"])
    partitioned.archive(f"archive-{cutoff}", cutoff)
    return partitioned.inventory()


def partition_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Write the orders partitioned by year and merge late-arriving staged orders per partition."""
    partitioned = PartitionedOrders(Warehouse.in_shared_folder(spark, "partitioned"))
    partitioned.store(_BATCH, read_dataset(spark, folder, "order_headers"))
    counts_before = partitioned.warehouse[LIVE_ORDERS].groupBy("range_id").count()

    staged = read_dataset(spark, folder, "staged_rows")
    rebuilt_ids = partitioned.merge_late_orders(
        "late", staged.filter(F.col("table_name") == "orders")
    )

    return (
        partitioned.warehouse[LIVE_ORDERS]
        .groupBy("range_id")
        .agg(F.count("*").alias("orders_after"), F.max("order_date").alias("last_date"))
        .join(counts_before, "range_id", "left")
        .select(
            "range_id",
            F.coalesce("count", F.lit(0)).alias("orders_before"),
            "orders_after",
            "last_date",
            F.col("range_id").isin(rebuilt_ids).alias("rebuilt"),
        )
    )


def layout_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Write five node tables, each clustered by its lookup property."""
    warehouse = Warehouse.in_shared_folder(spark, "nodes")
    clustering.cluster_nodes(warehouse, _BATCH, read_graph(spark, folder))
    return union_all(
        warehouse[node_table(label)].select(
            "node_id",
            F.lit(label).alias("label"),
            F.lit(lookup_col).alias("property"),
            F.col(lookup_col).alias("lookup_value"),
        )
        for label, lookup_col in clustering.LOOKUP_PROPERTIES.items()
    )


def layout_savings_report(
    spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 12, 15)
) -> DataFrame:
    """Report file and byte savings of the sorted, partitioned, projected and compressed layouts."""
    warehouse = Warehouse.in_shared_folder(spark, "savings")
    tables = read_order_tables(spark, folder)
    return savings.savings_report(warehouse, tables, Period.month_of(as_of))
