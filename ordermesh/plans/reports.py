"""Reports on the stored orders."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.functions.dates import Period
from ordermesh.operators.layout.date_partitions import PartitionedOrders
from ordermesh.operators.orders import baskets, customer_counts, reports, sales
from ordermesh.operators.orders.customer_counts import CUSTOMER_COUNTS
from ordermesh.sources.inputs import read_dataset, read_order_tables
from ordermesh.sources.scratch import Scratch, save_result
from ordermesh.sources.warehouse import Warehouse


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer, city, total sales and total profit for each order that has lines."""
    return reports.order_summary(read_order_tables(spark, folder))


def orders_by_subcategory_country(
    spark: SparkSession,
    folder: str,
    sub_category: str = "Accessories",
    country: str = "Velmoria",
) -> DataFrame:
    """Return the order lines for a product sub-category and country, newest first."""
    tables = read_order_tables(spark, folder)
    return reports.orders_by_subcategory_country(tables, sub_category, country)


def latest_lines_per_customer(
    spark: SparkSession, folder: str, segment: str = "Consumer", n: int = 2
) -> DataFrame:
    """Return the latest ``n`` order lines for each customer in a segment."""
    return reports.latest_lines_per_customer(
        read_order_tables(spark, folder), segment, n
    )


def latest_orders_per_customer(
    spark: SparkSession, folder: str, segment: str = "Consumer", n: int = 2
) -> DataFrame:
    """Return all lines of the latest ``n`` orders for each customer in a segment."""
    return reports.latest_orders_per_customer(
        read_order_tables(spark, folder), segment, n
    )


def month_orders(
    spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 12, 15)
) -> DataFrame:
    """Return the order lines for the calendar month containing ``as_of``.

    For a date-partitioned store, partition pruning limits the scan to roughly that month.
    """
    tables = read_order_tables(spark, folder)
    partitioned = PartitionedOrders(Warehouse(spark, folder))
    if partitioned.is_current():
        tables = partitioned.tables_for(Period.month_of(as_of), tables)
    return reports.month_orders(tables, as_of)


def customers_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and verify the order count of every customer who has placed an order."""
    tables = read_order_tables(spark, folder)
    warehouse = Warehouse.in_shared_folder(spark, "customer-counts")
    customer_counts.rebuild(warehouse, "all-orders", tables["orders"], tables)
    return CUSTOMER_COUNTS.read(warehouse).drop("last_order_date")


def customers_with_orders_refresh(
    spark: SparkSession, folder: str, new_from: dt.date = dt.date(2025, 1, 1)
) -> DataFrame:
    """Return order counts before and after incrementally adding orders from ``new_from`` onward."""
    tables = read_order_tables(spark, folder)
    is_new = F.col("order_date") >= new_from
    warehouse = Warehouse.in_shared_folder(spark, "customer-counts")
    customer_counts.rebuild(
        warehouse, "old-orders", tables["orders"].filter(~is_new), tables
    )
    old_counts = warehouse[CUSTOMER_COUNTS.table]

    # The refresh is idempotent: a batch delivered twice is counted once.
    for _attempt in range(2):
        customer_counts.refresh(
            warehouse, "new-orders", tables["orders"].filter(is_new), tables
        )

    return (
        warehouse[CUSTOMER_COUNTS.table]
        .join(
            old_counts.selectExpr("customer_id", "orders_count AS previous"),
            "customer_id",
            "left",
        )
        .selectExpr(
            *CUSTOMER_COUNTS.keys,
            "coalesce(previous, 0) AS previous_count",
            "orders_count"
        )
    )


def sales_by_product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales, profit and quantity by product, sub-category, category and grand total."""
    return sales.sales_by_product_hierarchy(read_order_tables(spark, folder))


def sales_by_geography_year(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, customers, sales and profit by country and year.

    Includes prior-year and market-wide sales for comparison.
    """
    return sales.sales_by_geography_year(read_order_tables(spark, folder))


def shipping_delay_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the shipping backlog and delays by ship mode and order month."""
    return sales.shipping_delay_by_mode(read_order_tables(spark, folder))


def product_pair_rules(
    spark: SparkSession, folder: str, min_orders: int = 3
) -> DataFrame:
    """Compute association rules, with confidence and lift, for product pairs bought together."""
    lines = read_dataset(spark, folder, "order_products")
    with Scratch(spark) as scratch:
        return save_result(baskets.product_pair_rules(lines, scratch, min_orders))
