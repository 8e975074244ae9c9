"""End-to-end job from order requests to reports, safe to rerun at any point."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.functions.dates import Period
from ordermesh.functions.numbers import round_to_cents_or_zero
from ordermesh.model.orders import Tables
from ordermesh.operators.orders import customer_counts, ingest, reports
from ordermesh.operators.orders.dated_store import DatedStore
from ordermesh.operators.orders.hierarchies import orders_of
from ordermesh.sources.inputs import is_date_partitioned, read_dataset
from ordermesh.sources.order_store import seed_store
from ordermesh.sources.warehouse import Warehouse


def month_report_table(day: dt.date) -> str:
    """Return the name of the order line report table for the month of ``day``."""
    return f"reports/month_orders_{day:%Y_%m}"


def load_and_report(
    spark: SparkSession,
    input_dir: str,
    root: str,
    batch_id: str,
    report_date: dt.date,
    options: ingest.IngestOptions = ingest.DEFAULT_OPTIONS,
) -> DataFrame:
    """Load the requests in ``input_dir``, refresh the order counts and write the monthly report.

    The store at ``root`` may be unpartitioned or date-partitioned. If it does not exist, an
    unpartitioned one is created and seeded from ``input_dir``. Each stage is a separate batch, so
    a rerun skips the completed stages and runs the rest.

    Returns:
        Per segment: customers with orders, their order count, and the month's lines and sales.
    """
    requests = read_dataset(spark, input_dir, "order_requests", verify=True)
    if is_date_partitioned(store := Warehouse(spark, root)):
        partitioned_store = DatedStore(store)
        partitioned_store.load_requests(batch_id, requests, options)
        tables = partitioned_store.ranges.tables_for(
            Period.month_of(report_date), partitioned_store.tables
        )
    else:
        tables = store = seed_store(spark, input_dir, root)
        ingest.ingest_requests(store, batch_id, requests, options)
        customer_counts.catch_up(store)
    report_table = month_report_table(report_date)
    with store.batch(f"{report_table}:{batch_id}") as batch:
        batch.replace(report_table, reports.month_orders(tables, report_date))
    return _segment_overview(store, tables, report_date)


def _segment_overview(
    store: Warehouse, tables: Tables, report_date: dt.date
) -> DataFrame:
    orders = orders_of(tables).filter(
        Period.month_of(report_date).contains("order_date")
    )
    monthly_totals = (
        store[month_report_table(report_date)]
        .join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"))
    )
    return (
        store[customer_counts.CUSTOMER_COUNTS.table]
        .join(monthly_totals, "customer_id", "left")
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            F.sum("orders_count").alias("orders_count"),
            F.coalesce(F.sum("lines"), F.lit(0)).alias("month_lines"),
            round_to_cents_or_zero(F.sum("sales")).alias("month_sales"),
        )
    )
