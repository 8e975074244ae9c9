"""Measure the storage and report scan savings of each table layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.frames import union_all
from ordermesh.functions.dates import Period
from ordermesh.model.orders import Tables
from ordermesh.operators.layout.clustering import cluster_by_range, choose_file_count
from ordermesh.operators.layout.date_partitions import LIVE_ORDERS, PartitionedOrders
from ordermesh.sources.warehouse import Warehouse

# Measure columns read by aggregate sales reports.
FINANCIAL_MEASURES = ("sales", "profit", "quantity")


def savings_report(warehouse: Warehouse, tables: Tables, month: Period) -> DataFrame:
    """Write orders and lines in each layout, and compare each with a plain, uncompressed copy.

    Returns one row per ``table_name`` and ``layout``. ``files`` and ``bytes`` measure disk usage.
    ``report_files`` and ``report_bytes`` cover the files that the ``report`` must scan: those whose
    dates overlap ``month`` for the monthly orders report, and all files for sales totals. Spark also
    skips unused columns and row groups within a file, so ``report_bytes`` is an upper bound. The
    ``*_saved`` columns are relative to the ``plain`` layout, and negative if a layout is worse.
    """
    orders = tables["orders"]
    lines = tables["order_products"]
    num_files = choose_file_count(orders.count())
    PartitionedOrders(warehouse).store("partitioned-copy", orders)
    with warehouse.batch("other-copies") as batch:
        batch.replace(
            "plain/orders",
            orders.repartition(num_files, "id"),
            compression="uncompressed",
        )
        batch.replace(
            "sorted/orders", cluster_by_range(orders, ["order_date", "id"], num_files)
        )
        batch.replace("plain/lines", lines, compression="uncompressed")
        batch.replace("narrow/lines", lines.select(*FINANCIAL_MEASURES))
        batch.replace("compressed/lines", lines, compression="zstd")

    overlaps_month = (F.min("order_date") < month.end) & (
        F.max("order_date") >= month.start
    )
    order_savings = _compare_layouts(
        warehouse,
        {
            "plain": "plain/orders",
            "sorted": "sorted/orders",
            "partitioned": LIVE_ORDERS,
        },
        file_is_needed=overlaps_month,
    )
    line_savings = _compare_layouts(
        warehouse,
        {
            "plain": "plain/lines",
            "narrow": "narrow/lines",
            "compressed": "compressed/lines",
        },
        file_is_needed=F.lit(True),
    )
    return union_all(
        [
            order_savings.selectExpr(
                "'orders' AS table_name", "'month_orders' AS report", "*"
            ),
            line_savings.selectExpr(
                "'order_products' AS table_name", "'sales_totals' AS report", "*"
            ),
        ]
    )


def _compare_layouts(
    warehouse: Warehouse, layout_tables: dict[str, str], file_is_needed: Column
) -> DataFrame:
    """Return one summary row per layout. ``file_is_needed`` is a per-file aggregate predicate."""
    file_stats = union_all(
        warehouse[table]
        .groupBy("_metadata.file_path", "_metadata.file_size")
        .agg(
            F.count("*").alias("row_count"), file_is_needed.cast("int").alias("needed")
        )
        .withColumn("layout", F.lit(layout))
        for layout, table in layout_tables.items()
        if warehouse.batches_of(table)
    )
    metrics = {
        "files": F.lit(1),
        "bytes": F.col("file_size"),
        "report_files": F.col("needed"),
        "report_bytes": F.col("needed") * F.col("file_size"),
    }

    def sum_metric(layout: str, metric: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("layout") == layout, metric)), F.lit(0))

    def summarize_layout(layout: str) -> Column:
        return F.struct(
            F.lit(layout).alias("layout"),
            sum_metric(layout, F.col("row_count")).alias("row_count"),
            *(
                sum_metric(layout, metric).alias(name)
                for name, metric in metrics.items()
            ),
            *(
                (sum_metric("plain", metric) - sum_metric(layout, metric)).alias(
                    f"{name}_saved"
                )
                for name, metric in metrics.items()
            ),
        )

    summaries = file_stats.agg(
        F.array(*map(summarize_layout, layout_tables)).alias("layouts")
    )
    return summaries.select(F.inline("layouts"))
