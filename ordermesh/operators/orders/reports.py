"""Reports that list orders and order lines."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.functions.dates import Period
from ordermesh.functions.names import name_matches
from ordermesh.functions.numbers import round_to_cents
from ordermesh.model.orders import Tables
from ordermesh.operators.joins import prefilter_unless_broadcast
from ordermesh.operators.orders.hierarchies import (
    entity,
    hierarchy,
    lines_of,
    orders_of,
)
from ordermesh.operators.packing import join_packed


def order_totals(tables: Tables) -> DataFrame:
    """Return orders that have lines, with their unrounded ``sales`` and ``profit`` totals.

    Lines are aggregated before the join, so each order contributes one row regardless of its size.
    """
    totals = (
        tables["order_products"]
        .groupBy("order_id")
        .agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    )
    return orders_of(tables).join(totals, "order_id")


def order_summary(
    tables: Tables, order_ids: Collection[str] | None = None, keep: Collection[str] = ()
) -> DataFrame:
    """Return the customer, city, total sales and total profit of each order that has lines.

    Args:
        order_ids: the orders to summarize. Defaults to all orders.
        keep: additional columns from the orders table, placed first in the output.
    """
    totals = order_totals(tables)
    if order_ids is not None:
        totals = totals.filter(F.col("order_id").isin(list(order_ids)))
    return (
        totals.join(entity(tables, "customers"), "customer_id")
        .join(entity(tables, "cities"), "city_id")
        .select(
            *keep,
            "order_id",
            "order_date",
            "customer_name",
            "city_name",
            round_to_cents("sales").alias("total_sales"),
            round_to_cents("profit").alias("total_profit"),
        )
    )


def orders_by_subcategory_country(
    tables: Tables, sub_category: str, country: str
) -> DataFrame:
    """Return the order lines for a sub-category (in any category) and country, newest first.

    Each fact table is filtered by its own dimension before it is shuffled or joined to the other.
    """
    products = hierarchy(tables, "products", up_to="sub_categories").filter(
        name_matches("sub_category_name", sub_category)
    )
    cities = hierarchy(tables, "cities", up_to="countries").filter(
        name_matches("country_name", country)
    )
    cities = cities.select("city_id")
    orders = prefilter_unless_broadcast(orders_of(tables), cities, ["city_id"]).join(
        cities, "city_id"
    )
    return (
        prefilter_unless_broadcast(lines_of(tables), products, ["product_id"])
        .join(products.select("product_id", "product_name"), "product_id")
        .join(orders, "order_id")
        .select(
            "order_id",
            "order_date",
            "ship_date",
            "product_name",
            "sales",
            "quantity",
            "profit",
        )
        .orderBy(*_line_sort_order())
    )


def month_orders(tables: Tables, as_of: dt.date | None = None) -> DataFrame:
    """Return the order lines for the calendar month of ``as_of`` (default today), newest first."""
    month = Period.month_of(as_of or dt.date.today())
    return (
        lines_of(tables)
        .join(orders_of(tables).filter(month.contains("order_date")), "order_id")
        .join(entity(tables, "products"), "product_id")
        .select("order_id", "order_date", "product_name", "sales", "quantity")
        .orderBy(*_line_sort_order())
    )


def latest_orders_per_customer(
    tables: Tables, segment: str = "Consumer", n: int = 2
) -> DataFrame:
    """Return all lines of the latest ``n`` non-empty orders for each customer in a segment."""
    lines = lines_of(tables)
    non_empty_order_ids = lines.select("order_id").distinct()
    orders = _orders_of_segment(tables, segment).join(
        non_empty_order_ids, "order_id", "left_semi"
    )
    return _format_latest_lines(
        lines.join(_top_n_per_customer(orders, n), "order_id"), tables
    )


def latest_lines_per_customer(
    tables: Tables, segment: str = "Consumer", n: int = 2
) -> DataFrame:
    """Return the latest ``n`` lines for each customer in a segment, possibly all from one order."""
    lines = join_packed(
        lines_of(tables), _orders_of_segment(tables, segment), ["order_id"]
    )
    return _format_latest_lines(_top_n_per_customer(lines, n, F.asc("line_id")), tables)


def _orders_of_segment(tables: Tables, segment: str) -> DataFrame:
    segments = entity(tables, "segments").filter(name_matches("segment_name", segment))
    customers = entity(tables, "customers").join(segments, "segment_id", "left_semi")
    orders = orders_of(tables).select("order_id", "order_date", "customer_id")
    return join_packed(
        orders, customers.select("customer_id"), ["customer_id"], "left_semi"
    )


def _top_n_per_customer(df: DataFrame, n: int, *tie_breakers: Column) -> DataFrame:
    """Keep each customer's latest ``n`` rows. Spark applies the limit map-side, preventing skew."""
    window = Window.partitionBy("customer_id").orderBy(*_newest_first(), *tie_breakers)
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= n
    )


def _format_latest_lines(lines: DataFrame, tables: Tables) -> DataFrame:
    return (
        lines.join(entity(tables, "customers"), "customer_id")
        .join(entity(tables, "products"), "product_id")
        .select("order_id", "order_date", "product_name", "sales", "customer_name")
        .orderBy(F.lower("customer_name"), *_line_sort_order())
    )


def _newest_first() -> list[Column]:
    return [F.desc("order_date"), F.asc("order_id")]


def _line_sort_order() -> list[Column]:
    """Return newest-first sort keys. The extra keys spread a skewed date or order across tasks."""
    return [*_newest_first(), F.asc("product_name"), F.asc("sales")]
