"""Common queries on orders and requests, built from basic DataFrame operations."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermesh.functions.dates import Period
from ordermesh.functions.draws import uniform
from ordermesh.functions.names import name_key
from ordermesh.functions.numbers import round_to_cents
from ordermesh.operators.joins import join_aggregate
from ordermesh.operators.numbering import top_k
from ordermesh.operators.orders import dimensions
from ordermesh.operators.orders.hierarchies import (
    entity,
    hierarchy,
    lines_of,
    orders_of,
)
from ordermesh.operators.orders.requests import flatten_items
from ordermesh.sources.inputs import read_dataset, read_order_tables
from ordermesh.sources.order_store import append_rows, create_store
from ordermesh.sources.scratch import Scratch, create_scratch_folder, save_result


def stored_table(spark: SparkSession, folder: str, table: str = "orders") -> DataFrame:
    """Read one of the twelve model tables, validated against its declared schema."""
    return read_order_tables(spark, folder, verify=True)[table]


def orders_by_load_batch(
    spark: SparkSession, folder: str, recent_from: dt.date = dt.date(2025, 1, 1)
) -> DataFrame:
    """Append older and recent orders to a new store and return each order with its batch id."""
    orders = read_order_tables(spark, folder, verify=True)["orders"]
    store = create_store(spark, create_scratch_folder(spark, "store").root)
    is_recent = F.col("order_date") >= recent_from
    append_rows(store, "older", {"orders": orders.filter(~is_recent)})
    append_rows(store, "recent", {"orders": orders.filter(is_recent)})
    return store.read_with_batch_ids("orders")


def name_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Union the ids and names of all customers and products, tagged by entity type."""
    tables = read_order_tables(spark, folder)
    customers = tables["customers"].select(
        F.lit("customer").alias("kind"), "id", "name"
    )
    products = tables["products"].select(F.lit("product").alias("kind"), "id", "name")
    return customers.unionByName(products)


def list_price_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return undiscounted single-unit order lines, whose sales amount is the list price."""
    lines = lines_of(read_order_tables(spark, folder))
    list_price_lines = lines.filter((F.col("quantity") == 1) & (F.col("discount") == 0))
    return list_price_lines.select(
        "line_id", "product_id", F.col("sales").alias("list_price")
    )


def orders_in_period(
    spark: SparkSession,
    folder: str,
    start: dt.date = dt.date(2024, 1, 1),
    end: dt.date = dt.date(2025, 1, 1),
) -> DataFrame:
    """Return orders dated from ``start`` (inclusive) to ``end`` (exclusive)."""
    orders = read_dataset(spark, folder, "order_headers")
    return orders.filter(Period(start, end).contains("order_date"))


def lines_missing_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines with non-null sales and null profit."""
    lines = lines_of(read_order_tables(spark, folder))
    incomplete_lines = lines.filter(F.isnotnull("sales") & F.isnull("profit"))
    return incomplete_lines.select("line_id", "order_id", "sales")


def order_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of customers by number of orders placed."""
    orders = read_dataset(spark, folder, "order_headers")
    order_counts = orders.groupBy("customer_id").agg(F.count("*").alias("orders"))
    return order_counts.groupBy("orders").agg(F.count("*").alias("customers"))


def line_details(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each order line with its order date, product and location."""
    tables = read_order_tables(spark, folder)
    orders = orders_of(tables).join(
        hierarchy(tables, "cities", up_to="countries"), "city_id"
    )
    return (
        lines_of(tables)
        .join(hierarchy(tables, "products", up_to="sub_categories"), "product_id")
        .join(orders, "order_id")
        .select(
            *("line_id", "order_date", "product_name", "sub_category_name"),
            *("city_name", "country_name", "sales"),
        )
    )


def items_in_known_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sub-category id of request items matching a stored category and sub-category."""
    join_keys = ["category_name", "sub_category_name"]
    key_exprs = {column: name_key(column) for column in join_keys}
    sub_categories = hierarchy(
        read_order_tables(spark, folder), "sub_categories"
    ).withColumns(key_exprs)
    items = flatten_items(read_dataset(spark, folder, "order_requests")).withColumns(
        key_exprs
    )
    return items.join(sub_categories, join_keys).select(
        "seq", "position", "sub_category_id"
    )


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products that do not appear on any order line."""
    tables = read_order_tables(spark, folder)
    sold_product_ids = tables["order_products"].select("product_id").distinct()
    return entity(tables, "products").join(sold_product_ids, "product_id", "left_anti")


def requests_of_known_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return requests whose customer id exists in the customers table."""
    requests = read_dataset(spark, folder, "order_requests")
    customers = entity(read_order_tables(spark, folder), "customers")
    return requests.join(customers, "customer_id", "left_semi").select(
        "seq", "customer_id"
    )


def requested_ship_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each request's ship mode id; unknown names yield null and ambiguous names raise."""
    requests = read_dataset(spark, folder, "order_requests")
    tables = read_order_tables(spark, folder)
    with Scratch(spark) as scratch:
        resolved = dimensions.resolve_names(
            requests, tables, [dimensions.SHIP_MODES], scratch
        )
        existing_modes = save_result(
            resolved.rows.filter("NOT is_new").selectExpr("key", "id AS ship_mode_id")
        )
    return (
        requests.withColumn("key", dimensions.SHIP_MODES.key())
        .join(existing_modes, "key", "left")
        .select("seq", "ship_mode_name", "ship_mode_id")
    )


def repeat_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders placed after the customer's first order date, with the days elapsed."""
    orders = orders_of(read_order_tables(spark, folder))
    first_order_dates = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_date")
    )
    return (
        join_aggregate(orders, first_order_dates, "customer_id")
        .filter(F.col("first_date") < F.col("order_date"))
        .select(
            "order_id",
            "customer_id",
            F.datediff("order_date", "first_date").alias("days"),
        )
    )


def sales_by_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Sum sales and profit by product and discount level."""
    return (
        read_dataset(spark, folder, "order_products")
        .groupBy("product_id", "discount")
        .agg(
            round_to_cents(F.sum("sales")).alias("sales"),
            round_to_cents(F.sum("profit")).alias("profit"),
        )
    )


def shipments_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and shipped orders per city."""
    return (
        read_dataset(spark, folder, "order_headers")
        .groupBy("city_id")
        .agg(F.count("*").alias("orders"), F.count("ship_date").alias("shipped"))
    )


def requested_category_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct raw category and sub-category name pairs in the requests."""
    items = flatten_items(read_dataset(spark, folder, "order_requests"))
    return items.select("category_name", "sub_category_name").distinct()


def newest_orders_per_city(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Return the latest ``n`` orders per city with their rank."""
    recency_window = Window.partitionBy("city_id").orderBy(
        F.desc("order_date"), "order_id"
    )
    return (
        orders_of(read_order_tables(spark, folder))
        .select("city_id", "order_id", "order_date")
        .withColumn("place", F.row_number().over(recency_window))
        .filter(F.col("place") <= n)
    )


def shipping_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return unshipped orders sorted by ship mode, then newest first."""
    return (
        orders_of(read_order_tables(spark, folder))
        .filter(F.isnull("ship_date"))
        .select("ship_mode_id", "order_date", "order_id")
        .orderBy("ship_mode_id", F.desc("order_date"), "order_id")
    )


def best_selling_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by units sold."""
    lines = read_dataset(spark, folder, "order_products")
    units_sold = lines.groupBy("product_id").agg(F.sum("quantity").alias("quantity"))
    return top_k(units_sold, k, [F.desc("quantity"), F.asc("product_id")])


def assigned_ids(
    spark: SparkSession, folder: str, batch_id: str = "requests"
) -> DataFrame:
    """Return the order and customer ids each request would have if loaded in the given batch."""
    requests = read_dataset(spark, folder, "order_requests")
    requests_with_ids = dimensions.with_generated_ids(requests, batch_id)
    return requests_with_ids.select("seq", "order_id", "customer_id")


def effective_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line's discount, defaulting nulls to 0."""
    lines = lines_of(read_order_tables(spark, folder))
    return lines.select("line_id", F.coalesce("discount", F.lit(0.0)).alias("discount"))


def billing_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start dates of each order's month and the following month."""
    month_start = F.make_date(F.year("order_date"), F.month("order_date"), F.lit(1))
    return orders_of(read_order_tables(spark, folder)).select(
        "order_id",
        month_start.alias("month_start"),
        F.add_months(month_start, 1).alias("next_month_start"),
    )


def inspection_lots(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Assign each order a deterministic uniform value in [0, 1) for inspection sampling."""
    orders = orders_of(read_order_tables(spark, folder))
    return orders.select(
        "order_id", uniform(seed, "inspection", "order_id").alias("draw")
    )
