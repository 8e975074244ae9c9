"""Aggregate sales and shipping reports. Facts are aggregated by id before names are joined."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.frames import literal_dataframe
from ordermesh.functions.numbers import round_to_cents, round_to_cents_or_zero
from ordermesh.model.orders import Tables
from ordermesh.operators.orders.hierarchies import entity, hierarchy
from ordermesh.operators.orders.reports import order_totals


def sales_by_product_hierarchy(tables: Tables) -> DataFrame:
    """Roll up line count, quantity, sales and profit by product, sub-category and category.

    A grand total row is always included, even if there are no lines.
    """
    per_product = (
        tables["order_products"]
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lines"),
            F.count("sales").alias("priced_lines"),
            *(
                F.sum(measure).alias(measure)
                for measure in ("quantity", "sales", "profit")
            ),
        )
    )
    levels = F.stack(
        F.lit(4),
        *(
            column
            for level in ("product", "sub_category", "category")
            for column in (F.lit(level), f"{level}_id", f"{level}_name")
        ),
        F.lit("total"),
    )
    default_total = literal_dataframe(
        per_product.sparkSession, [("total", 0)], "level string, lines long"
    )
    return (
        per_product.join(hierarchy(tables, "products"), "product_id")
        .select(levels.alias("level", "id", "name"), *per_product.columns)
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy("level", "id", "name")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("quantity").alias("quantity"),
            round_to_cents(F.sum("sales")).alias("sales"),
            round_to_cents(F.sum("profit")).alias("profit"),
            F.try_divide(F.sum("sales"), F.sum("priced_lines")).alias("avg_sales"),
        )
    )


def sales_by_geography_year(tables: Tables) -> DataFrame:
    """Return sales metrics per country and year, alongside prior-year and market-wide sales."""
    cities = hierarchy(tables, "cities", up_to="states").select("city_id", "country_id")
    per_country = (
        order_totals(tables)
        .join(cities, "city_id")
        .groupBy("country_id", F.year("order_date").alias("order_year"))
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("sales").alias("sales"),
            F.sum("profit").alias("profit"),
        )
    )
    prior_year_window = (
        Window.partitionBy("country_id").orderBy("order_year").rangeBetween(-1, -1)
    )
    market_window = Window.partitionBy("market_id", "order_year")
    return per_country.join(hierarchy(tables, "countries"), "country_id").select(
        F.col("country_name").alias("country"),
        "order_year",
        F.col("market_name").alias("market"),
        "orders",
        "customers",
        round_to_cents_or_zero("sales").alias("sales"),
        round_to_cents_or_zero("profit").alias("profit"),
        F.max(round_to_cents_or_zero("sales"))
        .over(prior_year_window)
        .alias("previous_sales"),
        round_to_cents_or_zero(F.sum("sales").over(market_window)).alias(
            "market_sales"
        ),
    )


def shipping_delay_by_mode(tables: Tables) -> DataFrame:
    """Return the backlog and shipping delay in days per ship mode and order month.

    Orders are first counted by delay in whole days. The exact median is then computed from that
    small histogram rather than from all of a month's orders.
    """
    histogram = (
        tables["orders"]
        .groupBy(
            "ship_mode_id",
            F.trunc("order_date", "month").alias("order_month"),
            F.datediff("ship_date", "order_date").alias("days"),
        )
        .agg(F.count("*").alias("n"))
    )
    days, order_count = F.col("days"), F.col("n")
    delay = F.when(days >= 0, days)
    per_month = histogram.groupBy("ship_mode_id", "order_month").agg(
        F.sum(order_count).alias("orders"),
        F.sum(F.when(days.isNull(), order_count).otherwise(0)).alias("unshipped"),
        F.sum(F.when(days < 0, order_count).otherwise(0)).alias("shipped_early"),
        (F.sum(delay * order_count) / F.sum(F.when(days >= 0, order_count))).alias(
            "avg_days"
        ),
        F.percentile(delay, 0.5, order_count).alias("median_days"),
        F.max(delay).alias("max_days"),
    )
    ship_modes = entity(tables, "ship_modes").withColumnRenamed(
        "ship_mode_name", "ship_mode"
    )
    return ship_modes.join(per_month, "ship_mode_id").drop("ship_mode_id")


def order_months(tables: Tables) -> DataFrame:
    """Return each ``order_id`` with its ``order_month``."""
    return tables["orders"].select(
        F.col("id").alias("order_id"),
        F.trunc("order_date", "month").alias("order_month"),
    )


def monthly_product_sales(lines: DataFrame) -> DataFrame:
    """Aggregate line count, quantity and unrounded sales by ``order_month`` and ``product_id``."""
    return lines.groupBy("order_month", "product_id").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales").alias("sales"),
    )
