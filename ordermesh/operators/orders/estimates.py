"""Approximate sales metrics that accept a bounded error in exchange for a much smaller shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.functions.numbers import round_to_cents
from ordermesh.functions.sketches import distinct_sketch, merged_estimate
from ordermesh.model.orders import Tables
from ordermesh.operators.joins import join_aggregate
from ordermesh.operators.orders.hierarchies import (
    entity,
    hierarchy,
    lines_of,
    orders_of,
)
from ordermesh.operators.orders.reports import order_totals

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_buyers(tables: Tables) -> DataFrame:
    """Count lines and approximate distinct buyers in a cube over country and sub-category.

    One sketch is built per group. Totals merge those sketches, which avoids double-counting and a
    second pass over the lines. A null id means all countries or all sub-categories; a line with
    an unknown country is included only in the totals over all countries.
    """
    cities = hierarchy(tables, "cities", up_to="states").select("city_id", "country_id")
    orders = (
        orders_of(tables)
        .join(cities, "city_id")
        .select("order_id", "country_id", F.xxhash64("customer_id").alias("buyer"))
    )
    return (
        lines_of(tables)
        .join(entity(tables, "products"), "product_id")
        .join(orders, "order_id")
        .groupBy("country_id", "sub_category_id")
        .agg(
            F.count("*").alias("lines"),
            distinct_sketch("buyer").alias("buyers"),
        )
        .cube("country_id", "sub_category_id")
        .agg(
            F.sum("lines").alias("lines"),
            merged_estimate("buyers").alias("buyers_estimate"),
        )
        .filter(F.isnotnull("country_id") | (F.grouping("country_id") == 1))
    )


def order_value_quantiles(tables: Tables) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per segment and year."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        round_to_cents("sales"), list(quantiles.values()), QUANTILE_ACCURACY
    )
    per_segment = (
        order_totals(tables)
        .filter(F.col("sales").isNotNull())
        .join(entity(tables, "customers"), "customer_id")
        .groupBy("segment_id", F.year("order_date").alias("order_year"))
        .agg(F.count("*").alias("orders"), estimates.alias("values"))
    )
    return per_segment.join(entity(tables, "segments"), "segment_id").select(
        F.col("segment_name").alias("segment"),
        "order_year",
        "orders",
        *(F.col("values")[index].alias(name) for index, name in enumerate(quantiles)),
    )


def frequent_products(tables: Tables, min_percent: float = 1.0) -> DataFrame:
    """Return products that account for at least ``min_percent`` of their sub-category's lines.

    The counts happen to be exact. A sketch per sub-category would require joining every line to
    its product first, whereas pre-aggregating by product reduces the data before any join.
    """
    counts = (
        tables["order_products"]
        .groupBy("product_id")
        .agg(F.count("*").alias("lines_estimate"))
        .join(entity(tables, "products"), "product_id")
    )
    totals = counts.groupBy("sub_category_id").agg(
        F.sum("lines_estimate").alias("sub_category_lines")
    )
    return (
        join_aggregate(counts, totals, "sub_category_id")
        .filter(
            F.col("lines_estimate") * 100 >= F.col("sub_category_lines") * min_percent
        )
        .select("product_id", "sub_category_id", "sub_category_lines", "lines_estimate")
    )
