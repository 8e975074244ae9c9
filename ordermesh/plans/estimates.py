"""Approximate aggregates from mergeable sketches, and predictions from ML models."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermesh.operators.graph import university
from ordermesh.operators.learning import (
    book_suggestions,
    customer_groups,
    exam_risk,
    profit,
)
from ordermesh.operators.orders import estimates
from ordermesh.sources.inputs import read_graph, read_order_tables
from ordermesh.sources.scratch import Scratch, save_result


def approx_lecturer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct students each lecturer teaches."""
    return university.estimated_lecturer_reach(read_graph(spark, folder))


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers per country and sub-category, with deduplicated totals."""
    return estimates.distinct_buyers(read_order_tables(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per segment and year."""
    return estimates.order_value_quantiles(read_order_tables(spark, folder))


def approx_frequent_products(
    spark: SparkSession, folder: str, min_percent: float = 1.0
) -> DataFrame:
    """Find products that make up at least ``min_percent`` of their sub-category's order lines."""
    return estimates.frequent_products(read_order_tables(spark, folder), min_percent)


def learn_missing_profit(
    spark: SparkSession, folder: str, train_before: dt.date = dt.date(2025, 1, 1)
) -> DataFrame:
    """Train on past orders, then predict profit for recent lines and lines where it is missing."""
    with Scratch(spark) as scratch:
        return save_result(
            profit.estimate_profits(
                read_order_tables(spark, folder), train_before, scratch
            )
        )


def learn_customer_clusters(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = dt.date(2025, 10, 1),
    clusters: int = 5,
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    tables = read_order_tables(spark, folder)
    with Scratch(spark) as scratch:
        return save_result(
            customer_groups.customer_clusters(tables, as_of, scratch, clusters)
        )


def learn_failing_grades(
    spark: SparkSession, folder: str, train_before: dt.date = dt.date(2025, 6, 24)
) -> DataFrame:
    """Train on earlier exams, then predict the probability of a fail for each later result."""
    with Scratch(spark) as scratch:
        return save_result(
            exam_risk.predict_fail_probabilities(
                read_graph(spark, folder), train_before, scratch
            )
        )


def learn_book_recommendations(
    spark: SparkSession, folder: str, k: int = 10
) -> DataFrame:
    """Train on past loans, then recommend up to ``k`` unread books to each reader."""
    with Scratch(spark) as scratch:
        return save_result(
            book_suggestions.suggest_books(read_graph(spark, folder), scratch, k)
        )
