"""Segment customers by recency, frequency and monetary value (RFM)."""

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.functions.numbers import round_to_cents_or_zero
from ordermesh.model.orders import Tables
from ordermesh.operators.orders.hierarchies import orders_of
from ordermesh.sources.scratch import Scratch

_FEATURE_COLUMNS = ("recency_days", "orders", "sales")


def customer_behaviour(tables: Tables, as_of: dt.date) -> DataFrame:
    """Compute ``recency_days``, ``orders`` and ``sales`` per customer for orders before ``as_of``."""
    order_sales = (
        tables["order_products"].groupBy("order_id").agg(F.sum("sales").alias("sales"))
    )
    return (
        orders_of(tables)
        .filter(F.col("order_date") < as_of)
        .join(order_sales, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("orders"),
            round_to_cents_or_zero(F.sum("sales")).alias("sales"),
        )
    )


def customer_clusters(
    tables: Tables,
    as_of: dt.date,
    scratch: Scratch,
    num_clusters: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Return ``customer_behaviour`` with each customer's 0-based k-means ``cluster``.

    The three features are long-tailed and have different units, so they are log-transformed and
    standardized before clustering. Zero-variance features are ignored.
    """
    behaviour = scratch.keep(customer_behaviour(tables, as_of))
    log_features = [
        F.log1p(F.greatest(column, F.lit(0))) for column in _FEATURE_COLUMNS
    ]
    feature_stats = behaviour.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, feature_stats, strict=True)
        if stddev
    ]
    if not scaled_features:
        return behaviour.withColumn("cluster", F.lit(0))
    features_df = behaviour.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.02, predictionCol="cluster"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
