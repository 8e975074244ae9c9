"""Estimate the profit of order lines.

A discount reduces a line's revenue but not its cost, so the model learns each product's cost as a
share of its list price and predicts sales minus that cost. Shares of products with few lines are
shrunk towards the sub-category share, which is in turn shrunk towards the overall share.
"""

import datetime as dt
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.model.orders import Tables
from ordermesh.operators.joins import join_aggregate
from ordermesh.operators.orders.hierarchies import entity, lines_of, orders_of
from ordermesh.operators.packing import join_packed
from ordermesh.sources.scratch import Scratch

# Weight of the prior (the parent level's cost share), as an equivalent number of lines.
PRIOR_LINES = 5


@dataclass(frozen=True)
class ProfitModel:
    """A ``cost_share`` per ``product_id``, with an overall fallback share for unseen products."""

    cost_shares: DataFrame
    overall_share: float

    @classmethod
    def fit(cls, lines: DataFrame, products: DataFrame, scratch: Scratch) -> Self:
        """Fit the model in a single pass over ``lines``, which must have both sales and profit."""
        sum_exprs = [
            F.sum(column).alias(column) for column in ("lines", "cost", "list_value")
        ]
        line_totals = (
            lines.withColumns(
                {
                    "lines": F.lit(1),
                    "cost": F.col("sales") - F.col("profit"),
                    "list_value": _list_value(),
                }
            )
            .groupBy("product_id")
            .agg(*sum_exprs)
        )
        catalogue = products.select("product_id", "sub_category_id")
        product_totals = scratch.keep(catalogue.join(line_totals, "product_id", "left"))
        overall_share = product_totals.agg(
            F.try_divide(F.sum("cost"), F.sum("list_value"))
        ).first()[0]
        overall_share = 1.0 if overall_share is None else overall_share
        sub_category_priors = (
            product_totals.groupBy("sub_category_id")
            .agg(*sum_exprs)
            .select(
                "sub_category_id",
                _smoothed_cost_share(F.lit(overall_share)).alias("prior"),
            )
        )
        cost_shares = join_aggregate(
            product_totals, sub_category_priors, "sub_category_id"
        ).select("product_id", _smoothed_cost_share(F.col("prior")).alias("cost_share"))
        return cls(cost_shares, overall_share)

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add a ``predicted_profit`` column to ``lines``."""
        cost = F.coalesce("cost_share", F.lit(self.overall_share)) * _list_value()
        return (
            lines.join(self.cost_shares, "product_id", "left")
            .withColumn("predicted_profit", F.col("sales") - cost)
            .drop("cost_share")
        )


def estimate_profits(
    tables: Tables, train_before: dt.date, scratch: Scratch
) -> DataFrame:
    """Train on known profits of orders before ``train_before`` and score all other lines with sales.

    Returns ``line_id``, the original ``profit`` and ``predicted_profit``.
    """
    order_dates = orders_of(tables).select("order_id", "order_date")
    dated_lines = join_packed(
        lines_of(tables).filter(F.isnotnull("sales")), order_dates, ["order_id"]
    )
    is_training = F.isnotnull("profit") & (F.col("order_date") < train_before)
    # Materialize the join once for both training and scoring. Only scored lines need their id.
    lines = scratch.keep(
        dated_lines.select(
            is_training.alias("is_training"),
            F.when(~is_training, F.col("line_id")).alias("line_id"),
            *("product_id", "sales", "discount", "profit"),
        )
    )
    model = ProfitModel.fit(
        lines.filter("is_training"), entity(tables, "products"), scratch
    )
    scored = model.predict(lines.filter("NOT is_training"))
    return scored.select("line_id", "profit", "predicted_profit")


def _list_value() -> Column:
    return F.col("sales") / (1 - F.coalesce("discount", F.lit(0.0)) / 100)


def _smoothed_cost_share(prior: Column) -> Column:
    weight = F.col("lines") / (F.col("lines") + PRIOR_LINES)
    return F.coalesce(
        weight * F.try_divide("cost", "list_value") + (1 - weight) * prior, prior
    )
