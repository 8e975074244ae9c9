"""Association rules between products that are bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.operators.pairs import shared_group_counts
from ordermesh.sources.scratch import Scratch

# Max orders excluded from pair generation. Each uses one low bit of the numeric product code.
_MAX_SET_ASIDE = 8


def product_pair_rules(
    lines: DataFrame, scratch: Scratch, min_orders: int = 3
) -> DataFrame:
    """Compute support, confidence and lift for product pairs in at least ``min_orders`` orders.

    Pair generation is pruned, but the result is exact. Infrequent products are filtered out first.
    A frequent pair must also occur outside any set of ``min_orders - 1`` orders, so up to that many
    of the largest orders are excluded. Each product has a bitmask of the excluded orders containing
    it, and the number of bits two products share is added back to their pair count.
    """
    basket_items = scratch.keep(lines.select("order_id", "product_id").distinct())
    basket_sizes = scratch.keep(basket_items.groupBy("order_id").count())
    largest_orders = basket_sizes.orderBy(F.desc("count")).take(
        min(min_orders - 1, _MAX_SET_ASIDE)
    )
    excluded_ids = F.lit([order.order_id for order in largest_orders]).cast(
        "array<string>"
    )
    slot = F.array_position(excluded_ids, F.col("order_id")).cast("int")

    product_code = F.shiftleft(F.monotonically_increasing_id(), _MAX_SET_ASIDE) + F.col(
        "bits"
    )
    products = scratch.keep(
        basket_items.withColumn("slot", slot)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("orders"),
            F.bit_or(F.expr("if(slot > 0, shiftleft(1, slot - 1), 0)")).alias("bits"),
        )
        .filter(F.col("orders") >= min_orders)
        .withColumn("code", product_code)
    )
    encoded_items = (
        basket_items.filter(slot == 0)
        .join(products, "product_id")
        .select("order_id", "code")
    )
    shared_bit_count = f"bit_count(a & b & {2**_MAX_SET_ASIDE - 1})"
    frequent_pairs = (
        shared_group_counts(scratch.keep(encoded_items))
        .selectExpr("a AS x", "b AS y", f"groups + {shared_bit_count} AS orders_both")
        .filter(F.col("orders_both") >= min_orders)
    )
    return _with_measures(frequent_pairs, products, all_orders=basket_sizes.count())


def _with_measures(
    frequent_pairs: DataFrame, products: DataFrame, all_orders: int
) -> DataFrame:
    """Decode the numeric codes (used to keep rows narrow) to ids, and add confidence and lift."""
    product_lookup = products.select("code", F.struct("product_id", "orders"))
    pairs = (
        frequent_pairs.join(product_lookup.toDF("x", "product_x"), "x")
        .join(product_lookup.toDF("y", "product_y"), "y")
        .withColumns(
            {
                "a": F.least("product_x", "product_y"),
                "b": F.greatest("product_x", "product_y"),
            }
        )
    )
    orders_both, orders_a, orders_b = (
        F.col(column).cast("double")
        for column in ("orders_both", "a.orders", "b.orders")
    )
    return pairs.select(
        F.col("a.product_id").alias("product_a"),
        F.col("b.product_id").alias("product_b"),
        "orders_both",
        (orders_both / orders_a).alias("confidence_ab"),
        (orders_both / orders_b).alias("confidence_ba"),
        (orders_both * all_orders / (orders_a * orders_b)).alias("lift"),
    )
