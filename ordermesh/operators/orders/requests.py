"""Convert between nested order requests and flat rows, and compare requests with stored data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ordermesh.functions.names import name_key
from ordermesh.model.orders import ITEM_SCHEMA, NESTED_ORDER_SCHEMA, Tables
from ordermesh.operators.orders.hierarchies import (
    entity,
    hierarchy,
    lines_of,
    orders_of,
)


def item_count() -> Column:
    """Return the size of a request's ``items`` array, or 0 if it is null."""
    return F.coalesce(F.array_size("items"), F.lit(0))


def flatten_items(requests: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per item, unchanged, with its zero-based ``position``."""
    exploded = requests.select(
        "seq", "order_id", F.posexplode("items").alias("position", "item")
    )
    return exploded.select("seq", "position", "order_id", "item.*")


def nest_orders(tables: Tables) -> DataFrame:
    """Return one nested row per stored order, with its items sorted by line id."""
    products = hierarchy(tables, "products")
    line_struct = F.struct("line_id", F.struct(*ITEM_SCHEMA.names).alias("item"))
    items = (
        lines_of(tables)
        .join(products, "product_id")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list(line_struct))["item"].alias("items"))
    )
    return (
        orders_of(tables)
        .join(entity(tables, "ship_modes"), "ship_mode_id")
        .join(hierarchy(tables, "customers"), "customer_id")
        .join(hierarchy(tables, "cities"), "city_id")
        .join(items, "order_id", "left")
        .withColumn(
            "items", F.coalesce("items", F.array().cast(ArrayType(ITEM_SCHEMA)))
        )
        .select(*NESTED_ORDER_SCHEMA.names)
    )


def overridden_values(requests: DataFrame, tables: Tables) -> DataFrame:
    """Find supplied values that a load would silently replace with stored values.

    An existing city keeps its state, country and market, and an existing customer keeps their name
    and segment. Returns ``seq``, ``field`` and the ``supplied`` and ``stored`` values.
    """

    def find_mismatches(
        stored: DataFrame, join_key: Column, fields: list[str]
    ) -> DataFrame:
        def select_values(df: DataFrame, alias: str, *extra_columns: str) -> DataFrame:
            return df.select(
                *extra_columns, join_key.alias("key"), F.array(*fields).alias(alias)
            )

        comparisons = F.arrays_zip(F.lit(fields).alias("field"), "supplied", "stored")
        return (
            select_values(requests, "supplied", "seq")
            .join(select_values(stored, "stored"), "key")
            .select("seq", F.inline(comparisons))
            .filter(name_key("supplied") != name_key("stored"))
        )

    geography_mismatches = find_mismatches(
        hierarchy(tables, "cities"),
        name_key("city_name"),
        ["state_name", "country_name", "market_name"],
    )
    customer_mismatches = find_mismatches(
        hierarchy(tables, "customers"),
        F.col("customer_id"),
        ["customer_name", "segment_name"],
    )
    return geography_mismatches.unionByName(customer_mismatches)
