"""Validate order requests. Each request is accepted or rejected as a whole.

The wide requests are read once and projected to a narrow profile. Each rule then yields ``seq`` and
``reason`` pairs, which are combined by ``seq``. Since ``seq`` is unique, it cannot be a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.frames import union_all
from ordermesh.functions.names import name_key
from ordermesh.functions.rules import any_of, first_matching_rule
from ordermesh.model.orders import (
    MAX_DISCOUNT,
    MIN_QUANTITY,
    REQUEST_CUSTOMER_NAME_WIDTH,
    REQUEST_POSTAL_CODE_WIDTH,
    TEXT_WIDTH,
    Tables,
)
from ordermesh.operators.joins import find_new_rows, find_existing_keys
from ordermesh.operators.orders.hierarchies import orders_of
from ordermesh.operators.orders.requests import item_count
from ordermesh.sources.scratch import Scratch

# In order of precedence: a request that fails several rules is rejected with the first reason.
REJECTION_REASONS = (
    "empty_items",
    "missing_value",
    "too_long",
    "bad_quantity",
    "bad_discount",
    "product_conflict",
    "duplicate_order",
)

_HEADER_NAMES = (
    "ship_mode_name",
    "segment_name",
    "market_name",
    "country_name",
    "state_name",
    "city_name",
)
_ITEM_NAMES = ("category_name", "sub_category_name", "product_name")
_REQUIRED_ITEM_FIELDS = (*_ITEM_NAMES, "quantity", "sales", "shipping_cost")


def refusals(requests: DataFrame, tables: Tables, scratch: Scratch) -> DataFrame:
    """Validate requests against ``tables`` and return ``seq`` and ``reason`` for each rejection.

    Customers and products count as existing only if they were stored before the batch. See
    ``serial.serial_refusals`` for the variant that also counts those created by earlier requests.
    """
    profile = scratch.keep(profile_requests(requests))
    return assign_rejection_reasons(
        profile, find_unmet_dependencies(profile, tables), tables
    )


def profile_requests(requests: DataFrame) -> DataFrame:
    """Run the per-request checks that do not need to read the store.

    Returns ``seq``, ``order_id`` and ``customer_id``, plus:

    - ``fault``: an unconditional rejection reason;
    - ``new_customer_fault``: a rejection reason that applies unless the customer already exists,
      since only a new customer's name is stored;
    - ``contested_products``: products the request lists under multiple sub-categories, which is a
      conflict unless they already exist.
    """

    def has_missing_value(item: Column) -> Column:
        return any_of(item[name].isNull() for name in _REQUIRED_ITEM_FIELDS)

    def exceeds_name_length(item: Column) -> Column:
        return any_of(F.length(item[name]) > TEXT_WIDTH for name in _ITEM_NAMES)

    request_error = first_matching_rule(
        {
            "empty_items": item_count() == 0,
            "missing_value": any_of(
                F.isnull(name) for name in ("order_date", *_HEADER_NAMES)
            )
            | F.exists("items", has_missing_value),
            "too_long": any_of(F.length(name) > TEXT_WIDTH for name in _HEADER_NAMES)
            | (F.length("postal_code") > REQUEST_POSTAL_CODE_WIDTH)
            | (F.length("customer_name") > REQUEST_CUSTOMER_NAME_WIDTH)
            | F.exists("items", exceeds_name_length),
            "bad_quantity": F.array_min("items.quantity") < MIN_QUANTITY,
            "bad_discount": F.array_max("items.discount") > MAX_DISCOUNT,
        }
    )
    new_customer_error = first_matching_rule(
        {
            "missing_value": F.isnull("customer_name"),
            "too_long": F.length("customer_name") > TEXT_WIDTH,
        }
    )
    profile = requests.select(
        "seq",
        "order_id",
        "customer_id",
        request_error.alias("fault"),
        new_customer_error.alias("new_customer_fault"),
        _product_hierarchy_keys().alias("listings"),
    )
    return profile.withColumn("contested_products", _conflicting_products()).drop(
        "listings"
    )


def find_unmet_dependencies(profile: DataFrame, tables: Tables) -> DataFrame:
    """Find the customers and products that requests depend on but that are not stored.

    Returns ``seq``, the ``table_name`` and ``key`` of the required row, and the rejection
    ``reason`` that applies if it is missing. A request without a customer id has a null key.
    """

    def find_missing(
        table: str, dependencies: DataFrame, stored_key: Column
    ) -> DataFrame:
        unmet = find_new_rows(
            dependencies, tables[table].select(stored_key.alias("key")), ["key"]
        )
        return unmet.withColumn("table_name", F.lit(table))

    customers = profile.filter(F.col("new_customer_fault").isNotNull()).select(
        "seq",
        F.col("customer_id").alias("key"),
        F.col("new_customer_fault").alias("reason"),
    )
    products = profile.select(
        "seq",
        F.explode("contested_products").alias("key"),
        F.lit("product_conflict").alias("reason"),
    )
    return find_missing("customers", customers, F.col("id")).unionByName(
        find_missing("products", products, name_key("name"))
    )


def assign_rejection_reasons(
    profile: DataFrame, unmet: DataFrame, tables: Tables
) -> DataFrame:
    """Reduce errors, unmet dependencies and duplicate order ids to one reason per rejection."""
    errors = profile.select("seq", F.col("fault").alias("reason")).dropna()
    candidates = profile.filter(F.col("order_id").isNotNull() & F.col("fault").isNull())
    first_occurrences = (
        candidates.join(unmet, "seq", "left_anti")
        .groupBy("order_id")
        .agg(F.min("seq").alias("seq"))
        .join(find_existing_order_ids(profile, tables), "order_id", "left_anti")
    )
    duplicates = candidates.join(first_occurrences, "seq", "left_anti").select(
        "seq", F.lit("duplicate_order").alias("reason")
    )
    reasons = F.lit(list(REJECTION_REASONS))
    min_rank = F.min(F.array_position(reasons, F.col("reason"))).cast("int")
    return (
        union_all([errors, unmet.select("seq", "reason"), duplicates])
        .groupBy("seq")
        .agg(F.element_at(reasons, min_rank).alias("reason"))
    )


def find_existing_order_ids(profile: DataFrame, tables: Tables) -> DataFrame:
    """Return each requested ``order_id`` that already exists in the store."""
    return find_existing_keys(profile, orders_of(tables), ["order_id"])


def _product_hierarchy_keys() -> Column:
    """Return the sorted (product, category, sub-category) name keys of a request's items."""

    def to_hierarchy_key(item: Column) -> Column:
        fields = ("product_name", "category_name", "sub_category_name")
        return F.struct(*(name_key(item[name]).alias(name) for name in fields))

    return F.sort_array(F.transform("items", to_hierarchy_key))


def _conflicting_products() -> Column:
    """Return products whose hierarchy key differs from the previous entry for the same product."""

    def conflicts_with_previous(current: Column, index: Column) -> Column:
        previous = F.get("listings", index - 1)
        return (current["product_name"] == previous["product_name"]) & (
            current != previous
        )

    return F.array_distinct(
        F.filter("listings", conflicts_with_previous)["product_name"]
    )
