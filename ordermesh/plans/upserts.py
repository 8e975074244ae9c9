"""Plans that upsert dimensions and customers from all requests, without validating the requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.frames import union_all
from ordermesh.operators.orders import dimensions
from ordermesh.operators.orders.dimensions import Dimension
from ordermesh.operators.orders.hierarchies import entity, hierarchy
from ordermesh.sources.inputs import read_dataset
from ordermesh.sources.order_store import seed_store
from ordermesh.sources.scratch import Scratch, create_scratch_folder, save_result

_BATCH = "requests"


def dim_get_or_create(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert markets, segments, ship modes and categories by name, and count references to each."""
    flat_dims = [
        dimensions.MARKETS,
        dimensions.SEGMENTS,
        dimensions.SHIP_MODES,
        dimensions.CATEGORIES,
    ]
    result = _UpsertResult(spark, folder, flat_dims)
    return result.rows(*flat_dims).select(
        "table_name", "name", "id", "is_new", "mentions"
    )


def geo_get_or_create(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert countries, states and cities by name only; keep the first parent and postal code."""
    cities = dimensions.geography()
    locations = _UpsertResult(spark, folder, [cities]).rows(*cities.levels[:-1])
    parent_name = F.coalesce("state_name", "country_name", "market_name").alias(
        "parent_name"
    )
    return locations.select(
        "table_name", "name", "id", parent_name, "postal_code", "is_new"
    )


def geo_get_or_create_scoped(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert geography by parent and name, so same-named cities in other states stay distinct."""
    cities = dimensions.geography(scope_by_parent=True)
    return (
        _UpsertResult(spark, folder, [cities])
        .rows(cities)
        .selectExpr(
            *("market_name", "country_name", "state_name", "name AS city_name"),
            *("postal_code", "is_new", "mentions AS requests"),
        )
    )


def subcategory_get_or_create(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert sub-categories by category and name, inserting any missing categories."""
    result = _UpsertResult(spark, folder, [dimensions.SUB_CATEGORIES])
    return result.rows(dimensions.SUB_CATEGORIES).select(
        "category_name", "name", "id", "is_new", "mentions"
    )


def product_get_or_create(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert products by their unique name; an existing product keeps its sub-category."""
    result = _UpsertResult(spark, folder, [dimensions.PRODUCTS])
    return result.rows(dimensions.PRODUCTS).select(
        "name", "id", "sub_category_name", "category_name", "is_new"
    )


def customer_get_or_create(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new customers from the requests and report which request created each one."""
    store = seed_store(
        spark,
        folder,
        create_scratch_folder(spark, "store").root,
        ["segments", "customers"],
    )
    requests = read_dataset(spark, folder, "order_requests", verify=True)
    with Scratch(spark) as scratch:
        new_customers = save_result(
            dimensions.upsert_customers(store, _BATCH, requests, scratch)
        )
    source_requests = new_customers.select("id", "first_seq").join(
        requests.selectExpr("seq AS first_seq", "customer_id AS supplied_id"),
        "first_seq",
    )
    given_id = F.when(F.isnull("first_seq"), F.col("id")).otherwise(
        F.col("supplied_id")
    )
    return (
        store["customers"]
        .join(source_requests, "id", "left")
        .join(entity(store, "segments"), "segment_id")
        .select(given_id.alias("given_id"), "first_seq", "id", "name", "segment_name")
    )


class _UpsertResult:
    """The result of upserting the given dimensions from all requests into a newly seeded store."""

    def __init__(
        self, spark: SparkSession, folder: str, offered: Sequence[Dimension]
    ) -> None:
        tables = [level.table for dimension in offered for level in dimension.levels]
        requests = read_dataset(spark, folder, "order_requests", verify=True)
        self._store = seed_store(
            spark, folder, create_scratch_folder(spark, "store").root, tables
        )
        with Scratch(spark) as scratch:
            resolved = dimensions.upsert_dimensions(
                self._store, _BATCH, requests, offered, scratch
            )
            self._usage = save_result(
                resolved.rows.select("table_name", "id", "is_new", "mentions")
            )

    def rows(self, *levels: Dimension) -> DataFrame:
        """Return the rows of the given levels with ancestor names, ``is_new`` and ``mentions``."""
        return (
            union_all(map(self._with_ancestors, levels), fill_missing=True)
            .join(self._usage, ["table_name", "id"], "left")
            .fillna({"is_new": False, "mentions": 0})
        )

    def _with_ancestors(self, level: Dimension) -> DataFrame:
        df = self._store[level.table].withColumn("table_name", F.lit(level.table))
        if level.parent is None:
            return df
        return df.join(
            hierarchy(self._store, level.parent.table), level.parent.id_column, "left"
        )
