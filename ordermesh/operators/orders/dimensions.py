"""Get-or-create for customers and for the dimensions that requests reference by name.

Stored rows are immutable. An unknown name inserts one row, which takes its spelling and parent
from its first occurrence: the lowest ``seq``, then the lowest item position.

All tables are resolved together. A row is identified by a natural key built only from names, and a
new row's id is a hash of that key, so no hierarchy level has to wait for its parent's ids.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.errors import AmbiguousNameError
from ordermesh.frames import union_all
from ordermesh.functions.keys import stable_uuid
from ordermesh.functions.names import name_key
from ordermesh.model.orders import ENTITIES, ITEM_SCHEMA, TABLES, Tables
from ordermesh.operators.joins import prefilter_unless_broadcast, find_existing_keys
from ordermesh.operators.orders.hierarchies import entity, hierarchy
from ordermesh.operators.orders.requests import flatten_items
from ordermesh.sources.order_store import append_rows
from ordermesh.sources.scratch import Scratch
from ordermesh.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dimension:
    """A dimension table matched by name alone or, if ``scoped``, by name within its parent."""

    table: str
    parent: "Dimension | None" = None
    scoped: bool = False

    @property
    def name_column(self) -> str:
        return f"{ENTITIES[self.table]}_name"

    @property
    def id_column(self) -> str:
        return f"{ENTITIES[self.table]}_id"

    @property
    def levels(self) -> list["Dimension"]:
        """This dimension and its ancestors, from child to root."""
        return [self, *(self.parent.levels if self.parent else [])]

    def key(self) -> Column:
        """Return the natural key, computed from the ``<entity>_name`` columns."""
        if not self.scoped:
            return name_key(self.name_column)
        parent_key = self.parent.key()
        return F.concat(
            F.length(parent_key), F.lit(":"), parent_key, name_key(self.name_column)
        )


MARKETS = Dimension("markets")
SEGMENTS = Dimension("segments")
SHIP_MODES = Dimension("ship_modes")
CATEGORIES = Dimension("categories")
SUB_CATEGORIES = Dimension("sub_categories", CATEGORIES, scoped=True)
PRODUCTS = Dimension("products", SUB_CATEGORIES)


def geography(scope_by_parent: bool = False) -> Dimension:
    """Build the city dimension with its state, country and market ancestors.

    By default each level matches by name alone, so cities with the same name resolve to the first
    one. ``scope_by_parent`` distinguishes them by parent.
    """
    dimension = MARKETS
    for table in ("countries", "states", "cities"):
        dimension = Dimension(table, dimension, scope_by_parent)
    return dimension


@dataclass(frozen=True)
class ResolvedNames:
    """The existing or new dimension row for every name in a batch of requests.

    Attributes:
        rows: ``table_name``, ``key``, ``id``, ``is_new``, the occurrence count (``mentions``), and
            the ``name``, ``parent_key`` and ``postal_code`` of the first occurrence.
        growing: the dimensions that have new rows.
    """

    rows: DataFrame
    growing: Sequence[Dimension]

    def attach_id(self, df: DataFrame, dimension: Dimension) -> DataFrame:
        """Add the dimension's ``<entity>_id`` to ``df`` by joining on its natural key."""
        keyed = df.withColumn("key", dimension.key())
        return keyed.join(self._ids(dimension, "key"), "key").drop("key")

    def new_rows(self) -> dict[str, DataFrame]:
        """Return the rows to insert for each table that has any, in that table's schema."""
        return {
            dimension.table: self._new_rows(dimension) for dimension in self.growing
        }

    def _new_rows(self, dimension: Dimension) -> DataFrame:
        inserts = self._of(dimension).filter("is_new")
        if dimension.parent:
            inserts = inserts.join(
                self._ids(dimension.parent, "parent_key"), "parent_key"
            )
        return inserts.select(*TABLES[dimension.table].columns)

    def _ids(self, dimension: Dimension, key_column: str) -> DataFrame:
        return (
            self._of(dimension)
            .select("key", "id")
            .toDF(key_column, dimension.id_column)
        )

    def _of(self, dimension: Dimension) -> DataFrame:
        return self.rows.filter(F.col("table_name") == dimension.table)


def resolve_names(
    requests: DataFrame,
    tables: Tables,
    dimensions: Sequence[Dimension],
    scratch: Scratch,
) -> ResolvedNames:
    """Match the names in ``requests`` against the given dimensions and their ancestors.

    A request or item counts for a dimension only if it names that dimension and all its ancestors.

    Raises:
        AmbiguousNameError: if a requested name matches multiple stored rows.
    """
    levels = {
        level.table: level for dimension in dimensions for level in dimension.levels
    }
    attributes = F.struct("name", "parent_key", "postal_code")
    requested_names = scratch.keep(
        union_all(
            _aggregate_name_occurrences(requests, dimension) for dimension in dimensions
        )
        .groupBy("table_name", "key")
        .agg(
            F.min_by(attributes, F.struct("seq", "position")).alias("first"),
            F.sum("mentions").alias("mentions"),
        )
    )
    existing_keys = union_all(_stored_keys(tables, level) for level in levels.values())
    # Inner join first, as it can avoid shuffling stored names that no request references.
    existing_keys = prefilter_unless_broadcast(
        existing_keys, requested_names, ["table_name", "key"]
    )
    existing_keys = existing_keys.join(
        requested_names.select("table_name", "key"), ["table_name", "key"]
    )
    new_id = stable_uuid("dimension", F.col("table_name"), F.col("key"))
    resolved = scratch.keep(
        requested_names.join(existing_keys, ["table_name", "key"], "left").select(
            "table_name",
            "key",
            F.coalesce("id", new_id).alias("id"),
            F.isnull("id").alias("is_new"),
            "mentions",
            "first.*",
        )
    )
    return ResolvedNames(
        resolved, [levels[table] for table in _tables_with_new_names(resolved)]
    )


def upsert_dimensions(
    store: Warehouse,
    batch_id: str,
    requests: DataFrame,
    dimensions: Sequence[Dimension],
    scratch: Scratch,
) -> ResolvedNames:
    """Insert dimension rows for unknown names in ``requests``, without validating the requests."""
    resolved = resolve_names(requests, store, dimensions, scratch)
    append_rows(store, batch_id, resolved.new_rows())
    return resolved


def with_generated_ids(requests: DataFrame, batch_id: str) -> DataFrame:
    """Fill null order and customer ids with deterministic UUIDs unique to each request."""
    return requests.withColumns(
        {
            column: F.coalesce(
                column, stable_uuid(column, F.lit(batch_id), F.col("seq"))
            )
            for column in ("order_id", "customer_id")
        }
    )


def new_customers(
    requests: DataFrame, tables: Tables, resolved: ResolvedNames
) -> DataFrame:
    """Return new customers, each with the attributes from their first request (``first_seq``).

    Customers match by id, never by name, so every request must already have a customer id.
    """
    existing_keys = find_existing_keys(
        requests, entity(tables, "customers"), ["customer_id"]
    )
    first_requests = (
        requests.groupBy("customer_id")
        .agg(F.min(F.struct("seq", "customer_name", "segment_name")).alias("first"))
        .join(existing_keys, "customer_id", "left_anti")
        .select("customer_id", "first.*")
    )
    return resolved.attach_id(first_requests, SEGMENTS).selectExpr(
        "customer_id AS id", "customer_name AS name", "segment_id", "seq AS first_seq"
    )


def upsert_customers(
    store: Warehouse, batch_id: str, requests: DataFrame, scratch: Scratch
) -> DataFrame:
    """Insert new segments and customers from requests that name both; return the new customers."""
    eligible_requests = with_generated_ids(
        requests.dropna(subset=["customer_name", "segment_name"]), batch_id
    )
    resolved = resolve_names(eligible_requests, store, [SEGMENTS], scratch)
    customer_inserts = scratch.keep(new_customers(eligible_requests, store, resolved))
    append_rows(
        store,
        batch_id,
        resolved.new_rows() | {"customers": customer_inserts.drop("first_seq")},
    )
    return customer_inserts


def _aggregate_name_occurrences(requests: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each name variant per dimension level, with its first occurrence and its count.

    Identical names are pre-aggregated before any key is computed, which keeps the result small
    even for heavily skewed products.
    """
    name_columns = [level.name_column for level in dimension.levels]
    if dimension.name_column in ITEM_SCHEMA.names:
        source = flatten_items(requests)
    else:
        source = requests.withColumn("position", F.lit(0))
    null_string = F.lit(None).cast("string")
    postal_code = F.col("postal_code") if dimension.table == "cities" else null_string
    name_variants = (
        source.dropna(subset=name_columns)
        .groupBy(*name_columns, "position", postal_code.alias("postal_code"))
        .agg(F.min("seq").alias("seq"), F.count("*").alias("mentions"))
    )
    level_structs = [
        F.struct(
            F.lit(level.table).alias("table_name"),
            level.key().alias("key"),
            F.col(level.name_column).alias("name"),
            (level.parent.key() if level.parent else null_string).alias("parent_key"),
        )
        for level in dimension.levels
    ]
    return name_variants.select(F.inline(F.array(*level_structs)), "*").drop(
        *name_columns
    )


def _stored_keys(tables: Tables, dimension: Dimension) -> DataFrame:
    outermost_scope = next(level for level in dimension.levels if not level.scoped)
    return hierarchy(tables, dimension.table, up_to=outermost_scope.table).select(
        F.lit(dimension.table).alias("table_name"),
        dimension.key().alias("key"),
        F.col(dimension.id_column).alias("id"),
    )


def _tables_with_new_names(resolved: DataFrame) -> list[str]:
    """Return the tables that have new names, raising if any name matches multiple rows."""
    per_table = (
        resolved.groupBy("table_name", "key", "name", "is_new")
        .count()
        .filter(F.col("is_new") | (F.col("count") > 1))
        .groupBy("table_name")
        .agg(F.min(F.when(F.col("count") > 1, F.col("name"))))
        .collect()
    )
    for table, ambiguous_name in per_table:
        if ambiguous_name is not None:
            raise AmbiguousNameError(
                f"{ambiguous_name!r} matches several rows of {table}"
            )
    return sorted(table for table, _ in per_table)
